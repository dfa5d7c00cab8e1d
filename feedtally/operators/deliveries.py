"""Delivery filtering and deduplication. The feed may redeliver a post with different counts or rules."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions.posts import first_rule_id
from feedtally.functions.times import EPOCH, batch_start, day_starts, utc_day
from feedtally.plans.joins import prefilter_by_keys
from feedtally.plans.ranking import top_rows

BY_BATCH = ("batch_start",)


def countable_posts(deliveries: DataFrame) -> DataFrame:
    """Add the first matching ``rule_id`` and the ``batch_start``, dropping deliveries without a rule.

    Duplicate deliveries are kept, so each one counts in downstream aggregations.
    """
    attributed = deliveries.withColumns(
        {"rule_id": first_rule_id(), "batch_start": batch_start()}
    )
    return attributed.filter(F.col("rule_id").isNotNull())


def days_covered(posts: DataFrame) -> tuple[date, date]:
    """Return the first and last UTC arrival dates, or the epoch date for both if there are no posts."""
    first_day, last_day = posts.agg(F.min(utc_day()), F.max(utc_day())).first()
    return first_day or EPOCH, last_day or EPOCH


def filter_by_arrival_date(
    posts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Filter posts to an inclusive UTC date range, using predicates that push down to the Parquet scan.

    If the archive is partitioned by the UTC ``day`` of arrival, partitions outside the range are pruned.
    """
    days = day_starts(first_day, last_day)
    if "day" in posts.columns:
        posts = posts.filter(F.col("day").between(first_day, last_day))
    start, end = (
        F.timestamp_seconds(F.lit(bound)) for bound in (days.start, days.stop)
    )
    return posts.filter((F.col("arrived_at") >= start) & (F.col("arrived_at") < end))


def filter_posts_with_id(posts: DataFrame) -> DataFrame:
    """Return the posts whose id is neither null nor empty."""
    return posts.filter(F.col("tweet_id") != "")


def latest_deliveries(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the id, arrival time, ``delivery_id`` and ``columns`` of each archived post's latest delivery.

    The columns are projected before deduplication, so only the data the caller needs is shuffled.
    """
    projected = filter_posts_with_id(posts).select(
        "tweet_id", "arrived_at", "delivery_id", *columns
    )
    return top_rows(
        projected, ["tweet_id"], [F.desc("arrived_at"), F.desc("delivery_id")], 1
    )


def with_delivery_columns(
    df: DataFrame, posts: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join wide ``columns`` of archived posts onto a materialized DataFrame with one row per ``delivery_id``.

    Rows that were loaded more than once are deduplicated before the shuffle.
    """
    lookup = prefilter_by_keys(posts, df.select("delivery_id")).select(
        "delivery_id", *columns
    )
    return df.join(lookup.dropDuplicates(["delivery_id"]), "delivery_id")
