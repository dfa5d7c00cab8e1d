"""Hashtag analytics: trends, co-occurrence, clusters, engagement, sliding windows and sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions.amounts import exact, total
from feedtally.functions.posts import is_retweet, popularity
from feedtally.functions.terms import hashtags
from feedtally.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_start,
    utc_day,
)
from feedtally.operators.deliveries import latest_deliveries
from feedtally.plans.graphs import connected_components
from feedtally.plans.joins import with_group_size
from feedtally.plans.pairs import pair_counts
from feedtally.plans.ranking import ranked_rows

SESSION_GAP_SECONDS = 300
WINDOW_MINUTES = 5


def hashtag_uses(posts: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Explode posts into one row per post and distinct hashtag (``name``)."""
    return posts.select(*extra_columns, F.explode(hashtags()).alias("name"))


def trending(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each rule's hashtags with the largest day-over-day increase in posts, excluding the first day."""
    first_day = posts.agg(F.min(utc_day())).scalar()
    daily = (
        hashtag_uses(posts, utc_day().alias("day"), "rule_id")
        .groupBy("day", "rule_id", "name")
        .count()
    )
    previous_day = (
        Window.partitionBy("rule_id", "name")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-1, -1)
    )
    delta = F.col("count") - F.col("previous_count")
    with_previous = daily.withColumn(
        "previous_count", F.coalesce(F.sum("count").over(previous_day), F.lit(0))
    )
    rising = with_previous.filter((F.col("day") > first_day) & (delta > 0))
    ranked = ranked_rows(rising, ["day", "rule_id"], [delta.desc(), "name"], limit)
    return ranked.select("day", "rule_id", "name", "rank", "count", "previous_count")


def pairs(posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Return co-occurring hashtag pairs and their ``lift``, the ratio of observed to expected co-occurrence."""
    count_ab, count_a, count_b = (
        F.col(name).cast("double") for name in ("posts", "posts_a", "posts_b")
    )
    lift = count_ab * F.col("all_posts") / (count_a * count_b)
    return pair_counts(posts, hashtags(), min_posts).select(
        F.col("item_a").alias("name_a"),
        F.col("item_b").alias("name_b"),
        "posts",
        lift.alias("lift"),
    )


def clusters(
    posts: DataFrame, min_posts: int = 2, min_shared_percent: int = 20
) -> DataFrame:
    """Cluster hashtags into connected components, each labeled with its lexicographically smallest hashtag.

    Two hashtags share an edge if the Jaccard similarity of their posts reaches ``min_shared_percent``.
    """
    union_count = F.col("posts_a") + F.col("posts_b") - F.col("posts")
    edges = (
        pair_counts(posts, hashtags(), min_posts)
        .filter(F.col("posts") * 100 >= union_count * min_shared_percent)
        .select(F.col("item_a").alias("a"), F.col("item_b").alias("b"))
    )
    return with_group_size(
        connected_components(edges).toDF("name", "cluster"), "cluster", "cluster_size"
    )


def engagement(posts: DataFrame) -> DataFrame:
    """Compute total and exact median popularity and the top post per rule and hashtag, excluding retweets.

    The median is computed from a histogram with one row per popularity value, so a high-volume hashtag's
    posts are never sorted or held in a single task.
    """
    group_keys = ["rule_id", "name"]
    latest = latest_deliveries(
        posts,
        "rule_id",
        popularity().alias("popularity"),
        F.when(~is_retweet(), hashtags()).alias("names"),
    )
    histogram = (
        latest.withColumn("name", F.explode("names"))
        .groupBy(*group_keys, "popularity")
        .agg(F.count("*").alias("posts"), F.min("tweet_id").alias("tweet_id"))
    )
    window = Window.partitionBy(*group_keys)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("posts").over(window.orderBy("popularity")),
            "half": F.sum("posts").over(window) / 2,
        }
    )
    # The midpoint falls either inside one histogram bin or on the boundary between two.
    is_median_bin = F.col("half").between(
        F.col("up_to") - F.col("posts"), F.col("up_to")
    )
    return cumulative.groupBy(*group_keys).agg(
        F.sum("posts").alias("posts"),
        total(F.col("posts") * exact("popularity")).alias("total_popularity"),
        F.avg(F.when(is_median_bin, F.col("popularity"))).alias("median_popularity"),
        F.max_by("tweet_id", "popularity").alias("top_tweet_id"),
    )


def minute_counts(posts: DataFrame) -> DataFrame:
    """Count posts per arrival minute and hashtag, across all rules."""
    occurrences = hashtag_uses(posts, period_start(MINUTE).alias("minute_start"))
    return occurrences.groupBy("minute_start", "name").count()


def sliding_top(
    counts: DataFrame, minutes: int = WINDOW_MINUTES, limit: int = 10
) -> DataFrame:
    """Return the top hashtags per sliding window, with a one-minute slide, from :func:`minute_counts`."""
    minute = F.col("minute_start")
    window_starts = F.sequence(minute - (minutes - 1) * MINUTE, minute, F.lit(MINUTE))
    totals = (
        counts.withColumn("window_start", F.explode(window_starts))
        .groupBy("window_start", "name")
        .agg(F.sum("count").alias("count"))
    )
    ranked = ranked_rows(totals, ["window_start"], [F.desc("count"), "name"], limit)
    return ranked.select("window_start", "name", "rank", "count")


def session_fragments(
    posts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate each hashtag's posts into slots of ``gap_seconds``. Posts in a slot always share a session."""
    return (
        hashtag_uses(posts, "arrived_at")
        .groupBy("name", period_start(gap_seconds).alias("slot"))
        .agg(
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
            F.count("*").alias("posts"),
        )
        .drop("slot")
    )


def merge_sessions(
    fragments: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge fragments or existing sessions that overlap or are at most ``gap_seconds`` apart.

    The number of fragments per hashtag depends on the time range covered, not on post volume.
    """
    window = Window.partitionBy("name").orderBy("first_arrived_at")
    previous_end = F.max("last_arrived_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn(
            "silence", micros_between(previous_end, "first_arrived_at")
        )
        .withColumn(
            "session",
            F.count_if(F.col("silence") > gap_seconds * MICROS_PER_SECOND).over(window),
        )
        .groupBy("name", "session")
        .agg(
            F.min("first_arrived_at").alias("first_arrived_at"),
            F.max("last_arrived_at").alias("last_arrived_at"),
            F.sum("posts").alias("posts"),
        )
        .drop("session")
    )
