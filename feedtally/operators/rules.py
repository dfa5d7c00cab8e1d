"""Performance metrics for registered rules: traffic, overlap and volume spikes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions import amounts
from feedtally.functions.posts import all_rule_ids, first_rule_id, metric, popularity
from feedtally.functions.rule_texts import keywords, normalize_words
from feedtally.functions.terms import hashtags
from feedtally.functions.times import (
    DAY,
    FIRST_MONDAY,
    HOUR,
    WEEK,
    floor_to,
    period_start,
    utc_day,
)
from feedtally.operators.categories import COUNTER_GROUPS
from feedtally.plans.joins import skew_join
from feedtally.plans.pairs import pair_counts
from feedtally.plans.scratch import materialize
from feedtally.schemas import METRICS

_LEVELS = {"hour": HOUR, "day": DAY, "week": WEEK}


def daily_totals(posts: DataFrame) -> DataFrame:
    """Aggregate post counts and engagement per UTC day and rule."""
    return posts.groupBy(utc_day().alias("day"), "rule_id").agg(
        F.count("*").alias("posts"),
        *(amounts.total(metric(name)).alias(name) for name in METRICS),
    )


def activity_rollup(posts: DataFrame) -> DataFrame:
    """Aggregate post types and popularity per rule and UTC hour, then roll the hours up to days and weeks."""
    measures = {**COUNTER_GROUPS["type"](), "popularity": amounts.exact(popularity())}
    hourly = posts.groupBy(period_start(HOUR).alias("hour_start"), "rule_id").agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    periods = [
        F.struct(
            F.lit(level).alias("level"),
            floor_to(F.col("hour_start"), duration, FIRST_MONDAY).alias("period_start"),
        )
        for level, duration in _LEVELS.items()
    ]
    return (
        hourly.select("*", F.inline(F.array(*periods)))
        .groupBy("level", "period_start", "rule_id")
        .agg(*(amounts.total(name).alias(name) for name in measures))
    )


def scoreboard(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return traffic and status (``active``, ``silent`` or ``unregistered``) per registered or observed rule."""
    traffic = posts.groupBy("rule_id").agg(
        F.count("*").alias("deliveries"),
        F.count_distinct(F.nullif("tweet_id", F.lit(""))).alias("distinct_posts"),
        F.count_distinct("author_id").alias("authors"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    status = (
        F.when(F.col("registered").isNull(), "unregistered")
        .when(F.col("deliveries").isNull(), "silent")
        .otherwise("active")
    )
    count_columns = ["deliveries", "distinct_posts", "authors"]
    return (
        rules.withColumn("registered", F.lit(True))
        .join(traffic, "rule_id", "full")
        .select(
            "rule_id",
            "rule_tag",
            status.alias("status"),
            *count_columns,
            "last_arrived_at",
        )
        .fillna(0, count_columns)
    )


def all_match_totals(deliveries: DataFrame) -> DataFrame:
    """Compute each rule's post count and popularity over all matches, and over first matches only."""
    is_first_match = F.col("rule_id") == F.col("credited_rule")
    return (
        deliveries.select(
            first_rule_id().alias("credited_rule"),
            popularity().alias("popularity"),
            F.explode(all_rule_ids()).alias("rule_id"),
        )
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("matched_posts"),
            amounts.total("popularity").alias("matched_popularity"),
            F.count_if(is_first_match).alias("first_posts"),
            amounts.total(
                F.when(is_first_match, F.col("popularity")).otherwise(0)
            ).alias("first_popularity"),
        )
    )


def pairwise_overlap(deliveries: DataFrame) -> DataFrame:
    """Return pairs of rules that match the same posts, with the Jaccard similarity of their matches."""
    union_count = F.col("posts_a") + F.col("posts_b") - F.col("posts")
    return pair_counts(deliveries, all_rule_ids()).select(
        F.col("item_a").alias("rule_a"),
        F.col("item_b").alias("rule_b"),
        F.col("posts").alias("shared_posts"),
        (F.col("posts") / union_count).alias("jaccard"),
    )


def keyword_hits(deliveries: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule and keyword, count the ``posts`` that contain it and the ``sole_posts`` where it is the only hit.

    Every post that matched the rule counts, even if attributed to another rule. Matching is case-insensitive:
    words and phrases match the text at word boundaries, and hashtags match the list provided by the feed.
    """

    def contains_keyword(keyword: Column) -> Column:
        hashtag_match = F.array_contains("tags", F.substr(keyword, F.lit(2)))
        text_match = F.contains("words", F.concat(F.lit(" "), keyword, F.lit(" ")))
        return F.when(keyword.startswith("#"), hashtag_match).otherwise(text_match)

    rule_keywords = rules.select("rule_id", keywords("rule_text").alias("keywords"))
    padded_text = F.concat(F.lit(" "), normalize_words(F.col("text")), F.lit(" "))
    matches = deliveries.withColumns({"words": padded_text, "tags": hashtags()})
    matches = matches.select(
        "delivery_id", "words", "tags", F.explode(all_rule_ids()).alias("rule_id")
    )
    hits = (
        skew_join(matches, rule_keywords, ["rule_id"], deal_by=["delivery_id"])
        .select("rule_id", F.filter("keywords", contains_keyword).alias("found"))
        .select(
            "rule_id",
            (F.size("found") == 1).alias("sole"),
            F.explode_outer("found").alias("keyword"),
        )
        .groupBy("rule_id", "keyword")
        .agg(F.count("*").alias("posts"), F.count_if("sole").alias("sole_posts"))
    )
    all_keywords = rule_keywords.select(
        "rule_id", F.explode("keywords").alias("keyword")
    )
    return all_keywords.join(hits, ["rule_id", "keyword"], "left").fillna(0)


def volume_spikes(
    posts: DataFrame, hours: int = 24, z_threshold: int = 3, min_posts: int = 5
) -> DataFrame:
    """Find hours when a rule's post count is over ``z_threshold`` standard deviations above its baseline mean.

    The baseline is the preceding ``hours``, with empty hours counted as 0. Hours without a full one are skipped.
    """
    hourly = materialize(
        posts.groupBy("rule_id", period_start(HOUR).alias("hour_start")).agg(
            F.count("*").alias("posts")
        )
    )
    first_hour = hourly.agg(F.min("hour_start")).scalar()
    baseline_window = (
        Window.partitionBy("rule_id")
        .orderBy("hour_start")
        .rangeBetween(-hours * HOUR, -HOUR)
    )
    # Scale both sides of the comparison by `hours` and square them, so it uses exact integer arithmetic.
    count = F.col("posts").cast("decimal(18, 0)")
    total = F.coalesce(F.sum(count).over(baseline_window), F.lit(0))
    sum_squares = F.coalesce(F.sum(count * count).over(baseline_window), F.lit(0))
    scaled_excess = F.col("excess")
    scaled_variance = F.col("spread")
    return (
        hourly.withColumns(
            {
                "total": total,
                "excess": hours * count - total,
                "spread": hours * sum_squares - total * total,
            }
        )
        .filter(
            (F.col("hour_start") >= first_hour + hours * HOUR)
            & (F.col("posts") >= min_posts)
        )
        .filter(
            (scaled_excess > 0)
            & (scaled_excess * scaled_excess > z_threshold**2 * scaled_variance)
        )
        .select(
            *hourly.columns,
            (F.col("total").cast("double") / hours).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / hours).alias("baseline_sd"),
        )
    )
