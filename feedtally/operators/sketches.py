"""Approximate aggregations using Spark's mergeable sketches. Tasks shuffle bounded-size sketches, not raw values."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.functions.posts import has_metrics, popularity
from feedtally.functions.times import utc_day
from feedtally.operators.terms import KINDS, term_occurrences

# 2^14 entries give a standard error of 0.8%, so a 5% error is six standard deviations out.
_SKETCH_BITS = 14

# A single task cannot merge the sketches from every input task of a large job, so merge in two stages.
_MERGE_GROUPS = 64

# The error of a frequent-items sketch with n counters is at most this factor * total occurrences / n.
_FREQUENT_ITEMS_ERROR = 3.5

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_terms(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Estimate the number of distinct term names per kind and rule.

    A theta sketch retains the smallest hashes of a set. It is exact for small sets and is unaffected by
    duplicates or row order. Names are hashed first because the sketch would skip empty strings.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("name"), _SKETCH_BITS)
    return (
        term_occurrences(posts, KINDS, ["rule_id"], stop_words)
        .groupBy("kind", "rule_id")
        .agg(F.theta_sketch_estimate(sketch).alias("distinct_names"))
    )


def daily_author_sketches(posts: DataFrame) -> DataFrame:
    """Count posts and build a HyperLogLog sketch of ``authors`` per rule and UTC day, excluding null authors."""
    sketch = F.hll_sketch_agg(F.xxhash64("author_id"), _SKETCH_BITS)
    return (
        posts.filter(F.col("author_id").isNotNull())
        .groupBy("rule_id", utc_day().alias("day"))
        .agg(F.count("*").alias("posts"), sketch.alias("authors"))
    )


def author_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct authors per rule, using only the daily sketches."""
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .groupBy("rule_id", F.date_add("day", "days_later").alias("day"))
        .agg(
            F.max(F.when(is_same_day, F.col("posts"))).alias("posts"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("authors"))).alias(
                "day_authors"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("week_authors"),
        )
        .filter(F.col("posts").isNotNull())
    )


def frequent_words(
    posts: DataFrame, stop_words: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return every word with at least ``min_share`` of all word occurrences, and none below half that share.

    The sketch is sized for a maximum error of ``min_share / 4``, and the cutoff is ``0.75 * min_share``.
    """
    num_counters = F.lit(math.ceil(_FREQUENT_ITEMS_ERROR / (min_share / 4)))
    max_candidates = F.lit(math.ceil(1 / (min_share / 2)))
    partial_sketches = (
        term_occurrences(posts, ["word"], [], stop_words)
        .groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            F.call_function("approx_top_k_accumulate", "name", num_counters).alias(
                "sketch"
            ),
            F.count("*").alias("occurrences"),
        )
    )
    # Combining zero sketches raises an error. A constant grouping key makes tasks with no input skip the combine.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", num_counters).alias("sketch"),
        F.sum("occurrences").alias("occurrences"),
    )
    estimates = F.call_function("approx_top_k_estimate", "sketch", max_candidates)
    return (
        merged_sketch.select("occurrences", F.inline(estimates))
        .filter(F.col("count") >= 0.75 * min_share * F.col("occurrences"))
        .select(F.col("item").alias("name"), F.col("count").alias("estimate"))
    )


def popularity_quantiles(posts: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Compute approximate p50, p90 and p99 and exact maximum popularity per rule, over posts with metrics."""
    estimates = F.percentile_approx(
        "popularity", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        posts.filter(has_metrics())
        .select("rule_id", popularity().alias("popularity"))
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("posts"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("popularity").alias("max_popularity"),
        )
    )
