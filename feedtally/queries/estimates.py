"""Approximate aggregates over the archive, for cases where exact results would shuffle every value."""

from pyspark.sql import DataFrame, SparkSession

from feedtally.jobs import author_reach
from feedtally.operators import sketches
from feedtally.plans.scratch import new_scratch_path
from feedtally.sinks.store import TableStore
from feedtally.sources.tables import (
    archived_posts,
    repartitioned_archived_posts,
    stop_words,
)


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of domains, named entities, hashtags and words per rule, within 5%."""
    return sketches.distinct_terms(
        repartitioned_archived_posts(spark, data_dir), stop_words(spark, data_dir)
    )


def approx_author_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and seven-day distinct authors per rule, within 5%, from stored daily sketches."""
    store = TableStore(spark, new_scratch_path(spark))
    author_reach.upsert_daily_sketches(store, archived_posts(spark, data_dir))
    return author_reach.read_reach(store)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for words with a frequency of at least 0.1% across the feed."""
    return sketches.frequent_words(
        repartitioned_archived_posts(spark, data_dir), stop_words(spark, data_dir)
    )


def approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail popularity quantiles per rule, to help set a threshold for popular posts."""
    return sketches.popularity_quantiles(archived_posts(spark, data_dir))
