"""Maintain a table with the latest record per post by upserting deliveries from the archive and the topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions.posts import popularity
from feedtally.operators.deliveries import filter_posts_with_id
from feedtally.plans.scratch import materialize_to_parquet
from feedtally.sinks.store import WriteMode, Table, TableStore

_CURRENT_POSTS = Table(
    "current_posts", WriteMode.UPSERT, key=("tweet_id",), bucketed=True
)

# Bit flags for ``origins``. When arrival times tie, the higher origin takes precedence.
_ARCHIVE, _TOPIC = 1, 2


def merge_archive(store: TableStore, posts: DataFrame) -> None:
    """Upsert archived posts into the table, creating it if needed."""
    _merge(store, _get_latest_records(posts, _ARCHIVE, F.array("delivery_id")))


def merge_topic(store: TableStore, posts: DataFrame) -> None:
    """Upsert the topic's posts into the table, creating it if needed."""
    _merge(
        store,
        _get_latest_records(posts, _TOPIC, F.array("partition_id", "record_offset")),
    )


def read_current_posts(store: TableStore) -> DataFrame:
    """Return each post's latest delivery, first arrival time and the sources it appeared in."""
    origins = F.col("origins")
    seen_in = (
        F.when(origins == _ARCHIVE, "archive")
        .when(origins == _TOPIC, "topic")
        .otherwise("both")
    )
    return store.read(_CURRENT_POSTS.name).select(
        "tweet_id",
        *(f"newest.{name}" for name in ("rule_id", "arrived_at", "lang", "popularity")),
        "first_arrived_at",
        seen_in.alias("seen_in"),
    )


def _get_latest_records(posts: DataFrame, origin: int, position: Column) -> DataFrame:
    """Return the latest delivery per post. Taking the max of a struct keeps its fields together, including nulls."""
    delivery = F.struct(
        "arrived_at",
        F.lit(origin).alias("origin"),
        position.alias("position"),
        "rule_id",
        "lang",
        popularity().alias("popularity"),
    )
    return (
        filter_posts_with_id(posts)
        .groupBy("tweet_id")
        .agg(
            F.max(delivery).alias("newest"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
        .withColumn("origins", F.lit(origin))
    )


def _merge(store: TableStore, source_df: DataFrame) -> None:
    """Upsert only new or changed rows, so that repeating a merge writes no rows."""
    step = store.begin()
    target_df = step.earlier(_CURRENT_POSTS)
    step.write(
        _CURRENT_POSTS,
        (
            source_df
            if target_df is None
            else _get_changed_rows(target_df, materialize_to_parquet(source_df))
        ),
    )
    step.commit()


def _get_changed_rows(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return new or changed rows. The semi join uses the target's bucketing, so only its matched rows are shuffled."""
    merged_columns = {
        "newest": F.greatest("newest", "old.newest"),
        "first_arrived_at": F.least("first_arrived_at", "old.first_arrived_at"),
        "origins": F.col("origins").bitwiseOR(F.coalesce("old.origins", F.lit(0))),
    }
    matched_df = target_df.join(source_df.select("tweet_id"), "tweet_id", "left_semi")
    return (
        source_df.join(
            matched_df.select("tweet_id", F.struct(*merged_columns).alias("old")),
            "tweet_id",
            "left",
        )
        .withColumns(merged_columns)
        .filter(~F.struct(*merged_columns).eqNullSafe(F.col("old")))
        .drop("old")
    )
