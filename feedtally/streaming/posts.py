"""Streaming jobs that deduplicate posts and match them with their early reactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtally.functions.posts import popularity
from feedtally.operators import conversations
from feedtally.operators.deliveries import filter_posts_with_id
from feedtally.sinks.periods import Periods
from feedtally.sinks.store import WriteMode, Step, Table, TableStore
from feedtally.sources.messages import parse_posts
from feedtally.streaming.runner import (
    StreamConfig,
    union_with_previous,
    start_steps,
    start_upserts,
)

DISTINCT_POSTS = Table("distinct_posts", WriteMode.UPSERT, key=("tweet_id",))

_POST_OCCURRENCES = Table("sightings", period="slot")
_MATCHES = Table("early_reactions")


def start_distinct_posts(spark: SparkSession, config: StreamConfig) -> StreamingQuery:
    """Deduplicate posts, keeping the first delivery by arrival time, then partition and offset.

    ``dropDuplicates`` would keep whichever delivery is read first, which may not be the earliest if a partition
    lags. Duplicates are detected with no time limit, so the state holds one small row per post.
    """
    delivery = F.struct(
        "arrived_at",
        "partition_id",
        "record_offset",
        "rule_id",
        popularity().alias("popularity"),
    )
    first_deliveries = (
        filter_posts_with_id(parse_posts(config.records(spark)))
        .groupBy("tweet_id")
        .agg(F.min(delivery).alias("first"))
        .select("tweet_id", "first.*")
        .select(
            "tweet_id",
            "rule_id",
            "arrived_at",
            "partition_id",
            "record_offset",
            "popularity",
        )
    )
    return start_upserts(first_deliveries, config, DISTINCT_POSTS)


def start_early_reactions(
    spark: SparkSession,
    config: StreamConfig,
    within_seconds: int = conversations.EARLY_SECONDS,
) -> StreamingQuery:
    """Match posts with reactions that arrive within ``within_seconds``, regardless of processing order.

    A stream-stream join would have to drop late records or hold all posts in state, and reactions to a viral
    post would skew one partition. Instead, each step joins only with stored rows in the same or adjacent time slots.
    """

    def write_step(records: DataFrame, step: Step) -> None:
        step.write(
            _POST_OCCURRENCES,
            conversations.sightings(parse_posts(records), within_seconds),
        )
        new_occurrences = step.written(_POST_OCCURRENCES)
        slots = Periods.of(new_occurrences, "slot", within_seconds)
        targets = union_with_previous(
            new_occurrences, step.earlier_in(_POST_OCCURRENCES, slots.widened(before=1))
        )
        matches = conversations.early_reactions(
            new_occurrences, targets, within_seconds
        )
        if (
            stored_occurrences := step.earlier_in(
                _POST_OCCURRENCES, slots.widened(after=1)
            )
        ) is not None:
            matches = matches.union(
                conversations.early_reactions(
                    stored_occurrences, new_occurrences, within_seconds
                )
            )
        step.write(_MATCHES, matches)
        step.commit(slots)

    return start_steps(config.records(spark), config, write_step)


def read_early_reactions(store: TableStore) -> DataFrame:
    """Return per-post counts of the retweets, quotes and replies matched by :func:`start_early_reactions`."""
    return conversations.count_reactions(store.read(_MATCHES.name))
