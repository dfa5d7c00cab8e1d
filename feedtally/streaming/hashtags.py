"""Streaming hashtag jobs: sliding-window rankings, sessionization, and new hashtag detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtally import schemas
from feedtally.functions.times import MINUTE, period_start
from feedtally.operators import hashtags
from feedtally.operators.deliveries import countable_posts
from feedtally.plans.scratch import cached
from feedtally.sinks.periods import Periods
from feedtally.sinks.store import WriteMode, Step, Table, TableStore
from feedtally.sources.messages import parse_posts
from feedtally.sources.topic import stream_parquet
from feedtally.streaming.runner import (
    StreamConfig,
    union_with_previous,
    start_steps,
    start_upserts,
)

SLIDING_TOP = Table(
    "sliding_hashtags", WriteMode.REPLACE_PERIODS, period="window_start"
)

_SESSIONS = Table(
    "session_versions",
    WriteMode.UPSERT,
    key=("name", "first_arrived_at"),
    period="last_minute",
)
_MINUTE_COUNTS = Table("partial_minutes", period="minute_start")
_STREAMED_HASHTAGS = Table(
    "streamed_hashtags", WriteMode.UPSERT, key=("rule_id", "name")
)
_KNOWN_HASHTAGS = Table("known_hashtags")


def start_sliding_top(
    spark: SparkSession,
    config: StreamConfig,
    minutes: int = hashtags.WINDOW_MINUTES,
    limit: int = 10,
) -> StreamingQuery:
    """Maintain the top hashtags in windows of length ``minutes`` that slide by one minute.

    Posts are aggregated once into per-minute counts. Each step re-ranks only the windows that it affects.
    """

    def write_step(records: DataFrame, step: Step) -> None:
        step.write(_MINUTE_COUNTS, hashtags.minute_counts(parse_posts(records)))
        new_counts = step.written(_MINUTE_COUNTS)
        windows = Periods.of(new_counts, "minute_start", MINUTE).widened(
            before=minutes - 1
        )
        counts = union_with_previous(
            new_counts,
            step.earlier_in(_MINUTE_COUNTS, windows.widened(after=minutes - 1)),
        )
        step.write(
            SLIDING_TOP,
            windows.select(
                hashtags.sliding_top(counts, minutes, limit), "window_start"
            ),
        )
        step.commit(windows)

    return start_steps(config.records(spark), config, write_step)


def start_sessions(
    spark: SparkSession,
    config: StreamConfig,
    gap_seconds: int = hashtags.SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain open and closed sessions per hashtag: sequences of posts at most ``gap_seconds`` apart.

    Each step merges and rewrites only the sessions that its records could extend or connect. A late record can
    still merge two sessions that appeared closed; the superseded one becomes a tombstone with zero posts.
    """
    last_minute = period_start(MINUTE, "last_arrived_at")
    merge_cutoff = (F.min(F.unix_seconds("first_arrived_at")) - gap_seconds).alias(
        "reach"
    )

    def build_session_updates(
        fragments: DataFrame, recent_sessions: DataFrame | None
    ) -> DataFrame:
        if recent_sessions is None:
            return hashtags.merge_sessions(fragments, gap_seconds)
        affected = recent_sessions.join(
            fragments.groupBy("name").agg(merge_cutoff), "name"
        )
        affected = affected.filter(
            F.unix_seconds("last_arrived_at") >= F.col("reach")
        ).select(fragments.columns)
        sessions = hashtags.merge_sessions(fragments.union(affected), gap_seconds)
        versions = sessions.union(affected.withColumn("posts", F.lit(0))).groupBy(
            *_SESSIONS.key
        )
        return versions.agg(
            *(F.max(name).alias(name) for name in ("last_arrived_at", "posts"))
        )

    def write_step(records: DataFrame, step: Step) -> None:
        with cached(
            hashtags.session_fragments(parse_posts(records), gap_seconds)
        ) as fragments:
            cutoff = fragments.agg(merge_cutoff).first()[0]
            recent_sessions = (
                None
                if cutoff is None
                else step.earlier_since(_SESSIONS, cutoff - cutoff % MINUTE)
            )
            step.write(
                _SESSIONS,
                build_session_updates(fragments, recent_sessions).withColumn(
                    "last_minute", last_minute
                ),
            )
        step.commit(Periods.of(step.written(_SESSIONS), "last_minute", MINUTE))

    return start_steps(config.records(spark), config, write_step)


def read_sessions(store: TableStore) -> DataFrame:
    """Read the sessions written by :func:`start_sessions`, excluding tombstones."""
    return store.read(_SESSIONS.name).filter(F.col("posts") > 0).drop("last_minute")


def start_new_hashtags(
    spark: SparkSession, config: StreamConfig, archive: str
) -> StreamingQuery:
    """Load known hashtags from the post archive at ``archive``, then track each rule's hashtags in the stream.

    The keyed state holds only hashtags seen in the stream, and its micro-batches never read the archive.
    """
    update_known_hashtags(spark, archive, config.output)
    occurrences = hashtags.hashtag_uses(
        parse_posts(config.records(spark)), "rule_id", "arrived_at"
    )
    aggregations = [
        F.min("arrived_at").alias("first_arrived_at"),
        F.count("*").alias("posts"),
    ]
    return start_upserts(
        occurrences.groupBy("rule_id", "name").agg(*aggregations),
        config,
        _STREAMED_HASHTAGS,
    )


def update_known_hashtags(spark: SparkSession, archive: str, output: str) -> None:
    """Incrementally load (rule, hashtag) pairs from unprocessed archive files. The query is stateless."""

    def write_step(deliveries: DataFrame, step: Step) -> None:
        step.write(
            _KNOWN_HASHTAGS,
            hashtags.hashtag_uses(countable_posts(deliveries), "rule_id").distinct(),
        )
        step.commit()

    store_root = _known_hashtags_store(TableStore(spark, output)).root
    stream = stream_parquet(spark, archive, schemas.POST_ARCHIVE, {})
    start_steps(
        stream,
        StreamConfig(archive, store_root, f"{store_root}/_checkpoint"),
        write_step,
    ).awaitTermination()


def read_new_hashtags(store: TableStore) -> DataFrame:
    """Read the hashtags that :func:`start_new_hashtags` found in a rule's stream but not in its archive."""
    streamed = store.read(_STREAMED_HASHTAGS.name)
    known_store = _known_hashtags_store(store)
    if not known_store.commits():
        return streamed
    return streamed.join(
        known_store.read(_KNOWN_HASHTAGS.name),
        list(_STREAMED_HASHTAGS.key),
        "left_anti",
    )


def _known_hashtags_store(store: TableStore) -> TableStore:
    return TableStore(store.spark, f"{store.root}/_archive")
