"""Streaming aggregates per rule: running totals, daily totals, and per-minute event-time counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtally.functions.amounts import saturating_add, exact, clamp_to_bigint
from feedtally.functions.posts import popularity
from feedtally.functions.times import (
    BATCH_SECONDS,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_start,
    micros_to_millis,
)
from feedtally.operators.deliveries import countable_posts
from feedtally.operators.rules import daily_totals
from feedtally.plans.scratch import cached
from feedtally.schemas import METRICS, POST_ARCHIVE
from feedtally.sinks.periods import Periods
from feedtally.sinks.store import INITIAL_LOAD, WriteMode, Step, Table, TableStore
from feedtally.sources.messages import parse_posts
from feedtally.streaming.runner import (
    StreamConfig,
    union_with_previous,
    start_steps,
    start_upserts,
)

RUNNING_TOTALS = Table(
    "running_totals",
    WriteMode.UPSERT,
    key=("rule_id", "batch_start"),
    period="batch_start",
)
GRAND_TOTALS = Table("grand_totals", WriteMode.REPLACE_ALL)
DAILY_TOTALS = Table("daily_totals", WriteMode.UPSERT, key=("day", "rule_id"))
EVENT_TIME_COUNTS = Table(
    "event_time_counts", WriteMode.UPSERT, key=("rule_id", "minute_start")
)

_RUNNING_MEASURES = ("posts", "popularity")


def start_running_totals(spark: SparkSession, config: StreamConfig) -> StreamingQuery:
    """Maintain post counts and popularity per rule and batch, with running totals that include that batch.

    One row of grand totals per rule is carried between steps. A batch's running total is the grand total minus
    all later batches, so a step rewrites only the affected rules, each from its earliest new record onward.
    """
    sums = [F.sum(name).alias(name) for name in _RUNNING_MEASURES]

    def write_step(records: DataFrame, step: Step) -> None:
        posts = parse_posts(records).withColumns(
            {"posts": F.lit(1), "popularity": exact(popularity())}
        )
        with cached(posts.groupBy("rule_id", "batch_start").agg(*sums)) as increments:
            min_batch_start = increments.agg(F.min("batch_start")).first()[0]
            combined_totals = union_with_previous(
                increments.drop("batch_start"), step.earlier(GRAND_TOTALS)
            )
            step.write(GRAND_TOTALS, combined_totals.groupBy("rule_id").agg(*sums))
            affected = (
                None
                if min_batch_start is None
                else step.earlier_since(RUNNING_TOTALS, min_batch_start)
            )
            if affected is not None:
                rule_cutoffs = increments.groupBy("rule_id").agg(
                    F.min("batch_start").alias("earliest")
                )
                affected = affected.join(rule_cutoffs, "rule_id").filter(
                    F.col("batch_start") >= F.col("earliest")
                )
            updated_batches = (
                union_with_previous(increments, affected)
                .groupBy("rule_id", "batch_start")
                .agg(*sums)
            )
            step.write(
                RUNNING_TOTALS,
                _with_running_totals(updated_batches, step.written(GRAND_TOTALS)),
            )
        step.commit(
            Periods.of(step.written(RUNNING_TOTALS), "batch_start", BATCH_SECONDS)
        )

    return start_steps(config.records(spark), config, write_step)


def _with_running_totals(
    latest_batches: DataFrame, grand_totals: DataFrame
) -> DataFrame:
    """Add running totals. Each rule's window has one row per batch, so its size is independent of post volume."""
    window_spec = Window.partitionBy("rule_id").orderBy(F.desc("batch_start"))
    running_totals = [
        clamp_to_bigint(
            F.col(f"grand.{name}") - F.sum(name).over(window_spec) + F.col(name)
        ).alias(f"running_{name}")
        for name in _RUNNING_MEASURES
    ]
    rule_totals = grand_totals.select(
        "rule_id", F.struct(*_RUNNING_MEASURES).alias("grand")
    )
    return latest_batches.join(rule_totals, "rule_id").select(
        *latest_batches.columns, *running_totals
    )


def start_daily_totals(
    spark: SparkSession, config: StreamConfig, archive: str
) -> StreamingQuery:
    """Backfill daily totals per rule once from the post archive at ``archive``, then update them from the stream.

    Each updated row is the historical total plus the cumulative stream total. It is never written as an
    increment, so replaying a write after a restart does not double-count.
    """
    store = TableStore(spark, config.output)
    if not store.commits():
        archived_posts = countable_posts(
            spark.read.schema(POST_ARCHIVE).parquet(archive)
        )
        backfill_step = store.begin(INITIAL_LOAD)
        backfill_step.write(DAILY_TOTALS, daily_totals(archived_posts))
        backfill_step.commit()
    historical_totals = store.read(DAILY_TOTALS.name, after_step=INITIAL_LOAD).alias(
        "loaded"
    )

    def add_historical_totals(stream_totals: DataFrame) -> DataFrame:
        totals = [
            saturating_add(
                F.col(f"streamed.{name}"), F.zeroifnull(f"loaded.{name}")
            ).alias(name)
            for name in ("posts", *METRICS)
        ]
        join_keys = list(DAILY_TOTALS.key)
        return (
            stream_totals.alias("streamed")
            .join(historical_totals, join_keys, "left")
            .select(*join_keys, *totals)
        )

    return start_upserts(
        daily_totals(parse_posts(config.records(spark))),
        config,
        DAILY_TOTALS,
        add_historical_totals,
    )


def start_event_time_counts(
    spark: SparkSession, config: StreamConfig, late_seconds: int = 600
) -> StreamingQuery:
    """Maintain on-time and late post counts per rule and event-time minute.

    Lateness is measured against a post's arrival time rather than a watermark, so it does not depend on
    processing order. Posts without a valid creation time fall back to their arrival time. The state holds one
    row per rule and minute, regardless of volume.
    """
    event_time = F.coalesce("created_at", "arrived_at")
    delay = micros_between(event_time, "arrived_at")
    is_late = delay > late_seconds * MICROS_PER_SECOND
    counts = (
        parse_posts(config.records(spark))
        .groupBy("rule_id", period_start(MINUTE, event_time).alias("minute_start"))
        .agg(
            F.count_if(~is_late).alias("on_time_posts"),
            F.count_if(is_late).alias("late_posts"),
            micros_to_millis(F.max(delay)).alias("max_delay_ms"),
        )
    )
    return start_upserts(counts, config, EVENT_TIME_COUNTS)
