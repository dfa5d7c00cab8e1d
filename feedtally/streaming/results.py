"""The main job: populate the result tables for every ten-second batch of the topic.

A batch is defined by arrival time, so its records may span several micro-batches. Each micro-batch
stores partial aggregates of its input, merges them with earlier partials for the same batches, and
overwrites those batches' rows. Its cost depends on the affected batches rather than the size of the
history, and executors hold no state.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtally.functions.times import BATCH_SECONDS
from feedtally.operators.result_tables import (
    DEFAULT_ROW_LIMITS,
    TABLES,
    RowLimits,
    Summary,
    build_summaries,
)
from feedtally.plans.concurrent import run_concurrently
from feedtally.plans.scratch import cached
from feedtally.schemas import INGESTED_POSTS, TOPIC_ORDER, TOPIC_RECORDS
from feedtally.sinks.console import print_client_counts
from feedtally.sinks.database import Database
from feedtally.sinks.periods import Periods
from feedtally.sinks.store import WriteMode, Step, Table, TableStore
from feedtally.sources.messages import accepted_posts, malformed_records, parse_records
from feedtally.sources.topic import stream_parquet
from feedtally.streaming.runner import StreamConfig, start_steps

QUARANTINE = Table("quarantine")

# Topic positions of quarantined records that have been repaired and reprocessed.
RELEASED = Table("released")

# Callback that receives each table's complete rows for the batches just written, along with those batches.
Subscriber = Callable[[Mapping[str, DataFrame], Periods], None]

# No result table needs these, so they are not cached.
_UNUSED_FIELDS = ("delivery_id", "created_at", "author_id", "matching_rules")


def start_result_tables(
    spark: SparkSession,
    config: StreamConfig,
    stop_words: DataFrame | None = None,
    *,
    tables: Collection[str] = TABLES,
    caps: RowLimits = DEFAULT_ROW_LIMITS,
    quarantine: bool = True,
    repairs: bool = False,
    preview: bool = False,
    subscribers: Sequence[Subscriber] = (),
) -> StreamingQuery:
    """Write ``tables``, and malformed records if ``quarantine`` is set, to the store at ``config.output``.

    ``preview`` prints up to ten client counts per batch. ``subscribers`` are called before a micro-batch
    is checkpointed as complete, so a failed subscriber is retried with the same rows after a restart.

    If ``repairs`` is set, the job also reads repaired records submitted to its output directory. This setting
    is fixed for a given checkpoint.
    """
    summaries = build_summaries(tables, stop_words, TOPIC_ORDER, caps)
    if preview:
        if "tweet_sources" not in tables:
            raise ValueError(
                "the preview shows tweet_sources, which is not among the tables"
            )
        subscribers = [*subscribers, print_client_counts]

    def write_step(records: DataFrame, step: Step) -> None:
        batches = _write_partials(parse_records(records), summaries, quarantine, step)
        run_concurrently(
            spark,
            [
                partial(_write_result_tables, summary, batches, step)
                for summary in summaries
            ],
        )
        if repairs:
            step.write(RELEASED, records.filter("repaired").select(*TOPIC_ORDER))
        step.commit(batches)
        for notify in subscribers:
            notify(
                {name: step.written(_result_table(name)) for name in tables}, batches
            )

    stream = config.records(spark)
    if repairs:
        repair_stream = stream_parquet(
            spark, f"{repairs_folder(config.output)}/*", TOPIC_RECORDS, {}
        )
        stream = stream.withColumn("repaired", F.lit(False)).union(
            repair_stream.withColumn("repaired", F.lit(True))
        )
    return start_steps(stream, config, write_step)


def start_live_job(
    spark: SparkSession,
    config: StreamConfig,
    stop_words: DataFrame,
    database: Database | None,
    *,
    interval_seconds: int | None = BATCH_SECONDS,
    tables: Collection[str] = TABLES,
    **options: object,
) -> StreamingQuery:
    """Start the production job, which by default commits new rows to the store and database every ten seconds.

    It runs until stopped or, without an interval, until it has caught up. The database tables are validated
    before anything is read or written. ``options`` are passed to :func:`start_result_tables`.
    """
    if database:
        database.prepare(empty_tables(spark, tables))
    live_config = replace(config, interval_seconds=interval_seconds)
    subscribers = [database.replace] if database else []
    return start_result_tables(
        spark,
        live_config,
        stop_words,
        tables=tables,
        subscribers=subscribers,
        **options,
    )


def read_quarantine(store: TableStore) -> DataFrame:
    """Read the quarantined records that have not been replaced by a repair."""
    snapshot = store.contents()
    records = snapshot.read(QUARANTINE.name)
    if RELEASED.name not in snapshot.tables:
        return records
    return records.join(snapshot.read(RELEASED.name), list(TOPIC_ORDER), "left_anti")


def repairs_folder(output: str) -> str:
    """Return the repairs directory of the job that writes ``output``. Each submission has its own subdirectory."""
    return f"{output.rstrip('/')}/_repairs"


def empty_tables(
    spark: SparkSession, tables: Collection[str] = TABLES
) -> dict[str, DataFrame]:
    """Return an empty DataFrame with the schema of each result table."""
    empty_df = spark.createDataFrame([], INGESTED_POSTS)
    summaries = build_summaries(tables, None, TOPIC_ORDER)
    return {
        name: view(summary.build(empty_df))
        for summary in summaries
        for name, view in summary.tables.items()
    }


def empty_step_outputs(spark: SparkSession, repairs: bool) -> dict[Table, DataFrame]:
    """Return an empty DataFrame for every table written by a step of the full job."""
    parsed = parse_records(spark.createDataFrame([], TOPIC_RECORDS)).limit(0)
    outputs = {
        _partials_table(summary): summary.build(accepted_posts(parsed))
        for summary in build_summaries(TABLES, None, TOPIC_ORDER)
    }
    outputs |= {_result_table(name): df for name, df in empty_tables(spark).items()}
    outputs[QUARANTINE] = malformed_records(parsed)
    return outputs | {RELEASED: parsed.select(*TOPIC_ORDER)} if repairs else outputs


def _partials_table(summary: Summary) -> Table:
    return Table(f"partial_{summary.name}", period="batch_start")


def _result_table(name: str) -> Table:
    return Table(name, WriteMode.REPLACE_PERIODS, period="batch_start")


def _write_partials(
    parsed: DataFrame, summaries: Sequence[Summary], quarantine: bool, step: Step
) -> Periods:
    """Write the micro-batch's partial aggregates and malformed records, and return the affected batches."""

    def write_partial(summary: Summary, posts: DataFrame) -> None:
        step.write(_partials_table(summary), summary.build(posts))

    if len(summaries) == 1 and not quarantine:
        write_partial(summaries[0], accepted_posts(parsed))
        return Periods.of(
            step.written(_partials_table(summaries[0])), "batch_start", BATCH_SECONDS
        )

    with cached(parsed.drop(*_UNUSED_FIELDS)) as cached_df:
        posts = accepted_posts(cached_df)
        # This also materializes the cache, so each record is parsed once no matter how many tables use it.
        batches = Periods.of(posts, "batch_start", BATCH_SECONDS)
        writes = [partial(write_partial, summary, posts) for summary in summaries]
        if quarantine:
            writes.append(
                partial(
                    step.write,
                    QUARANTINE,
                    malformed_records(cached_df).hint("rebalance"),
                )
            )
        run_concurrently(parsed.sparkSession, writes)
    return batches


def _write_result_tables(summary: Summary, batches: Periods, step: Step) -> None:
    """Merge the partial aggregates of the affected batches and write the summary's result tables."""
    aggregates = step.written(_partials_table(summary))
    if (previous := step.earlier_in(_partials_table(summary), batches)) is not None:
        aggregates = summary.merge(aggregates.union(previous))
    writes = [
        partial(step.write, _result_table(name), view(aggregates))
        for name, view in summary.tables.items()
    ]
    run_concurrently(aggregates.sparkSession, writes)
