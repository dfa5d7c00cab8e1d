"""Shared setup for streaming jobs: paths, triggers, and one output step per micro-batch."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedtally.filesystem import FileSystem
from feedtally.sinks.store import INITIAL_LOAD, Step, Table, TableStore
from feedtally.sources.topic import stream_topic

_QUERY_SETTINGS = {
    # Keep keyed state on executor disks rather than on the heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Micro-batches are cached only briefly and are mostly text and arrays that compress poorly.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce the partitions of a small micro-batch's cached aggregate, so it writes fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Source, output, checkpoint and trigger settings for a streaming job.

    ``source`` is ``kafka://brokers/topic`` or a Parquet path. With ``interval_seconds`` the job runs until
    stopped; otherwise it processes the available data and exits. An output and its checkpoint must be used
    together by a single job, and on a cluster both must be on shared storage.
    """

    source: str
    output: str
    checkpoint: str
    interval_seconds: int | None = None
    source_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def records(self, spark: SparkSession) -> DataFrame:
        """Read the source as a stream of topic records."""
        return stream_topic(spark, self.source, self.source_options)


def start(writer: DataStreamWriter, config: StreamConfig) -> StreamingQuery:
    """Start a writer with the configured checkpoint and trigger."""
    writer = writer.option("checkpointLocation", config.checkpoint)
    if config.interval_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{config.interval_seconds} seconds").start()


def start_steps(
    stream: DataFrame,
    config: StreamConfig,
    write_step: Callable[[DataFrame, Step], None],
) -> StreamingQuery:
    """Call ``write_step`` with each micro-batch and an output step, which it must commit.

    After a crash Spark replays the unfinished micro-batch with the same batch ID. The step is derived from
    that ID, so retries are idempotent: they build on the same earlier steps and overwrite the previous attempt.
    """
    spark = stream.sparkSession
    store = TableStore(spark, config.output)
    offset_files = FileSystem(spark, config.checkpoint).names(
        f"{config.checkpoint}/offsets"
    )
    if not offset_files and any(
        commit.last_step > INITIAL_LOAD for commit in store.commits()
    ):
        raise ValueError(
            f"{config.output} was written with another checkpoint than {config.checkpoint}"
        )

    def process_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_step(batch_df, store.begin(INITIAL_LOAD + 1 + batch_id))

    with _session_defaults(spark, _QUERY_SETTINGS):
        return start(
            stream.writeStream.outputMode("update").foreachBatch(process_micro_batch),
            config,
        )


def start_upserts(
    aggregate: DataFrame,
    config: StreamConfig,
    table: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Upsert a streaming aggregation into ``table``, applying ``transform`` before each write.

    Each micro-batch writes only the keys that it updated.
    """

    def write_step(updates: DataFrame, step: Step) -> None:
        step.write(table, transform(updates))
        step.commit()

    return start_steps(aggregate, config, write_step)


def union_with_previous(df: DataFrame, previous_df: DataFrame | None) -> DataFrame:
    """Union a micro-batch's rows with the matching columns of previous rows, if any."""
    return df if previous_df is None else df.union(previous_df.select(df.columns))


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that the user has not configured. A query copies them when it starts."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
