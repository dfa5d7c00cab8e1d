"""Test crash recovery of the main streaming job against a stored topic, on the storage it will run on."""

import logging
from collections.abc import Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from feedtally import schemas
from feedtally.sinks.periods import Periods
from feedtally.sinks.store import TableStore
from feedtally.streaming.results import start_result_tables
from feedtally.streaming.runner import StreamConfig

_log = logging.getLogger(__name__)

# Number of parts to split the topic into: one completes, one fails, and the rest are read after the restart.
_PARTS = 6


class DrillResult(NamedTuple):
    """The drill's output tables, and whether there was enough input to inject a crash with data still unread."""

    store: TableStore
    crashed: bool


class _FailureInjector:
    """Fails the given micro-batch (1-based) after its rows are visible but before it is marked complete."""

    def __init__(self, fail_at_batch: int):
        self._to_go = fail_at_batch

    @property
    def happened(self) -> bool:
        return self._to_go <= 0

    def __call__(self, tables: Mapping[str, DataFrame], batches: Periods) -> None:
        self._to_go -= 1
        if self.happened:
            raise RuntimeError("stopped on purpose by the recovery drill")


def run_recovery_drill(
    spark: SparkSession, topic_path: str, stop_words: DataFrame, work_dir: str
) -> DrillResult:
    """Crash the job midway, resume it to completion, then restart it with no new input to check idempotency.

    All output is written under ``work_dir``, which must be new. The resulting tables and quarantine match
    those of an uninterrupted run.
    """
    parallelism = spark.sparkContext.defaultParallelism
    reader = spark.read.schema(schemas.TOPIC_RECORDS)
    num_files = len(reader.parquet(topic_path).inputFiles())
    if num_files == 1:
        # Micro-batches read whole files, so a single file would leave no input to process after the crash.
        reader.parquet(topic_path).repartition(
            _PARTS * parallelism, *schemas.TOPIC_ORDER
        ).write.parquet(f"{work_dir}/topic")
        topic_path = f"{work_dir}/topic"
        num_files = len(reader.parquet(topic_path).inputFiles())

    config = StreamConfig(topic_path, f"{work_dir}/tables", f"{work_dir}/checkpoint")
    throttled_config = replace(
        config,
        source_options={
            "maxFilesPerTrigger": str(max(min(num_files // _PARTS, parallelism), 1))
        },
    )
    crashed = num_files > 1 and _run_with_injected_failure(
        spark, throttled_config, stop_words, _FailureInjector(min(num_files - 1, 2))
    )
    if not crashed:
        _log.warning("no crash was rehearsed: %s has too little input", topic_path)
    start_result_tables(spark, config, stop_words).awaitTermination()

    store = TableStore(spark, config.output)
    commits_before_restart = store.commits()
    start_result_tables(spark, config, stop_words).awaitTermination()
    if store.commits() != commits_before_restart:
        raise RuntimeError("a start without new input changed the tables")
    return DrillResult(store, crashed)


def _run_with_injected_failure(
    spark: SparkSession,
    config: StreamConfig,
    stop_words: DataFrame,
    injector: _FailureInjector,
) -> bool:
    try:
        start_result_tables(
            spark, config, stop_words, subscribers=[injector]
        ).awaitTermination()
    except StreamingQueryException:
        if not injector.happened:
            raise
    return injector.happened
