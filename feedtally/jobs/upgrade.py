"""Migrate the result tables of a legacy deployment, which are plain Parquet directories with no batch column.

Legacy rows become the initial load of the main job's output, with a null ``batch_start``. They belong to no
batch, so the stream never overwrites them. The legacy directories are not modified.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtally.operators.result_tables import TABLES
from feedtally.plans.concurrent import run_concurrently
from feedtally.sinks.store import INITIAL_LOAD, TableStore
from feedtally.streaming.results import (
    empty_step_outputs,
    empty_tables,
    start_result_tables,
)
from feedtally.streaming.runner import StreamConfig


class NotUpgradedError(ValueError):
    """Raised when the job is started before the legacy tables have been migrated."""


def upgrade_tables(
    spark: SparkSession,
    legacy_path: str,
    output_path: str,
    accept_repairs: bool = False,
) -> None:
    """Load the ten tables under ``legacy_path`` into a new ``output_path`` in one commit. Reruns are no-ops.

    ``accept_repairs`` indicates whether the upgraded job will accept repaired records.
    """
    store = TableStore(spark, output_path)
    if _is_upgraded(store):
        return
    if store.commits():
        raise ValueError(
            f"{output_path} already holds a stream's rows; upgrade into a new output"
        )
    legacy_tables = {
        name: df.withColumn("batch_start", F.lit(None).cast("bigint"))
        for name, df in _read(spark, legacy_path)
    }
    step = store.begin(INITIAL_LOAD)
    empty_outputs = empty_step_outputs(spark, accept_repairs).items()
    initial_loads = {
        table: legacy_tables.get(table.name, empty_df).to(empty_df.schema.toNullable())
        for table, empty_df in empty_outputs
    }
    run_concurrently(
        spark, [partial(step.write, table, df) for table, df in initial_loads.items()]
    )
    step.commit()


def require_upgraded(spark: SparkSession, legacy_path: str, output_path: str) -> None:
    """Raise an error listing each table's missing columns unless the tables were migrated to ``output_path``."""
    if not _is_upgraded(TableStore(spark, output_path)):
        expected_tables = empty_tables(spark)
        missing_columns = {
            name: sorted({*expected_tables[name].columns} - {*df.columns})
            for name, df in _read(spark, legacy_path)
        }
        details = "".join(
            f"; {name} lacks {', '.join(columns)}"
            for name, columns in missing_columns.items()
            if columns
        )
        raise NotUpgradedError(f"upgrade the tables in {legacy_path} first{details}")


def start_upgraded_stream(
    spark: SparkSession, config: StreamConfig, stop_words: DataFrame, legacy_path: str
) -> StreamingQuery:
    """Start the main job, failing before any write if the tables under ``legacy_path`` have not been migrated."""
    require_upgraded(spark, legacy_path, config.output)
    return start_result_tables(spark, config, stop_words)


def _read(spark: SparkSession, legacy_path: str) -> list[tuple[str, DataFrame]]:
    return [(name, spark.read.parquet(f"{legacy_path}/{name}")) for name in TABLES]


def _is_upgraded(store: TableStore) -> bool:
    return any(commit.first_step == INITIAL_LOAD for commit in store.commits())
