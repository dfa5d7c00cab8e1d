"""Compact the result tables into plain Parquet partitioned by day, for dashboards that cannot read commit markers::

    <output_dir>/<snapshot>/<table>/day=<UTC date>/part-*.parquet

A snapshot (an "edition" in the CLI help) contains the rows as of one writer step and is named after that step's
number. Snapshots are published atomically and are immutable, so dashboards read the latest one. Older snapshots
remain until the operator deletes them; only the latest is needed to build the next.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.filesystem import FileSystem
from feedtally.functions.times import DAY, batch_day, day_start_sql
from feedtally.operators.result_tables import TABLES
from feedtally.plans.concurrent import run_concurrently
from feedtally.sinks.store import Contents, TableStore


def publish_daily_files(store: TableStore, output_dir: str) -> str:
    """Publish the result tables of a stream or backfill to ``output_dir`` and return the latest snapshot path.

    Only days with new writes are compacted from the store's small files; the rest are copied from the previous
    snapshot. Nothing is written if there is no new step. Safe to run concurrently with the writer; an interrupted
    run leaves only a hidden staging directory. Rows without a batch, as loaded by an upgrade, have a null day.
    """
    if not (commits := store.commits()):
        raise LookupError(f"nothing has been written to {store.root} yet")
    fs, output_dir = FileSystem(store.spark, output_dir), output_dir.rstrip("/")
    previous_snapshot = max(
        filter(str.isdigit, fs.names(output_dir)), key=int, default=None
    )
    if previous_snapshot is None:
        contents, unchanged_filter = Contents(store, commits), None
    elif new_commits := [
        commit for commit in commits if commit.last_step > int(previous_snapshot)
    ]:
        changed_days = store.markers.periods(new_commits).coarsened(DAY)
        contents = Contents(
            store,
            commits,
            lambda df, period: changed_days.select(df, day_start_sql(period)),
        )
        unchanged_filter = F.isnull("day") | ~F.col("day").isin(changed_days.dates())
    else:
        return f"{output_dir}/{previous_snapshot}"
    staging_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
    snapshot_path = f"{output_dir}/{commits[-1].last_step:012d}"

    def write_table(name: str) -> None:
        df = contents.read(name).withColumn("day", batch_day())
        if unchanged_filter is not None:
            previous_df = store.spark.read.schema(df.schema).parquet(
                f"{output_dir}/{previous_snapshot}/{name}"
            )
            df = df.unionByName(previous_df.filter(unchanged_filter))
        _repartition_by_day(df).write.partitionBy("day").parquet(
            f"{staging_path}/{name}"
        )

    if not (table_names := [name for name in TABLES if name in contents.tables]):
        raise LookupError(f"{store.root} holds none of the result tables")
    run_concurrently(store.spark, [partial(write_table, name) for name in table_names])
    fs.reveal(staging_path, snapshot_path)
    return snapshot_path


def _repartition_by_day(df: DataFrame) -> DataFrame:
    """Rebalance to one file per day, or more for large days, and sort by time to enable data skipping."""
    return df.hint("rebalance", "day").sortWithinPartitions("day", "batch_start")
