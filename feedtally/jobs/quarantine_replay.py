"""Recover posts from quarantined records by resubmitting repaired copies to the main job.

The job treats them as late-arriving records: it overwrites only the affected batches, in both the store and the
database, and releases the records from quarantine in the same step. The job can keep running during the replay.
"""

import uuid

from feedtally import schemas
from feedtally.filesystem import FileSystem
from feedtally.plans.scratch import materialize
from feedtally.sinks.store import TableStore
from feedtally.sources.messages import repair_records
from feedtally.streaming.results import RELEASED, read_quarantine, repairs_folder


def submit_repairs(store: TableStore) -> int:
    """Submit all repairable quarantined records that have not been submitted yet, and return their count.

    An interrupted run is safe to retry, but concurrent runs are not supported.
    """
    if RELEASED.name not in store.contents().tables:
        raise ValueError(f"the job that writes {store.root} does not accept repairs")
    spark = store.spark
    repairs_dir = repairs_folder(store.root)
    pending_df = read_quarantine(store)
    if FileSystem(spark, repairs_dir).names(repairs_dir):
        submitted_df = spark.read.schema(schemas.TOPIC_RECORDS).parquet(
            f"{repairs_dir}/*"
        )
        pending_df = pending_df.join(
            submitted_df, list(schemas.TOPIC_ORDER), "left_anti"
        )
    repaired_df = materialize(repair_records(pending_df).hint("rebalance"))
    if count := repaired_df.count():
        repaired_df.write.parquet(f"{repairs_dir}/{uuid.uuid4().hex}")
    return count
