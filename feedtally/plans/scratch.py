"""Intermediate data in the shared folder ``spark.checkpoint.dir``, where it outlives any executor."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM rather than on separate executors."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedtally-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/feedtally-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage, for results that are reused or updated in a loop."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_checkpoint_dir(spark))
    # toDF gives the columns new expression IDs. Without them, a join back to the source may fail to resolve.
    return frame.toDF(*frame.columns).checkpoint()


def materialize_to_parquet(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that large results benefit from compression and column pruning."""
    path = new_scratch_path(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the ``with`` block.

    Caching preserves lineage and leaves no files behind, which suits long-running streaming queries.
    """
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
