"""Increase parallelism for inputs that are small in bytes but expensive to process per row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether a table scan uses at most half of the cores. This is never the case for a large table."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.select().rdd.getNumPartitions()
    if num_cores / 2 < num_partitions <= num_cores * 2:
        # Files are split by byte range, but Parquet row groups are not splittable, so some partitions may be empty.
        num_partitions = df.select(F.spark_partition_id()).distinct().count()
    return num_partitions <= num_cores / 2


def repartition_to_cores(df: DataFrame, *key: str) -> DataFrame:
    """Repartition to one partition per core, hashing on ``key`` so that task retries are deterministic.

    An explicit partition count stops adaptive query execution from coalescing partitions before the expensive work.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *key)
