"""Parquet directories bucketed by a join key, so that only the other side of the join is shuffled.

Spark tracks bucketing metadata only in its catalog, so each call registers a temporary external table.
Dropping that table does not delete the data files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedtally.filesystem import FileSystem


def write_buckets(df: DataFrame, path: str, key: Sequence[str]) -> int:
    """Write one sorted bucket file per shuffle partition to a new directory and return the number of buckets."""
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with _temp_catalog_table(df.sparkSession) as table_name:
        writer = (
            df.repartition(num_buckets, *key)
            .write.bucketBy(num_buckets, *key)
            .sortBy(*key)
        )
        writer.saveAsTable(
            table_name,
            "parquet",
            path=FileSystem(df.sparkSession, path).qualified(path),
        )
    return num_buckets


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a directory written by :func:`write_buckets` as a bucketed table."""
    location = (
        FileSystem(spark, path)
        .qualified(path)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    with _temp_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(key)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"feedtally_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
