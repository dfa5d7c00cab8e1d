"""Stateless jobs that ingest the topic into plain Parquet tables, partitioned by UTC arrival date.

Spark's file sink logs the files of each micro-batch, so a restart neither loses nor duplicates records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedtally import schemas
from feedtally.functions.times import utc_day
from feedtally.sources.messages import malformed_records, parse_posts, parse_records
from feedtally.streaming.runner import StreamConfig, start


def start_post_ingest(spark: SparkSession, config: StreamConfig) -> StreamingQuery:
    """Write every countable post with all its message fields. The table serves as a post archive."""
    return _append_by_day(parse_posts(config.records(spark)), config)


def start_quarantine(spark: SparkSession, config: StreamConfig) -> StreamingQuery:
    """Write every malformed record unchanged, with its partition and offset."""
    return _append_by_day(
        malformed_records(parse_records(config.records(spark))), config
    )


def read_posts(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of :func:`start_post_ingest`, ready for any operator that takes posts."""
    return spark.read.schema(f"{schemas.INGESTED_POSTS}, day DATE").parquet(output)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the malformed records written by :func:`start_quarantine`."""
    return spark.read.schema(f"{schemas.QUARANTINE}, day DATE").parquet(output)


def _append_by_day(df: DataFrame, config: StreamConfig) -> StreamingQuery:
    writer = (
        df.withColumn("day", utc_day()).writeStream.format("parquet").partitionBy("day")
    )
    return start(writer.option("path", config.output), config)
