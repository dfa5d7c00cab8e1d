"""Stream topic records from Kafka or from a stored copy in Parquet."""

from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally import schemas
from feedtally.filesystem import FileSystem
from feedtally.plans.spread import is_underpartitioned, repartition_to_cores

KAFKA_PREFIX = "kafka://"

# Limit replay and backlog micro-batches so that they fit in the cluster's cache and a failure loses little work.
_REPLAY_BYTES_PER_CORE = 256 * 2**20
_BACKLOG_RECORDS_PER_CORE = 250_000

# By default Spark skips new files whose modification time is more than a week older than the latest file's.
_UNLIMITED_FILE_AGE = "36500d"


def kafka_options(source: str, overrides: Mapping[str, str]) -> dict[str, str]:
    """Build reader options for ``kafka://host:port,host:port/topic``. A new job starts at the latest offsets."""
    url = urlsplit(source)
    topic = url.path.strip("/")
    if not url.netloc or not topic:
        raise ValueError(f"expected {KAFKA_PREFIX}brokers/topic, got {source!r}")
    return {
        "kafka.bootstrap.servers": url.netloc,
        "subscribe": topic,
        "startingOffsets": "latest",
        **overrides,
    }


def records_from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the topic record schema."""
    return kafka_df.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("record_key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("record_value"),
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet directory or file as a stream."""
    if FileSystem(spark, path).is_file(path):
        # The file source accepts only directories and globs, so wrap a single file name in a glob.
        directory, separator, name = path.rpartition("/")
        path = f"{directory}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**{"maxFileAge": _UNLIMITED_FILE_AGE, **options})
        .parquet(path)
    )


def stream_topic(
    spark: SparkSession, source: str, options: Mapping[str, str]
) -> DataFrame:
    """Topic records from ``kafka://brokers/topic`` or a Parquet path; ``options`` go to Spark's reader."""
    cores = spark.sparkContext.defaultParallelism
    if source.startswith(KAFKA_PREFIX):
        # The topic is partitioned by rule and may be skewed. minPartitions splits large partitions by offset range.
        defaults = {
            "minPartitions": str(cores),
            "maxOffsetsPerTrigger": str(cores * _BACKLOG_RECORDS_PER_CORE),
        }
        options = kafka_options(source, {**defaults, **options})
        return records_from_kafka(
            spark.readStream.format("kafka").options(**options).load()
        )
    if "maxFilesPerTrigger" not in options:
        options = {"maxBytesPerTrigger": str(cores * _REPLAY_BYTES_PER_CORE), **options}
    records = stream_parquet(spark, source, schemas.TOPIC_RECORDS, options)
    if is_underpartitioned(spark.read.schema(schemas.TOPIC_RECORDS).parquet(source)):
        return repartition_to_cores(records, *schemas.TOPIC_ORDER)
    return records
