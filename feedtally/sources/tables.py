"""Readers for the Parquet tables in a data directory. Each table is a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from feedtally import schemas
from feedtally.operators.deliveries import countable_posts
from feedtally.plans.spread import is_underpartitioned, repartition_to_cores
from feedtally.sources.messages import accepted_posts, parse_records


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def _repartition_if_needed(df: DataFrame, *key: str) -> DataFrame:
    return repartition_to_cores(df, *key) if is_underpartitioned(df) else df


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored copy of the broker topic: one row per record, with its raw value."""
    return _read(spark, data_dir, "topic_records", schemas.TOPIC_RECORDS)


def post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical deliveries, which are parsed but not cleaned."""
    return _read(spark, data_dir, "post_archive", schemas.POST_ARCHIVE)


def stream_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rules registered with the feed."""
    return _read(spark, data_dir, "stream_rules", schemas.STREAM_RULES)


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-language stop words excluded from word counts."""
    return _read(spark, data_dir, "stop_words", schemas.STOP_WORDS)


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the places referenced by posts, with their bounding boxes."""
    return _read(spark, data_dir, "places", schemas.PLACES)


def archived_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the countable posts from the archive."""
    return countable_posts(post_archive(spark, data_dir))


def repartitioned_archived_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read :func:`archived_posts`, repartitioned so that tokenizing even a small archive uses all cores."""
    return countable_posts(
        _repartition_if_needed(post_archive(spark, data_dir), *schemas.ARCHIVE_ORDER)
    )


def repartitioned_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read :func:`topic_records`, repartitioned so that parsing even a small topic uses all cores."""
    return _repartition_if_needed(topic_records(spark, data_dir), *schemas.TOPIC_ORDER)


def parsed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored topic and return every record with its outcome."""
    return parse_records(repartitioned_topic_records(spark, data_dir))


def topic_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the countable posts from the stored topic."""
    return accepted_posts(parsed_topic(spark, data_dir))
