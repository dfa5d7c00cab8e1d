"""Tests for the Kafka source. Spark's connector is a separate package, so a fake supplies rows of the same shape."""

from dataclasses import replace

import pytest
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.streaming import DataStreamReader

from feedtally import schemas
from feedtally.sinks.store import TableStore
from feedtally.sources.topic import kafka_options, stream_topic
from feedtally.streaming.results import start_result_tables
from tests import feed
from tests.compare import collect_rows


def test_starting_offsets_default_to_latest():
    assert kafka_options(
        "kafka://one:9092,two:9092/posts", {"maxOffsetsPerTrigger": "5"}
    ) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "posts",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5",
    }


@pytest.mark.parametrize("source", ["kafka://one:9092", "kafka:///posts"])
def test_source_requires_brokers_and_topic(source):
    with pytest.raises(ValueError, match="brokers/topic"):
        kafka_options(source, {})


@pytest.mark.parametrize("limit", [None, "5"])
def test_backlog_is_read_in_bounded_micro_batches(spark, monkeypatch, limit):
    def raise_with_options(reader, **options):
        raise LookupError(options)

    monkeypatch.setattr(DataStreamReader, "options", raise_with_options)
    with pytest.raises(LookupError) as exc_info:
        stream_topic(
            spark,
            "kafka://one:9092/posts",
            {"maxOffsetsPerTrigger": limit} if limit else {},
        )
    (options,), cores = exc_info.value.args, spark.sparkContext.defaultParallelism
    assert options["maxOffsetsPerTrigger"] == (limit or str(250_000 * cores))
    assert (options["startingOffsets"], options["minPartitions"]) == (
        "latest",
        str(cores),
    )


def make_fake_connector(rows_by_topic):
    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def __init__(self, rows):
            self.rows = rows

        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return iter(self.rows[start["read"] :]), {"read": len(self.rows)}

        def readBetweenOffsets(self, start, end):
            return iter(self.rows[start["read"] : end["read"]])

    class FakeKafkaSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in_kafka"

        def schema(self):
            return "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"

        def simpleStreamReader(self, schema):
            return FakeKafkaReader(rows_by_topic[self.options["subscribe"]])

    return FakeKafkaSource


def test_records_with_arbitrary_bytes_are_ingested(spark, config, monkeypatch):
    # The second value is intentionally invalid UTF-8.
    values = [
        feed.message(feed.post(tags=["Sun"])).encode(),
        b"this is \xff not UTF-8",
        None,
    ]
    rows = [
        (b"\xff", value, 3, offset, feed.START)
        for offset, value in enumerate(values, 10)
    ]
    spark.dataSource.register(make_fake_connector({"posts": rows}))
    real_format = DataStreamReader.format
    monkeypatch.setattr(
        DataStreamReader,
        "format",
        lambda reader, name: real_format(reader, f"stand_in_{name}"),
    )
    config = replace(config, source="kafka://one:9092/posts")
    assert (
        config.records(spark).dtypes
        == spark.createDataFrame([], schemas.TOPIC_RECORDS).dtypes
    )

    start_result_tables(spark, config, tables=["tweet_hashtags"]).awaitTermination()
    store = TableStore(spark, config.output)
    assert collect_rows(store.read("tweet_hashtags")) == [(feed.T0, "sun", 1, "7")]
    assert collect_rows(store.read("quarantine")) == [
        (3, 11, feed.START, "this is \N{REPLACEMENT CHARACTER} not UTF-8")
    ]
