"""Tests for quarantine replay and legacy table upgrades. The malformed records are synthetic."""

import json
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from feedtally import schemas
from feedtally.jobs import upgrade
from feedtally.jobs.quarantine_replay import submit_repairs
from feedtally.operators.result_tables import RowLimits
from feedtally.queries.ingest import INGEST_QUARANTINE_SQL
from feedtally.queries.result_tables import STREAM_ALL_TABLES_SQL, replay_quarantine
from feedtally.sinks.store import TableStore
from feedtally.sources.tables import table_path
from feedtally.streaming.results import (
    empty_tables,
    read_quarantine,
    start_result_tables,
)
from tests import feed
from tests.compare import assert_matches_sql, collect_rows
from tests.feed import T0, post


def test_repairs_update_original_batches_once_and_are_removed_from_quarantine(
    spark, config
):
    def run_stream():
        options = {
            "tables": ["tweet_metrics", "tweet_hashtags"],
            "caps": RowLimits(top_terms=1),
            "repairs": True,
        }
        start_result_tables(spark, config, **options).awaitTermination()

    repairable = [
        feed.message(
            post(
                counts=["12k", 2, 1.5], entities={"hashtags": ["bare", {"tag": "rain"}]}
            )
        ),
        f" [{feed.message(post(counts=[4], tags=['rain']))}]",
        '{"data":"none","matching_rules":7}',
    ]
    unrepairable = [
        f"[{feed.message(post())},{{}}]",
        '["{}"]     ',
        feed.message(post())[:-1],
    ]
    valid = feed.records(
        post(counts=[1], tags=["sun"]),
        post(at=10, counts=[1], tags=["sun"]),
        first_offset=10,
    )
    feed.add_file(
        config.source,
        valid
        + [
            feed.make_record(value, i)
            for i, value in enumerate(repairable + unrepairable)
        ],
    )
    store = TableStore(spark, config.output)
    run_stream()
    assert read_quarantine(store).count() == 6

    assert [submit_repairs(store), submit_repairs(store)] == [3, 0]
    run_stream()
    assert submit_repairs(store) == 0
    assert [value for *_, value in collect_rows(read_quarantine(store))] == unrepairable
    assert collect_rows(store.read("tweet_metrics")) == [
        (T0, 5, 2, 0, 0, "7"),
        (T0 + 10, 1, 0, 0, 0, "7"),
    ]
    assert collect_rows(store.read("tweet_hashtags")) == [
        (T0, "rain", 2, "7"),
        (T0 + 10, "sun", 1, "7"),
    ]
    assert (store.commits()[-1].first_period, store.commits()[-1].last_period) == (
        T0,
        T0,
    )


def repaired(value, kind):
    """Conform a parsed JSON value to its schema, recursively replacing type mismatches with null."""
    if isinstance(kind, StructType):
        return (
            {f.name: repaired(value.get(f.name), f.dataType) for f in kind}
            if isinstance(value, dict)
            else None
        )
    if isinstance(kind, ArrayType):
        return (
            [repaired(element, kind.elementType) for element in value]
            if isinstance(value, list)
            else None
        )
    allowed_types = {"string": (str, int), "bigint": (int,), "double": (int, float)}[
        kind.simpleString()
    ]
    return value if type(value) in allowed_types else None


def test_quarantine_replay_matches_results_for_repaired_topic(
    spark, sample_dir, tmp_path
):
    data_dir = sample_dir(0.01)
    schema = StructType.fromDDL(schemas.MESSAGE)
    records, stop_words = (
        pq.read_table(table_path(data_dir, name)).to_pylist()
        for name in ("topic_records", "stop_words")
    )
    for record in records:
        with suppress(ValueError):
            match json.loads(record["record_value"] or ""):
                case (dict() as message) | [dict() as message]:
                    record["record_value"] = json.dumps(repaired(message, schema))
    expected_sql = f"""({STREAM_ALL_TABLES_SQL}) UNION ALL
        SELECT 'quarantine', floor(epoch_us(arrived_at) / 1e7)::BIGINT * 10, '', count(*), NULL
        FROM ({INGEST_QUARANTINE_SQL}) GROUP BY 2"""
    repaired_dir = feed.write_tables(tmp_path, [records], stop_words=stop_words)
    assert_matches_sql(replay_quarantine(spark, data_dir), expected_sql, repaired_dir)


def test_upgrade_preserves_legacy_rows_alongside_streamed_rows(spark, config, tmp_path):
    legacy_dir = str(tmp_path / "existing")
    for name, empty_df in empty_tables(spark).items():
        columns = [
            F.lit(7).cast(dtype).alias(column)
            for column, dtype in reversed(empty_df.drop("batch_start").dtypes)
        ]
        spark.range(0, 2, numPartitions=1).select(columns).write.parquet(
            f"{legacy_dir}/{name}"
        )
    feed.add_file(config.source, feed.records(post(tags=["7"])))
    with pytest.raises(
        upgrade.NotUpgradedError,
        match="tweet_types lacks batch_start; tweet_languages lacks batch_start",
    ):
        upgrade.start_upgraded_stream(spark, config, None, legacy_dir)
    assert not Path(config.output).exists() and not Path(config.checkpoint).exists()

    for _ in range(2):
        upgrade.upgrade_tables(spark, legacy_dir, config.output)
        upgrade.start_upgraded_stream(
            spark, config, None, legacy_dir
        ).awaitTermination()
    hashtags_df = TableStore(spark, config.output).read("tweet_hashtags")
    assert collect_rows(hashtags_df) == [
        (T0, "7", 1, "7"),
        (None, "7", 7, "7"),
        (None, "7", 7, "7"),
    ]
