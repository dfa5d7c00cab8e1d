"""Tests that the published daily files, read without Spark, match the streaming results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedtally.filesystem import FileSystem
from feedtally.functions.times import DAY
from feedtally.jobs.daily_files import publish_daily_files
from feedtally.operators.result_tables import RowLimits
from feedtally.sinks.periods import Periods
from feedtally.sinks.store import WriteMode, Table, TableStore
from feedtally.streaming.results import start_result_tables
from tests import feed
from tests.feed import T0, post


def read_exported_rows(snapshot_dir, table, *columns):
    rows = pq.read_table(f"{snapshot_dir}/{table}", columns=list(columns)).to_pylist()
    return sorted((tuple(row.values()) for row in rows), key=str)


def test_late_data_updates_compacted_days_after_failed_publish(
    spark, config, tmp_path, monkeypatch
):
    store = TableStore(spark, config.output)
    daily_dir = tmp_path / "daily"

    def stream_posts(*posts, first_offset):
        feed.add_file(config.source, feed.records(*posts, first_offset=first_offset))
        options = {
            "tables": ["tweet_hashtags", "tweet_geolocations"],
            "caps": RowLimits(top_terms=1),
        }
        start_result_tables(spark, config, **options).awaitTermination()

    def raise_os_error(*_):
        raise OSError("made up for the test")

    stream_posts(
        post(tags=["sun"]),
        *[post(at=DAY, tags=["snow"], point=[1, 2])] * 2,
        first_offset=0,
    )
    first_snapshot = publish_daily_files(store, str(daily_dir))
    stream_posts(
        *[post(at=5, tags=["rain"])] * 2, post(at=20, tags=["fog"]), first_offset=10
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(FileSystem, "reveal", raise_os_error)
        publish_daily_files(store, str(daily_dir))
    assert list(map(str, daily_dir.glob("[0-9]*"))) == [first_snapshot]

    second_snapshot = publish_daily_files(store, str(daily_dir))
    assert read_exported_rows(first_snapshot, "tweet_hashtags", "name") == [
        ("snow",),
        ("sun",),
    ]
    assert read_exported_rows(
        second_snapshot, "tweet_hashtags", "day", "batch_start", "name", "count"
    ) == [
        ("2024-03-04", T0, "rain", 2),
        ("2024-03-04", T0 + 20, "fog", 1),
        ("2024-03-05", T0 + DAY, "snow", 2),
    ]
    assert (
        read_exported_rows(second_snapshot, "tweet_geolocations", "lat", "long")
        == [(2.0, 1.0)] * 2
    )
    assert len(list(Path(second_snapshot).glob("tweet_hashtags/*/*.parquet"))) == 2

    files_before = set(daily_dir.rglob("*"))
    assert (
        publish_daily_files(store, str(daily_dir)) == second_snapshot
        and set(daily_dir.rglob("*")) == files_before
    )


def test_rows_with_null_batch_start_are_retained_across_snapshots(spark, tmp_path):
    store = TableStore(spark, tmp_path / "store")
    table = Table("tweet_types", WriteMode.REPLACE_PERIODS, period="batch_start")
    for batch_starts in ([None], [T0], []):
        txn = store.begin()
        txn.write(
            table,
            spark.createDataFrame(
                [(start,) for start in batch_starts], "batch_start BIGINT"
            ).coalesce(1),
        )
        txn.commit(Periods.starting(filter(None, batch_starts), 10))
        snapshot_dir = publish_daily_files(store, str(tmp_path / "daily"))
    assert read_exported_rows(snapshot_dir, "tweet_types", "batch_start") == [
        (T0,),
        (None,),
    ]
