"""Streaming output matches the batch result regardless of micro-batch boundaries, failures and restarts."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedtally.jobs.compaction import compact
from feedtally.jobs.recovery_drill import run_recovery_drill
from feedtally.queries import ingest, live, result_tables
from feedtally.queries.catalog import QUERIES, get_reference_sql
from feedtally.sinks.periods import Periods
from feedtally.sinks.store import TableStore
from feedtally.sources import tables
from feedtally.streaming.results import start_result_tables
from tests import feed
from tests.compare import assert_matches_sql, collect_rows
from tests.feed import T0, post

STREAMING_QUERIES = [
    "daily_totals_upsert",
    "ingest_posts",
    "ingest_quarantine",
    "stream_all_tables",
    "stream_distinct_posts",
    "stream_early_reactions",
    "stream_event_time_counts",
    "stream_hashtag_sessions",
    "stream_new_hashtags",
    "stream_running_totals",
    "stream_sliding_hashtags",
]


def uncommit_last_micro_batch(config):
    """Delete the latest checkpoint commit to simulate a crash just after the output was written."""
    commits_dir = Path(config.checkpoint, "commits")
    for path in commits_dir.glob(
        f"*{max(int(path.name) for path in commits_dir.glob('[0-9]'))}*"
    ):
        path.unlink()


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_job_survives_restarts_crash_and_compaction(
    spark, awkward_dir, config, monkeypatch, name
):
    def replay_with_interruptions(spark, data_dir, job, **options):
        def run():
            job(spark, config, **options).awaitTermination()

        for i, file in enumerate(
            sorted(Path(tables.table_path(data_dir, "topic_records")).iterdir())
        ):
            Path(config.source, file.name).write_bytes(file.read_bytes())
            run()
            if i == 1:
                uncommit_last_micro_batch(config)
                run()
        compact(TableStore(spark, config.output))
        feed.add_file(config.source, [feed.make_record("\r\n")])
        run()
        return config.output

    for module in (ingest, live, result_tables):
        monkeypatch.setattr(module, "replay", replay_with_interruptions)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )


def test_recovery_drill_replays_one_step_and_quarantines_each_record_once(
    spark, awkward_dir, tmp_path
):
    topic_path = tables.table_path(awkward_dir, "topic_records")
    store, crashed = run_recovery_drill(
        spark, topic_path, tables.stop_words(spark, awkward_dir), str(tmp_path)
    )
    assert crashed and not (tmp_path / "topic").exists()
    assert sorted(commit.last_step for commit in store.markers.finished()) == [
        1,
        2,
        2,
        3,
    ]
    assert_matches_sql(
        store.read("quarantine"), ingest.INGEST_QUARANTINE_SQL, awkward_dir
    )


def count_types(spark, config, **options):
    start_result_tables(
        spark, config, tables=["tweet_types"], quarantine=False, **options
    ).awaitTermination()
    return collect_rows(
        TableStore(spark, config.output).read("tweet_types"),
        "batch_start",
        "tweet_count",
    )


def test_failed_subscriber_receives_same_rows_on_retry(spark, config):
    received = []

    def flaky_subscriber(written_tables, batches):
        received.append((collect_rows(written_tables["tweet_types"]), batches))
        if len(received) == 1:
            raise ConnectionError("the database is away")

    feed.add_file(config.source, feed.records(post(), post()))
    with pytest.raises(StreamingQueryException, match="the database is away"):
        count_types(spark, config, subscribers=[flaky_subscriber])
    assert count_types(spark, config, subscribers=[flaky_subscriber]) == [(T0, 2)]
    assert received == [([(T0, 2, 0, 0, 0, "7")], Periods.starting([T0], 10))] * 2


def test_new_file_with_old_modification_time_is_processed(spark, config):
    feed.add_file(config.source, feed.records(post()))
    Path(config.source, "0.parquet").touch()
    count_types(spark, config)
    feed.add_file(config.source, feed.records(post(), first_offset=1))
    assert count_types(spark, config) == [(T0, 2)]


def test_rejects_resuming_with_different_checkpoint(spark, config, tmp_path):
    feed.add_file(config.source, feed.records(post()))
    count_types(spark, config)
    with pytest.raises(ValueError, match="another checkpoint"):
        count_types(spark, replace(config, checkpoint=str(tmp_path / "other")))


def test_rejects_resuming_with_different_output(spark, config, tmp_path):
    feed.add_file(config.source, feed.records(post()))
    count_types(spark, config)
    feed.add_file(config.source, feed.records(post(), first_offset=1))
    with pytest.raises(StreamingQueryException, match="another output"):
        count_types(spark, replace(config, output=str(tmp_path / "other")))
