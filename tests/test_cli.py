"""End-to-end CLI tests, from argument parsing to output tables."""

import pytest

from feedtally import schemas
from feedtally.cli import main
from feedtally.queries import ingest, live, terms
from feedtally.queries.catalog import QUERIES, get_reference_sql
from feedtally.sinks.store import TableStore
from feedtally.sources.tables import table_path
from tests import feed
from tests.compare import assert_matches_sql, collect_rows
from tests.feed import T0, post


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Return a function that runs a CLI command, replacing {placeholders} with the test's paths."""
    paths = {
        name: table_path(awkward_dir, name)
        for name in ("topic_records", "post_archive", "stop_words")
    }
    return lambda command: main(
        [arg.format(tmp=tmp_path, data=awkward_dir, **paths) for arg in command.split()]
    )


@pytest.fixture
def export(spark, run, tmp_path):
    def export_and_read(table):
        run(f"export {table} --store {{tmp}}/output --to {{tmp}}/exported")
        return spark.read.parquet(str(tmp_path / "exported"))

    return export_and_read


def test_stream_then_compact_then_export(awkward_dir, run, export, capsys):
    run(
        "stream --source {topic_records} --source-option maxFilesPerTrigger=1 --once --tables tweet_types "
        "--output {tmp}/output --checkpoint {tmp}/checkpoint --stop-words {stop_words}"
    )
    run("compact --store {tmp}/output")
    assert capsys.readouterr().out.count("/quarantine/") == 2
    assert_matches_sql(export("quarantine"), ingest.INGEST_QUARANTINE_SQL, awkward_dir)


def test_follow_with_history(awkward_dir, run, export):
    command = "follow new_hashtags --source {topic_records} --output {tmp}/output --checkpoint {tmp}/done --once"
    with pytest.raises(SystemExit, match="--archive"):
        run(command)
    run(command + " --archive {post_archive}")
    assert_matches_sql(
        export("new_hashtags"), live.STREAM_NEW_HASHTAGS_SQL, awkward_dir
    )


@pytest.mark.parametrize("query", ["top_posts_per_rule", "trending_hashtags"])
def test_follow_posts_output_is_queryable_as_archive(
    spark, config, run, tmp_path, query
):
    deliveries = [
        post("a", 0, counts=[9]),
        post("a", 0, counts=[2]),
        post("b", 86_400, counts=[1], tags=["sun"]),
    ]
    feed.add_file(config.source, feed.records(*deliveries, partition=3))
    run(
        "follow posts --source {tmp}/topic --output {tmp}/post_archive.parquet --checkpoint {tmp}/done --once"
    )
    (tmp_path / "loaded").mkdir()
    reference_dir = feed.write_tables(
        tmp_path / "loaded", archive=feed.archive_rows(deliveries)
    )
    assert_matches_sql(
        QUERIES[query](spark, str(tmp_path)), get_reference_sql(query), reference_dir
    )


def test_backfill_one_day(spark, run, tmp_path):
    run(
        "backfill --archive {post_archive} --stop-words {stop_words} --output {tmp}/output "
        "--first-day 2024-03-03 --last-day 2024-03-03"
    )
    batches = collect_rows(
        TableStore(spark, str(tmp_path / "output")).read("tweet_types"), "batch_start"
    )
    assert {(batch_start - T0) // 86_400 for (batch_start,) in batches} == {-1}


def test_drill_fails_when_no_crash_is_injected(run, config):
    feed.add_file(config.source, [])
    with pytest.raises(SystemExit, match="no crash was rehearsed"):
        run("drill --topic {tmp}/topic --stop-words {stop_words} --output {tmp}/output")


def test_merge_posts(awkward_dir, run, export):
    run(
        "merge-posts --archive {post_archive} --topic {topic_records} --output {tmp}/output"
    )
    assert_matches_sql(
        export("current_posts"), live.MERGE_LATEST_POSTS_SQL, awkward_dir
    )


def test_sketch_authors(run, export):
    run(
        "sketch-authors --archive {post_archive} --output {tmp}/output --first-day 2024-03-01 --last-day 2024-03-02"
    )
    assert {day.day for (day,) in collect_rows(export("author_reach"), "day")} == {1, 2}


def test_report_prints_rows_or_writes_parquet(
    spark, awkward_dir, run, tmp_path, capsys
):
    run("report hashtag_top100 --data-dir {data} --rows 1")
    assert "hot" in capsys.readouterr().out
    run("report hashtag_top100 --data-dir {data} --to {tmp}/report")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "report")),
        terms.HASHTAG_TOP100_SQL,
        awkward_dir,
    )


def test_list_prints_all_query_names(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_store_then_retract_then_publish(spark, run, tmp_path, capsys):
    deliveries = feed.archive_rows(
        [post("spam", tags=["pills"]), post("fine", tags=["sun"])]
    )
    feed.add_file(tmp_path / "loaded", deliveries, schemas.POST_ARCHIVE)
    feed.add_file(tmp_path / "ids", [{"tweet_id": "spam"}], "tweet_id STRING")
    run("store-archive --archive {tmp}/loaded --output {tmp}/archive")
    run(
        "retract --ids {tmp}/ids --store {tmp}/archive --output {tmp}/output --stop-words {stop_words}"
    )
    run("publish --store {tmp}/output --to {tmp}/daily")
    replaced_partition, snapshot_dir = capsys.readouterr().out.splitlines()
    assert replaced_partition.endswith("/day=2024-03-04")
    assert collect_rows(
        spark.read.parquet(f"{snapshot_dir}/tweet_hashtags"), "name"
    ) == [("sun",)]
