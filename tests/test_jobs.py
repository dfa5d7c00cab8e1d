"""Tests for jobs that are rerun against the same output."""

from datetime import date

import pytest

from feedtally import schemas
from feedtally.functions.times import DAY
from feedtally.jobs import author_reach, current_posts
from feedtally.jobs.backfill import backfill
from feedtally.sinks.store import TableStore
from feedtally.sources.messages import parse_posts
from tests import feed
from tests.compare import collect_rows
from tests.feed import T0, timestamp_at, post

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (4, 5, 6))


@pytest.fixture
def no_stop_words(spark):
    return spark.createDataFrame([], schemas.STOP_WORDS)


def test_backfill_rejects_reversed_date_range(archived, no_stop_words, tmp_path):
    with pytest.raises(ValueError, match="is after"):
        backfill(archived(), no_stop_words, str(tmp_path), TUESDAY, MONDAY)


def test_merge_keeps_entire_latest_record_and_is_idempotent(spark, archived, tmp_path):
    archive_df = archived(
        post("kept", 50, lang="en", counts=[9]),
        post("replaced", 0, lang="en", counts=[9]),
        post("tied", 0, lang="en"),
        post("twice", 0, lang="en"),
        post("twice", 0, lang="in"),
    )
    records = feed.records(
        post("kept", 10),
        post("replaced", 10),
        post("tied", 0, lang="in"),
        post("new", 5),
    )
    topic_df = parse_posts(
        spark.createDataFrame(feed.arrow_table(records, schemas.TOPIC_RECORDS))
    )
    store = TableStore(spark, str(tmp_path))
    for _ in range(2):
        current_posts.merge_archive(store, archive_df)
        current_posts.merge_topic(store, topic_df)
        assert collect_rows(
            current_posts.read_current_posts(store).drop("rule_id")
        ) == [
            ("kept", timestamp_at(50), "en", 9, timestamp_at(10), "both"),
            ("new", timestamp_at(5), None, 0, timestamp_at(5), "topic"),
            ("replaced", timestamp_at(10), None, 0, timestamp_at(0), "both"),
            ("tied", timestamp_at(0), "in", 0, timestamp_at(0), "both"),
            ("twice", timestamp_at(0), "in", 0, timestamp_at(0), "archive"),
        ]
    rows_per_commit = [
        spark.read.parquet(store.folder("current_posts", commit)).count()
        for commit in store.commits()
    ]
    assert rows_per_commit == [4, 4, 0, 0]


def test_reach_upserts_daily_and_counts_distinct_authors_per_week(
    spark, archived, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    for day, authors in [
        (0, ["wrong"]),
        (0, ["a", "b", ""]),
        (6, ["a", "c", "c", None]),
        (7, ["a"]),
    ]:
        author_reach.upsert_daily_sketches(
            store,
            archived(*(post(at=day * DAY, author_id=author) for author in authors)),
        )
    assert [row[2:] for row in collect_rows(author_reach.read_reach(store))] == [
        (3, 3, 3),
        (3, 2, 4),
        (1, 1, 2),
    ]
