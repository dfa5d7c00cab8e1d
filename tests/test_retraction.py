"""Retracted posts are removed from the archive files and result tables without affecting other data."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedtally import schemas
from feedtally.functions.times import DAY
from feedtally.jobs import retraction
from feedtally.jobs.backfill import backfill
from feedtally.operators.deliveries import countable_posts, days_covered
from feedtally.operators.result_tables import RowLimits
from feedtally.sinks.store import TableStore
from tests import feed
from tests.compare import collect_rows
from tests.feed import T0, post

DELIVERIES = [
    *[post("spam", tags=["pills"])] * 4,
    post("spam", rules=None),
    post("SPAM", tags=["sun"], refers=[("quoted", "spam")]),
    *[post(None, 10, delivery_id=99)] * 2,
    post("fine", DAY, tags=["rain"]),
    post("deleted", 2 * DAY, tags=["snow"]),
]


@pytest.mark.parametrize("huge", [False, True])
def test_only_days_with_retracted_posts_are_rewritten(
    spark, tmp_path, monkeypatch, request, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    archive = TableStore(spark, tmp_path / "archive")
    limits = RowLimits(top_terms=1)
    rows = feed.arrow_table(feed.archive_rows(DELIVERIES), schemas.POST_ARCHIVE)
    retraction.store_archive(archive, spark.createDataFrame(rows))
    posts = countable_posts(archive.read("post_archive"))
    results = backfill(
        posts, None, str(tmp_path / "results"), *days_covered(posts), limits
    )
    retracted_ids = spark.sql(
        "SELECT explode(array('spam', 'spam', 'deleted', 'unknown', NULL)) AS tweet_id"
    )

    def retract():
        return retraction.retract(
            retracted_ids, archive, results.root, None, limits
        ).dates()

    def crash(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(retraction, "rebuild_days", crash)
        retract()
    assert [retract(), retract()] == [[date(2024, 3, 4), date(2024, 3, 6)], []]
    assert len(archive.commits()) == len(results.commits()) == 2
    assert collect_rows(archive.read("post_archive"), "tweet_id") == [
        ("SPAM",),
        ("fine",),
        (None,),
        (None,),
    ]
    assert collect_rows(results.read("tweet_hashtags"), "batch_start", "name") == [
        (T0, "sun"),
        (T0 + DAY, "rain"),
    ]

    ids_by_file = {
        file: pq.read_table(file)["tweet_id"].to_pylist()
        for file in Path(archive.root).rglob("*.parquet")
    }
    stale_partitions = {
        str(file.parent)
        for file, ids in ids_by_file.items()
        if "spam" in ids or "deleted" in ids
    }
    assert (
        retraction.list_superseded_partitions(archive) == sorted(stale_partitions)
        and len(stale_partitions) == 2
    )
