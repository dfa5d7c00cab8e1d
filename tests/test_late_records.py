"""Late-arriving records update results that the streaming jobs have already written."""

import pytest

from feedtally import schemas
from feedtally.operators.result_tables import RowLimits
from feedtally.sinks.store import TableStore
from feedtally.streaming import hashtags, posts, totals
from feedtally.streaming.results import start_result_tables
from tests import feed
from tests.compare import collect_rows
from tests.feed import T0, timestamp_at, post


@pytest.fixture
def deliver(spark, config):
    """Return a function that appends records to the topic, runs a job to completion and returns its output store."""

    def run(job, *deliveries, partition=0, **options):
        feed.add_file(config.source, feed.records(*deliveries, partition=partition))
        job(spark, config, **options).awaitTermination()
        return TableStore(spark, config.output)

    return run


def read_last_commit(store, table, *columns):
    return collect_rows(
        store.spark.read.parquet(store.folder(table, store.commits()[-1])), *columns
    )


def test_top_terms_are_ranked_by_total_count_across_micro_batches(deliver):
    options = {
        "tables": ["tweet_hashtags"],
        "caps": RowLimits(top_terms=1),
        "quarantine": False,
    }

    def top_terms_after(tags):
        store = deliver(
            start_result_tables, *(post(tags=[tag]) for tag in tags), **options
        )
        return collect_rows(store.read("tweet_hashtags"), "name", "count")

    assert top_terms_after("aaacc") == [("a", 3)]
    assert top_terms_after("bbbcc") == [("c", 4)]
    assert top_terms_after("|||||") == []


def test_lagging_partition_displaces_later_points(deliver):
    options = {
        "tables": ["tweet_geolocations"],
        "caps": RowLimits(points=1),
        "quarantine": False,
    }
    deliver(
        start_result_tables,
        post(point=[1, 1]),
        post(at=10, point=[2, 2]),
        partition=1,
        **options,
    )
    store = deliver(
        start_result_tables, post(at=9, point=[3, 3]), partition=0, **options
    )
    assert collect_rows(store.read("tweet_geolocations"), "batch_start", "lat") == [
        (T0, 3),
        (T0 + 10, 2),
    ]


def test_preview_prints_at_most_ten_client_counts_per_batch(deliver, capsys):
    first_batch = [
        post(rules=[f"rule{i:02}"], source="Twitter Web App") for i in range(12)
    ]
    deliver(
        start_result_tables,
        *first_batch,
        post(at=10, source=""),
        tables=["tweet_sources"],
        preview=True,
    )
    stdout = capsys.readouterr().out
    assert (stdout.count(str(T0)), stdout.count(str(T0 + 10))) == (10, 1)
    assert "rule09" in stdout and "rule10" not in stdout


def test_late_post_updates_all_subsequent_running_totals(deliver):
    deliver(
        totals.start_running_totals,
        post(at=0, counts=[1]),
        post(at=20, counts=[2]),
        post(at=20, rules=["8"]),
    )
    store = deliver(totals.start_running_totals, post(at=10, counts=[4]))
    assert collect_rows(store.read("running_totals").drop("posts", "popularity")) == [
        ("7", T0, 1, 1),
        ("7", T0 + 10, 2, 5),
        ("7", T0 + 20, 3, 7),
        ("8", T0 + 20, 1, 0),
    ]
    assert read_last_commit(store, "running_totals", "rule_id", "batch_start") == [
        ("7", T0 + 10),
        ("7", T0 + 20),
    ]


def test_late_post_merges_two_sessions_at_exact_gap_boundary(deliver):
    def sessions_after(*times):
        store = deliver(
            hashtags.start_sessions, *(post(at=at, tags=["Sun"]) for at in times)
        )
        return collect_rows(hashtags.read_sessions(store), "first_arrived_at", "posts")

    assert sessions_after(0, 600, 900.000001) == [
        (timestamp_at(0), 1),
        (timestamp_at(600), 1),
        (timestamp_at(900.000001), 1),
    ]
    assert sessions_after(300) == [(timestamp_at(0), 3), (timestamp_at(900.000001), 1)]


def test_late_post_rewrites_only_sessions_for_its_hashtags(deliver):
    deliver(
        hashtags.start_sessions,
        post(at=0, tags=["sun"]),
        post(at=1000, tags=["sun", "rain"]),
    )
    store = deliver(hashtags.start_sessions, post(at=900, tags=["sun"]))
    columns = ("name", "first_arrived_at", "posts")
    assert read_last_commit(store, "session_versions", *columns) == [
        ("sun", timestamp_at(900), 2),
        ("sun", timestamp_at(1000), 0),
    ]
    assert collect_rows(hashtags.read_sessions(store), *columns) == [
        ("rain", timestamp_at(1000), 1),
        ("sun", timestamp_at(0), 1),
        ("sun", timestamp_at(900), 2),
    ]


def test_deduplication_keeps_earliest_delivery_when_read_out_of_order(deliver):
    deliver(posts.start_distinct_posts, post("a", 10**6, counts=[5]))
    store = deliver(
        posts.start_distinct_posts, post("a", 0, rules=["8"]), post("", 0), partition=1
    )
    assert collect_rows(store.read("distinct_posts")) == [
        ("a", "8", timestamp_at(0), 1, 0, 0)
    ]


def test_reactions_are_joined_to_late_arriving_target(deliver):
    delays = {"before": -0.000001, "at_once": 0, "in_time": 600, "too_late": 600.000001}
    quotes = [
        post(name, 590 + delay, refers=[("quoted", "a")])
        for name, delay in delays.items()
    ]
    assert posts.read_early_reactions(
        deliver(posts.start_early_reactions, *quotes, *quotes)
    ).isEmpty()
    store = deliver(
        posts.start_early_reactions,
        post("a", 590, refers=[("replied_to", "a")]),
        partition=1,
    )
    assert collect_rows(posts.read_early_reactions(store)) == [("a", 0, 2, 0)]


def test_hashtag_is_new_until_archived_for_the_same_rule(deliver, tmp_path):
    archive = str(tmp_path / "archive")
    feed.add_file(
        archive,
        feed.archive_rows([post(rules=["8"], tags=["sun"])]),
        schemas.POST_ARCHIVE,
    )
    store = deliver(
        hashtags.start_new_hashtags,
        post(tags=["Sun"]),
        post(rules=["8"], tags=["Sun"]),
        archive=archive,
    )
    assert collect_rows(hashtags.read_new_hashtags(store)) == [
        ("7", "sun", timestamp_at(0), 1)
    ]

    feed.add_file(
        archive,
        feed.archive_rows([post(tags=["SUN"], delivery_id=1)]),
        schemas.POST_ARCHIVE,
    )
    assert hashtags.read_new_hashtags(
        deliver(hashtags.start_new_hashtags, archive=archive)
    ).isEmpty()
