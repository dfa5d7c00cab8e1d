"""Tests that synthetic counts at the BIGINT limits neither fail a job nor corrupt other rows."""

import pytest

from feedtally.functions.amounts import MAX_BIGINT, MIN_BIGINT
from feedtally.operators.result_tables import TABLES, control_totals
from feedtally.queries.catalog import QUERIES
from feedtally.sinks.store import TableStore
from feedtally.streaming.results import start_result_tables
from tests import feed
from tests.compare import collect_rows
from tests.feed import post

HUGE = [
    post(name, counts=[MAX_BIGINT, 1], tags=["sun"], author_id="a") for name in "ab"
]
ORDINARY = post("c", rules=["8"], counts=[1, 2, 3, 4])


def test_stream_handles_overflow_and_sums_exactly_across_micro_batches(spark, config):
    def stream_and_read_tables(*posts):
        feed.add_file(config.source, feed.records(*posts))
        start_result_tables(spark, config).awaitTermination()
        return TableStore(spark, config.output).read_all([*TABLES, "quarantine"])

    tables = stream_and_read_tables(*HUGE, ORDINARY)
    assert tables.pop("quarantine").isEmpty()
    assert [row[1:] for row in collect_rows(tables["tweet_metrics"])] == [
        (1, 2, 3, 4, "8"),
        (MAX_BIGINT, 2, 0, 0, "7"),
    ]
    assert collect_rows(tables["tweet_popularities"], "popularity") == [
        (10,),
        (MAX_BIGINT,),
        (MAX_BIGINT,),
    ]
    assert collect_rows(control_totals(tables).filter("total > 2"), "total") == [
        (10,),
        (10,),
        (MAX_BIGINT,),
        (MAX_BIGINT,),
    ]

    updated_metrics_df = stream_and_read_tables(post("d", counts=[MIN_BIGINT, -1]))[
        "tweet_metrics"
    ]
    assert collect_rows(updated_metrics_df, "retweet_count", "reply_count") == [
        (1, 2),
        (MAX_BIGINT - 1, 1),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "all_rule_matches",
        "daily_totals_upsert",
        "engagement_by_segment",
        "fused_category_pivots",
        "hashtag_engagement",
        "repeat_inflation",
        "rule_activity_rollup",
        "stream_running_totals",
        "top_authors_per_rule",
    ],
)
def test_overflowing_total_saturates_at_max_bigint(spark, tmp_path, name):
    data_dir = feed.write_tables(
        tmp_path, [feed.records(*HUGE, ORDINARY)], feed.archive_rows([*HUGE, ORDINARY])
    )
    assert any(
        MAX_BIGINT in row for row in collect_rows(QUERIES[name](spark, data_dir))
    )
