"""Queries with size-dependent plans return the same rows on the code path for large inputs."""

import pytest

from feedtally.queries.catalog import QUERIES, get_reference_sql
from tests.compare import assert_matches_sql

SIZE_DEPENDENT_QUERIES = [
    "author_influence",
    "copied_text_campaigns",
    "feed_outages",
    "geo_point_quality",
    "hashtag_clusters",
    "hashtag_pairs",
    "merge_latest_posts",
    "place_post_counts",
    "reply_thread_roots",
    "rule_keyword_hits",
    "rule_overlap",
    "stop_word_candidates",
    "stream_early_reactions",
    "top_posts_per_rule",
    "word_counts",
]


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_without_broadcasts_and_with_split_keys(
    spark, awkward_dir, as_if_huge, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )


def test_self_join_with_checkpointed_aggregate_works_without_aqe(
    spark, sample_dir, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    name = "reply_thread_roots"
    data_dir = sample_dir(0.01)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
    )
