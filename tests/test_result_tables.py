"""Tests for the business rules of the ten result tables, using hand-computed expected results."""

import pytest

from feedtally.operators.result_tables import (
    DEFAULT_ROW_LIMITS,
    RowLimits,
    build_summaries,
)
from feedtally.schemas import ARCHIVE_ORDER
from tests.compare import collect_rows
from tests.feed import T0, post


@pytest.fixture
def table(archived):
    def build(name, posts, limits=DEFAULT_ROW_LIMITS):
        (summary,) = build_summaries([name], None, ARCHIVE_ORDER, limits)
        return collect_rows(summary.tables[name](summary.build(archived(*posts))))

    return build


def test_batch_start_is_inclusive_and_end_is_exclusive(table):
    posts = [post(at=at) for at in (-T0 - 0.5, -0.000001, 0, 9.999999, 10)]
    assert [row[:2] for row in table("tweet_types", posts)] == [
        (-10, 1),
        (T0 - 10, 1),
        (T0, 2),
        (T0 + 10, 1),
    ]


def test_post_is_attributed_to_first_rule_only(table):
    posts = [post(rules=rules) for rules in (["1", "2"], ["2"], [None, "2"], [], None)]
    assert table("tweet_types", posts) == [(T0, 1, 0, 0, 0, "1"), (T0, 1, 0, 0, 0, "2")]


def test_first_referenced_tweet_determines_post_type(table):
    originals = [None, [], [("Quoted", "9")], [(None, "9"), ("quoted", "9")]]
    reactions = (
        [[("retweeted", "9")]] * 3
        + [[("quoted", "9"), ("retweeted", "9")]] * 2
        + [[("replied_to", None)]]
    )
    assert table("tweet_types", [post(refers=r) for r in originals + reactions]) == [
        (T0, 4, 3, 2, 1, "7")
    ]


def test_languages_match_exactly_and_rules_with_only_nulls_are_omitted(table):
    posts = [post(lang=lang) for lang in ("en", "in", "in", "EN", "id", "", None)]
    assert table("tweet_languages", [*posts, post(rules=["8"])]) == [(T0, 1, 2, 3, "7")]


def test_clients_match_exactly(table):
    clients = [
        "Twitter Web App",
        *["Twitter for iPhone"] * 2,
        "Twitter for Android ",
        "twitter web app",
        "",
        None,
    ]
    assert table("tweet_sources", [post(source=client) for client in clients]) == [
        (T0, 1, 2, 0, 3, "7")
    ]


def test_metrics_are_summed_by_name_and_empty_metrics_produce_a_row(table):
    posts = [
        post(counts=[1, 2, 3, 4]),
        post(counts=[10, None, -1]),
        post(rules=["8"], counts=[]),
        post(rules=["9"]),
    ]
    assert table("tweet_metrics", posts) == [
        (T0, 0, 0, 0, 0, "8"),
        (T0, 11, 2, 2, 4, "7"),
    ]


@pytest.mark.parametrize(
    ("name", "field", "count"),
    [
        ("tweet_domains", "domains", 1),
        ("tweet_hashtags", "tags", 1),
        ("tweet_annotations", "things", 3),
    ],
)
def test_terms_are_deduplicated_per_post_except_annotations(table, name, field, count):
    terms = ["Bali", "BALI", "Bali", "bali ", "", None]
    assert table(name, [post(**{field: terms})]) == [
        (T0, "", 1, "7"),
        (T0, "bali", count, "7"),
        (T0, "bali ", 1, "7"),
    ]


def test_term_limit_spans_all_rules_and_breaks_ties_by_name_then_rule(table):
    posts = [
        post(tags=["z"]),
        post(tags=["z", "b"]),
        post(tags=["a"], rules=["9"]),
        post(tags=["a"], rules=["10"]),
    ]
    assert table("tweet_hashtags", posts, RowLimits(top_terms=2)) == [
        (T0, "a", 1, "10"),
        (T0, "z", 2, "7"),
    ]


def test_names_containing_pipes_are_optionally_dropped_after_limit(table):
    posts = [post(tags=["a|b", "b", "c"])]
    assert [
        row[1] for row in table("tweet_hashtags", posts, RowLimits(top_terms=2))
    ] == ["b"]
    limits_allowing_pipes = RowLimits(top_terms=2, drop_piped_names=False)
    assert [
        row[1] for row in table("tweet_hashtags", posts, limits_allowing_pipes)
    ] == ["a|b", "b"]


def test_invalid_top_posts_are_dropped_after_limit(table):
    first_batch = [
        post(tweet_id, counts=[score])
        for tweet_id, score in [(None, 9), ("", 8), ("a", 7), ("a", 7)]
    ]
    posts = [
        *first_batch,
        post("b", counts=[7]),
        post("c", 10, counts=[1, -1]),
        post("d", 10, counts=[0, 1, 1, 1]),
    ]
    assert table("tweet_popularities", posts) == [
        (T0, "a", 7, "7"),
        (T0, "a", 7, "7"),
        (T0 + 10, "d", 3, "7"),
    ]


def test_first_points_are_kept_unchanged_in_lat_long_order(table):
    missing_coords = [post(place="p"), post(point=[1]), post(point=[None, 1])]
    with_coords = [
        post(at=9, point=[106.8, -6.2, 30]),
        post(at=5, point=[10, 95]),
        post(at=1, point=[0, 0]),
    ]
    assert table(
        "tweet_geolocations", missing_coords + with_coords, RowLimits(points=2)
    ) == [
        (T0, -6.2, 106.8, "7"),
        (T0, 95, 10, "7"),
    ]


def test_rejects_unknown_table():
    with pytest.raises(ValueError, match="tweet_moods"):
        build_summaries(["tweet_moods"], None, ARCHIVE_ORDER)
