"""Tests for URL rules against a reference matcher, and reputation against dense power iteration. Hosts are synthetic."""

import random
import re

import numpy as np
import pytest

from feedtally.llm import queries
from feedtally.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    Rule,
    judge_urls,
    propagate_reputation,
)
from tests.compare import collect_rows
from tests.llm.corpus import ascii_lower, read_table_rows


def test_longest_matching_rule_takes_precedence(spark, folder):
    urls = dict(read_table_rows(folder, "pages", "page_id", "url"))
    rows = collect_rows(
        queries.url_verdicts(spark, folder),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert [row[0] for row in rows] == sorted(urls)
    for page_id, host, path, rule, verdict in rows:
        host_and_path = re.split("[?#]", (urls[page_id] or "").partition("://")[2])[0]
        assert (host, path) == (
            ascii_lower(host_and_path.partition("/")[0]),
            "".join(host_and_path.partition("/")[1:]),
        )
        host_rules = {
            r.host + r.path: r
            for r in queries.URL_RULES
            if f".{host}".endswith(f".{r.host}")
        }
        assert rule == max(
            (name for name, r in host_rules.items() if path.startswith(r.path)),
            key=len,
            default=None,
        )
        assert verdict in ([host_rules[rule].verdict] if rule else [ALLOW, BLOCK])


@pytest.mark.parametrize("huge", [False, True])
def test_reputation_matches_dense_power_iteration(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(6)
    adjacency = np.zeros((20, 20))
    for source in range(1, 20):
        adjacency[source, [0, rng.randrange(20), rng.randrange(20)]] = 1

    def run_power_iteration(matrix, seed):
        scores = restart = 0.15 * np.eye(20)[seed]
        for _ in range(3):
            scores = (
                restart + 0.85 * (scores / np.maximum(matrix.sum(axis=1), 1)) @ matrix
            )
        return scores

    edges_df = spark.createDataFrame(
        [(str(a), str(b)) for a, b in np.argwhere(adjacency)],
        "source string, target string",
    )
    seeds_df = spark.createDataFrame(
        [("5", ALLOW), ("0", BLOCK)], "host string, verdict string"
    )
    actual = np.zeros((2, 20))
    for host, *scores in propagate_reputation(
        edges_df, seeds_df, PropagationConfig(iterations=3)
    ).collect():
        actual[:, int(host)] = scores
    np.testing.assert_allclose(
        actual, [run_power_iteration(adjacency, 5), run_power_iteration(adjacency.T, 0)]
    )


def test_host_verdict_depends_on_outlinks_and_parent_domain(spark):
    def make_page(host, *targets):
        return f"http://{host}/", "".join(
            f"<A class=x HREF='https://{target}/p'>x</a>" for target in targets
        )

    pages = [
        make_page("library.test", "watchdog.example"),
        make_page("watchdog.example", "listed.example"),
        make_page("farm.example", "LISTED.example"),
        make_page("doorway.example", "farm.example"),
        make_page("m.farm.example"),
        make_page("affiliate.example", "big-casino.example"),
        make_page("listed.example", "victim.example"),
        make_page("victim.example"),
        make_page("roads.example"),
    ]
    seeds_df = spark.createDataFrame(
        [("listed.example", BLOCK), (None, BLOCK)], "host string, verdict string"
    )
    pages = spark.createDataFrame(pages, "url string, html string")
    verdicts_df = judge_urls(
        pages,
        [Rule(ALLOW, "test")],
        seeds=seeds_df,
        propagation=PropagationConfig(iterations=3),
    )
    blocked_hosts = [
        host.removesuffix(".example")
        for (host,) in collect_rows(verdicts_df.filter("verdict = 'block'"), "host")
    ]
    assert blocked_hosts == ["affiliate", "doorway", "farm", "listed", "m.farm"]


def test_large_link_farm_is_blocked(spark):
    farm_links = {f"door{n}.example": ["casino.example"] for n in range(300)}
    farm_links |= {
        "feeder.example": ["door0.example"],
        "padded.example": ["casino.example", "a.example", "b.example"],
    }
    benign_links = {
        "directory.example": [
            "casino.example",
            *(f"shop{n}.example" for n in range(50)),
        ],
        "library.test": ["watchdog.example"],
        "watchdog.example": ["casino.example"],
    }
    pages = [
        (f"http://{host}/", "".join(f"<a href=//{target}>" for target in targets))
        for host, targets in (farm_links | benign_links).items()
    ]
    pages = spark.createDataFrame(pages, "url string, html string").coalesce(2)
    verdicts_df = judge_urls(
        pages, [Rule(ALLOW, "test")], propagation=PropagationConfig(iterations=3)
    )
    assert {
        host
        for (host,) in collect_rows(verdicts_df.filter("verdict = 'block'"), "host")
    } == set(farm_links)


def test_path_rule_blocks_host_only_when_most_pages_match(spark):
    sections_by_host = {
        "forum.test": ["chat", "news"],
        "den.test": ["chat", "chat", "news"],
    }
    pages = [
        (f"http://{host}/{section}/", None)
        for host, sections in sections_by_host.items()
        for section in sections
    ]
    verdicts_df = judge_urls(
        spark.createDataFrame(pages, "url string, html string"),
        [Rule(BLOCK, "test", "/chat/")],
    )
    assert collect_rows(verdicts_df.filter("rule IS NULL"), "host", "verdict") == [
        ("den.test", BLOCK),
        ("forum.test", ALLOW),
    ]
