"""Tests for the graph algorithms against brute-force implementations, on long chains, hubs and cycles."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from feedtally.plans.graphs import connected_components, page_rank, find_roots
from tests.compare import collect_rows


def test_find_roots_handles_deep_chains_high_fanout_and_cycles(spark):
    rng = Random(0)
    parents = {node: node - 1 for node in range(1, 300)}
    parents |= dict.fromkeys(range(300, 400), 5)
    parents |= {node: rng.randrange(400, 620) for node in range(400, 600)}
    parents |= {700: 700, 701: 702, 702: 703, 703: 701, 704: 701}

    def find_root_and_depth(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    edges_df = spark.createDataFrame(
        list(parents.items()), "node BIGINT, parent BIGINT"
    )
    assert collect_rows(find_roots(edges_df)) == [
        (node, *find_root_and_depth(node)) for node in parents
    ]


def test_connected_components_handles_long_path_hub_and_random_edges(spark):
    rng = Random(0)
    edges = list(pairwise(rng.sample(range(200), 200)))
    edges += [(node, 350) for node in range(300, 400)]
    edges += [tuple(rng.sample(range(500, 650), 2)) for _ in range(80)]
    edges += [(b, a) for a, b in edges[:20]]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)

    components_df = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    )
    assert collect_rows(components_df) == sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


def test_page_rank_matches_dense_power_iteration(spark):
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 5, (30, 30)) * (rng.random((30, 30)) < 0.1)
    weights[:, 0], weights[0], weights[:, 20:] = 1, 0, 0
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 30
    )
    scores = np.full(30, 1 / 30)
    for _ in range(4):
        scores = 0.15 / 30 + 0.85 * scores @ transitions

    edges = [
        (source, target, int(weights[source, target]))
        for source, target in np.argwhere(weights).tolist()
    ]
    actual = collect_rows(
        page_rank(
            spark.createDataFrame(edges, "source INT, target INT, weight BIGINT"), 4
        )
    )
    assert [score for _, score, _ in actual] == pytest.approx(scores, rel=1e-12)
    assert [in_weight for *_, in_weight in actual] == weights.sum(axis=0).tolist()
