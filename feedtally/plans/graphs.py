"""Iterative graph algorithms on DataFrames.

Every iteration ends in a reliable checkpoint, which truncates lineage and limits recomputation after an executor
failure to one iteration. Joins use the skew handling in :mod:`feedtally.plans.joins`, since high-degree nodes and
giant components are common in social graphs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.plans.joins import fits_broadcast, skew_join, repeated_lookup
from feedtally.plans.scratch import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve each node in ``edges`` (``node``, ``parent``; one row per node) to its root, the ancestor with no parent.

    Returns ``node``, ``root`` and ``depth``; the last two are null if the path leads into a cycle.

    Uses pointer jumping: each iteration doubles the distance covered by unresolved paths, so depth d takes
    log2(d) iterations, and only unresolved paths are rewritten. If any unresolved path had a root, at least
    one would be close enough to reach it, so when an iteration resolves none, the rest lead into cycles.
    """
    unresolved = materialize(
        edges.select(
            "node",
            F.col("parent").alias("root"),
            F.lit(1).cast("bigint").alias("depth"),
            F.lit(False).alias("closed"),
        )
    )
    can_broadcast = fits_broadcast(unresolved)
    resolved = unresolved.limit(0)
    while True:
        ancestors = unresolved.union(resolved).toDF(
            "root", "next_root", "next_depth", "next_closed"
        )
        extended_paths = materialize(
            skew_join(unresolved, ancestors, ["root"], "left", can_broadcast).select(
                "node",
                F.coalesce("next_root", "root").alias("root"),
                (F.col("depth") + F.coalesce("next_depth", F.lit(0))).alias("depth"),
                F.coalesce("next_closed", F.lit(True)).alias("closed"),
            )
        )
        resolved = resolved.union(extended_paths.filter("closed"))
        unresolved = extended_paths.filter(~F.col("closed"))
        resolved_count, path_count = extended_paths.agg(
            F.count_if("closed"), F.count("*")
        ).first()
        if resolved_count in (0, path_count):
            rootless_nodes = unresolved.select("node")
            return resolved.drop("closed").unionByName(
                rootless_nodes, allowMissingColumns=True
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (a, b) with its ``component``, the smallest reachable node id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until every component is a star. This takes at most O(log^2 n) iterations regardless
    of graph diameter, and the number of edges never grows.
    """
    edges = materialize(
        edges.filter(F.col("a") != F.col("b"))
        .select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("neighbour")
        )
        .distinct()
    )
    can_broadcast = fits_broadcast(_symmetrize_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges, can_broadcast))
        edges = materialize(_small_star(edges, can_broadcast))
    centres = edges.select("neighbour").distinct().select("neighbour", "neighbour")
    return edges.union(centres).toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node's smaller neighbours. Edges always point from the larger id to the smaller."""
    return edges.groupBy("node").agg(F.min("neighbour").alias("least"))


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).toDF("neighbour", "least")
    joined = skew_join(edges, min_neighbours, ["neighbour"], "left", can_broadcast)
    return joined.select(
        "node", F.coalesce("least", "neighbour").alias("neighbour")
    ).distinct()


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("neighbour") == F.col("least"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    joined = skew_join(edges, _min_neighbours(edges), ["node"], small=can_broadcast)
    return joined.select(
        source_node.alias("node"), F.col("least").alias("neighbour")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has exactly one edge."""
    endpoints = edges.select("node", F.lit(True).alias("greater")).union(
        edges.select("neighbour", F.lit(False))
    )
    is_inner = F.bool_or("greater") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over materialized ``edges`` (``source``, ``target``, ``weight``).

    Returns ``node``, ``score`` and ``in_weight``. Scores start uniform and sum to 1. Dangling nodes (those
    without outgoing edges) distribute their score uniformly across all nodes.

    A score is a uniform base score plus the contributions from incoming edges. The base score's contributions
    are precomputed up to a scale factor, so iterations only visit edges whose source has incoming edges.
    In a social graph, this skips most edges.
    """
    out_weights = edges.select(
        F.col("source").alias("node"),
        F.col("weight").alias("out"),
        F.lit(0).alias("in"),
    )
    nodes = materialize(
        out_weights.union(edges.select("target", F.lit(0), "weight"))
        .groupBy("node")
        .agg(F.sum("out").alias("out_weight"), F.sum("in").alias("in_weight"))
    )
    node_count = max(nodes.count(), 1)
    transitions = materialize(
        skew_join(edges.withColumnRenamed("source", "node"), nodes, ["node"]).select(
            "node",
            "target",
            "in_weight",
            (damping * F.col("weight") / F.col("out_weight")).alias("share"),
        )
    )
    inflows = materialize(
        transitions.groupBy(F.col("target").alias("node")).agg(
            F.sum("share").alias("inflow")
        )
    )

    base_score = 1 / node_count
    contributions = inflows.toDF("node", "received").limit(0)
    active_edges = transitions.filter(F.col("in_weight") > 0).drop("in_weight")
    with repeated_lookup(
        active_edges, ["node"], small=fits_broadcast(inflows)
    ) as join_edges:
        for _ in range(iterations):
            contributions = materialize(
                inflows.select("node", (base_score * F.col("inflow")).alias("received"))
                .union(
                    join_edges(contributions).select(
                        "target", F.col("received") * F.col("share")
                    )
                )
                .groupBy("node")
                .agg(F.sum("received").alias("received"))
            )
            # Uniformly redistribute the rank mass that was not propagated along edges.
            base_score = (
                1 - (contributions.agg(F.sum("received")).first()[0] or 0)
            ) / node_count
    score = (F.zeroifnull("received") + base_score).alias("score")
    return nodes.join(contributions, "node", "left").select("node", score, "in_weight")
