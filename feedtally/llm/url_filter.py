"""URL filtering by explicit rules, falling back to the host's reputation in the link graph.

Trust propagates forward along links from trusted hosts, as in TrustRank (Gyongyi, Garcia-Molina and Pedersen, 2004).
Distrust propagates backward from blocked hosts (Krishnan and Raj, 2006), since a host controls its outbound
links but not its inbound ones. Both are personalized PageRank and are computed in the same loop.

A seed's distrust is divided among all hosts that link to it, so a large link farm dilutes it. The loop therefore
also computes each host's exposure: the damped mean over its link targets, independent of their in-degree.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.llm.columns import ascii_lower, text_or_empty
from feedtally.plans.joins import fits_broadcast, skew_join, repeated_lookup
from feedtally.plans.scratch import materialize, materialize_to_parquet

ALLOW, BLOCK = "allow", "block"
_EXPOSURE = "exposure"

# Hostname keywords that indicate gambling, adult, drug, spam and tracking sites.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Reputation propagation parameters and the blocking threshold.

    Every seed has unit weight. A host is blocked if its distrust exceeds its trust, and its distrust or its
    exposure reaches ``min_distrust``. A doorway's exposure does not depend on how many others link to the blocked host.
    """

    damping: float = 0.85
    iterations: int = 20
    min_distrust: float = 0.01


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    seeds: DataFrame | None = None,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust``, ``distrust`` and ``exposure`` to pages
    (``url``, ``html``).

    The longest matching rule sets the verdict, with ties going to the first; if none matches, host reputation is
    used. Seed hosts come from, in order of precedence: ``seeds`` (``host``, ``verdict``; any size), hostnames that
    contain one of ``blocked_words`` (blocked), and hosts where the rules give over half the pages the same verdict.

    A URL that is null or has no ``://`` has an empty host and path and no reputation, and is allowed. Null HTML has
    no links. Long pages are not truncated. Duplicate rows are each counted and get identical results, and empty input
    returns no rows. Other columns are preserved unless an output column has the same name.
    """
    url = text_or_empty("url")
    host, path = ascii_lower(
        F.regexp_extract(url, "://([^/?#]*)", 1)
    ), F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
    parsed = pages.drop("trust", "distrust", "exposure").withColumns(
        {"host": host, "path": path}
    )
    with_rules = parsed.withColumns(_rule_columns(rules))

    with_host = with_rules.filter(F.col("host") != "")
    majority_verdicts = (
        F.when(2 * F.count_if(F.col("verdict") == v) > F.count("*"), v)
        for v in (ALLOW, BLOCK)
    )
    hosts = materialize_to_parquet(
        with_host.groupBy("host").agg(F.coalesce(*majority_verdicts).alias("verdict"))
    )
    edges = materialize_to_parquet(
        extract_host_links(with_host).union(_build_site_edges(hosts)).distinct()
    )
    scores = materialize_to_parquet(
        propagate_reputation(
            edges,
            _select_seed_hosts(hosts, edges, blocked_words, seeds),
            propagation,
            with_exposure=True,
        )
    )

    scored = skew_join(with_rules, scores, ["host"], "left", deal_by=["url"])
    scored = scored.withColumns(
        {name: F.zeroifnull(name) for name in ("trust", "distrust", "exposure")}
    )
    meets_threshold = F.greatest("distrust", "exposure") >= propagation.min_distrust
    is_distrusted = meets_threshold & (F.col("distrust") > F.col("trust"))
    return scored.withColumn(
        "verdict", F.coalesce("verdict", F.when(is_distrusted, BLOCK), F.lit(ALLOW))
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return a (``source``, ``target``) edge for each external host that a page (``host``, ``html``) links to."""
    targets = F.array_distinct(
        F.regexp_extract_all(text_or_empty("html"), F.lit(_LINKED_HOST_PATTERN), 1)
    )
    links = pages.select(
        F.col("host").alias("source"), F.explode(targets).alias("target")
    )
    return links.withColumn("target", ascii_lower(F.col("target"))).filter(
        F.col("source") != F.col("target")
    )


def propagate_reputation(
    edges: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
    with_exposure: bool = False,
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and optionally ``exposure`` for each ``host`` reachable from the seeds.

    ``seeds`` has ``host`` and ``verdict`` columns. ``edges`` (``source``, ``target``) must be materialized and
    deduplicated. A host divides its score evenly among its neighbours; dangling hosts propagate nothing.
    High-degree hosts are split across tasks to handle skew.
    """
    forward = edges.select(
        F.lit(ALLOW).alias("verdict"),
        F.col("source").alias("host"),
        F.col("target").alias("to"),
    )
    links = forward.union(edges.select(F.lit(BLOCK), "target", "source"))
    keys = ["verdict", "host"]
    weights = materialize_to_parquet(
        links.groupBy(keys).agg((propagation.damping / F.count("*")).alias("share"))
    )
    links = materialize_to_parquet(skew_join(links, weights, keys))
    seeds = seeds.select(keys)
    score_names = {ALLOW: "trust", BLOCK: "distrust"}
    if with_exposure:
        # Exposure propagates backward like distrust, but each link is normalized by its source's out-degree.
        links = links.union(
            links.filter(F.col("verdict") == ALLOW).select(
                F.lit(_EXPOSURE), "to", "host", "share"
            )
        )
        seeds = seeds.union(
            seeds.filter(F.col("verdict") == BLOCK).select(F.lit(_EXPOSURE), "host")
        )
        score_names[_EXPOSURE] = "exposure"
    scores = restart = materialize_to_parquet(
        seeds.select(*keys, F.lit(1 - propagation.damping).alias("score"))
    )

    if not links.isEmpty():
        reachable = restart.union(links.select("verdict", "to", F.lit(0.0)).distinct())
        with repeated_lookup(
            links, keys, small=fits_broadcast(reachable)
        ) as join_links:
            for _ in range(propagation.iterations):
                contributions = join_links(scores).select(
                    "verdict", "to", F.col("score") * F.col("share")
                )
                scores = materialize(
                    restart.union(contributions)
                    .groupBy(keys)
                    .agg(F.sum("score").alias("score"))
                )

    def sum_scores(verdict: str) -> Column:
        return F.sum(F.when(F.col("verdict") == verdict, F.col("score")).otherwise(0.0))

    return scores.groupBy("host").agg(
        *(sum_scores(verdict).alias(name) for verdict, name in score_names.items())
    )


def _rule_columns(rules: Sequence[Rule]) -> dict[str, Column]:
    """Build ``rule`` and ``verdict`` from the longest rule matching ``host`` and ``path``; null if none matches."""
    host = F.col("host")
    null_string = F.lit(None).cast("string")
    names, verdicts = [], []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
            "path"
        ).startswith(rule.path)
        names.append(F.when(is_match, rule.host + rule.path))
        verdicts.append(F.when(is_match, rule.verdict))
    return {
        "rule": F.coalesce(*names, null_string),
        "verdict": F.coalesce(*verdicts, null_string),
    }


def _build_site_edges(hosts: DataFrame) -> DataFrame:
    """Build bidirectional edges between a subdomain and its parent if both serve pages, treating them as one site."""
    children = hosts.select(
        F.col("host").alias("child"),
        F.regexp_extract("host", r"^[^.]*\.(.+)", 1).alias("host"),
    )
    pairs = skew_join(children, hosts.select("host"), ["host"], "left_semi")
    return pairs.select("child", "host").union(pairs.select("host", "child"))


def _select_seed_hosts(
    hosts: DataFrame,
    edges: DataFrame,
    blocked_words: Sequence[str],
    explicit_seeds: DataFrame | None,
) -> DataFrame:
    """Return the highest-priority verdict for each seed host. Block wins if ``explicit_seeds`` lists both verdicts."""
    candidates = hosts.select("host", F.lit(0).alias("strength"), "verdict")
    if blocked_words:
        has_blocked_word = F.col("host").rlike(
            f"(?<![a-z])(?:{'|'.join(map(re.escape, blocked_words))})(?![a-z])"
        )
        blocked_hosts = (
            hosts.select("host").union(edges.select("target")).filter(has_blocked_word)
        )
        candidates = candidates.union(
            blocked_hosts.select("host", F.lit(1), F.lit(BLOCK))
        )
    if explicit_seeds is not None:
        candidates = candidates.union(
            explicit_seeds.select(ascii_lower(F.col("host")), F.lit(2), "verdict")
        )
    valid_candidates = candidates.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    )
    return valid_candidates.groupBy("host").agg(
        F.max(F.struct("strength", "verdict"))["verdict"].alias("verdict")
    )
