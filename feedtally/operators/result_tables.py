"""The ten result tables populated for every ten-second batch.

Each table is a view of a mergeable summary of the batch's posts. A backfill aggregates whole batches at
once, while the stream aggregates incrementally and merges the partial results. Both produce the same rows.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.functions.amounts import exact, total
from feedtally.operators import categories, engagement, geo, terms
from feedtally.operators.deliveries import BY_BATCH

Transform = Callable[[DataFrame], DataFrame]

_COUNTER_TABLES = {
    "tweet_types": "type",
    "tweet_languages": "lang",
    "tweet_sources": "source",
    "tweet_metrics": "metric",
}
_TERM_TABLES = {
    "tweet_domains": "domain",
    "tweet_annotations": "annotation",
    "tweet_hashtags": "hashtag",
    "tweet_words": "word",
}
TABLES = (*_COUNTER_TABLES, *_TERM_TABLES, "tweet_popularities", "tweet_geolocations")


@dataclass(frozen=True)
class RowLimits:
    """Per-batch row limits for the top-N tables, applied across all rules."""

    top_terms: int = terms.TOP_TERMS
    top_posts: int = engagement.TOP_POSTS
    points: int = geo.POINTS_PER_BATCH
    drop_piped_names: bool = True


DEFAULT_ROW_LIMITS = RowLimits()


@dataclass(frozen=True)
class Summary:
    """A per-batch aggregation of posts for which ``merge(build(a) + build(b))`` equals ``build(a + b)``."""

    name: str
    build: Transform
    merge: Transform
    tables: Mapping[str, Transform]


def build_summaries(
    tables: Collection[str],
    stop_words: DataFrame | None,
    point_order: Sequence[str],
    limits: RowLimits = DEFAULT_ROW_LIMITS,
) -> list[Summary]:
    """Build the summaries required by ``tables``. ``point_order`` sorts each batch's points before the limit."""
    if not tables or not set(tables) <= set(TABLES):
        raise ValueError(f"expected some of {', '.join(TABLES)}; got {list(tables)}")
    summaries = [
        _term_summary(table, kind, stop_words, limits)
        for table, kind in _TERM_TABLES.items()
        if table in tables
    ]
    if groups := {
        table: group for table, group in _COUNTER_TABLES.items() if table in tables
    }:
        summaries.append(_counter_summary(groups))
    if "tweet_popularities" in tables:
        summaries.append(_popularity_summary(limits))
    if "tweet_geolocations" in tables:
        summaries.append(_point_summary(point_order, limits))
    return summaries


def _sum_by_key(parts: DataFrame, key: Sequence[str]) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in parts.columns if name not in key]
    return parts.groupBy(*key).agg(*sums).select(parts.columns)


def _counter_summary(groups: Mapping[str, str]) -> Summary:
    return Summary(
        "counters",
        build=partial(
            categories.exact_counters, groups=list(groups.values()), by=BY_BATCH
        ),
        merge=partial(_sum_by_key, key=[*BY_BATCH, "rule_id"]),
        tables={
            table: partial(categories.counter_group, group=group, by=BY_BATCH)
            for table, group in groups.items()
        },
    )


def _term_summary(
    table: str, kind: str, stop_words: DataFrame | None, limits: RowLimits
) -> Summary:
    """Build a summary of all term counts, since a term outside every partial top N may rank first overall."""
    select_top = partial(
        terms.top_terms,
        by=BY_BATCH,
        limit=limits.top_terms,
        drop_piped_names=limits.drop_piped_names,
    )
    return Summary(
        f"{kind}s",
        build=partial(terms.name_counts, kind=kind, stop_words=stop_words, by=BY_BATCH),
        merge=partial(_sum_by_key, key=[*BY_BATCH, "name", "rule_id"]),
        tables={table: select_top},
    )


def _popularity_summary(limits: RowLimits) -> Summary:
    select_top = partial(engagement.leading_scores, by=BY_BATCH, limit=limits.top_posts)
    return Summary(
        "scores",
        build=lambda posts: select_top(engagement.popularity_scores(posts, BY_BATCH)),
        merge=select_top,
        tables={"tweet_popularities": engagement.publishable_scores},
    )


def _point_summary(order: Sequence[str], limits: RowLimits) -> Summary:
    select_first = partial(
        geo.first_points, order=order, by=BY_BATCH, limit=limits.points
    )
    return Summary(
        "points",
        build=lambda posts: select_first(geo.points(posts, [*BY_BATCH, *order])),
        merge=select_first,
        tables={"tweet_geolocations": lambda points: points.drop(*order)},
    )


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the ``row_count`` and the ``total`` of all measures per table, batch and rule, to reconcile runs.

    The total is null for the geolocation table, which has no additive measures.
    """

    def select_amounts(name: str, df: DataFrame) -> DataFrame:
        measures = [
            exact(c)
            for c in df.columns
            if c in ("count", "popularity") or c.endswith("_count")
        ]
        amount = sum(measures) if measures else F.lit(None).cast("bigint")
        return df.select(
            F.lit(name).alias("table_name"),
            "batch_start",
            "rule_id",
            amount.alias("amount"),
        )

    return (
        reduce(
            DataFrame.union, (select_amounts(name, df) for name, df in tables.items())
        )
        .groupBy("table_name", "batch_start", "rule_id")
        .agg(F.count("*").alias("row_count"), total("amount").alias("total"))
    )
