"""Counts of post types, languages and client applications, and engagement totals, per rule."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions.amounts import exact, clamp_to_bigint
from feedtally.functions.posts import (
    CLIENTS,
    LANGUAGES,
    OTHER,
    client_bucket,
    has_metrics,
    language_bucket,
    metric,
    post_type,
)
from feedtally.plans.ranking import top_rows
from feedtally.plans.scratch import materialize
from feedtally.schemas import METRICS


def _one_hot(category: Column, values: Sequence[str]) -> dict[str, Column]:
    aliases = {"replied_to": "reply"}
    return {
        f"{aliases.get(value, value)}_count": (category == value).cast("int")
        for value in values
    }


# Per-post increments for each counter group. A post with no data for a group contributes nulls, so a sum is
# null exactly when no post had data for it. This still holds when partial sums are merged.
COUNTER_GROUPS: dict[str, Callable[[], dict[str, Column]]] = {
    "type": lambda: _one_hot(post_type(), ["tweet", "retweet", "quote", "replied_to"]),
    "lang": lambda: _one_hot(language_bucket(), [*LANGUAGES.values(), OTHER]),
    "metric": lambda: {
        name: F.when(has_metrics(), exact(metric(name))) for name in METRICS
    },
    "source": lambda: _one_hot(client_bucket(), [*CLIENTS.values(), OTHER]),
}


def category_counts(posts: DataFrame, category: Column) -> DataFrame:
    """Count posts per ``category`` and rule, in long format. Null categories are excluded."""
    counts = posts.groupBy(category.alias("category"), "rule_id").count()
    return counts.filter(F.col("category").isNotNull())


def rule_counters(
    posts: DataFrame, groups: Sequence[str] = tuple(COUNTER_GROUPS)
) -> DataFrame:
    """Compute each rule's counters in a single aggregation, as columns named ``<group>_<counter>``."""
    return _clamp_counters_to_bigint(exact_counters(posts, groups))


def exact_counters(
    posts: DataFrame, groups: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`rule_counters` without clamping engagement totals, so partial results can be summed."""
    sums = [
        F.sum(increment).alias(f"{group}_{counter}")
        for group in groups
        for counter, increment in COUNTER_GROUPS[group]().items()
    ]
    return posts.groupBy(*by, "rule_id").agg(*sums)


def counter_group(counters: DataFrame, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Select one group of :func:`rule_counters` and strip its prefix, dropping rules with no data for it."""
    prefix = f"{group}_"
    columns = [name for name in counters.columns if name.startswith(prefix)]
    non_null = counters.filter(F.col(columns[0]).isNotNull())
    return _clamp_counters_to_bigint(
        non_null.select(
            *by,
            *(F.col(name).alias(name.removeprefix(prefix)) for name in columns),
            "rule_id",
        )
    )


def _clamp_counters_to_bigint(counters: DataFrame) -> DataFrame:
    decimal_columns = [
        name for name, dtype in counters.dtypes if dtype.startswith("decimal")
    ]
    return counters.withColumns(
        {name: clamp_to_bigint(F.col(name)) for name in decimal_columns}
    )


def metric_totals(posts: DataFrame) -> DataFrame:
    """Return the four engagement totals in long format for each rule that has a post with metrics."""
    totals = counter_group(rule_counters(posts, ["metric"]), "metric")
    return totals.unpivot("rule_id", list(METRICS), "metric", "total").select(
        "metric", "rule_id", "total"
    )


def client_preview(client_counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each batch's first non-zero counts from ``tweet_sources`` rows, ordered by client and rule."""
    clients = [
        F.col(f"{client}_count").alias(client) for client in (*CLIENTS.values(), OTHER)
    ]
    counts = client_counts.unpivot(
        ["batch_start", "rule_id"], clients, "category", "count"
    )
    preview = top_rows(
        counts.filter(F.col("count") > 0),
        ["batch_start"],
        ["category", "rule_id"],
        limit,
    )
    return preview.select("batch_start", "category", "rule_id", "count")


def other_bucket_breakdown(posts: DataFrame) -> DataFrame:
    """Return the raw languages and clients bucketed as ``other``, with each value's share of its bucket."""
    other_values = posts.select(
        "rule_id",
        F.when(language_bucket() == OTHER, F.col("lang")).alias("lang"),
        F.when(client_bucket() == OTHER, F.col("source")).alias("source"),
    )
    counts = materialize(
        other_values.unpivot("rule_id", ["lang", "source"], "field", "raw_value")
        .filter(F.col("raw_value").isNotNull())
        .groupBy("field", "raw_value")
        .agg(F.count("*").alias("posts"), F.count_distinct("rule_id").alias("rules"))
    )
    field_totals = counts.groupBy("field").agg(F.sum("posts").alias("total"))
    return counts.join(F.broadcast(field_totals), "field").select(
        *counts.columns, (F.col("posts") / F.col("total")).alias("share")
    )
