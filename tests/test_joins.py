"""Tests that skew joins and pair counts match naive implementations and distribute hot-key rows across tasks."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from feedtally.plans import joins
from feedtally.plans.pairs import pair_counts
from tests.compare import collect_rows

FACTS = 6_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share one hot key and another third have a null key."""
    return spark.range(FACTS).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )


@pytest.fixture
def values(spark):
    return spark.range(FACTS).selectExpr("id div 2 AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(facts, values, as_if_huge, how):
    assert collect_rows(joins.skew_join(facts, values, ["key"], how)) == collect_rows(
        facts.join(values, "key", how)
    )


def test_skew_join_spreads_hot_and_null_keys_across_partitions(
    facts, values, as_if_huge, configure, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 50)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    joined_df = joins.skew_join(facts, values.dropDuplicates(["key"]), ["key"], "left")
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == FACTS
    assert max(partition_sizes.values()) < FACTS / 5


def test_hot_key_count_is_bounded_by_shard_size(facts, as_if_huge, monkeypatch):
    monkeypatch.setattr(joins, "MAX_FULL_SHARDS", 10)
    skewed_df = facts.withColumn("key", F.col("key") % 100).dropna()
    shard_counts_df = (
        joins._HotKeySalter(skewed_df, ["key"])
        .split(skewed_df)
        .drop("id")
        .distinct()
        .groupBy("key")
        .count()
    )
    assert collect_rows(shard_counts_df.filter("count > 1")) == [(0, 6)]


@pytest.mark.parametrize(
    ("threshold", "fits"),
    [("-1", False), ("2000000b", False), ("3MB", True), ("1g", True)],
)
def test_fits_broadcast_uses_byte_size_not_row_count(spark, configure, threshold, fits):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert joins.fits_broadcast(spark.range(1_000))
    assert (
        joins.fits_broadcast(
            spark.range(2).selectExpr("repeat(string(id), 1000000) AS text")
        )
        == fits
    )


@pytest.mark.parametrize(("min_posts", "tile_size"), [(1, 64), (1, 3), (3, 3)])
def test_pair_counts_are_exact_for_any_tile_size(spark, min_posts, tile_size):
    rng = Random(0)
    items = [f"item{i}" for i in range(25)]
    item_lists = [rng.sample(items, rng.randint(0, 9)) for _ in range(40)] + [
        ["a", "b"]
    ] * 20
    item_lists.append([*items, *(f"rare{i}" for i in range(10))])
    item_counts = Counter(item for names in item_lists for item in names)
    cooccurrence_counts = Counter(
        pair for names in item_lists for pair in combinations(sorted(names), 2)
    )

    posts_df = spark.createDataFrame(
        [(names,) for names in [*item_lists, None]], "names ARRAY<STRING>"
    )
    pairs_df = pair_counts(posts_df, F.col("names"), min_posts, tile_size)
    assert collect_rows(
        pairs_df, "item_a", "item_b", "posts", "posts_a", "posts_b", "all_posts"
    ) == sorted(
        (a, b, count, item_counts[a], item_counts[b], sum(map(bool, item_lists)))
        for (a, b), count in cooccurrence_counts.items()
        if count >= min_posts
    )
