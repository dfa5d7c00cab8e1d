"""Co-occurrence counts for pairs of items within a post."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.plans.joins import fits_broadcast, skew_join
from feedtally.plans.scratch import materialize
from feedtally.plans.spread import repartition_to_cores

# Each row explodes into at most TILE_SIZE^2 pairs.
TILE_SIZE = 64


def pair_counts(
    posts: DataFrame, items: Column, min_posts: int = 1, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return exact counts for the pairs of ``items`` that co-occur in at least ``min_posts`` posts.

    ``items`` is an array of distinct strings. The result has ``item_a`` < ``item_b``, their co-occurrence count
    ``posts``, the per-item counts ``posts_a`` and ``posts_b``, and ``all_posts``, the number of posts with any item.

    Pairs are generated within each post rather than by a self-join, so hot items add no extra work. Identical
    itemsets are exploded once, with a weight. Large itemsets are counted in full, but are pruned and tiled first.
    """
    itemsets = materialize(
        posts.groupBy(F.sort_array(items).alias("items")).agg(
            F.count("*").alias("weight")
        )
    )
    frequent_items = materialize(
        itemsets.select(F.explode("items").alias("item"), "weight")
        .groupBy("item")
        .agg(F.sum("weight").alias("posts"))
        .filter(F.col("posts") >= min_posts)
    )
    can_broadcast = fits_broadcast(frequent_items)

    tiles = itemsets.filter(F.size("items").between(2, tile_size)).select(
        F.col("items").alias("left"), F.col("items").alias("right"), "weight"
    )
    large_itemsets = itemsets.filter(F.size("items") > tile_size)
    if not large_itemsets.isEmpty():
        tiles = tiles.unionByName(
            _build_tiles(
                _remove_rare_items(large_itemsets, frequent_items, can_broadcast),
                tile_size,
            )
        )

    pairs = (
        tiles.select(F.explode("left").alias("item_a"), "right", "weight")
        .select("item_a", F.explode("right").alias("item_b"), "weight")
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("posts"))
        .filter(F.col("posts") >= min_posts)
    )
    for side in "ab":
        item_counts = frequent_items.toDF(f"item_{side}", f"posts_{side}")
        pairs = skew_join(
            pairs if can_broadcast else materialize(pairs),
            item_counts,
            [f"item_{side}"],
            small=can_broadcast,
        )
    return pairs.withColumn(
        "all_posts", itemsets.filter(F.size("items") > 0).agg(F.sum("weight")).scalar()
    )


def _remove_rare_items(
    itemsets: DataFrame, frequent_items: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Prune infrequent items. No frequent pair is lost, since a pair is never more frequent than either item."""
    exploded_items = itemsets.withColumn(
        "list_id", F.sha2(F.to_json("items"), 256)
    ).select("list_id", "weight", F.explode("items").alias("item"))
    return (
        skew_join(
            exploded_items,
            frequent_items.select("item"),
            ["item"],
            "left_semi",
            can_broadcast,
        )
        .groupBy("list_id", "weight")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )


def _build_tiles(itemsets: DataFrame, tile_size: int) -> DataFrame:
    """Split sorted itemsets into blocks and repartition the block pairs across the cluster."""

    def explode_block_starts(start: Column) -> Column:
        return F.explode(F.sequence(start, F.size("items"), F.lit(tile_size)))

    tiles = (
        itemsets.withColumn("left_start", explode_block_starts(F.lit(1)))
        .withColumn("right_start", explode_block_starts(F.col("left_start")))
        .select(
            F.slice("items", "left_start", tile_size).alias("left"),
            F.slice("items", "right_start", tile_size).alias("right"),
            "weight",
        )
    )
    return repartition_to_cores(tiles, "left", "right")
