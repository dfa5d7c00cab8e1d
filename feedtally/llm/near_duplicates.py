"""Near-duplicate document detection using a multi-index Hamming join on MinHash signatures.

Documents that share an index bucket and have close signatures are candidates. Candidates are linked if their full
shingle sets meet the similarity threshold. One group may hold a third of a corpus, so the full set of pairs is
never materialized:

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. Each bucket member is compared with the bucket's leader (minimum ID). This is linear and connects most groups.
3. In buckets that still span several groups, all cross-group pairs are compared in tiles of bounded size.
   Pairs within a group are skipped because they are already connected.

In column names, "host" is the reference side of a comparison and "guest" is the query side.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.llm.hashing import sizes_to_bounds
from feedtally.llm.minhash import MultiIndex, shingle_sets
from feedtally.llm.near_links import confirm_links
from feedtally.llm.tasks import Batches, map_batches, text_bytes, iter_text_slices
from feedtally.plans.graphs import connected_components
from feedtally.plans.joins import broadcast_if_small
from feedtally.plans.names import named, unique_column_name
from feedtally.plans.scratch import materialize_to_parquet

# Target number of bucket members on each side of a comparison tile.
TILE_SIDE = 1_000

# Approximate limits on the number of shingles and documents in a block of reference documents.
BLOCK_SHINGLES = 150_000
BLOCK_DOCUMENTS = 150

_ENTRIES_PER_TASK = 1_000_000
_TILE_ROWS_PER_TASK = 20_000
_GUESTS_AT_ONCE = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: at least ``min_percent`` Jaccard similarity over ``shingle_words``-word shingles."""

    shingle_words: int = 5
    min_percent: int = 75
    index: MultiIndex = MultiIndex()

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance between the signatures of a candidate pair."""
        return self.index.plausible_distance(self.min_percent / 100)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum ID) and ``kept`` for each row.

    Text is split on whitespace and ASCII letters are lowercased. There are no false positive links. The threshold
    is inclusive. With the default index, the false negative rate is about one in a million at the threshold and
    far lower for more similar pairs.

    Text that is null or has no words is never linked. Rows that share an ID are treated as versions of one
    document, which gets the links of all its versions. Rows with a null ID are not compared, and are kept with a
    null component. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), text_bytes())
    signatures = materialize_to_parquet(_compute_signatures(texts, similarity))
    comparable = signatures.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    representatives = materialize_to_parquet(
        comparable.groupBy("digest", "n_shingles", "signature").agg(
            F.min("id").alias("id")
        )
    )
    exact_links = (
        comparable.select("digest", F.col("id").alias("a"))
        .join(representatives, "digest")
        .select("a", "id")
    )

    links = exact_links.toDF("a", "b").union(
        _find_near_duplicate_links(representatives.drop("digest"), texts, similarity)
    )
    grouped = signatures.join(
        connected_components(links).toDF("id", "component"), "id", "left"
    )
    component = F.coalesce("component", "id")
    return grouped.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row per near-duplicate group: the minimum ID, with ties broken by ascending text."""
    groups = group_near_duplicates(docs, similarity)
    duplicates = (
        groups.groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    duplicates = materialize_to_parquet(duplicates.drop("count").dropna())
    columns = [named(name) for name in docs.columns]
    unique_docs = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).select(columns)
    multi_version_ids = duplicates.filter("kept").select("doc_id")
    if multi_version_ids.isEmpty():
        return unique_docs
    version_col = unique_column_name(docs, "version")
    versions = docs.join(broadcast_if_small(multi_version_ids), "doc_id", "left_semi")
    versions = versions.withColumn(
        version_col, F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    return unique_docs.union(versions.filter(F.col(version_col) == 1).select(columns))


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the size, 128-bit ``digest`` and ``signature`` of each shingle set. Empty sets get empty signatures."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch, batch_texts in iter_text_slices(batches):
            sets = shingle_sets(batch_texts, similarity.shingle_words)
            chunks = similarity.index.signatures(
                [shingles for shingles in sets if len(shingles)]
            ).ravel()
            offsets = sizes_to_bounds(
                similarity.index.chunks if len(shingles) else 0 for shingles in sets
            )
            columns = {
                "id": batch["id"],
                "n_shingles": list(map(len, sets)),
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "signature": pa.ListArray.from_arrays(offsets, chunks),
            }
            yield pa.record_batch(columns)

    return map_batches(
        texts,
        sketch_batches,
        "id long, n_shingles long, digest binary, signature array<long>",
    )


def _find_near_duplicate_links(
    signatures: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return links connecting the near-duplicates among distinct sets (``id``, ``n_shingles``, ``signature``).

    Each aggregate is materialized before it is joined back, so adaptive query execution can split skewed keys.
    """
    members = materialize_to_parquet(_bucket_members(signatures, similarity.index))
    pairs = materialize_to_parquet(
        members.groupBy("id", "leader").agg(F.max("size").alias("size"))
    )
    candidate_ids = materialize_to_parquet(
        pairs.select(F.explode(F.array("id", "leader")).alias("id")).distinct()
    )
    candidate_ids = broadcast_if_small(candidate_ids)
    signatures = materialize_to_parquet(
        signatures.join(candidate_ids, "id", "left_semi")
    )
    texts = materialize_to_parquet(
        texts.join(candidate_ids, "id", "left_semi").distinct()
    )

    def verify_candidates(
        assignments: DataFrame, grouped_texts: DataFrame
    ) -> DataFrame:
        return confirm_links(
            assignments, grouped_texts, similarity.shingle_words, similarity.min_percent
        )

    leader_matches = materialize_to_parquet(
        _match_bucket_leaders(pairs, signatures, similarity)
    )
    blocks = materialize_to_parquet(_blocks(signatures, leader_matches))
    block_pairs = leader_matches.join(blocks.toDF("leader", "block"), "leader")
    assignments = block_pairs.select(
        "block",
        F.stack(F.lit(2), "leader", F.lit(True), "id", F.lit(False)).alias(
            "id", "is_host"
        ),
    )
    groups = connected_components(
        verify_candidates(assignments, texts.withColumn("group", F.col("id")))
    ).toDF("id", "group")

    grouped_docs = signatures.join(blocks, "id").join(groups, "id", "left")
    grouped_docs = materialize_to_parquet(
        grouped_docs.select(
            "id", "signature", "block", F.coalesce("group", "id").alias("group")
        )
    )
    # Leaders have already been compared with their whole bucket, so only pairs of non-leaders remain.
    has_member_pairs = F.col("size") > 1
    group_counts = materialize_to_parquet(
        _count_bucket_groups(
            members.filter(has_member_pairs),
            pairs.filter(has_member_pairs),
            grouped_docs,
        )
    )
    pools, pool_members = _build_candidate_pools(
        members.filter(has_member_pairs).select("bucket", "id"),
        group_counts,
        grouped_docs,
    )
    assignments = _find_cross_group_candidates(
        pools, pool_members, similarity.max_distance
    )
    return groups.union(
        verify_candidates(
            assignments, texts.join(grouped_docs.select("id", "group").distinct(), "id")
        )
    )


def _bucket_members(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Return ``bucket``, ``id``, ``leader`` and ``size`` (the bucket's non-leader count) for each non-leader."""
    n_tasks = math.ceil(signatures.count() * index.size / _ENTRIES_PER_TASK)
    entries = index.entries(
        signatures.repartition(
            max(n_tasks, signatures.sparkSession.sparkContext.defaultParallelism), "id"
        )
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("leader"), (F.count("*") - 1).alias("size")
    )
    shared_buckets = materialize_to_parquet(buckets.filter(F.col("size") > 0))
    return entries.join(shared_buckets, "bucket").filter(F.col("id") != F.col("leader"))


def _match_bucket_leaders(
    pairs: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``id``, ``leader``) pairs whose signatures are within the maximum Hamming distance."""
    leaders = signatures.select("id", "signature").toDF("leader", "leader_signature")
    pairs = pairs.join(leaders, "leader").join(signatures, "id")
    distance = similarity.index.distance(F.col("signature"), F.col("leader_signature"))
    return pairs.filter(distance <= similarity.max_distance).select("id", "leader")


def _blocks(signatures: DataFrame, leader_matches: DataFrame) -> DataFrame:
    """Assign each ``id`` to a ``block``.

    Documents with the same minimum matching leader are hashed into as few blocks as the size limits allow.
    """
    sizes = signatures.groupBy("id").agg(F.sum("n_shingles").alias("n_shingles"))
    blocking_keys = sizes.join(
        leader_matches.groupBy("id").agg(F.min("leader").alias("home")), "id", "left"
    )
    blocking_keys = blocking_keys.withColumn("home", F.coalesce("home", "id"))
    block_fraction = F.greatest(
        F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_DOCUMENTS)
    )
    block_counts = materialize_to_parquet(
        blocking_keys.groupBy("home").agg(F.ceil(F.sum(block_fraction)).alias("blocks"))
    )
    return blocking_keys.join(block_counts, "home").select(
        "id", F.xxhash64("home", _hash_partition_id("blocks")).alias("block")
    )


def _hash_partition_id(partition_count_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), partition_count_col)


def _count_bucket_groups(
    members: DataFrame, pairs: DataFrame, grouped_docs: DataFrame
) -> DataFrame:
    """Count members per ``bucket`` and ``group``, for buckets with a member outside the leader's group.

    Only members outside the leader's group are joined and counted; the rest are derived by subtraction. A dense
    group therefore costs one row per (document, leader) rather than one per (document, bucket).
    """
    groups = grouped_docs.select("id", "group")
    pairs = (
        pairs.select("id", "leader")
        .join(groups.toDF("leader", "leading"), "leader")
        .join(groups, "id")
    )
    cross_group_pairs = materialize_to_parquet(
        pairs.filter(F.col("group") != F.col("leading")).distinct()
    )
    cross_group_members = members.join(
        broadcast_if_small(cross_group_pairs), ["id", "leader"]
    )
    other_group_counts = materialize_to_parquet(
        cross_group_members.groupBy("bucket", "size", "leading", "group").count()
    )
    leader_group_counts = other_group_counts.groupBy("bucket", "leading").agg(
        (F.max("size") - F.sum("count")).alias("count")
    )
    return other_group_counts.select("bucket", "group", "count").union(
        leader_group_counts.filter(F.col("count") > 0)
    )


def _build_candidate_pools(
    members: DataFrame, group_counts: DataFrame, grouped_docs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the pools (``pool``, ``largest`` group, ``hosts`` and ``guests`` counts) and their member rows.

    A pool is a bucket that spans several groups. All members are references (hosts), and those outside the largest
    group are also queries (guests). A dense group would repeat the same comparisons in each of its buckets, so
    buckets with the same largest group are merged into one pool of their full groups when that takes fewer
    comparisons.
    """
    largest_group = F.max_by("group", F.struct("count", "group")).alias("largest")
    n_references = F.sum("count").alias("hosts")
    buckets = group_counts.groupBy("bucket").agg(
        largest_group, n_references, (F.sum("count") - F.max("count")).alias("guests")
    )
    buckets = materialize_to_parquet(buckets.filter(F.col("guests") > 0))
    group_pairs = (
        group_counts.join(buckets, "bucket").select("largest", "group").distinct()
    )
    group_pairs = materialize_to_parquet(
        group_pairs.join(grouped_docs.groupBy("group").count(), "group").withColumn(
            "pool", F.xxhash64("largest")
        )
    )

    n_queries = F.sum(F.when(F.col("group") != F.col("largest"), F.col("count"))).alias(
        "guests"
    )
    n_comparisons = F.col("hosts").cast("double") * F.col("guests")
    unmerged_costs = buckets.groupBy("largest").agg(F.sum(n_comparisons).alias("apart"))
    merged_pools = (
        group_pairs.groupBy("pool", "largest")
        .agg(n_references, n_queries)
        .join(unmerged_costs, "largest")
    )
    merged_pools = merged_pools.filter(n_comparisons < F.col("apart")).drop("apart")
    unmerged_pools = buckets.join(
        merged_pools, "largest", "left_anti"
    ).withColumnRenamed("bucket", "pool")
    pools = materialize_to_parquet(merged_pools.unionByName(unmerged_pools))

    unmerged_members = (
        members.withColumnRenamed("bucket", "pool")
        .join(pools, "pool")
        .join(grouped_docs, "id")
    )
    merged_members = (
        group_pairs.select("pool", "group")
        .join(pools, "pool")
        .join(grouped_docs, "group")
    )
    return pools, unmerged_members.unionByName(merged_members)


def _find_cross_group_candidates(
    pools: DataFrame, members: DataFrame, max_distance: int
) -> DataFrame:
    """Return block assignments that co-locate each pool's cross-group pairs within ``max_distance``.

    A tile pairs one partition of the references with one partition of the queries, so comparing a very large
    group with a few other documents is linear in the group's size.
    """
    grid_dims = {
        "rows": F.ceil(F.col("hosts") / TILE_SIDE),
        "columns": F.ceil(F.col("guests") / TILE_SIDE),
    }
    n_tiled_records = F.col("hosts") * F.col("columns") + F.col("guests") * F.col(
        "rows"
    )
    n_tasks = math.ceil(
        (pools.withColumns(grid_dims).agg(F.sum(n_tiled_records)).first()[0] or 1)
        / _TILE_ROWS_PER_TASK
    )

    n_rows = F.col("rows")
    n_cols = F.col("columns")
    is_query = F.col("group") != F.col("largest")
    reference_tiles = F.sequence(
        _hash_partition_id("rows") * n_cols,
        (_hash_partition_id("rows") + 1) * n_cols - 1,
    )
    query_tiles = F.sequence(_hash_partition_id("columns"), n_rows * n_cols - 1, n_cols)
    tile_id = F.explode(
        F.when(is_query, F.array_union(reference_tiles, query_tiles)).otherwise(
            reference_tiles
        )
    )
    tiled = members.withColumns(grid_dims).withColumn("tile", tile_id)
    tiled = tiled.select(
        F.xxhash64("pool", "tile").alias("tile"),
        (F.floor(F.col("tile") / n_cols) == _hash_partition_id("rows")).alias(
            "is_host"
        ),
        (is_query & (F.col("tile") % n_cols == _hash_partition_id("columns"))).alias(
            "is_guest"
        ),
        *("id", "group", "block", "signature"),
    )

    def find_candidates(tiles: pa.Table) -> pa.Table:
        return _find_tile_candidates(tiles, max_distance)

    by_task = (
        tiled.withColumn("task", F.pmod("tile", F.lit(n_tasks)))
        .repartition(n_tasks, "task")
        .groupBy("task")
    )
    return by_task.applyInArrow(find_candidates, "block long, id long, is_host boolean")


def _find_tile_candidates(tiles: pa.Table, max_distance: int) -> pa.Table:
    """Compare each tile's query and reference signatures and return block assignments for the candidates.

    A query is assigned to a block once, however many of the block's references it matches.
    """
    tiles = tiles.sort_by("tile")
    tile_ids, is_reference, is_query, ids, groups, blocks = (
        tiles[name].to_numpy()
        for name in ("tile", "is_host", "is_guest", "id", "group", "block")
    )
    signatures = (
        tiles["signature"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint8)
        .reshape(len(tiles), -1)
    )
    assignments: set[tuple[int, int, bool]] = set()
    for start, stop in pairwise(
        [
            0,
            *(np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1).tolist(),
            len(tile_ids),
        ]
    ):
        references = start + np.flatnonzero(is_reference[start:stop])
        all_queries = start + np.flatnonzero(is_query[start:stop])
        for offset in range(0, len(all_queries), _GUESTS_AT_ONCE):
            queries = all_queries[offset : offset + _GUESTS_AT_ONCE]
            distances = np.bitwise_count(
                (signatures[queries, None] != signatures[references]).view(np.uint64)
            ).sum(axis=2)
            is_candidate = (distances <= max_distance) & (
                groups[queries, None] != groups[references]
            )
            matched_refs = references[is_candidate.any(axis=0)]
            assignments.update(
                (block, ref_id, True)
                for block, ref_id in zip(
                    blocks[matched_refs].tolist(), ids[matched_refs].tolist()
                )
            )
            for block in set(blocks[matched_refs].tolist()):
                matched_queries = queries[
                    is_candidate[:, blocks[references] == block].any(axis=1)
                ]
                assignments.update(
                    (block, query_id, False)
                    for query_id in ids[matched_queries].tolist()
                )
    assignment_type = pa.struct(
        {"block": pa.int64(), "id": pa.int64(), "is_host": pa.bool_()}
    )
    return pa.Table.from_struct_array(pa.array(list(assignments), assignment_type))
