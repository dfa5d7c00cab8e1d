"""Tests for near-duplicate grouping against an all-pairs comparison, and for the multi-index recall guarantee."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedtally.llm import near_duplicates, near_links, queries
from feedtally.llm.minhash import MultiIndex, shingle_sets
from feedtally.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.compare import collect_rows
from tests.llm.corpus import (
    replace_words,
    ascii_lower,
    generate_text,
    ngrams,
    split_on_whitespace,
)


def brute_force_groups(texts):
    words_by_doc = {
        doc_id: split_on_whitespace(ascii_lower(text)) for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: set(ngrams(words, min(len(words), 5))) if words else set()
        for doc_id, words in words_by_doc.items()
    }
    group_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted([group_ids[a], group_ids[b]])
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), group_id, group_id == doc_id)
        for doc_id, group_id in group_ids.items()
    )


def test_groups_match_brute_force(spark, folder, texts):
    assert collect_rows(
        queries.near_duplicate_groups(spark, folder)
    ) == brute_force_groups(texts)


def test_groups_match_brute_force_with_many_pairs_near_threshold(
    documents, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 16)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(near_links, "GUESTS_PER_SITTING", 20)
    rng = random.Random(3)
    original = generate_text(1, 120)
    near_misses = [
        replace_words(original, *rng.sample(range(5, 115, 5), 4), mark=f"s{n}")
        for n in range(60)
    ]
    near_miss_variants = [
        replace_words(
            near_misses[n], *rng.sample(range(120), rng.randint(3, 4)), mark=f"p{n}"
        )
        for n in range(60)
    ]
    close_variants = [
        replace_words(original, rng.randrange(120), mark=f"f{n}") for n in range(100)
    ]
    at_threshold = [
        " ".join(generate_text(seed, 104).split()[:end])
        for seed in range(10, 30)
        for end in (104, 79 - seed % 2)
    ]
    texts = near_misses + near_miss_variants + close_variants + at_threshold
    rng.shuffle(texts)
    assert collect_rows(group_near_duplicates(documents(*texts))) == brute_force_groups(
        dict(enumerate(texts))
    )


def test_groups_near_duplicates_when_all_bucket_leaders_are_dissimilar(documents):
    index = MultiIndex(chunks=1, chunk_values=1, chunk_errors=0)
    texts = [
        replace_words(generate_text(1, 400), *range(n % 7, 400, 30), mark=f"s{n}")
        for n in range(40)
    ]
    texts += [f"{text} more" for text in texts]
    signatures = index.signatures(shingle_sets([text.encode() for text in texts], 5))[
        :, 0
    ]
    assert list(signatures[:40]) == list(signatures[40:]) and len(set(signatures)) < 30
    grouped = group_near_duplicates(
        documents(*texts), near_duplicates.SimilarityConfig(index=index)
    )
    assert collect_rows(grouped, "doc_id", "component_id") == [
        (doc_id, doc_id % 40) for doc_id in range(80)
    ]


def test_counts_group_members_in_buckets_with_multiple_groups(spark):
    buckets = {
        1: [10, 11, 12],
        2: [10, 11, 12, 20],
        3: [10, 20, 21, 30],
        4: [11, 12, 21],
    }
    rows = [
        (bucket, member, leader, len(rest))
        for bucket, (leader, *rest) in buckets.items()
        for member in rest
    ]
    members = spark.createDataFrame(
        rows, "bucket long, id long, leader long, size long"
    ).coalesce(1)
    # Document 20 has two versions.
    assignments = spark.createDataFrame(
        [(n, n - n % 10) for n in (10, 11, 12, 20, 20, 21, 30)], "id long, group long"
    )
    group_counts = near_duplicates._count_bucket_groups(
        members, members.select("id", "leader").distinct(), assignments.coalesce(1)
    )
    assert collect_rows(group_counts) == [
        (2, 10, 2),
        (2, 20, 1),
        (3, 20, 2),
        (3, 30, 1),
        (4, 10, 1),
        (4, 20, 1),
    ]


def test_merges_group_buckets_into_one_pool_only_when_it_saves_comparisons(spark):
    overlapping = {bucket: [10, 11, 12, 19] for bucket in (1, 2, 3)}
    chained = {4: [20, 21, 28], 5: [22, 23, 29]}
    rows = [
        (bucket, member)
        for bucket, members in {**overlapping, **chained, 6: [21, 22]}.items()
        for member in members
    ]
    members = spark.createDataFrame(rows, "bucket long, id long").coalesce(1)
    assignments = members.selectExpr(
        "id", "if(id % 10 < 8, id - id % 10, id) AS group"
    ).distinct()
    group_counts = members.join(assignments, "id").groupBy("bucket", "group").count()
    _, pool_members = near_duplicates._build_candidate_pools(
        members, group_counts, assignments
    )
    ids_by_pool = pool_members.groupBy("pool").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    assert collect_rows(ids_by_pool, "ids") == [
        (overlapping[1],),
        (chained[4],),
        (chained[5],),
    ]


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(4, 7, 2), MultiIndex(5, 3, 0)]
)
def test_signatures_within_radius_share_a_bucket(spark, index):
    rng = np.random.default_rng(4)
    values = np.zeros((50, index.size), np.uint8)
    for row in values[2:]:
        row[rng.choice(index.size, index.radius, replace=False)] = rng.integers(
            1, 256, index.radius
        )
    chunks = values.reshape(50, index.chunks, -1)
    chunks[1, :, : index.chunk_errors + 1] = 128
    signatures = (
        np.pad(chunks, [(0, 0), (0, 0), (0, 8 - index.chunk_values)])
        .view("<i8")[:, :, 0]
        .tolist()
    )
    signatures_df = spark.createDataFrame(
        list(enumerate(signatures)), "id long, signature array<long>"
    )

    buckets = defaultdict(set)
    for doc_id, bucket in index.entries(signatures_df).collect():
        buckets[doc_id].add(bucket)
    assert [doc_id for doc_id in range(50) if not buckets[doc_id] & buckets[0]] == [1]
    distances = signatures_df.select(
        "id", index.distance(F.col("signature"), F.lit(signatures[0]))
    )
    assert [distance for _, distance in collect_rows(distances)] == [
        0,
        index.radius + 1,
    ] + [index.radius] * 48


def test_signature_distance_estimates_jaccard_distance():
    index = MultiIndex()
    full_sets = [
        shingles
        for seed in range(300)
        for shingles in shingle_sets([generate_text(seed, 104).encode()], 5)
    ]
    subsets = [
        np.random.default_rng(5).permutation(shingles)[:75] for shingles in full_sets
    ]
    full_signatures, subset_signatures = (
        np.ascontiguousarray(index.signatures(sets)).view(np.uint8)
        for sets in (full_sets, subsets)
    )
    distances = (full_signatures != subset_signatures).sum(axis=1)
    assert distances.mean() == pytest.approx(index.size / 4, rel=0.05)
    assert distances.var() == pytest.approx(index.size * 3 / 16, rel=0.3)


def test_keeps_one_row_per_group(spark):
    text = generate_text(1, 80)
    rows = [
        (7, text, "b"),
        (5, replace_words(text, 9), "a"),
        (5, replace_words(text, 9), "a"),
        (8, None, "c"),
        (None, text, "d"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    assert collect_rows(drop_near_duplicates(docs), "doc_id", "kept") == [
        (5, "a"),
        (8, "c"),
        (None, "d"),
    ]
