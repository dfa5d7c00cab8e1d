"""Tests for bin completion against exhaustive search, and for sequence packing against the reference tokenizer."""

import random
import struct
import zlib
from collections import defaultdict
from functools import cache
from itertools import chain
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedtally.llm import queries
from feedtally.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack,
)
from feedtally.llm.encoding import Encoder
from feedtally.llm.packing import (
    assemble_sequences,
    chunk_documents,
    assign_to_sequences,
)
from tests.compare import collect_rows
from tests.llm.corpus import generate_text


@pytest.fixture(scope="module")
def tokenizer_path(tokenizer_dir):
    return f"{tokenizer_dir}/{queries.PACKING_TOKENIZER}"


def optimal_bin_count(sizes, capacity):
    @cache
    def solve(subset: frozenset) -> tuple[int, int]:
        subproblems = ((solve(subset - {i}), sizes[i]) for i in subset)
        candidates = (
            (bins, used + size) if used + size <= capacity else (bins + 1, size)
            for (bins, used), size in subproblems
        )
        return min(candidates, default=(0, capacity))

    return solve(frozenset(range(len(sizes))))[0]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(1, 30) | st.integers(5, 15), max_size=10))
def test_completed_search_is_optimal(sizes):
    bins = pack(sizes, 30, max_steps=10**6)
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(items) <= 30 for items in bins
    )
    assert bin_count_lower_bound(sizes, 30) <= len(bins) == optimal_bin_count(sizes, 30)


@pytest.mark.parametrize("max_steps", [0, 7, 300, 100_000])
def test_step_limited_search_packs_all_items_no_worse_than_best_fit(max_steps):
    sizes = random.Random(1).choices(range(300, 900), k=1500)
    bins = pack(sizes, 2048, max_steps)
    baseline = best_fit_decreasing(sizes, 2048)
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(items) <= 2048 for items in bins
    )
    assert len(bins) <= len(baseline) - 10 * (max_steps == 100_000)


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_tokenizer_ids(tokenizer_dir, name):
    path = f"{tokenizer_dir}/{name}"
    rng = random.Random(2)
    fragments = [*" \n\t.,'a1é\u00a0\u3000😀漢", " ", "the", "s", "ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    ids, offsets = Encoder(Path(path).read_text(encoding="utf-8")).encode(
        [text.encode() for text in texts]
    )
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])] == [
        encoding.ids for encoding in expected
    ]


def test_each_chunk_is_packed_once_without_gaps(
    spark, folder, texts, tokenizer_dir, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        start = 0
        for chunk_index, stop in enumerate(
            range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)
        ):
            checksum = zlib.crc32(struct.pack(f"<{stop - start}I", *ids[start:stop]))
            expected.append((doc_id, chunk_index, start, stop - start, checksum))
            start = stop
    rows = collect_rows(queries.packed_sequences(spark, folder, tokenizer_dir))
    assert [row[:5] for row in rows] == sorted(expected)

    sequence_lengths = defaultdict(int)
    for *_, length, _, sequence, offset in sorted(rows, key=lambda row: row[5:]):
        assert offset == sequence_lengths[sequence] and offset + length <= 2048
        sequence_lengths[sequence] += length
    assert (
        len(sequence_lengths)
        <= bin_count_lower_bound([row[3] for row in rows], 2048) + 1
    )


def test_assembled_sequences_decode_to_original_texts(documents, tokenizer_path):
    texts = [generate_text(seed, seed) for seed in range(40)]
    chunks_df = chunk_documents(documents(*texts), tokenizer_path, capacity=32)
    chunks_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(
        assign_to_sequences(chunks_df, capacity=32, group_size=30)
    ).collect():
        ids = struct.unpack(f"<{sequence.length}I", sequence.ids)
        for chunk in sequence.pieces:
            chunks_by_doc[chunk.doc_id][chunk.piece] = ids[
                chunk.offset : chunk.offset + chunk.length
            ]
    doc_token_ids = [
        list(chain(*(ids for _, ids in sorted(chunks_by_doc[doc_id].items()))))
        for doc_id in range(len(texts))
    ]
    assert (
        Tokenizer.from_file(tokenizer_path).decode_batch(
            [ids[:-1] for ids in doc_token_ids]
        )
        == texts
    )


def test_oversized_and_null_length_chunks_are_unassigned(spark):
    chunks_df = spark.createDataFrame(
        [(1, 0, 9), (2, 0, None), (3, 0, 8)], "doc_id long, piece int, length long"
    )
    assert collect_rows(
        assign_to_sequences(chunks_df, capacity=8), "doc_id", "offset"
    ) == [(1, None), (2, None), (3, 0)]
