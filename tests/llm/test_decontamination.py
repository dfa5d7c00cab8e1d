"""Tests for leak removal and for the suffix automaton, checked against brute-force n-gram matching."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedtally.llm import decontamination, queries
from feedtally.llm.decontamination import MatchThresholds, find_leaks, remove_leaks
from feedtally.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from tests.compare import collect_rows
from tests.llm.corpus import (
    normalized_words,
    generate_text,
    ngrams,
    sha256,
    read_table_rows,
)


@pytest.fixture
def benchmark(spark):
    return lambda *items: spark.createDataFrame(
        list(items), "item_id long, text string"
    ).coalesce(1)


def brute_force_matches(items, words):
    ids_by_ngram = defaultdict(set)
    for item in items:
        for item_ngram in ngrams(item.words, item.window):
            ids_by_ngram[item_ngram].add(item.item_id)
    candidates = (
        (i, ngram)
        for n in set(map(len, ids_by_ngram))
        for i, ngram in enumerate(ngrams(words, n))
    )
    return {
        (i, i + len(ngram), frozenset(ids_by_ngram[ngram]))
        for i, ngram in candidates
        if ngram in ids_by_ngram
    }


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.text("abc", max_size=9), st.integers(1, 5)), max_size=5),
    st.text("abcd", max_size=30),
)
def test_automaton_matches_brute_force(item_specs, text):
    items = [
        BenchmarkItem(str(item_id), words, window)
        for item_id, (words, window) in enumerate(item_specs)
    ]
    assert set(SuffixAutomaton(items).occurrences(text)) == brute_force_matches(
        items, text
    )


@pytest.mark.parametrize("blocks", [1, 3])
def test_leaks_match_brute_force(spark, folder, texts, monkeypatch, blocks):
    item_rows = set(read_table_rows(folder, "benchmark", "item_id", "text"))
    total_bytes = sum(len((text or "").encode()) for _, text in item_rows)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", total_bytes / blocks + 1)
    items = [
        BenchmarkItem(str(item_id), words, min(len(words), 10))
        for item_id, text in item_rows
        if (words := normalized_words(text))
    ]
    expected = []
    for doc_id, text in sorted(texts.items()):
        matches = brute_force_matches(items, normalized_words(text))
        hit_positions = {i for start, end, _ in matches for i in range(start, end)}
        ids = sorted({item_id for _, _, item_ids in matches for item_id in item_ids})
        expected.append(
            (
                doc_id,
                len(normalized_words(text)),
                len(hit_positions),
                len(ids),
                sha256(",".join(ids)),
                bool(hit_positions),
            )
        )
    assert collect_rows(queries.benchmark_leaks(spark, folder)) == expected


def test_removes_leak_formed_by_removing_another_leak(documents, benchmark):
    docs = documents("😀 Start: A b, X y z; c! End.")
    (row,) = find_leaks(docs, benchmark((None, "x y z"), (1, "a b c"))).collect()
    assert [tuple(leak) for leak in row.leaks] == [(4, 7, 14, 19)]
    assert (row.clean_text, row.item_ids) == ("😀 Start: ! End.", [])


@pytest.mark.parametrize("order", [1, -1])
def test_cascading_removal_is_independent_of_block_split(
    documents, benchmark, monkeypatch, order
):
    halves = [
        benchmark((1, "a b c"), (2, "p q r")),
        benchmark((3, "x y z"), (4, "q r s")),
    ][::order]
    docs = documents(
        "Start: A b, X y z; c! End.",
        "Deep: x a x y z b c y z!",
        "Both: p q x y z r s!",
        "Clean",
        None,
    )
    expected = [
        (0, "Start: ! End.", 3),
        (1, "Deep: !", 3),
        (2, "Both: !", 3),
        (3, "Clean", 0),
        (4, "", 0),
    ]
    items = halves[0].union(halves[1])
    assert (
        collect_rows(find_leaks(docs, items), "doc_id", "clean_text", "n_hit")
        == expected
    )
    blocks = [block for half in halves for block in decontamination._blocks(half)]
    monkeypatch.setattr(decontamination, "_blocks", lambda _: blocks)
    assert (
        collect_rows(find_leaks(docs, items), "doc_id", "clean_text", "n_hit")
        == expected
    )


def test_flags_match_that_meets_item_coverage_threshold(documents, benchmark):
    result = find_leaks(
        documents("b c d e", "b c d"),
        benchmark((1, "a b c d e f g h")),
        MatchThresholds(item_coverage=0.5),
    )
    assert collect_rows(result, "doc_id", "n_hit") == [(0, 4), (1, 0)]


def test_drops_mostly_contaminated_documents_and_preserves_clean_ones(
    documents, benchmark
):
    item_text = generate_text(1, 20)
    clean_text = generate_text(2, 20)
    cleaned = remove_leaks(
        documents(f"{clean_text} {item_text}", f"Yes. {item_text}", clean_text, None),
        benchmark((1, item_text)),
    )
    assert collect_rows(cleaned) == [(0, f"{clean_text} ."), (2, clean_text), (3, None)]


def test_empty_benchmark_yields_no_leaks(documents, benchmark):
    assert collect_rows(
        find_leaks(documents("a b"), benchmark()), "n_words", "n_hit", "clean_text"
    ) == [(2, 0, "a b")]
