"""Tests for the byte-level PPM and word unigram models against naive reference implementations."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from feedtally.llm import key_sums, queries
from feedtally.llm.language_models import score_documents
from tests.compare import collect_rows
from tests.llm.corpus import ascii_lower, generate_text, split_on_whitespace


def build_reference_ppm(train_texts, order):
    """Return a PPM scoring function that uses method C escapes and an explicit set of excluded bytes."""

    def byte_ngrams(text):
        data = (
            b"\xfe" * order
            + " ".join(split_on_whitespace(ascii_lower(text))).encode()
            + b"\xff"
        )
        return [data[i : i + order + 1] for i in range(len(data) - order)]

    counts_by_context = defaultdict(Counter)
    for ngram, count in Counter(
        ngram for text in train_texts for ngram in byte_ngrams(text)
    ).items():
        for start in range(order + 1):
            counts_by_context[ngram[start:-1]][ngram[-1]] += count

    @cache
    def probability(ngram):
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            if counts := counts_by_context.get(ngram[start:-1]):
                total = sum(
                    count for byte, count in counts.items() if byte not in excluded
                ) + len(counts)
                if ngram[-1] in counts:
                    return escape_prob * counts[ngram[-1]] / total
                escape_prob *= len(counts) / total
                excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        math.log10(probability(ngram)) for ngram in byte_ngrams(text)
    )


def test_scores_match_reference_implementations(spark, folder, texts, monkeypatch):
    monkeypatch.setattr(key_sums, "COMMON_KEYS", 500)
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts}
    tokens = {
        doc_id: [*split_on_whitespace(ascii_lower(text)), None]
        for doc_id, text in texts.items()
    }
    counts = Counter(
        token for doc_id in texts if not held_out[doc_id] for token in tokens[doc_id]
    )
    ppm = build_reference_ppm(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], order=5
    )
    n_train_tokens = counts.total()

    rows = collect_rows(queries.language_model_scores(spark, folder))
    assert [row[0] for row in rows] == sorted(texts)
    for doc_id, *stats, base_score, score, _ in rows:
        token_counts = [counts[token] for token in tokens[doc_id]]
        assert stats == [
            held_out[doc_id],
            len(token_counts),
            sum(map(bool, token_counts)),
            n_train_tokens,
        ]
        assert base_score == pytest.approx(
            sum(
                math.log10((c + 0.1) / (n_train_tokens + 0.1 * (len(counts) + 1)))
                for c in token_counts
            )
        )
        assert score == pytest.approx(ppm(texts[doc_id]), rel=1e-9)


def test_held_out_text_scores_higher_than_reversed_text(documents):
    docs = documents(
        generate_text(100, 200),
        generate_text(100, 200)[::-1],
        *(generate_text(seed, 200) for seed in range(20)),
    )
    (_, forward_score), (_, reversed_score), *_ = collect_rows(
        score_documents(docs, F.col("doc_id") > 1, order=2), "doc_id", "score"
    )
    assert 2 * forward_score > reversed_score


def test_empty_training_set_gives_uniform_byte_probabilities(documents):
    (row,) = score_documents(documents("a  b"), F.lit(None), order=1).collect()
    assert (row.n_symbols, row.n_known, row.train_tokens) == (4, 0, 0)
    assert row.score == pytest.approx(-4 * math.log10(256))
