"""Document scoring with a prediction by partial matching (PPM) model and a unigram baseline.

PPM predicts each byte from the longest context that was seen in training. If the byte never followed that
context, it escapes to the next shorter one, where the bytes already ruled out are excluded. Escape
probabilities are estimated by method C (Moffat, "Implementing the PPM Data Compression Scheme", 1990).

The context trie is a distributed table with one row per (context, next byte) pair. A context's parent is the
same context without its oldest byte. A context has at most 256 children or next bytes, so groups stay small.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.llm.hashing import Keys, sizes_to_bounds, word_hashes
from feedtally.llm.key_sums import KeyTable, count_keys, sum_over_keys
from feedtally.plans.scratch import materialize_to_parquet

# Start- and end-of-text sentinels. These bytes never occur in valid UTF-8.
START, END = b"\xfe", b"\xff"
ALPHABET = 256
MAX_ORDER = 6


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    passthrough_cols: Sequence[str | Column] = ("doc_id",),
    order: int = 5,
    smoothing: float = 0.1,
) -> DataFrame:
    """Train on the documents where ``train_filter`` is true, then score all documents with the fixed models.

    Both models split the text into words, lowercase ASCII letters and append an end-of-text marker. Returns one
    row per row of ``docs``, including duplicates, with its ``passthrough_cols`` and:

    - ``score``, the log10 probability under PPM with contexts of up to ``order`` bytes, and ``n_symbols``, the
      number of bytes scored. ``-score / n_symbols / log10(2)`` is the code length in bits per byte;
    - ``base_score``, the log10 probability under a unigram model with additive ``smoothing``; ``n_tokens``;
      ``n_known``, the number of tokens seen in training; and ``train_tokens``, the size of the training data.

    Null or empty text is scored as just the end marker. Without training data, every byte is equally likely. Rows
    where ``train_filter`` is null are scored but not trained on. Other columns are ignored.
    """
    unigram_model, train_tokens = _build_unigram_model(docs, train_filter, smoothing)
    scored = sum_over_keys(
        docs,
        [_build_ppm_model(docs, train_filter, order), unigram_model],
        passthrough_cols,
    )
    counts = {
        name: F.col(name).cast("long") for name in ("n_symbols", "n_tokens", "n_known")
    }
    return scored.withColumns(
        {**counts, "train_tokens": F.lit(train_tokens).cast("long")}
    )


def byte_grams(texts: list[bytes], order: int) -> Keys:
    """Pack each byte and the ``order`` bytes before it into one integer, with the oldest byte least significant."""
    padded = [START * order + b" ".join(text.lower().split()) + END for text in texts]
    buffer = b"".join(padded) + bytes(8)
    int64_windows = np.ndarray(len(buffer) - 7, "<i8", buffer, strides=(1,))
    offsets = sizes_to_bounds(map(len, padded))
    ngrams = np.concatenate(
        [
            int64_windows[start : stop - order]
            for start, stop in zip(offsets, offsets[1:])
        ]
    )
    ngrams &= ALPHABET ** (order + 1) - 1
    return Keys(ngrams, sizes_to_bounds(len(text) - order for text in padded))


def _build_ppm_model(docs: DataFrame, train_filter: Column, order: int) -> KeyTable:
    """Compute the log probability of every full-order n-gram in ``docs``, traversing the trie from the root."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    key_fn = partial(byte_grams, order=order)
    levels = [materialize_to_parquet(count_keys(docs, key_fn, train_filter))]
    for _ in range(order):
        levels.insert(
            0,
            materialize_to_parquet(
                levels[0]
                .groupBy(_parent_key().alias("key"))
                .agg(F.sum("seen").alias("seen"))
            ),
        )

    uniform_prior = {
        "parent_seen": F.lit(1),
        "parent_mass": F.lit(ALPHABET),
        "parent_score": F.lit(-math.log10(ALPHABET)),
    }
    nodes = _score_level(levels[0].withColumns(uniform_prior), depth=0)
    for depth, level in enumerate(levels[1:], 1):
        parents = nodes.select("key", "seen", "mass", "score").toDF(
            "parent", *uniform_prior
        )
        nodes = _score_level(
            level.withColumn("parent", _parent_key()).join(parents, "parent"), depth
        )
    return KeyTable(
        key_fn,
        materialize_to_parquet(
            nodes.select(
                "key", "uses", "score", F.lit(1).cast("byte").alias("n_symbols")
            )
        ),
    )


def _parent_key() -> Column:
    return F.shiftright("key", 8)


def _score_level(level: DataFrame, depth: int) -> DataFrame:
    """Add each byte's ``score`` in its context of ``depth`` bytes, and the context's ``mass`` (counts plus escapes).

    Any byte that follows a context also follows its parent. Exclusion therefore only subtracts those bytes'
    counts from the parent's mass, which scales the parent's probability of all other bytes by the same factor.
    """
    context_window = Window.partitionBy(F.col("key").bitwiseAND(ALPHABET**depth - 1))
    is_seen = F.col("seen") > 0
    escape_count = F.count_if(is_seen).over(context_window)
    mass = F.sum("seen").over(context_window) + escape_count
    excluded_mass = F.sum(F.when(is_seen, F.col("parent_seen"))).over(context_window)
    backoff_weight = F.try_divide(escape_count, mass) * F.try_divide(
        "parent_mass", F.col("parent_mass") - excluded_mass
    )
    # An unseen context backs off to its parent with no penalty.
    backoff_score = F.col("parent_score") + F.zeroifnull(F.log10(backoff_weight))
    score = F.when(is_seen, F.log10(F.try_divide("seen", mass))).otherwise(
        backoff_score
    )
    return level.withColumns({"mass": mass, "score": score})


def _hash_tokens(texts: list[bytes]) -> Keys:
    return word_hashes([text.lower() + b" " + END for text in texts])


def _build_unigram_model(
    docs: DataFrame, train_filter: Column, smoothing: float
) -> tuple[KeyTable, int]:
    """Return the smoothed unigram model and the training token count. Unseen tokens share one vocabulary entry."""
    counts = materialize_to_parquet(count_keys(docs, _hash_tokens, train_filter))
    is_known = F.col("seen") > 0
    train_tokens, vocab_size = counts.agg(
        F.zeroifnull(F.sum("seen")), F.count_if(is_known)
    ).first()
    token_scores = counts.select(
        "key",
        "uses",
        F.log10(
            (F.col("seen") + smoothing) / (train_tokens + smoothing * (vocab_size + 1))
        ).alias("base_score"),
        F.lit(1).cast("byte").alias("n_tokens"),
        is_known.cast("byte").alias("n_known"),
    )
    return KeyTable(_hash_tokens, token_scores), train_tokens
