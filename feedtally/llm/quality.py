"""Line-level quality filtering: remove lines that fail a rule, then reject documents that lose too many words.

Rules are column expressions, so they run in the JVM and callers can add their own. No shuffle is required.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.llm.columns import (
    NON_WHITESPACE_PATTERN,
    let,
    apply_text_edit,
    text_or_empty,
    total,
    with_struct_fields,
)
from feedtally.llm.hashing import mix, window_hashes, word_hashes
from feedtally.llm.tasks import map_texts

# Takes a line's text and word count (at least 1) and returns whether the line should be removed.
LineRule = Callable[[Column, Column], Column]

_SYMBOL = r"[#*$%&|<>]"
_MENU_SEPARATOR = r"[|>»›·•](?!\S)"
_SENTENCE_END = r"""[.!?…:;。！？।؟"'”’»)\]]\s*\z"""
_SCRIPT_WITHOUT_SPACES = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]{20}"
_REPEAT_WINDOW = 3

# Common boilerplate phrases from web page headers, footers and banners.
_BOILERPLATE = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses? cookies",
    "terms of (?:use|service)",
    "enable javascript",
    "skip to (?:main )?content",
    "sign (?:in|up) (?:to|for)",
    "subscribe to our",
    "click here",
    "read more",
    "lorem ipsum",
)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def navigation(line: Column, words: Column) -> Column:
    """Flag menus and breadcrumbs: at least one separator per four words."""
    return 4 * _count(line, _MENU_SEPARATOR) >= words


def symbols(line: Column, words: Column) -> Column:
    """Flag markup or decoration: at least three symbols and a symbol-to-word ratio above 0.5."""
    return _count(line, _SYMBOL) > F.greatest(words / 2, F.lit(2))


def exclamations(line: Column, words: Column) -> Column:
    """Flag lines with at least one run of repeated exclamation or question marks per three words."""
    return 3 * _count(line, "[!?]{2,}") >= words


def boilerplate(line: Column, words: Column) -> Column:
    """Flag short lines containing a boilerplate phrase. Longer lines are treated as prose that happens to use it."""
    return (words <= 20) & line.rlike(rf"(?i)\b(?:{'|'.join(_BOILERPLATE)})\b")


def fragment(line: Column, words: Column) -> Column:
    """Flag buttons, labels and counters: a few words with no terminal punctuation."""
    return (
        (words <= 4) & ~line.rlike(_SENTENCE_END) & ~line.rlike(_SCRIPT_WITHOUT_SPACES)
    )


LINE_RULES: Mapping[str, LineRule] = {
    rule.__name__: rule
    for rule in (navigation, symbols, exclamations, boilerplate, fragment)
}


@dataclass(frozen=True)
class Limits:
    """Document-level thresholds for word count, percentage of repeated words and fraction of words removed."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    limits: Limits = Limits(),
) -> DataFrame:
    """Add the cleaned text, quality metrics and pass/fail flags.

    - ``clean_text`` excludes the ``removed_lines``, each recorded as a zero-based ``line`` number and the first
      ``rule`` it failed. Blank lines are preserved. ``n_lost_words`` counts the words removed out of ``n_words``.
    - ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank duplicates of an earlier line) and
      ``n_repeat_words`` (words in repeated trigrams) are computed on the original text.
    - ``base_failed`` flags documents that are too short or too repetitive overall. ``kept`` is false for these
      and for documents that lose too many words. A document exactly at a threshold is kept.

    Null or empty text has no words and is not kept. Long texts are not truncated. Duplicate rows get the same
    result, and empty input produces no rows. Other columns are preserved unless an output column has the same name.
    """
    text = text_or_empty()

    def evaluate_line(line: Column, line_number: Column) -> Column:
        def apply_rules(word_count: Column) -> Column:
            failures = (
                F.when(rule(line, word_count), name) for name, rule in rules.items()
            )
            failed_rule = F.when(
                word_count > 0, F.coalesce(*failures, F.lit(None).cast("string"))
            )
            return F.struct(
                line_number.alias("line"),
                failed_rule.alias("rule"),
                line.alias("text"),
                word_count.alias("words"),
            )

        return let(_count(line, NON_WHITESPACE_PATTERN), apply_rules)

    def summarize_lines(lines: Column) -> Column:
        removed_lines = F.filter(lines, lambda line: line.rule.isNotNull())
        non_blank_lines = F.filter(lines, lambda line: line.words > 0)["text"]
        return F.struct(
            F.array_join(
                F.filter(lines, lambda line: line.rule.isNull())["text"], "\n"
            ).alias("clean_text"),
            F.transform(
                removed_lines, lambda line: line.dropFields("text", "words")
            ).alias("removed_lines"),
            total(removed_lines["words"]).alias("n_lost_words"),
            total(lines["words"]).alias("n_words"),
            F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""))
            .cast("long")
            .alias("word_chars"),
            _count(text, _SYMBOL).cast("long").alias("n_symbols"),
            (F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines)))
            .cast("long")
            .alias("n_dup_lines"),
        )

    with_metrics = docs.withColumn(
        "n_repeat_words", map_texts(docs.sparkSession, lambda: _repeated_words, "long")
    )
    with_metrics = with_struct_fields(
        with_metrics,
        let(F.transform(F.split(text, "\n"), evaluate_line), summarize_lines),
    )
    word_count = F.col("n_words")
    base_failed = (word_count < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * word_count
    )
    should_keep = ~base_failed & (
        F.col("n_lost_words") <= limits.max_lost_share * word_count
    )
    return with_metrics.withColumns({"base_failed": base_failed, "kept": should_keep})


def keep_good_documents(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    limits: Limits = Limits(),
) -> DataFrame:
    """Return documents that pass :func:`assess_quality`, with their original columns and failing lines removed."""
    return apply_text_edit(
        docs, lambda df: assess_quality(df, rules, limits).where("kept")
    )


def _repeated_words(texts: list[bytes]) -> pa.Array:
    """Count the words in each text that belong to a trigram occurring more than once in that text."""
    words = word_hashes(texts)
    text_indices = words.owners()
    ngram_hashes = window_hashes(words.values, _REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_indices[: len(ngram_hashes)] == text_indices[_REPEAT_WINDOW - 1 :]
    )
    is_repeated = (
        pd.Series(ngram_hashes[starts] ^ mix(text_indices[starts].astype(np.uint64)))
        .duplicated(keep=False)
        .to_numpy()
    )
    in_repeated_ngram = np.zeros(len(text_indices), bool)
    for offset in range(_REPEAT_WINDOW):
        in_repeated_ngram[starts[is_repeated] + offset] = True
    return pa.array(np.bincount(text_indices[in_repeated_ngram], minlength=len(texts)))
