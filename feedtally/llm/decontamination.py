"""Detect and remove benchmark contamination by scanning documents with a suffix automaton of the benchmark items.

Texts and items are compared word by word, ignoring punctuation and ASCII case. The automaton is broadcast to
avoid shuffling the documents. Benchmarks too large for one automaton are searched in blocks.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.llm.columns import (
    WORD_PATTERN,
    apply_text_edit,
    row_key,
    text_or_empty,
    with_struct_fields,
    with_findings,
)
from feedtally.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from feedtally.llm.tasks import map_texts, text_bytes
from feedtally.plans.scratch import materialize_to_parquet

# Target bytes of item text per automaton. An automaton needs about 100 times this much worker memory.
BLOCK_BYTES = 2**20

_WORD = re.compile(WORD_PATTERN)
_NORMALIZED = bytes(
    code if _WORD.match(chr(code)) else ord(" ") for code in bytes(range(256)).lower()
)

_SPAN = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_RESULT = pa.struct(
    {
        "n_words": pa.int64(),
        "leaks": pa.list_(_SPAN),
        "item_ids": pa.list_(pa.string()),
        "clean_text": pa.string(),
    }
)
_LEAKS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_RESULT_TYPE = (
    f"n_words long, leaks {_LEAKS_TYPE}, item_ids array<string>, clean_text string"
)

Span = tuple[int, int]


@dataclass(frozen=True)
class MatchThresholds:
    """A match is a leak if it has at least ``match_words`` words or covers at least ``item_coverage`` of an item."""

    match_words: int = 10
    item_coverage: float = 1.0

    def window(self, num_item_words: int) -> int:
        """Return the minimum leak length, in words, for an item of the given length."""
        return max(
            min(self.match_words, math.ceil(self.item_coverage * num_item_words)), 1
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Match documents against ``benchmark`` (``item_id``, ``text``) and add these columns:

    - ``leaks``: matched spans, merged if overlapping or adjacent, with word offsets (``first_word``, ``end_word``)
      and code point offsets (``start``, ``end``). Ends are exclusive. They cover ``n_hit`` of the ``n_words`` words;
    - ``item_ids``: the IDs of all items leaked in the text, sorted as strings;
    - ``clean_text``: the text with leaks removed, including new ones formed by joining the remaining text.

    Null or empty texts and items have no words. Items may be duplicated or share an ID; an item with a null ID is
    matched but not listed. Long texts are not truncated. Duplicate rows get identical results, and empty input
    returns no rows. Other columns pass through unless an output column has the same name.
    """
    blocks = _blocks(benchmark)
    search_exprs = [
        _search(block, thresholds, close_gaps=len(blocks) == 1) for block in blocks
    ]
    scanned_df = _remove_leaks(docs, search_exprs)
    if len(blocks) > 1:
        scanned_df = _remove_leaks_until_stable(scanned_df, search_exprs)
    num_leaked_words = F.aggregate(
        "leaks",
        F.lit(0).cast("long"),
        lambda acc, leak: acc + leak.end_word - leak.first_word,
    )
    return scanned_df.withColumns(
        {
            "n_hit": num_leaked_words,
            "clean_text": F.coalesce("clean_text", text_or_empty()),
        }
    )


def remove_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    max_leaked_fraction: float = 0.5,
) -> DataFrame:
    """Remove the spans detected by :func:`find_leaks` from each document, keeping the input columns.

    A document with more than ``max_leaked_fraction`` of its words in leaks is dropped as mostly benchmark data.
    """
    is_mostly_clean = F.col("n_hit") <= max_leaked_fraction * F.col("n_words")
    return apply_text_edit(
        docs, lambda df: find_leaks(df, benchmark, thresholds).filter(is_mostly_clean)
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZED).split()


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into blocks of about ``BLOCK_BYTES``."""
    items_df = materialize_to_parquet(
        benchmark.select(
            F.col("item_id").cast("string").alias("item_id"), text_bytes()
        ).distinct()
    )
    num_blocks = max(
        math.ceil(
            items_df.agg(F.zeroifnull(F.sum(F.length("text")))).first()[0] / BLOCK_BYTES
        ),
        1,
    )
    return [
        items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        for block in range(num_blocks)
    ]


def _remove_leaks(docs: DataFrame, search_exprs: list[Column]) -> DataFrame:
    """Run each block's :func:`_search` once and add the combined result to the documents."""
    *earlier_searches, last_search = search_exprs
    empty_results = {
        "leaks": F.array().cast(_LEAKS_TYPE),
        "item_ids": F.array().cast("array<string>"),
    }
    scanned_df = docs.withColumns(empty_results)
    if earlier_searches:
        scanned_df = with_findings(
            docs,
            materialize_to_parquet(_find_leaks_by_row(scanned_df, earlier_searches)),
            lambda entry: entry,
        )
    return with_struct_fields(scanned_df, last_search)


def _remove_leaks_until_stable(
    scanned_df: DataFrame, search_exprs: list[Column]
) -> DataFrame:
    """Rescan modified texts against all blocks until none changes, giving the same result as a single automaton."""

    def select_modified(df: DataFrame, key: Column) -> DataFrame:
        return (
            df.filter(F.col("clean_text").isNotNull())
            .select(key, "clean_text")
            .toDF("doc_id", "text")
        )

    modified_df = materialize_to_parquet(
        select_modified(scanned_df, row_key()).distinct()
    )
    latest_df = None
    while not (
        modified_df := materialize_to_parquet(
            select_modified(_remove_leaks(modified_df, search_exprs), F.col("doc_id"))
        )
    ).isEmpty():
        latest_df = (
            modified_df
            if latest_df is None
            else materialize_to_parquet(
                latest_df.join(modified_df, "doc_id", "left_anti").union(modified_df)
            )
        )
    if latest_df is None:
        return scanned_df
    return with_findings(
        scanned_df,
        latest_df,
        lambda text: F.struct(F.coalesce(text, "clean_text").alias("clean_text")),
    )


def _find_leaks_by_row(docs: DataFrame, search_exprs: list[Column]) -> DataFrame:
    """Return the key of each row in which the searches find a leak, with a struct of its ``leaks`` and ``item_ids``."""
    scan_dfs = (
        docs.select(row_key().alias("row"), search_expr.alias("found"))
        for search_expr in search_exprs
    )
    leak_dfs = [
        materialize_to_parquet(
            df.select("row", "found.leaks", "found.item_ids").filter(
                F.size("leaks") > 0
            )
        )
        for df in scan_dfs
    ]
    agg_exprs = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("leaks", "item_ids")
    )
    return (
        reduce(DataFrame.union, leak_dfs)
        .groupBy("row")
        .agg(F.struct(*agg_exprs).alias("found"))
    )


def _search(block: DataFrame, thresholds: MatchThresholds, close_gaps: bool) -> Column:
    """Build an expression that searches texts for a block's items, extending the existing ``leaks`` and ``item_ids``.

    ``close_gaps`` also removes leaks formed by earlier removals. Set it only if the block contains every item, since
    removing one block's new leaks could break up another block's matches.
    """
    items = ((item_id, _tokenize(bytes(text))) for item_id, text in block.collect())
    automaton = SuffixAutomaton(
        [
            BenchmarkItem(item_id, words, thresholds.window(len(words)))
            for item_id, words in items
        ]
    )
    broadcast_automaton = block.sparkSession.sparkContext.broadcast(automaton)

    def search_batch(
        texts: list[bytes], leaks: pa.Array, item_ids: pa.Array
    ) -> pa.Array:
        rows = zip(texts, leaks.to_pylist(), item_ids.to_pylist(), strict=True)
        results = [
            _scan_document(
                broadcast_automaton.value,
                text,
                known_leaks or [],
                known_ids or [],
                close_gaps,
            )
            for text, known_leaks, known_ids in rows
        ]
        return pa.array(results, _RESULT)

    return map_texts(
        block.sparkSession,
        lambda: search_batch,
        _RESULT_TYPE,
        F.col("leaks"),
        F.col("item_ids"),
    )


def _scan_document(
    automaton: SuffixAutomaton,
    raw_text: bytes,
    known_leaks: list[dict],
    known_ids: list[str],
    close_gaps: bool,
) -> tuple:
    """Return one document's result row. ``clean_text`` is null if there are no leaks, to avoid serializing it back."""
    words = _tokenize(raw_text)
    matches = list(automaton.occurrences(words))
    known_spans = [(leak["first_word"], leak["end_word"]) for leak in known_leaks]
    spans = _merge_spans(known_spans + [(start, end) for start, end, _ in matches])
    if not spans:
        return len(words), [], [], None
    item_ids = sorted(set(known_ids).union(*{ids for _, _, ids in matches}) - {None})
    text = raw_text.decode(errors="replace")
    leaks = [
        (*word_span, *char_span)
        for word_span, char_span in zip(spans, _to_char_spans(text, spans), strict=True)
    ]
    while spans:
        offsets = [
            0,
            *(
                offset
                for char_span in _to_char_spans(text, spans)
                for offset in char_span
            ),
            len(text),
        ]
        text = "".join(
            text[start:end]
            for start, end in zip(offsets[0::2], offsets[1::2], strict=True)
        )
        if not close_gaps:
            break
        spans = _merge_spans(
            (start, end)
            for start, end, _ in automaton.occurrences(_tokenize(text.encode()))
        )
    return len(words), leaks, item_ids, text


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _to_char_spans(text: str, word_spans: list[Span]) -> Iterator[Span]:
    """Convert spans of word indices to spans of code point offsets."""
    char_offsets = [
        match.span() for match in _WORD.finditer(text.encode().lower().decode())
    ]
    return (
        (char_offsets[start][0], char_offsets[end - 1][1]) for start, end in word_spans
    )
