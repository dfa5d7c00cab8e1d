"""Count key frequencies across a corpus, and sum per-key lookup table values for each document.

A key is a 64-bit integer representing a word or byte n-gram. The full key table grows with the corpus, so it is
never broadcast, and texts contain far too many keys to shuffle them all. Since keys follow Zipf's law, a bounded
set of the most frequent is broadcast for map-side lookup. Only the rest, which include no hot keys, are joined.
"""

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.llm.hashing import Keys
from feedtally.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    text_bytes,
    iter_text_slices,
)
from feedtally.plans.scratch import materialize_to_parquet

# Maximum number of keys broadcast per table. Each takes 8 bytes, plus 8 per value column.
COMMON_KEYS = 2**20

# A task flushes its partial counts to Spark once it holds more than this many distinct keys.
_KEYS_HELD = 1_000_000

# Must return at least one key per text.
KeyExtractor = Callable[[list[bytes]], Keys]


class KeyTable(NamedTuple):
    """A key extractor and a materialized lookup table of all its keys: ``key``, ``uses`` and numeric value columns."""

    keys_of: KeyExtractor
    rows: DataFrame

    @property
    def values(self) -> list[str]:
        """The names of the value columns."""
        return [name for name in self.rows.columns if name not in ("key", "uses")]


def count_keys(
    docs: DataFrame, extract_keys: KeyExtractor, training_filter: Column
) -> DataFrame:
    """Count each ``key`` across all documents (``uses``) and across those matching ``training_filter`` (``seen``)."""

    def count_partition(batches: Batches) -> Batches:
        key_counts = _KeyCounts()
        for batch, texts in iter_text_slices(batches):
            keys = extract_keys(texts)
            is_training = np.repeat(
                batch["learnt"].to_numpy(zero_copy_only=False), np.diff(keys.bounds)
            )
            key_counts.add(keys.values.view(np.int64), is_training)
            if len(key_counts.keys) > _KEYS_HELD:
                yield key_counts.rows()
                key_counts = _KeyCounts()
        yield key_counts.rows()

    input_df = docs.select(
        training_filter.eqNullSafe(True).alias("learnt"), text_bytes()
    )
    partial_counts_df = map_batches(
        input_df, count_partition, "key long, seen long, uses long"
    )
    return partial_counts_df.groupBy("key").agg(
        F.sum("seen").alias("seen"), F.sum("uses").alias("uses")
    )


class _KeyCounts:
    """Sorted distinct keys, each with its total count and its count in non-training texts."""

    def __init__(self) -> None:
        self.keys, self._uses, self._unlearnt = np.empty((3, 0), np.int64)

    def add(self, keys: np.ndarray, is_training: np.ndarray) -> None:
        """Add a batch of key occurrences to the counts."""
        distinct_keys, batch_counts = np.unique(keys, return_counts=True)
        positions = np.searchsorted(self.keys, distinct_keys)
        is_new = positions == np.searchsorted(self.keys, distinct_keys, side="right")
        self.keys = np.insert(self.keys, positions[is_new], distinct_keys[is_new])
        self._uses, self._unlearnt = (
            np.insert(counts, positions[is_new], 0)
            for counts in (self._uses, self._unlearnt)
        )
        self._uses[positions + np.cumsum(is_new) - is_new] += batch_counts
        distinct_keys, batch_counts = np.unique(keys[~is_training], return_counts=True)
        self._unlearnt[np.searchsorted(self.keys, distinct_keys)] += batch_counts

    def rows(self) -> pa.RecordBatch:
        """Return the accumulated counts as a record batch."""
        return pa.record_batch(
            {"key": self.keys, "seen": self._uses - self._unlearnt, "uses": self._uses}
        )


class _CommonKeys:
    """An in-memory lookup of a table's most frequent keys and their values, limited to ``COMMON_KEYS`` entries."""

    def __init__(self, table: KeyTable):
        frequency_bucket = F.floor(4 * F.log2("uses"))
        histogram = sorted(
            table.rows.groupBy(frequency_bucket).count().collect(), reverse=True
        )
        cumulative_sizes = np.cumsum([size for _, size in histogram])
        top_buckets = [
            bucket
            for (bucket, _), size in zip(histogram, cumulative_sizes, strict=True)
            if size <= COMMON_KEYS
        ]
        common_rows = (
            table.rows.where(frequency_bucket.isin(top_buckets)).drop("uses").toArrow()
        )
        self._keys = common_rows["key"].to_numpy()
        # Pad with a trailing zero so that missing keys, which get index -1, contribute nothing.
        self._values = {
            name: np.pad(common_rows[name].to_numpy(), (0, 1)) for name in table.values
        }

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._keys)

    def sums(self, keys: Keys) -> pa.StructArray:
        """Return each text's unmatched keys as ``rare``, and the sum of each value column over its matched keys."""
        flat_keys = keys.values.view(np.int64)
        positions = self._index.get_indexer(flat_keys)
        missing_indices = np.flatnonzero(positions < 0)
        rare_keys = pa.ListArray.from_arrays(
            np.searchsorted(missing_indices, keys.bounds), flat_keys[missing_indices]
        )
        sums = [
            np.add.reduceat(column[positions], keys.bounds[:-1], dtype=float)
            for column in self._values.values()
        ]
        return pa.StructArray.from_arrays([rare_keys, *sums], ["rare", *self._values])


def sum_over_keys(
    docs: DataFrame,
    tables: Sequence[KeyTable],
    passthrough_cols: Sequence[str | Column],
) -> DataFrame:
    """For each row of ``docs``, return ``passthrough_cols`` and every table's values summed over the text's keys."""
    spark = docs.sparkSession
    table_names = [f"table_{index}" for index in range(len(tables))]
    extractors = [table.keys_of for table in tables]
    broadcast_lookups = spark.sparkContext.broadcast(
        [_CommonKeys(table) for table in tables]
    )

    def sum_common_keys(texts: list[bytes]) -> pa.Array:
        partial_sums = [
            lookup.sums(extract_keys(texts))
            for lookup, extract_keys in zip(
                broadcast_lookups.value, extractors, strict=True
            )
        ]
        return pa.StructArray.from_arrays(partial_sums, table_names)

    result_schema = ", ".join(
        f"{name} struct<rare array<long>, {', '.join(f'{value} double' for value in table.values)}>"
        for name, table in zip(table_names, tables, strict=True)
    )
    partial_sums_df = docs.select(
        F.struct(*passthrough_cols).alias("carried"),
        map_texts(spark, lambda: sum_common_keys, result_schema).alias("found"),
    )
    # Materialize to make the generated row IDs stable. They distinguish rows that share a document ID.
    partial_sums_df = materialize_to_parquet(
        partial_sums_df.select(
            F.monotonically_increasing_id().alias("row"), "carried", "found.*"
        )
    )

    sums_df = partial_sums_df.select(
        "row",
        "carried",
        *(f"{name}.{v}" for name, t in zip(table_names, tables) for v in t.values),
    )
    for name, table in zip(table_names, tables, strict=True):
        rare_keys_df = partial_sums_df.select(
            "row", F.explode(f"{name}.rare").alias("key")
        ).join(table.rows, "key")
        rare_sums_df = rare_keys_df.groupBy("row").agg(
            F.struct(*(F.sum(value).alias(value) for value in table.values)).alias(
                "rest"
            )
        )
        total_exprs = {
            value: F.col(value) + F.zeroifnull(f"rest.{value}")
            for value in table.values
        }
        sums_df = (
            sums_df.join(rare_sums_df, "row", "left")
            .withColumns(total_exprs)
            .drop("rest")
        )
    return sums_df.select(
        "carried.*", *(value for table in tables for value in table.values)
    )
