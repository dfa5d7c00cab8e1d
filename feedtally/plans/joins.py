"""Skew-aware joins that broadcast one side if its measured size allows, and salt hot keys otherwise."""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from feedtally.plans.names import named, unique_column_name
from feedtally.plans.scratch import cached, materialize

# Tables below this size, such as stop word lists, are broadcast even when automatic broadcast is disabled.
MIN_BROADCAST_BYTES = 2**20

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_SHARD = 50_000

# Shard size grows so that the input fills at most this many shards, which also bounds the number of hot keys.
MAX_FULL_SHARDS = 100_000

_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30}


def _get_broadcast_threshold(spark: SparkSession) -> int:
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.search(r"(-?\d+)([kmg]?)", threshold.lower()).groups()
    return max(int(number) * _BYTE_UNITS[unit], MIN_BROADCAST_BYTES)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame is under the broadcast threshold, using its measured size, not Spark's estimate.

    This triggers a scan, so pass a materialized DataFrame.
    """
    row_bytes = F.lit(8 * (len(df.columns) + 1))
    for field in df.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes < _get_broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise return it unchanged for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to the materialized ``keys`` to reduce the shuffle in a later join.

    If the keys are too large to broadcast, all rows are returned, since filtering would itself require a shuffle.
    """
    return (
        rows.join(F.broadcast(keys), keys.columns, "left_semi")
        if fits_broadcast(keys)
        else rows
    )


class _HotKeySalter:
    """Detect and salt the keys of ``facts`` that have too many rows for one task, with a shard count per key.

    Joining ``split(facts)`` to ``replicate(lookup_df)`` on ``sharded_key`` is equivalent to the unsalted join.
    """

    def __init__(self, facts: DataFrame, key: Sequence[str]):
        self._key = list(key)
        self._shards = unique_column_name(facts, "shards")
        self.shard = unique_column_name(facts, "shard")
        self.sharded_key = [*key, self.shard]
        rows_per_shard = max(ROWS_PER_SHARD, math.ceil(facts.count() / MAX_FULL_SHARDS))
        shard_counts = facts.groupBy(*key).agg(
            F.ceil(F.count("*") / rows_per_shard).alias(self._shards)
        )
        self._hot = materialize(shard_counts.filter(F.col(self._shards) > 1))

    def _with_shards(self, df: DataFrame) -> DataFrame:
        joined = df.join(F.broadcast(self._hot), self._key, "left")
        return joined.withColumn(self._shards, F.coalesce(self._shards, F.lit(1)))

    def split(self, facts: DataFrame, deal_by: Sequence[str] = ()) -> DataFrame:
        """Assign each row a shard by hashing its content, so that the salt is deterministic across task retries.

        Null keys never match, so their rows can take any shard; otherwise an outer join would send them to one task.
        """
        row_hash = F.xxhash64(*map(named, deal_by or facts.columns))
        has_null_key = reduce(or_, map(F.isnull, self._key))
        shard = F.when(has_null_key, row_hash).otherwise(
            F.pmod(row_hash, F.col(self._shards))
        )
        return self._with_shards(facts).withColumn(self.shard, shard).drop(self._shards)

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per shard of its key."""
        shard = F.explode(F.sequence(F.lit(0), F.col(self._shards) - 1))
        return (
            self._with_shards(lookup_df)
            .withColumn(self.shard, shard)
            .drop(self._shards)
        )


def skew_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``facts``, which may be skewed on any key, to ``lookup_df``, which has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Unless ``lookup_df`` is broadcast, hot keys are
    salted by hashing the ``deal_by`` columns (all columns by default). Identical rows get the same shard, so
    aggregate them first. In a loop, pass a precomputed :func:`fits_broadcast` result as ``small`` to avoid
    measuring on every iteration.
    """
    if small is None:
        small = fits_broadcast(lookup_df)
    if small:
        return facts.join(F.broadcast(lookup_df), list(key), how)
    salter = _HotKeySalter(facts, key)
    return (
        salter.split(facts, deal_by)
        .join(salter.replicate(lookup_df).hint("merge"), salter.sharded_key, how)
        .drop(salter.shard)
    )


@contextmanager
def repeated_lookup(
    facts: DataFrame, key: Sequence[str], small: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that runs an inner :func:`skew_join` of the materialized ``facts`` with a lookup DataFrame.

    Intended for loops in which only the lookup side changes. If that side is not ``small``, the facts are
    salted, repartitioned and sorted once, then cached for reuse.
    """
    if small:
        yield lambda lookup_df: skew_join(facts, lookup_df, key, small=True)
        return
    salter = _HotKeySalter(facts, key)
    with cached(
        salter.split(facts)
        .repartition(*salter.sharded_key)
        .sortWithinPartitions(*salter.sharded_key)
    ) as salted:
        yield lambda lookup_df: salted.join(
            salter.replicate(lookup_df).hint("merge"), salter.sharded_key
        ).drop(salter.shard)


def with_group_size(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add the row count per ``key`` to a materialized DataFrame as column ``name``. Null keys get a null count."""
    group_sizes = materialize(df.groupBy(key).agg(F.count("*").alias(name)))
    return skew_join(df, group_sizes, [key], "left").select(*df.columns, name)
