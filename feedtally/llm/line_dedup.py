"""Line-level deduplication across documents, using a sharded perfect-hash index of all distinct lines.

The index takes about 6.5 bytes per distinct line and is kept in shared storage; it never passes through the
driver. Line text is never shuffled or joined. If the index fits in a worker's memory, tasks load it and look up
lines locally. Otherwise, line hashes are shuffled to their shards, and only the line numbers to drop are joined
back to the documents.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm.columns import (
    ascii_lower,
    let,
    apply_text_edit,
    row_key,
    text_or_empty,
    with_struct_fields,
    with_findings,
)
from feedtally.llm.hashing import sizes_to_bounds
from feedtally.llm.perfect_hash import MAX_COUNT, CountTable
from feedtally.llm.tasks import ship_library
from feedtally.plans.joins import skew_join
from feedtally.plans.names import unique_column_name
from feedtally.plans.scratch import new_scratch_path, materialize_to_parquet

# Maximum size of an index that each Python worker loads fully into memory.
WORKER_INDEX_BYTES = 128 * 2**20

# Shards with more probes than this (e.g. due to a hot line) are split across tasks to limit skew.
PROBES_PER_TASK = 1_000_000

_WHITE_SPACE = " \t\n\v\f\r"
_SHARD_SCHEMA = "shard long, probes long, " + ", ".join(
    f"{name} binary" for name in CountTable.TYPES
)


@dataclass(frozen=True)
class LineIndex:
    """The document frequency of each line, stored in a Parquet ``folder`` with one :class:`CountTable` per shard."""

    folder: str
    shards: int
    size_bytes: int


def index_lines(docs: DataFrame, lines_per_shard: int = 250_000) -> LineIndex:
    """Index the document frequency of each distinct non-blank line, with partial aggregation before the shuffle."""
    spark = docs.sparkSession
    line_keys = docs.select(
        F.explode(F.array_distinct(_line_keys())).alias("key")
    ).filter(F.col("key") != "")
    counts = materialize_to_parquet(
        line_keys.select(_line_hash(F.col("key")).alias("hash"))
        .groupBy("hash.high", "hash.low")
        .count()
    )
    n_shards = max(math.ceil(counts.count() / lines_per_shard), 1)

    def build_shard(key: tuple[pa.Scalar, ...], lines: pa.Table) -> pa.Table:
        doc_counts = lines["count"].to_numpy()
        arrays = CountTable.build(
            _to_uint64(lines["high"]), _to_uint64(lines["low"]), doc_counts
        ).to_bytes()
        return pa.Table.from_pylist(
            [{"shard": key[0].as_py(), "probes": int(doc_counts.sum()), **arrays}]
        )

    ship_library(spark)
    folder = new_scratch_path(spark)
    by_shard = counts.withColumn("shard", F.pmod("high", F.lit(n_shards))).groupBy(
        "shard"
    )
    by_shard.applyInArrow(build_shard, _SHARD_SCHEMA).write.parquet(folder)
    size_bytes = F.zeroifnull(F.sum(sum(map(F.octet_length, CountTable.TYPES))))
    return LineIndex(
        folder, n_shards, _shards(spark, folder).agg(size_bytes).first()[0]
    )


def find_repeated_lines(
    docs: DataFrame, min_documents: int = 10, index: LineIndex | None = None
) -> DataFrame:
    """Add ``n_lines``, ``dropped_lines`` (zero-based line numbers) and ``clean_text`` with those lines removed.

    A line is dropped from every document if it appears in at least ``min_documents`` documents, compared after
    trimming whitespace and lowercasing ASCII letters. Repeats within a document count once, and blank lines are
    kept. ``index`` may come from another corpus; by default it is built from ``docs``.

    Null or empty text counts as one empty line. IDs may be null or duplicated. Long texts are not truncated.
    Duplicate rows are counted separately and get the same result, and empty input returns no rows. Other columns
    pass through unless an output column has the same name.
    """
    if not 1 <= min_documents <= MAX_COUNT:
        raise ValueError(f"min_documents must be from 1 to {MAX_COUNT}")
    index = index or index_lines(docs)
    if index.size_bytes > WORKER_INDEX_BYTES or not _arrow_can_open(index.folder):
        return with_findings(
            docs,
            materialize_to_parquet(_probe_at_shards(docs, index, min_documents)),
            _drop_lines,
        )
    dropped_col = unique_column_name(docs, "dropped")
    ship_library(docs.sparkSession)
    annotated = docs.withColumn(
        dropped_col, _lookup_in_local_index(index, min_documents)
    )
    return with_struct_fields(annotated, _drop_lines(F.col(dropped_col))).drop(
        dropped_col
    )


def remove_repeated_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Remove lines flagged by :func:`find_repeated_lines`, keeping the input columns and any documents left empty."""
    return apply_text_edit(docs, lambda df: find_repeated_lines(df, min_documents))


def _shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(folder)


def _line_keys() -> Column:
    return F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line: F.btrim(ascii_lower(line), F.lit(_WHITE_SPACE)),
    )


def _line_hash(key: Column) -> Column:
    """Return a 128-bit hash, since 64-bit hashes would collide across hundreds of billions of lines."""
    return F.struct(
        F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low")
    )


def _probes() -> Column:
    """Return the hash (``high``, ``low``) and ``line`` number of each non-blank line."""
    hashed = F.transform(
        _line_keys(),
        lambda key, i: F.when(key != "", _line_hash(key).withField("line", i)),
    )
    return F.array_compact(hashed)


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _arrow_can_open(folder: str) -> bool:
    try:
        filesystem, path = pyarrow.fs.FileSystem.from_uri(folder)
        return filesystem.get_file_info(path).type == pyarrow.fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


@lru_cache(maxsize=1)
def _load_shards(folder: str) -> dict[int, CountTable]:
    return {
        row["shard"]: CountTable.from_bytes(row)
        for row in pq.read_table(folder, use_threads=False).to_pylist()
    }


def _lookup_in_local_index(index: LineIndex, min_documents: int) -> Column:
    """Return the line numbers of each document's repeated lines, using a worker-local copy of the index."""

    def probe_index(doc_probes: pa.Array) -> pa.Array:
        high, low, line_numbers = doc_probes.flatten().flatten()
        shard_ids = high.to_numpy() % index.shards
        counts = np.zeros(len(line_numbers), np.uint16)
        for shard_id, table in _load_shards(index.folder).items():
            positions = np.flatnonzero(shard_ids == shard_id)
            counts[positions] = table.get(
                _to_uint64(high)[positions], _to_uint64(low)[positions]
            )
        repeated = np.flatnonzero(counts >= min_documents)
        offsets = np.searchsorted(
            repeated, sizes_to_bounds(doc_probes.value_lengths().to_pylist())
        )
        return pa.ListArray.from_arrays(offsets, line_numbers.take(repeated))

    return F.arrow_udf(probe_index, "array<int>")(_probes())


def _probe_at_shards(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Cogroup line hashes with the index shards, returning each affected row's key and the line numbers to drop."""
    spark = docs.sparkSession
    n_replicas = F.ceil(F.col("probes") / PROBES_PER_TASK)
    replicas = _shards(spark, index.folder).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )
    probes = docs.select(row_key().alias("row"), F.inline(_probes()))
    probes = probes.withColumn("shard", F.pmod("high", F.lit(index.shards)))
    probes = skew_join(
        probes,
        _shards(spark, index.folder).select("shard", n_replicas.alias("copies")),
        ["shard"],
    )
    probes = probes.withColumn("copy", F.pmod(F.xxhash64("row", "line"), "copies"))

    def probe_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        counts = CountTable.from_bytes(shard.to_pylist()[0]).get(
            _to_uint64(queries["high"]), _to_uint64(queries["low"])
        )
        return queries.select(["row", "line"]).filter(counts >= min_documents)

    ship_library(spark)
    cogrouped = probes.groupBy("shard", "copy").cogroup(
        replicas.groupBy("shard", "copy")
    )
    repeated = cogrouped.applyInArrow(probe_shard, probes.select("row", "line").schema)
    return repeated.groupBy("row").agg(
        F.sort_array(F.collect_set("line")).alias("lines")
    )


def _drop_lines(dropped: Column) -> Column:
    dropped = F.coalesce(dropped, F.array())

    def filter_lines(lines: Column) -> Column:
        retained_lines = F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped),
            lambda i: lines[i],
        )
        n_lines = F.size(lines).cast("long").alias("n_lines")
        return F.struct(
            n_lines,
            dropped.alias("dropped_lines"),
            F.array_join(retained_lines, "\n").alias("clean_text"),
        )

    return let(F.split(text_or_empty(), "\n"), filter_lines)
