"""Pack tokenized documents into fixed-length training sequences, splitting only those that exceed that length.

:func:`chunk_documents` tokenizes and chunks, :func:`assign_to_sequences` assigns each chunk to a sequence, and
:func:`assemble_sequences` concatenates the token ids. :func:`plan_sequences` runs the first two without the ids.
"""

import math
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedtally.llm.bin_completion import pack
from feedtally.llm.encoding import Encoder
from feedtally.llm.tasks import (
    Batches,
    map_batches,
    ship_library,
    text_bytes,
    iter_text_slices,
)
from feedtally.plans.names import unique_column_name
from feedtally.plans.scratch import materialize_to_parquet

SEQUENCE_TOKENS = 2048

_ID_BYTES = 4
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize with a ``tokenizer.json``, append ``eos_id``, and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian 32-bit integers). Only a document's first chunk may be shorter than ``capacity``.
    Null or empty text yields only the EOS token. Rows are chunked independently, even if ``doc_id`` is
    duplicated or null. Other columns are dropped, and empty input produces no chunks.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = eos_id.to_bytes(_ID_BYTES, "little")

    def tokenize_and_chunk(batches: Batches) -> Batches:
        encoder = Encoder(tokenizer_json.value)
        for rows, texts in iter_text_slices(batches):
            tokens, chunks = encoder.encode(texts), []
            for doc_id, (doc_start, doc_stop) in zip(
                rows["doc_id"].to_pylist(),
                pairwise(tokens.bounds.tolist()),
                strict=True,
            ):
                ids = (
                    tokens.values[doc_start:doc_stop].astype("<u4").tobytes()
                    + eos_bytes
                )
                chunk_bounds = [
                    0,
                    *reversed(range(len(ids) // _ID_BYTES, 0, -capacity)),
                ]
                for chunk_index, (start, stop) in enumerate(pairwise(chunk_bounds)):
                    chunks.append(
                        (
                            doc_id,
                            chunk_index,
                            start,
                            stop - start,
                            ids[start * _ID_BYTES : stop * _ID_BYTES],
                        )
                    )
            yield pa.record_batch(
                list(map(list, zip(*chunks, strict=True))), _PIECES_SCHEMA
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes())
    return map_batches(
        rows,
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_to_sequences(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_size: int = 20_000,
    steps_per_chunk: int = 25,
) -> DataFrame:
    """Bin-pack chunks (``doc_id``, ``piece``, ``length``) into sequences, adding ``sequence_id`` and ``offset``.

    Chunks are hash-partitioned into groups of about ``group_size``, so each group follows the corpus's length
    distribution and wastes less than one sequence to rounding. Each group is packed by bin completion, with a
    search budget of ``steps_per_chunk`` steps per chunk. Equal-length chunks are assigned in ``doc_id`` and
    ``piece`` order. Duplicate chunks are all assigned. Chunks whose length is null or outside the range 1 to
    ``capacity`` are left unassigned.
    """
    group_col = unique_column_name(chunks, "group")
    row_id_col = unique_column_name(chunks, "row")
    # Materialize row ids so that rows with duplicate keys sort and partition consistently across task retries.
    chunks = materialize_to_parquet(
        chunks.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    num_groups = max(math.ceil(chunks.count() / group_size), 1)

    def assign_chunks(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", row_id_col)]
        )
        sequences, offsets = _pack_group(
            table["length"].to_pylist(), capacity, steps_per_chunk * group_size
        )
        table = table.append_column(
            "sequence_id",
            pa.array(sequences * num_groups + key[0].as_py(), mask=offsets < 0),
        )
        return table.append_column("offset", pa.array(offsets, mask=offsets < 0))

    ship_library(chunks.sparkSession)
    bucketed = chunks.withColumn(
        group_col, F.pmod(F.xxhash64(row_id_col), F.lit(num_groups))
    )
    schema = (
        StructType(list(bucketed.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    # An explicit partition count stops AQE from coalescing these small but compute-heavy groups.
    return (
        bucketed.repartition(num_groups, group_col)
        .groupBy(group_col)
        .applyInArrow(assign_chunks, schema)
        .drop(group_col, row_id_col)
    )


def _pack_group(
    lengths: list[int | None], capacity: int, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset of each chunk in a group, or -1 for chunks with an invalid length."""
    indices_by_length = defaultdict(list)
    for index, length in reversed(list(enumerate(lengths))):
        if length is not None and 0 < length <= capacity:
            indices_by_length[length].append(index)
    sequences, offsets = np.full((2, len(lengths)), -1, np.int64)
    valid_lengths = [length for length in lengths if length in indices_by_length]
    for sequence, packed_lengths in enumerate(pack(valid_lengths, capacity, max_steps)):
        offset = 0
        for length in packed_lengths:
            index = indices_by_length[length].pop()
            sequences[index], offsets[index] = sequence, offset
            offset += length
    return sequences, offsets


def plan_sequences(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Chunk documents and assign sequences, replacing ``ids`` with ``ids_crc32`` to avoid shuffling tokens."""
    chunks = chunk_documents(docs, tokenizer_path, capacity)
    return assign_to_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, ``ids`` and ``pieces`` (for attention masks)."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = assigned_chunks.filter(F.col("sequence_id").isNotNull()).groupBy(
        "sequence_id"
    )
    return sequences.agg(
        F.sum("length").alias("length"), sorted_chunks.alias("pieces")
    ).select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk.ids)
        ).alias("ids"),
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )
