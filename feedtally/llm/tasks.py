"""Helpers for running Python functions over text in Spark tasks, in slices of a few megabytes."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.filesystem import FileSystem
from feedtally.llm.columns import text_or_empty
from feedtally.plans.scratch import new_scratch_path

# Bounds Python worker memory: intermediate arrays take tens of bytes per byte of input text.
SLICE_BYTES = 2**21

Batches = Iterator[pa.RecordBatch]

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package via the shared scratch directory so executors can import it without installing it."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def text_bytes() -> Column:
    """Cast the ``text`` column to binary so it reaches Python without decoding, even if it is invalid UTF-8."""
    return text_or_empty().cast("binary").alias("text")


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices that group texts starting in the same ``SLICE_BYTES`` chunk. Texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield size-bounded (other columns, texts) slices from batches that have a :func:`text_bytes` column."""
    for batch in batches:
        for row_slice in _iter_slices(batch["text"]):
            yield batch[row_slice].drop_columns("text"), batch["text"][
                row_slice
            ].to_pylist()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    spark: SparkSession,
    make_mapper: Callable[[], Callable[..., pa.Array]],
    result_type: str,
    *extra_cols: Column,
) -> Column:
    """Compute one value per ``text`` with an Arrow UDF, calling ``make_mapper`` once per task.

    The mapper receives a slice of texts as a list of bytes, and the matching rows of ``extra_cols`` as Arrow arrays.
    """

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for batch in batches:
            texts, *columns = batch.flatten()
            for row_slice in _iter_slices(texts):
                yield mapper(
                    texts[row_slice].to_pylist(),
                    *(column[row_slice] for column in columns),
                )

    ship_library(spark)
    # The UDF is deterministic, but is marked otherwise so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(evaluate, result_type).asNondeterministic()(
        F.struct(text_bytes(), *extra_cols)
    )
