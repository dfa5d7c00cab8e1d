"""Verify near-duplicate candidates against their full shingle sets, one block of documents at a time.

Sending both texts of every candidate pair to a task would copy each text once per pair. Instead, likely
duplicates form the build side of a block, and each document with candidates in that block probes it once.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.llm.minhash import shingle_sets
from feedtally.llm.tasks import Batches, map_batches, iter_text_slices
from feedtally.plans.scratch import materialize_to_parquet

# Blocks with more probe documents than this are salted into buckets (the "sitting" column), with the build
# side replicated to each bucket.
GUESTS_PER_SITTING = 500

_LINKS = pa.schema({"a": pa.int64(), "b": pa.int64()})
_LINKS_PER_BATCH = 10_000


class _Candidate(NamedTuple):
    block: int
    sitting: int
    is_host: bool
    group: int
    shingles: np.ndarray


def confirm_links(
    candidates: DataFrame, texts: DataFrame, shingle_size: int, min_percent: int
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting the groups of all similar build/probe pairs, minimizing redundant edges.

    ``candidates`` (``block``, ``id``, ``is_host``) may contain duplicates; ``is_host`` marks the build side.
    ``texts`` holds each document's ``id``, ``text`` and current ``group``. A task keeps the build side of one
    block in memory and streams the probe side.
    """
    candidates = materialize_to_parquet(candidates.distinct())
    num_salts = F.ceil(F.count_if(~F.col("is_host")) / GUESTS_PER_SITTING).alias(
        "sittings"
    )
    all_salts = F.sequence(F.lit(0), F.col("sittings") - 1)
    probe_salt = F.array(F.pmod(F.xxhash64("id", "block"), "sittings"))
    salted = candidates.join(
        materialize_to_parquet(candidates.groupBy("block").agg(num_salts)), "block"
    )
    salted = salted.withColumn(
        "sitting", F.explode(F.when(F.col("is_host"), all_salts).otherwise(probe_salt))
    )
    rows = salted.join(texts, "id").select(
        "block", "sitting", "is_host", "group", "text"
    )

    def iter_candidates(batches: Batches) -> Iterator[_Candidate]:
        for metadata, batch_texts in iter_text_slices(batches):
            yield from map(
                _Candidate,
                *metadata.to_pydict().values(),
                shingle_sets(batch_texts, shingle_size),
            )

    def verify_candidates(batches: Batches) -> Batches:
        edges: list[dict[str, int]] = []
        for _, bucket in groupby(
            iter_candidates(batches), attrgetter("block", "sitting")
        ):
            edges += ({"a": a, "b": b} for a, b in _spanning_links(bucket, min_percent))
            if len(edges) >= _LINKS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(edges, _LINKS)
                edges = []
        yield pa.RecordBatch.from_pylist(edges, _LINKS)

    rows = rows.repartition("block", "sitting").sortWithinPartitions(
        "block", "sitting", F.desc("is_host"), "group"
    )
    return map_batches(rows, verify_candidates, "a long, b long")


def _spanning_links(
    bucket: Iterable[_Candidate], min_percent: int
) -> Iterator[tuple[int, int]]:
    """Compare each probe document with the whole build side and yield edges between newly connected groups."""
    index = None
    for is_build_side, candidates in groupby(bucket, attrgetter("is_host")):
        if is_build_side:
            index = _ShingleIndex(list(candidates))
        elif index:
            for probe in candidates:
                yield from index.receive(probe, min_percent)


class _ShingleIndex:
    """Inverted index from shingles to build-side documents that also tracks each document's current group."""

    def __init__(self, candidates: list[_Candidate]):
        self._groups = np.array([candidate.group for candidate in candidates])
        self._sizes = np.array([len(candidate.shingles) for candidate in candidates])
        self._shingles, rows = np.unique(
            np.concatenate([candidate.shingles for candidate in candidates]),
            return_inverse=True,
        )
        self._has = np.zeros((len(self._shingles), len(candidates)), bool)
        self._has[rows, np.repeat(np.arange(len(candidates)), self._sizes)] = True

    def receive(self, probe: _Candidate, min_percent: int) -> list[tuple[int, int]]:
        """Merge the probe's group with those of documents meeting the Jaccard threshold and return the new edges."""
        rows = np.searchsorted(self._shingles, probe.shingles) % len(self._shingles)
        overlap = self._has[rows[self._shingles[rows] == probe.shingles]].sum(axis=0)
        is_similar = 100 * overlap >= min_percent * (
            self._sizes + len(probe.shingles) - overlap
        )
        min_group, *other_groups = sorted(
            {probe.group, *self._groups[is_similar].tolist()}
        )
        for group in other_groups:
            self._groups[self._groups == group] = min_group
        return [(min_group, group) for group in other_groups]
