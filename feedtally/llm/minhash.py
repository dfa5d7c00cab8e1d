"""Shingle sets, b-bit MinHash signatures, and bucket keys for multi-index hashing.

A signature keeps eight bits of each minimum (Li and König, "b-Bit Minwise Hashing", 2010). Two signatures differ
at a given position with probability just under one minus the Jaccard similarity of their sets, so similar sets
have a small Hamming distance, measured in 8-bit values.
"""

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.llm.hashing import sizes_to_bounds, mix, window_hashes, word_hashes


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct ``width``-word shingles. A shorter text is one shingle."""
    words = word_hashes([text.lower() for text in texts])
    shingle_hashes = window_hashes(words.values, width)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            hashes = np.sort(shingle_hashes[start : end - width + 1])
            sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
        else:
            sets.append(window_hashes(words.values[start:end], max(end - start, 1)))
    return sets


@dataclass(frozen=True)
class MultiIndex:
    """A multi-index hashing scheme for signatures of ``chunks`` integers with ``chunk_values`` bytes each.

    By the pigeonhole principle, two signatures within :attr:`radius` have a chunk with at most ``chunk_errors``
    differences (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
    Each chunk is indexed once for every way to mask out that many values, so such a pair always shares a bucket.
    """

    chunks: int = 20
    chunk_values: int = 6
    chunk_errors: int = 1

    def __post_init__(self):
        if not 0 <= self.chunk_errors < self.chunk_values <= 7:
            raise ValueError(
                "a chunk holds up to 7 values, and more values than errors"
            )

    @property
    def size(self) -> int:
        """The number of MinHash values in a signature."""
        return self.chunks * self.chunk_values

    @property
    def radius(self) -> int:
        """The largest distance that guarantees a shared bucket. Pairs slightly beyond it almost always share one."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def plausible_distance(
        self, similarity: float, false_negative_rate: float = 1e-6
    ) -> int:
        """Return the Hamming distance threshold for sets with the given Jaccard similarity.

        Such sets exceed it with probability at most ``false_negative_rate``. It is never less than :attr:`radius`.
        """
        tail_probability = 1.0
        for distance in range(self.size):
            n_matches = self.size - distance
            tail_probability -= (
                math.comb(self.size, distance)
                * (1 - similarity) ** distance
                * similarity**n_matches
            )
            if tail_probability <= false_negative_rate and distance >= self.radius:
                return distance
        return self.size

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures, with one row of chunks per shingle set. Every set must be non-empty."""
        values = np.zeros((len(sets), self.chunks, 8), np.uint8)
        if sets:
            shingles = np.concatenate(sets).astype(np.uint32)
            offsets = sizes_to_bounds(map(len, sets))[:-1]
            # Multiplying by an odd number permutes the 32-bit integers.
            factors = mix(np.arange(1, self.size + 1, dtype=np.uint64)).astype(
                np.uint32
            ) | np.uint32(1)
            min_hashes = np.stack(
                [np.minimum.reduceat(shingles * factor, offsets) for factor in factors],
                axis=1,
            )
            values[:, :, : self.chunk_values] = mix(
                min_hashes.astype(np.uint64)
            ).reshape(len(sets), self.chunks, -1)
        return values.view("<i8")[:, :, 0]

    def entries(self, signatures: DataFrame) -> DataFrame:
        """Explode each ``signature`` into one (``id``, ``bucket``) row per bucket it hashes to."""
        masked_positions = combinations(range(self.chunk_values), self.chunk_errors)
        masks = F.array(
            *(
                F.lit(~sum(0xFF << 8 * i for i in positions)).cast("long")
                for positions in masked_positions
            )
        )
        chunks = signatures.select(
            "id", F.posexplode("signature").alias("number", "chunk")
        )
        bucket = F.xxhash64("number", "mask", F.col("chunk").bitwiseAND(F.col("mask")))
        return chunks.withColumn("mask", F.explode(masks)).select(
            "id", bucket.alias("bucket")
        )

    def distance(self, left: Column, right: Column) -> Column:
        """Return the Hamming distance between two signatures, as the number of differing bytes.

        Adding 127 to a byte's low seven bits carries into its high bit if any of them is set.
        """
        low_mask, high_mask = (
            int.from_bytes(bytes([byte]) * self.chunk_values) for byte in (0x7F, 0x80)
        )
        xor_chunks = F.zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
        return F.aggregate(
            xor_chunks,
            F.lit(0),
            lambda acc, bits: acc
            + F.bit_count(
                (bits.bitwiseAND(low_mask) + low_mask)
                .bitwiseOR(bits)
                .bitwiseAND(high_mask)
            ),
        )
