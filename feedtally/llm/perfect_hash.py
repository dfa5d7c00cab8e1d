"""A compact count table backed by a minimal perfect hash of 128-bit keys.

Implements Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).
Keys are hashed into a bit array. Collision-free keys set their bit, and colliding keys are rehashed into a
smaller array. A key's slot is its rank: the number of set bits before its own. The hash uses about 3.3 bits
per key and does not store the keys.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np

from feedtally.llm.hashing import sizes_to_bounds, mix

MAX_COUNT = np.iinfo(np.uint16).max

_BITS_PER_KEY = 2


def _hash_positions(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (mix(mix(high + np.uint64(level)) ^ low) % np.uint64(size)).astype(np.int64)


@dataclass
class CountTable:
    """Maps keys to counts. A key is a well-distributed hash split into unsigned 64-bit ``high`` and ``low`` halves.

    A 32-bit fingerprint per slot rejects unknown keys, with a false positive rate of one in four billion.
    """

    level_bounds: np.ndarray
    bits: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    TYPES = {
        "level_bounds": "<i8",
        "bits": "<u8",
        "fingerprints": "<u4",
        "counts": "<u2",
    }

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> Self:
        """Build a table from keys that must be distinct. Counts are capped at ``MAX_COUNT``."""
        levels, pending = [], np.arange(len(high))
        while len(pending) or not levels:
            size = 64 * (_BITS_PER_KEY * len(pending) // 64 + 1)
            positions = _hash_positions(high[pending], low[pending], len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            pending = pending[~levels[-1][positions]]
        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        table = cls(
            sizes_to_bounds(map(len, levels)),
            bits,
            np.empty(len(high), "<u4"),
            np.empty(len(high), "<u2"),
        )
        slots = table.slots(high, low)
        table.fingerprints[slots] = low.astype(np.uint32)
        table.counts[slots] = np.minimum(counts, MAX_COUNT)
        return table

    @classmethod
    def from_bytes(cls, arrays: dict[str, bytes]) -> Self:
        """Deserialize a table from the output of :meth:`to_bytes`."""
        return cls(
            **{
                name: np.frombuffer(arrays[name], dtype)
                for name, dtype in cls.TYPES.items()
            }
        )

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize each array to bytes, keyed by field name."""
        return {
            name: getattr(self, name).astype(dtype).tobytes()
            for name, dtype in self.TYPES.items()
        }

    @cached_property
    def _set_before(self) -> np.ndarray:
        popcounts = np.bitwise_count(self.bits).astype(np.int64)
        return np.cumsum(popcounts) - popcounts

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot or -1."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (start, stop) in enumerate(pairwise(self.level_bounds)):
            word, bit = np.divmod(
                start
                + _hash_positions(high[pending], low[pending], level, stop - start),
                64,
            )
            prefix_bits = self.bits[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >= np.uint64(2**63)
            slots[pending[is_set]] = (
                self._set_before[word[is_set]]
                + np.bitwise_count(prefix_bits[is_set])
                - 1
            )
            pending = pending[~is_set]
        return slots

    def get(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if the key is not in the table."""
        slots = self.slots(high, low)
        counts = np.zeros(len(high), np.uint16)
        found = np.flatnonzero(slots >= 0)
        found = found[self.fingerprints[slots[found]] == low[found].astype(np.uint32)]
        counts[found] = self.counts[slots[found]]
        return counts
