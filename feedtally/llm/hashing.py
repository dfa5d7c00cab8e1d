"""Vectorized 64-bit word hashing for batches of texts."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import xxhash

# Multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class Keys(NamedTuple):
    """The keys of several texts in one flat array. The keys of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each key belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def sizes_to_bounds(sizes: Iterable[int]) -> np.ndarray:
    """Convert segment sizes to cumulative offsets: the start of each segment, then the end of the last."""
    return np.cumsum([0, *sizes], dtype=np.int64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: Sequence[bytes]) -> Keys:
    """Split on ASCII whitespace and hash each word, in order. Vectorized across words, eight bytes per pass."""
    joined = b" ".join([b"", *texts, b" " * 8])
    byte_values = np.frombuffer(joined, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    word_bounds = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = word_bounds[0::2]
    sizes = word_bounds[1::2] - word_bounds[0::2]

    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    hashes = sizes.astype(np.uint64) * _GOLDEN_RATIO_64
    active_indices = np.flatnonzero(sizes <= _LONG_WORD_BYTES)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        remaining_bytes = sizes[active_indices] - offset
        chunks = (
            uint64_view[starts[active_indices] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[active_indices] = mix(hashes[active_indices] ^ chunks)
        active_indices = active_indices[remaining_bytes > 8]
    for index in np.flatnonzero(sizes > _LONG_WORD_BYTES):
        hashes[index] = xxhash.xxh3_64_intdigest(
            joined[starts[index] : starts[index] + sizes[index]]
        )
    return Keys(
        hashes,
        np.searchsorted(starts, sizes_to_bounds(len(text) + 1 for text in texts)),
    )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` words, indexed by the position of its first word."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        combined = combined * _GOLDEN_RATIO_64 + hashes[offset : offset + num_windows]
    return mix(combined)
