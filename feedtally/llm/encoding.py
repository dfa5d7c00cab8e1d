"""Batch-encode texts to token IDs, tokenizing each distinct word only once."""

import json
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedtally.llm.hashing import Keys, sizes_to_bounds

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 40

# UTF-8 lead bytes that never start a whitespace character. Some Unicode whitespace starts with C2, E1, E2 or E3.
_IS_NON_SPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
_TAG_PATTERN = re.compile(r"<[^ .,]+>")

# A byte-level vocabulary represents bytes as Latin-1, with unprintable bytes remapped to U+0100 onwards.
_BYTE_TO_UNICODE = {
    code: 0x100 + index
    for index, code in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, bool]:
    """Return the tokenizer and whether it is plain byte-level, so no token crosses :func:`_find_word_boundaries`."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    can_split_words = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            not _TAG_PATTERN.fullmatch(token["content"])
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, can_split_words


def _find_word_boundaries(byte_values: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces that precede a word, and of periods and commas that follow a letter."""
    inner_bytes = byte_values[1:-1]
    space_offsets = np.flatnonzero(inner_bytes == ord(" ")) + 1
    punct_offsets = (
        np.flatnonzero((inner_bytes == ord(".")) | (inner_bytes == ord(","))) + 1
    )
    return np.concatenate(
        [
            space_offsets[_IS_NON_SPACE_LEAD_BYTE[byte_values[space_offsets + 1]]],
            punct_offsets[_IS_LETTER[byte_values[punct_offsets - 1]]],
        ]
    )


class Encoder:
    """Produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)`` for a ``tokenizer.json``."""

    def __init__(self, definition: str):
        self._tokenizer, self._by_words = _load_tokenizer(definition)
        self._merge = self._tokenizer.model.tokenize
        self._known_words: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[bytes]) -> Keys:
        """Return the token IDs of each text."""
        joined = b"".join(texts)
        text_bounds = sizes_to_bounds(map(len, texts))
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[text_bounds] = True
        if self._by_words:
            is_boundary[_find_word_boundaries(np.frombuffer(joined, np.uint8))] = True
        word_bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_bounds), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_bounds) - 1, buffers
        ).dictionary_encode()

        cache = self._known_words
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        token_ids = pa.array(
            [cache.get(word) or self._learn(word) for word in distinct_words],
            pa.large_binary(),
        )
        token_ids = token_ids.take(words.indices)
        _, offsets_buffer, data_buffer = token_ids.buffers()
        token_bounds = (
            np.frombuffer(offsets_buffer, np.int64, len(word_bounds))[
                np.searchsorted(word_bounds, text_bounds)
            ]
            // 4
        )
        return Keys(
            np.frombuffer(data_buffer, np.uint32, token_bounds[-1]), token_bounds
        )

    def _learn(self, word: bytes) -> bytes:
        """Encode a word as packed 32-bit IDs, caching it if short. Alphabetic words need no pre-tokenization."""
        text = word.decode(errors="replace")
        if self._by_words and text.removeprefix(" ").isalpha():
            token_ids = [
                token.id
                for token in self._merge(
                    word.decode("latin-1").translate(_BYTE_TO_UNICODE)
                )
            ]
        else:
            token_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed_ids = array("I", token_ids).tobytes()
        if len(self._known_words) >= _MAX_CACHED_WORDS:
            self._known_words.clear()
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self._known_words[word] = packed_ids
        return packed_ids
