"""Token counting for a unigram vocabulary, using a Viterbi search that never materializes the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word. Dynamic programming then tracks two values
per position: the score of the best segmentation ending there, and its token count. This needs no
back-pointers, lattice or id lists, and no shuffle: each task counts its own rows.
"""

import heapq
import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from operator import itemgetter
from pathlib import Path
from typing import Self

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from feedtally.llm.columns import with_struct_fields
from feedtally.llm.tasks import map_texts

# SentencePiece conventions: the whitespace marker, and the unknown-character penalty below the lowest piece score.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0

_WORD_PATTERN = re.compile(f"{SPACE}*+[^{SPACE}]+|{SPACE}+")
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 40


@dataclass(frozen=True)
class Vocabulary:
    """A unigram vocabulary that maps pieces to log-probabilities.

    With ``byte_fallback``, an out-of-vocabulary character counts as one token per byte; without it, consecutive
    ones count as a single unknown token. ``model`` is the serialized SentencePiece model used to normalize text.
    If it is not set, normalization replaces spaces with ``SPACE`` and prepends one.
    """

    scores: dict[str, float]
    byte_fallback: bool = False
    model: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load the vocabulary from a SentencePiece model file.

        BPE models store merge ranks instead of probabilities, so their pieces get Zipf log-probabilities, rounded
        to 1/16 nat to keep sums exact. Counts then reflect that unigram tokenizer, not the BPE merges.
        """
        model = Path(path).read_bytes()
        sp = SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        special_checks = (sp.is_unknown, sp.is_control, sp.is_unused, sp.is_byte)
        scores = {
            sp.id_to_piece(i): sp.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece: round(-16 * math.log(rank * harmonic)) / 16
                for rank, piece in enumerate(scores, 1)
            }
        return cls(scores, any(map(sp.is_byte, ids)), model)

    def normalizer(self) -> Callable[[str], str]:
        """Return the function that normalizes text before piece matching."""
        if self.model:
            return SentencePieceProcessor(model_proto=self.model).normalize
        return lambda text: text and SPACE + text.replace(" ", SPACE)


class PieceCounter:
    """Token counter that caches Viterbi results per word.

    Tie-breaking matches SentencePiece and ``tokenizers``: among equal-scoring paths to a position, the one with the
    longest last piece wins, and an unknown character is tried last. Scores are summed in double precision.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._normalize = vocabulary.normalizer()
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown = (1, min(vocabulary.scores.values()) - UNKNOWN_PENALTY)
        self._alphabet = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._tokens_span_words = SPACE not in self._alphabet or not all(
            map(_WORD_PATTERN.fullmatch, vocabulary.scores)
        )
        self._known_words: dict[str, tuple[int, float]] = {}
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()

    def count(self, text: str) -> tuple[int, float]:
        """Return the token count and score of the best segmentation of ``text``."""
        text = self._normalize(text)
        cache = self._known_words
        token_count = 0
        score = 0.0
        for word in [text] if self._tokens_span_words else _WORD_PATTERN.findall(text):
            word_token_count, word_score = cache.get(word) or self._learn(word)
            token_count += word_token_count
            score += word_score
        return token_count, score

    def _learn(self, word: str) -> tuple[int, float]:
        result = self._search(word)
        if len(self._known_words) >= _MAX_CACHED_WORDS:
            self._known_words.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known_words[word] = result
        return result

    def _search(self, word: str) -> tuple[int, float]:
        """Run the Viterbi search. Matches are ordered by end position, longest first, so strict ``>`` breaks ties."""
        matches = self._automaton.iter(word)
        unknown = self._unknown
        if not self._alphabet.issuperset(word):
            unknown_matches = (
                (i, unknown)
                for i, char in enumerate(word)
                if char not in self._alphabet
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))
        best_scores = [0.0] + [-math.inf] * len(word)
        token_counts = [0] * len(best_scores)
        unknown_run_end = -1
        for last_index, match in matches:
            end = last_index + 1
            start = end - match[0]
            score = best_scores[start] + match[1]
            if score > best_scores[end]:
                best_scores[end] = score
                if match is not unknown:
                    token_counts[end] = token_counts[start] + 1
                elif self._byte_fallback:
                    token_counts[end] = token_counts[start] + len(
                        word[last_index].encode()
                    )
                else:
                    token_counts[end] = token_counts[start] + (unknown_run_end != start)
                    unknown_run_end = end
        return token_counts[-1], best_scores[-1]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` and ``log_probability``, the natural-log score of the best segmentation.

    BOS and EOS tokens are not counted, so null or empty text has 0 tokens and score 0. Invalid UTF-8 is decoded to
    replacement characters. Long texts are not truncated. Duplicate rows get identical results, and empty input
    returns no rows. Other columns are preserved unless an output column has the same name.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    result_type = pa.struct({"n_tokens": pa.int64(), "log_probability": pa.float64()})

    def make_mapper() -> Callable[[list[bytes]], pa.Array]:
        counter = PieceCounter(broadcast_vocabulary.value)
        return lambda texts: pa.array(
            [counter.count(text.decode(errors="replace")) for text in texts],
            result_type,
        )

    return with_struct_fields(
        docs,
        map_texts(
            docs.sparkSession, make_mapper, "n_tokens long, log_probability double"
        ),
    )
