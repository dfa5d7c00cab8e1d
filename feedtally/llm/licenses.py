"""License notice detection in pure Spark SQL, using a positional inverted index of each notice's rarest words.

Each template is indexed by its anchors: the words of one key phrase with the highest inverse document frequency
(IDF) in the corpus. Each anchor found in a document implies a candidate start position for that phrase.
Intersecting the candidates leaves only positions where all anchors occur at the expected offsets. At those
positions, the key phrases are verified and the rest of the notice is scored.

Key phrases are required for a match, so the index adds no false negatives. Only template word counts are shuffled.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.llm.columns import (
    WORD_PATTERN,
    ascii_lower,
    let,
    text_or_empty,
    with_struct_fields,
)
from feedtally.llm.license_templates import TEMPLATES, Template

# Number of high-IDF anchor words indexed per template.
_ANCHORS = 3

_POSTINGS_SCHEMA = (
    "map<string, array<struct<template: int, anchor: int, position: int>>>"
)
_ENTRIES_SCHEMA = """array<struct<
    name: string, label: string, confidence: double, size: int, lead: array<string>, lead_position: int,
    phrases: array<string>, weights: array<struct<word: string, weight: double>>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.6,
    slack_words: int = 10,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, which holds ``first_word``, ``template``, ``label`` and ``score`` per match.

    ``first_word`` is the zero-based offset of the indexed key phrase; matches are sorted by it and then by
    template. The notice's expected span, extended by ``slack_words`` on each side, must contain all key phrases
    and at least ``min_coverage`` of the template's IDF weight. The score is that coverage times the template's
    confidence. Overlapping matches are all reported.

    Null or empty text has no words and no matches. Long texts are not truncated. Duplicate rows each count toward
    the IDF and get the same result, and empty input returns no rows. Other columns pass through unless an output
    column has the same name.
    """
    index = _TemplateIndex(templates, compute_word_idf(docs, templates))

    def find_matches(words: Column) -> Column:
        results = F.transform(
            index.candidates(words),
            lambda candidate: index.verify(words, candidate, min_coverage, slack_words),
        )
        matches = F.sort_array(F.array_compact(results))
        return F.struct(
            F.size(words).cast("long").alias("n_words"), matches.alias("licenses")
        )

    return with_struct_fields(docs, let(_tokenize(), find_matches))


def compute_word_idf(
    docs: DataFrame, templates: Sequence[Template]
) -> dict[str, float]:
    """Compute the IDF of each template word over all documents, smoothed to stay positive."""
    vocabulary = sorted({word for template in templates for word in template.words})
    doc_words = docs.select(
        F.explode(
            F.array_intersect(_tokenize(), _literal(vocabulary, "array<string>"))
        ).alias("word")
    )
    doc_frequency = dict(doc_words.groupBy("word").count().collect())
    n_docs = docs.count()
    return {
        word: math.log((n_docs + 1) / (doc_frequency.get(word, 0) + 0.5))
        for word in vocabulary
    }


def _tokenize() -> Column:
    return F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(WORD_PATTERN), 0)


def _literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


class _TemplateIndex:
    """Templates and their posting lists, embedded in the query plan as literals."""

    def __init__(self, templates: Sequence[Template], idf: Mapping[str, float]):
        postings, entries = defaultdict(list), []
        for template_id, template in enumerate(templates):
            phrases = template.key_phrases
            if not phrases or not all(phrases.values()):
                raise ValueError(
                    f"template {template.name!r} needs a key phrase with words"
                )
            lead_position, lead_phrase = max(
                phrases.items(), key=lambda item: sum(map(idf.get, item[1]))
            )
            words_by_idf = sorted(
                enumerate(lead_phrase), key=lambda item: -idf[item[1]]
            )
            for anchor in range(_ANCHORS):
                position, word = words_by_idf[anchor % len(words_by_idf)]
                postings[word].append(
                    {"template": template_id, "anchor": anchor, "position": position}
                )
            entries.append(
                {
                    **template._asdict(),
                    "size": len(template.words),
                    "lead": lead_phrase,
                    "lead_position": lead_position,
                    "phrases": [f" {' '.join(words)} " for words in phrases.values()],
                    "weights": [
                        {"word": word, "weight": idf[word]}
                        for word in dict.fromkeys(template.words)
                    ],
                }
            )
        self._rare_words = list(postings)
        self._postings = _literal(postings, _POSTINGS_SCHEMA)
        self._entries = _literal(entries, _ENTRIES_SCHEMA)

    def candidates(self, words: Column) -> Column:
        """Return the candidates that match all anchors of a template, packed as ``(start << 32) + template_id``."""

        def lookup_hits(offset: Column) -> Column:
            def encode_hit(posting: Column) -> Column:
                start = (offset - posting.position).cast("long")
                return F.struct(
                    posting.anchor.alias("anchor"),
                    (F.shiftleft(start, 32) + posting.template).alias("to"),
                )

            return F.transform(self._postings[words[offset]], encode_hit)

        def get_anchor_candidates(hits: Column, anchor: int) -> Column:
            return F.filter(hits, lambda hit: (hit.anchor == anchor) & (hit.to >= 0))[
                "to"
            ]

        anchor_offsets = F.array_compact(
            F.transform(words, lambda word, i: F.when(word.isin(self._rare_words), i))
        )
        return let(
            F.flatten(F.transform(anchor_offsets, lookup_hits)),
            lambda hits: reduce(
                F.array_intersect,
                (get_anchor_candidates(hits, anchor) for anchor in range(_ANCHORS)),
            ),
        )

    def verify(
        self, words: Column, candidate: Column, min_coverage: float, slack_words: int
    ) -> Column:
        """Return the scored match for a candidate, or null if it fails verification."""
        entry = self._entries[candidate.bitwiseAND(2**32 - 1)]
        start = F.shiftright(candidate, 32).cast("int")
        passage_start = F.greatest(
            start - entry["lead_position"] - slack_words, F.lit(0)
        )
        passage_end = start - entry["lead_position"] + entry["size"] + slack_words

        def sum_weights(weights: Column) -> Column:
            return F.aggregate(
                weights["weight"], F.lit(0.0), lambda acc, weight: acc + weight
            )

        def score_passage(passage: Column) -> Column:
            padded_text = F.concat(F.lit(" "), F.array_join(passage, " "), F.lit(" "))
            has_lead_phrase = (
                F.slice(words, start + 1, F.size(entry["lead"])) == entry["lead"]
            )
            has_all_phrases = has_lead_phrase & F.forall(
                entry["phrases"], lambda phrase: F.contains(padded_text, phrase)
            )
            matched_weights = F.filter(
                entry["weights"], lambda term: F.array_contains(passage, term.word)
            )
            coverage = sum_weights(matched_weights) / sum_weights(entry["weights"])
            match = F.struct(
                start.cast("long").alias("first_word"),
                entry["name"].alias("template"),
                entry["label"].alias("label"),
                (coverage * entry["confidence"]).alias("score"),
            )
            return F.when(has_all_phrases & (coverage >= min_coverage), match)

        return let(
            F.slice(words, passage_start + 1, passage_end - passage_start),
            score_passage,
        )
