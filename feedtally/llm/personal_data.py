"""Mask personal identifiers (PII) and the terms that could re-identify them, using only Spark SQL.

Regexes detect the protected entities: email and IP addresses, card and phone numbers. A surname or username that
mostly co-occurs with one entity also identifies that person. Following Sanchez and Batet ("C-sanitized:
A Privacy Model for Document Redaction and Sanitization", 2016), the disclosure of entity c by term t is

    PMI(c; t) / IC(c) = log(P(c | t) / P(c)) / -log P(c),

the fraction of the entity's information content that the term reveals, estimated from document frequencies.
It is 1 for a term that occurs only with the entity, and about 0 for an independent term. A pair seen in few
distinct texts may co-occur by chance, so its P(c | t) is smoothed towards P(c); see :class:`DisclosurePolicy`.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.llm.columns import (
    ascii_lower,
    let,
    row_key,
    text_or_empty,
    with_findings,
)
from feedtally.plans.joins import skew_join
from feedtally.plans.scratch import materialize_to_parquet

TERM = "term"

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_STEM_LENGTH = 2
_BLOOM_FILTER_SLOTS = 2**18
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class Identifier(NamedTuple):
    """A type of protected entity: its regex, a match validator, and a normalizer used to compare values."""

    pattern: str
    valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


# Lookbehinds skip start positions that would fail just like the previous one, and possessive quantifiers need no
# backtracking stack. Neither changes the matches; both keep matching linear on long runs of letters or digits.
IDENTIFIERS = {
    "email": Identifier(
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        F.lower,
    ),
    "ip": Identifier(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        lambda value: value,
    ),
    "card": Identifier(
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: F.length(_extract_digits(value)).between(16, 19)
        & F.call_function("luhn_check", _extract_digits(value)),
        _extract_digits,
    ),
    "phone": Identifier(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
        _extract_digits,
    ),
}


@dataclass(frozen=True)
class DisclosurePolicy:
    """Disclosure thresholds for generalizing or redacting a term.

    A term co-occurs with an entity if a document contains both, at any distance. Every such pair is scored. A
    pair seen in n distinct texts has weight n against an independence prior of weight ``prior_texts``, so
    duplicates add no confidence. Parts of the identifier itself, such as the name in an email address, do not
    co-occur by chance and are not smoothed.

    A term scoring at least ``generalize_at`` is truncated to its stem, e.g. ``ro*``. It is redacted if it scores
    at least ``remove_at``, or if the stem itself would disclose too much.
    """

    generalize_at: float = 0.9
    remove_at: float = 0.99
    prior_texts: float = 0.5


def sanitize(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add ``personal_data`` (the detected spans) and ``sanitized_text`` (the text with those spans replaced).

    Each span has a ``start`` and exclusive ``end`` in code points, a ``kind`` and a ``replacement``, and spans
    are sorted by these fields. Identifiers of the same kind are leftmost, non-overlapping matches. Different
    kinds may overlap, and all are reported. Every occurrence of a sensitive term is reported, ignoring ASCII
    case, unless it is inside an identifier.

    Null or empty text yields no spans and an empty sanitized text. Ids may be null or duplicated. Long texts are
    not truncated. Duplicate rows are each counted and get the same result, and empty input produces no rows.
    Other columns are preserved unless an output column has the same name.
    """
    texts = docs.select(row_key().alias("row"), text_or_empty().alias("text"))
    mentions = materialize_to_parquet(_extract_identifiers(texts))
    terms = materialize_to_parquet(_find_sensitive_terms(texts, mentions, policy))
    identifier_spans = mentions.select(
        "row",
        "start",
        "end",
        "kind",
        F.format_string("[%s]", "kind").alias("replacement"),
    )
    findings = materialize_to_parquet(
        _group_spans_by_document(
            identifier_spans.unionByName(_find_term_spans(texts, terms))
        )
    )

    def build_result(spans: Column) -> Column:
        output_spans = F.transform(spans, lambda span: span.dropFields("covered"))
        sanitized = F.when(spans.isNull(), text_or_empty()).otherwise(
            _replaced(text_or_empty(), spans)
        )
        return F.struct(
            F.coalesce(output_spans, F.array()).alias("personal_data"),
            sanitized.alias("sanitized_text"),
        )

    return with_findings(docs, findings, build_result)


def _find_matches(
    text: Column, pattern: Column, is_valid: Callable[[Column], Column]
) -> Column:
    """Return each regex match with its distance from the previous match and its validity, or null if none is valid."""

    def build_matches(values: Column, gaps: Column) -> Column:
        def to_struct(value: Column, index: Column) -> Column:
            return F.struct(
                value.alias("value"),
                F.length(gaps[index]).alias("distance"),
                is_valid(value).alias("valid"),
            )

        return F.transform(values, to_struct)

    return let(
        F.regexp_extract_all(text, pattern, 0),
        lambda values: F.when(
            F.exists(values, is_valid),
            let(F.split(text, pattern), lambda gaps: build_matches(values, gaps)),
        ),
    )


def _explode_match_spans(matches: DataFrame) -> DataFrame:
    """Explode (``row``, ``kind``, ``matches``) to one span per valid match, counting duplicate rows in ``copies``."""
    exploded = (
        matches.select("row", "kind", F.posexplode("matches"))
        .groupBy("row", "kind", "pos", "col")
        .count()
    )
    exploded = exploded.select(
        "row", "kind", "pos", "col.*", F.col("count").alias("copies")
    )
    end = F.sum(F.col("distance") + F.length("value")).over(
        Window.partitionBy("row", "kind").orderBy("pos")
    )
    spans = exploded.withColumns({"start": end - F.length("value"), "end": end})
    return spans.filter("valid").drop("pos", "distance", "valid")


def _extract_identifiers(texts: DataFrame) -> DataFrame:
    """Return each identifier's span and ``value``, with an ``entity`` hash of its kind and normalized value."""
    matches_by_kind = [
        F.struct(
            F.lit(name),
            _find_matches(
                F.col("text"), F.lit(identifier.pattern), identifier.valid
            ).alias("matches"),
        )
        for name, identifier in IDENTIFIERS.items()
    ]
    spans = _explode_match_spans(
        texts.select(
            "row", F.inline(F.array(*matches_by_kind)).alias("kind", "matches")
        )
    )
    normalized = (
        F.when(F.col("kind") == name, identifier.canonical(F.col("value")))
        for name, identifier in IDENTIFIERS.items()
    )
    return spans.withColumn("entity", F.xxhash64("kind", F.coalesce(*normalized)))


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(ascii_lower(text), F.lit(f"{_TERM_CHARACTER}+"), 0)
    )


def _stem(term: Column) -> Column:
    return F.concat(F.left(term, F.lit(_STEM_LENGTH)), F.lit("*"))


def _extract_terms_and_stems(text: Column) -> Column:
    return let(
        _extract_terms(text),
        lambda terms: F.concat(terms, F.array_distinct(F.transform(terms, _stem))),
    )


def _build_bloom_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a bounded-size Bloom filter that keeps all rows matching ``keys``, plus some false positives."""
    key_hash = F.xxhash64(*keys.columns)
    slot = F.pmod(key_hash, F.lit(_BLOOM_FILTER_SLOTS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    bitmask = first.bitwiseOR(second).bitwiseOR(third)
    slots = F.broadcast(
        materialize_to_parquet(
            keys.groupBy(slot.alias("slot")).agg(F.bit_or(bitmask).alias("bits"))
        )
    )
    return lambda df: df.join(
        slots,
        (slot == F.col("slot")) & (bitmask.bitwiseAND(F.col("bits")) == bitmask),
        "semi",
    )


def _count_entity_term_pairs(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count co-occurrences of each ``entity`` and ``term`` or stem. ``own`` flags parts of the identifier itself.

    Entities that occur in exactly the same texts have identical counts and are merged. Otherwise, a list of
    addresses would pair each address with the terms of all the others.
    """
    text_hash = F.col("row.text_hash").alias("text_hash")
    entity_texts = mentions.select("entity", "row", "copies").distinct()
    entity_texts = materialize_to_parquet(
        entity_texts.groupBy("entity", text_hash).agg(F.sum("copies").alias("copies"))
    )
    group_key = F.bit_xor(F.xxhash64("text_hash")).alias("group")
    groups = materialize_to_parquet(
        entity_texts.groupBy("entity").agg(
            group_key, F.sum("copies").alias("with_entity")
        )
    )
    entity_texts = materialize_to_parquet(
        skew_join(entity_texts, groups, ["entity"]).drop("entity").distinct()
    )

    candidate_texts = _build_bloom_filter(entity_texts.select("text_hash"))(
        texts.select(text_hash, "text")
    ).dropDuplicates(["text_hash"])
    terms = candidate_texts.select(
        "text_hash", F.explode(_extract_terms_and_stems(F.col("text"))).alias("term")
    )
    counts = F.sum("copies").alias("with_both"), F.count("*").alias("sightings")
    pairs = (
        terms.join(entity_texts.hint("merge"), "text_hash")
        .groupBy("group", "with_entity", "term")
        .agg(*counts)
    )

    values = skew_join(
        materialize_to_parquet(mentions.select("entity", "value").distinct()),
        groups,
        ["entity"],
    )
    identifier_terms = values.select(
        "group",
        F.explode(_extract_terms_and_stems(F.col("value"))).alias("term"),
        F.lit(True).alias("own"),
    )
    return pairs.join(
        identifier_terms.distinct(), ["group", "term"], "left"
    ).withColumnRenamed("group", "entity")


def _score_disclosures(
    texts: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return ``entity``, ``term`` and ``disclosure`` for every term and stem that co-occurs with an entity."""
    pairs = materialize_to_parquet(_count_entity_term_pairs(texts, mentions))
    all_terms = texts.select(
        F.explode(_extract_terms_and_stems(F.col("text"))).alias("term")
    )
    term_counts = (
        _build_bloom_filter(pairs.select("term"))(all_terms).groupBy("term").count()
    )
    pairs = skew_join(
        pairs, materialize_to_parquet(term_counts.toDF("term", "with_term")), ["term"]
    )

    prior = F.col("with_entity") / texts.count()
    observed = F.col("with_both") / F.col("with_term")
    weight = F.when(F.col("own"), 1.0).otherwise(
        F.col("sightings") / (F.col("sightings") + policy.prior_texts)
    )
    pmi = F.log((weight * observed + (1 - weight) * prior) / prior)
    return pairs.select(
        "entity", "term", F.try_divide(pmi, -F.log(prior)).alias("disclosure")
    )


def _find_sensitive_terms(
    texts: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return each ``term`` that reaches the disclosure threshold for any entity, with its ``replacement``."""
    sensitive_pairs = materialize_to_parquet(
        _score_disclosures(texts, mentions, policy).filter(
            F.col("disclosure") >= policy.generalize_at
        )
    )
    stems = sensitive_pairs.select(
        "entity", F.col("term").alias("stem"), F.lit(True).alias("stem_reveals")
    )
    terms = sensitive_pairs.filter(~F.col("term").endswith("*")).withColumn(
        "stem", _stem(F.col("term"))
    )
    should_redact = (
        (F.col("disclosure") >= policy.remove_at)
        | F.col("stem_reveals")
        | (F.length("term") <= _STEM_LENGTH)
    )
    replacement = (
        F.when(F.bool_or(should_redact), "[redacted]")
        .otherwise(F.col("stem"))
        .alias("replacement")
    )
    return (
        terms.join(stems, ["entity", "stem"], "left")
        .groupBy("term", "stem")
        .agg(replacement)
        .drop("stem")
    )


def _find_term_spans(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the spans of sensitive terms. Search time per text does not grow with the number of terms it contains."""
    term_filter = _build_bloom_filter(terms.select("term"))
    candidate_keys = term_filter(
        texts.select("row", F.explode(_extract_terms(F.col("text"))).alias("term"))
    ).select("row")
    candidate_texts = _build_bloom_filter(candidate_keys)(texts).dropDuplicates(["row"])
    pattern = F.lit(f"{_TERM_CHARACTER}+")
    segments = F.arrays_zip(
        F.split("text", pattern), F.regexp_extract_all("text", pattern, 0)
    )
    exploded = candidate_texts.select(
        "row", F.posexplode(segments.cast("array<struct<gap: string, value: string>>"))
    )
    exploded = exploded.select(
        "row", "pos", F.length("col.gap").alias("distance"), "col.value"
    )
    end = F.sum(F.col("distance") + F.length("value")).over(
        Window.partitionBy("row").orderBy("pos")
    )
    term_offsets = exploded.select(
        "row", end.alias("end"), ascii_lower(F.col("value")).alias("term")
    )
    spans = skew_join(
        materialize_to_parquet(term_filter(term_offsets)), terms, ["term"]
    ).withColumn("start", F.col("end") - F.length("term"))
    return spans.select("row", "start", "end", F.lit(TERM).alias("kind"), "replacement")


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's spans in order, with ``covered`` set to the maximum end offset of preceding spans."""
    window = Window.partitionBy("row").orderBy("start", F.desc("end"), "kind")
    max_previous_end = F.zeroifnull(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    spans = spans.withColumn("covered", max_previous_end).filter(
        (F.col("kind") != TERM) | (F.col("end") > F.col("covered"))
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "end", "kind", "replacement", "covered"))
    )
    return spans.groupBy("row").agg(sorted_spans.alias("spans"))


def _replaced(text: Column, spans: Column) -> Column:
    """Replace the spans in a text. Slices a character array because each substring call would rescan from the start."""

    def apply_replacements(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            size = F.greatest(end - start, F.lit(0))
            return F.array_join(
                F.slice(characters, (start + 1).cast("int"), size.cast("int")), ""
            )

        outer_spans = F.filter(spans, lambda span: span.end > span.covered)
        parts = F.transform(
            outer_spans,
            lambda span: F.concat(
                slice_text(span.covered, span.start), span.replacement
            ),
        )
        return F.concat(
            F.array_join(parts, ""),
            slice_text(F.array_max(spans["end"]), F.size(characters)),
        )

    return let(F.split(text, ""), apply_replacements)
