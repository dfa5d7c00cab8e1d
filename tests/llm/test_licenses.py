"""Tests for license detection against a brute-force search, and on complete and modified notices."""

from feedtally.llm import queries
from feedtally.llm.license_templates import TEMPLATES, Template
from feedtally.llm.licenses import scan_licenses, compute_word_idf
from tests.compare import collect_rows
from tests.llm.corpus import normalized_words, generate_text, ngrams

NAMES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def detect_license_scores(docs, templates=TEMPLATES):
    rows = scan_licenses(docs, templates).sort("doc_id").collect()
    return [{notice.template: notice.score for notice in row.licenses} for row in rows]


def test_index_finds_every_license_name(spark, folder, texts):
    rows = collect_rows(queries.license_labels(spark, folder))
    assert [row[0] for row in rows] == sorted(texts)
    for doc_id, *stats, base_labels, labels, score in rows:
        words = normalized_words(texts[doc_id])
        matches = {
            i: NAMES[ngram]
            for n in (2, 3)
            for i, ngram in enumerate(ngrams(words, n))
            if ngram in NAMES
        }
        assert stats == [
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        ]
        assert base_labels == ",".join(sorted(set(matches.values())))
        assert (
            set(matches.values()) <= set(labels.split(","))
            and 0 <= score <= 1
            and bool(score) == bool(labels)
        )


def test_every_template_fully_matches_its_own_notice(documents):
    doc_scores = detect_license_scores(
        documents(
            *(
                f"{generate_text(i, i)} {template.notice.upper()}"
                for i, template in enumerate(TEMPLATES)
            )
        )
    )
    assert [
        scores[template.name] for scores, template in zip(doc_scores, TEMPLATES)
    ] == [t.confidence for t in TEMPLATES]


def test_key_phrases_are_required_and_other_edits_only_lower_score(documents):
    template = Template(
        "grant",
        "made-up",
        "You {may copy this work} freely and at will, {without warranty}",
    )
    exact, reworded, *unmatched = detect_license_scores(
        documents(
            "You may copy this work freely and at will, without warranty.",
            "may copy this work gladly and at will, but without warranty",
            "You may copy this work freely and at will, with warranty.",
            "You may this copy work freely and at will, without warranty.",
            f"You may copy this work freely and at will {generate_text(1, 30)} without warranty.",
            "work",
        ),
        [template],
    )
    assert (
        exact == {"grant": 1} and 0.6 < reworded["grant"] < 1 and unmatched == [{}] * 4
    )


def test_idf_counts_documents_not_occurrences(documents):
    idf = compute_word_idf(documents("mit mit mit license", "license", None), TEMPLATES)
    assert idf["apache"] > idf["mit"] > idf["license"] > 0


def test_reports_every_occurrence_of_repeated_notice(documents):
    assert (
        len(scan_licenses(documents("MIT license. " * 5000)).first().licenses) == 5000
    )
