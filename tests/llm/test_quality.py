"""Tests for quality metrics against reference counts, line filters on examples, and verdicts against labels."""

import re
from collections import Counter

from feedtally.llm import queries
from feedtally.llm.quality import assess_quality, keep_good_documents
from tests.compare import collect_rows
from tests.llm.corpus import generate_text, ngrams, split_on_whitespace, read_table_rows


def test_metrics_match_reference_counts(spark, folder, texts):
    rows = collect_rows(queries.quality_verdicts(spark, folder))
    assert [row[0] for row in rows] == sorted(texts)
    for doc_id, *metrics, failed, is_kept, _, _ in rows:
        text = texts[doc_id] or ""
        words, lines = split_on_whitespace(text), [
            line for line in text.split("\n") if split_on_whitespace(line)
        ]
        trigram_counts = Counter(ngrams(words, 3))
        repeated_word_count = len(
            {
                i + k
                for i, trigram in enumerate(ngrams(words, 3))
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        )
        symbol_count = len(re.findall("[#*$%&|<>]", text))
        assert metrics == [
            len(words),
            sum(map(len, words)),
            symbol_count,
            len(lines) - len(set(lines)),
            repeated_word_count,
        ]
        assert failed == (
            len(words) < 50 or 2 * repeated_word_count > len(words)
        ) and not (failed and is_kept)


def test_each_line_rule_removes_matching_lines(documents):
    rule_by_line = {
        "Home | About us | Contact": "navigation",
        "cheap### watches$$$ here.": "symbols",
        "BUY!! NOW!! or never.": "exclamations",
        "This site uses cookies to work.": "boilerplate",
        "12 comments": "fragment",
        "": None,
        "Yes.": None,
        "Costs rose by 5% to $3 at Smith & Sons, so x > y!": None,
        "A heading that is long enough to stay": None,
        "これは句点がなくても十分に長いので残される日本語の一行です": None,
        f"They argued about the privacy policy: {generate_text(1, 20)}": None,
    }
    (assessment,) = assess_quality(documents("\n".join(rule_by_line))).collect()
    assert dict(assessment.removed_lines) == {
        i: rule for i, rule in enumerate(rule_by_line.values()) if rule
    }
    assert assessment.clean_text == "\n".join(
        line for line, rule in rule_by_line.items() if not rule
    )


def test_documents_are_dropped_only_past_thresholds(documents):
    def build_text_with_menu(num_menu_words):
        return f"{generate_text(1, 100 - num_menu_words)}\n{' '.join(f'item{n}|' for n in range(num_menu_words))}"

    docs_df = documents(
        build_text_with_menu(30),
        build_text_with_menu(31),
        generate_text(2, 50),
        generate_text(2, 49),
    )
    assert collect_rows(keep_good_documents(docs_df)) == [
        (0, generate_text(1, 70)),
        (2, generate_text(2, 50)),
    ]


def test_verdicts_agree_with_labels(spark, sample_dir):
    data_dir = sample_dir(0.01)
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    verdicts = collect_rows(
        queries.quality_verdicts(spark, data_dir).filter("n_words >= 50"),
        "doc_id",
        "kept",
    )
    confusion_matrix = Counter(
        (bool(labels[doc_id]), is_kept)
        for doc_id, is_kept in verdicts
        if doc_id in labels
    )
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.05 * confusion_matrix[False, False]
