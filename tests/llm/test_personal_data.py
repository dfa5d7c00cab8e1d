"""Tests for PII detection against reference regexes, and for term redaction on a corpus with known associations.

All names, addresses and numbers are synthetic.
"""

import re

import pytest

from feedtally.llm import queries
from feedtally.llm.personal_data import sanitize
from tests.compare import collect_rows
from tests.llm.corpus import generate_text, sha256


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def collect_sanitized_texts(docs_df):
    return [
        text for _, text in collect_rows(sanitize(docs_df), "doc_id", "sanitized_text")
    ]


def test_pii_spans_match_reference_regexes(spark, folder, texts):
    rows = collect_rows(queries.personal_data_spans(spark, folder))
    assert [row[0] for row in rows] == sorted(texts)
    for doc_id, *counts, digest, spans in rows:
        spans_by_kind = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, texts[doc_id] or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        ]
        expected_spans = ",".join(
            span for kind_spans in spans_by_kind for span in kind_spans
        )
        assert (counts, digest) == (
            list(map(len, spans_by_kind)),
            sha256(expected_spans),
        ) and spans.startswith(expected_spans)


@pytest.mark.parametrize("huge", [False, True])
def test_terms_are_redacted_or_generalized_by_disclosure_risk(documents, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    email_texts = [
        f"Note {n}: Quillfeather of Karlovia, zz7, the owner, is at qf@example.org"
        for n in range(5)
    ]
    duplicate_texts = ["Only copies put Brambleworth beside bw@example.org"] * 5
    term_only_texts = ["KARLOVIA and zz7 but not Karlovian"]
    background_texts = [
        f"Note the owner of it is at {generate_text(n, 30)}" for n in range(100)
    ]
    # The address occurs in 5 of 111 documents. A term found only in those 5 discloses 97% of its information;
    # a term found in 6 discloses 91%. If the 5 are duplicates, disclosure is 88% for an address this frequent.
    assert collect_sanitized_texts(
        documents(*email_texts, *duplicate_texts, *term_only_texts, *background_texts)
    ) == [
        *(
            f"Note {n}: [redacted] of ka*, [redacted], the owner, is at [email]"
            for n in range(5)
        ),
        *["Only copies put Brambleworth beside [email]"] * 5,
        "ka* and [redacted] but not Karlovian",
        *background_texts,
    ]


@pytest.mark.parametrize("copies", [1, 2, 5])
def test_single_passage_associates_terms_with_rare_identifier(documents, copies):
    passages = ["Brambleworth, Karlovia: mail brambleworth.mail@example.org"] * copies
    background_texts = ["Bring Kate the mail"] * 1000
    # The name in the address is redacted, a possible chance co-occurrence is cut to a prefix, and a common word is kept.
    assert collect_sanitized_texts(documents(*passages, *background_texts)) == [
        *["[redacted], ka*: mail [email]"] * copies,
        *background_texts,
    ]


def test_associated_terms_are_redacted_at_any_distance_from_identifier(documents):
    filler = "the page goes on " * 10
    distant_texts = [f"Quillfeather {filler * n}qf@example.org" for n in range(1, 6)]
    mixed_distance_texts = [
        f"Brambleworth {'on ' * n}bw@example.org" for n in (1, 2, 3, 50, 60, 70, 80)
    ]
    card_texts = [
        f"Karlovia, exp 12/27, 4111 1111 1111 1111{' on' * n}" for n in range(5)
    ]
    background_texts = [f"{filler}exp 12/27"] * 100
    assert collect_sanitized_texts(
        documents(*distant_texts, *mixed_distance_texts, *card_texts, *background_texts)
    ) == [
        *(f"[redacted] {filler * n}[email]" for n in range(1, 6)),
        *(f"[redacted] {'on ' * n}[email]" for n in (1, 2, 3, 50, 60, 70, 80)),
        *(f"[redacted], exp 12/27, [card]{' on' * n}" for n in range(5)),
        *background_texts,
    ]


def test_redacts_every_name_in_long_email_list(documents):
    email_list = "".join(f"Name{n}: name{n}@example.org\n" for n in range(5000))
    assert collect_sanitized_texts(documents(email_list, "No list")) == [
        "[redacted]: [email]\n" * 5000,
        "No list",
    ]


def test_masks_overlapping_and_high_volume_identifiers(documents):
    texts = [
        "😀 +1.22.33.144 é",
        "10.0.0.1@example.org",
        "1.2.3.4111 1111 1111 1111!",
        "a@b.cc " * 20_000,
        None,
    ]
    assert collect_sanitized_texts(documents(*texts)) == [
        "😀 [phone] é",
        "[email]",
        "1.2.3.[card]!",
        "[email] " * 20_000,
        "",
    ]
