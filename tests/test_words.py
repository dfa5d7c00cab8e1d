"""Tests for tokenization and for word and mention extraction."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedtally import schemas
from feedtally.functions.terms import extract_mentions, tokens
from feedtally.operators.terms import term_occurrences
from tests.compare import collect_rows
from tests.feed import post


def reference_tokenize(text: str) -> set[str]:
    unique_tokens = set(text.lower().split(" "))
    for punctuation in ".,;:":
        unique_tokens = {token.rstrip(punctuation) for token in unique_tokens}
    return unique_tokens


def assert_tokens_match_reference(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    for text, actual_tokens in df.select("text", tokens()).collect():
        assert sorted(actual_tokens) == sorted(reference_tokenize(text)), repr(text)


def test_tokenizes_all_short_combinations_of_punctuation_letters_and_whitespace(spark):
    assert_tokens_match_reference(spark, map("".join, product(".,;:a \n", repeat=5)))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(".,;: \t\n aZßİЖ́🙂", max_size=40), min_size=30, max_size=30))
def test_tokenizes_random_unicode_text(spark, texts):
    assert_tokens_match_reference(spark, texts)


def test_tokenizes_long_text_without_truncation(spark):
    long_text = " ".join(f"w{i}." for i in range(100_000))
    assert_tokens_match_reference(
        spark, [long_text, "." * 500_000 + "x", ":," * 250_000]
    )


@pytest.mark.parametrize(
    ("text", "lang", "words"),
    [
        ("RT rt: @bob: Hello hello, a &amp; b... 🙂 🙂🙂", "xx", ["hello", "🙂🙂"]),
        ("Foo,. foo., bar;: bar:;", "xx", ["bar", "bar;", "foo", "foo."]),
        ("two  spaces line.\nnext", "", ["line.\nnext", "spaces", "two"]),
        ("The, dan le cat dog", "en", ["cat", "dan", "dog", "le"]),
        ("the dan", "in", ["the"]),
        ("the le", "fr", ["le", "the"]),
        ("the", "EN", ["the"]),
        ("no language", None, []),
        (None, "en", []),
    ],
)
def test_extracts_words_from_post(spark, archived, text, lang, words):
    stop_word_rows = [
        ("the", "en"),
        ("the", "en"),
        ("Cat", "en"),
        ("dog ", "en"),
        ("dan", "in"),
        ("le", "fr"),
    ]
    stop_words_df = spark.createDataFrame(stop_word_rows, schemas.STOP_WORDS)
    terms_df = term_occurrences(
        archived(post(text=text, lang=lang)), ["word"], [], stop_words_df
    )
    assert [name for (name,) in collect_rows(terms_df, "name")] == words


def test_mentions_exclude_email_addresses(archived):
    # The handles and the email address are fictitious.
    posts_df = archived(
        post(text="@Amy, (@bob_2) and @amy: write to me@example.org @ noon")
    )
    assert posts_df.select(extract_mentions()).first()[0] == ["amy", "bob_2"]
