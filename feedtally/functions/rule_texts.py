"""Keyword extraction from rule filter expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a parenthesis, which may be negated, or a term, which may end in a quoted phrase.
_TOKEN_PATTERN = r'-?\(|\)|[^\s()"]*+"[^"]*+"|[^\s()]++'

# Terms that are not keywords: the OR operator, exclusions, accounts, ticker symbols and name:value operators.
_NON_KEYWORD_PATTERN = r'\A(?:OR\z|[-@$]|[^"]*:)'


def normalize_words(text: Column) -> Column:
    """Lowercase the text, replace each run of non-word characters with one space, and trim."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}_]+", " "))


def keywords(rule_text: Column | str) -> Column:
    """Extract the distinct lowercase words, phrases and ``#hashtags`` that a rule matches on.

    Phrases are normalized with :func:`normalize_words`. Terms inside a negated group, such as ``-(spam OR ads)``,
    are excluded.
    """

    def consume_token(state: Column, token: Column) -> Column:
        is_negated = state.negated_depth > 0
        depth_delta = (
            F.when((token == "-(") | (is_negated & (token == "(")), 1)
            .when(is_negated & (token == ")"), -1)
            .otherwise(0)
        )
        keyword = F.when(token.startswith("#"), F.lower(token)).otherwise(
            normalize_words(token)
        )
        is_keyword = ~is_negated & ~token.rlike(_NON_KEYWORD_PATTERN) & (keyword != "")
        found = F.when(is_keyword, F.array_append(state.found, keyword)).otherwise(
            state.found
        )
        return F.struct(
            (state.negated_depth + depth_delta).alias("negated_depth"),
            found.alias("found"),
        )

    initial_state = F.struct(
        F.lit(0).alias("negated_depth"), F.array().cast("array<string>").alias("found")
    )
    return F.array_distinct(
        F.aggregate(
            F.regexp_extract_all(rule_text, F.lit(_TOKEN_PATTERN), 0),
            initial_state,
            consume_token,
        )["found"]
    )
