"""Column expressions for a post's matching rules, categories and engagement metrics."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedtally.functions.amounts import saturating_add
from feedtally.schemas import METRICS

OTHER = "other"

# Mappings from raw feed values to categories. Matching is exact.
REACTION_TYPES = {"retweeted": "retweet", "quoted": "quote", "replied_to": "replied_to"}
LANGUAGES = {"en": "en", "in": "in"}
CLIENTS = {
    "Twitter Web App": "web",
    "Twitter for iPhone": "iphone",
    "Twitter for Android": "android",
}


def _map_to_category(
    value: Column, categories: Mapping[str, str], default: str
) -> Column:
    """Map a value to its category, using ``default`` for unmapped values and preserving nulls."""
    case_expr = F.when(value.isNull(), None)
    for raw_value, category in categories.items():
        case_expr = case_expr.when(value == raw_value, category)
    return case_expr.otherwise(default)


def first_rule_id(rules_col: str = "matching_rules") -> Column:
    """Return the id of the first rule, to which the post is attributed. Never falls back to a later rule."""
    return F.get(rules_col, 0)["id"]


def all_rule_ids() -> Column:
    """Return the distinct ids of the rules that a post matched."""
    return F.array_distinct(F.array_compact("matching_rules.id"))


def target_id() -> Column:
    """Return the id of the first referenced post."""
    return F.get("referenced_tweets", 0)["id"]


def reaction_type() -> Column:
    """Return the raw type of a post's first reference."""
    return F.get("referenced_tweets", 0)["type"]


def is_retweet() -> Column:
    """Return whether a post is a retweet. Never null."""
    return reaction_type().eqNullSafe("retweeted")


def is_reaction() -> Column:
    """Return whether a post retweets, quotes or replies to a post other than itself."""
    return (
        reaction_type().isin(*REACTION_TYPES)
        & (target_id() != "")
        & (target_id() != F.col("tweet_id"))
    )


def reaction_counts(reaction: Column) -> list[Column]:
    """Count ``retweets``, ``quotes`` and ``replies`` over a column of :func:`reaction_type` values."""
    types_by_alias = {
        "retweets": "retweeted",
        "quotes": "quoted",
        "replies": "replied_to",
    }
    return [
        F.count_if(reaction == raw_value).alias(name)
        for name, raw_value in types_by_alias.items()
    ]


def post_type() -> Column:
    """Classify a post as ``retweet``, ``quote`` or ``replied_to``, defaulting to ``tweet``."""
    return _map_to_category(
        F.coalesce(reaction_type(), F.lit("")), REACTION_TYPES, "tweet"
    )


def language_bucket() -> Column:
    """Map the language to ``en``, ``in`` (Indonesian) or ``other``, preserving nulls."""
    return _map_to_category(F.col("lang"), LANGUAGES, OTHER)


def client_bucket() -> Column:
    """Map the client application to ``web``, ``iphone``, ``android`` or ``other``, preserving nulls."""
    return _map_to_category(F.col("source"), CLIENTS, OTHER)


def has_metrics() -> Column:
    """Return whether the ``public_metrics`` struct is present, even if all its fields are null."""
    return F.col("public_metrics").isNotNull()


def metric(name: str) -> Column:
    """Return the named engagement metric, or 0 if it is missing."""
    return F.coalesce(F.col("public_metrics")[name], F.lit(0))


def popularity() -> Column:
    """Return the sum of retweets, replies, likes and quotes."""
    return saturating_add(*map(metric, METRICS))
