"""Term extraction from posts: topic domains, named entities, hashtags and words.

Each extractor returns an array of lowercase strings without nulls. Names are not trimmed and may be empty.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches trailing punctuation in this order: colons, semicolons, commas, periods. Out-of-order punctuation is
# kept, so "foo,." becomes "foo" but "foo.," becomes "foo.". The lookbehinds prevent a match from starting
# inside a run of punctuation, which would take quadratic time on long runs.
_TRAILING_PUNCTUATION_PATTERN = (
    r"(?=[:;,.])(?:(?<!:):++)?(?:(?<!;);++)?(?:(?<!,),++)?(?:(?<!\.)\.++)?(?= |\z)"
)

# Tokens that are not words: the retweet marker, single characters, mentions and HTML entities.
_RETWEET_MARKER = "rt"
_MIN_WORD_LENGTH = 2
_MENTION_PREFIX = "@"
_HTML_ENTITY_PREFIX = "&"

# An "@" inside a word, as in an email address, is not a mention.
_HANDLE_PATTERN = r"@(?<!\w@)(\w+)"


def _lowercase_names(names_col: str) -> Column:
    return F.transform(F.array_compact(names_col), F.lower)


def domains() -> Column:
    """Return the distinct topic domains in a post's context annotations."""
    return F.array_distinct(_lowercase_names("context_annotations.domain.name"))


def annotations() -> Column:
    """Return a post's named entities, one element per occurrence."""
    return _lowercase_names("entities.annotations.normalized_text")


def hashtags() -> Column:
    """Return the distinct hashtags that the feed extracted from a post."""
    return F.array_distinct(_lowercase_names("entities.hashtags.tag"))


def tokens(text: Column | str = "text") -> Column:
    """Split text into distinct space-separated tokens, stripping trailing punctuation.

    The only delimiter is U+0020, so tabs and line breaks stay inside tokens. Punctuation is stripped from the
    whole text at once because, unlike a per-token lambda, that supports whole-stage code generation.
    """
    return F.array_distinct(
        F.split(F.regexp_replace(F.lower(text), _TRAILING_PUNCTUATION_PATTERN, ""), " ")
    )


def is_word(token: Column) -> Column:
    """Return whether a token from :func:`tokens` counts as a word. Does not check for stop words."""
    meets_min_length = F.length(token) >= _MIN_WORD_LENGTH
    return (
        meets_min_length
        & (token != _RETWEET_MARKER)
        & ~token.startswith(_MENTION_PREFIX)
        & ~token.startswith(_HTML_ENTITY_PREFIX)
    )


def extract_mentions(text: Column | str = "text") -> Column:
    """Return the distinct handles mentioned in the text, without the ``@`` prefix."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_HANDLE_PATTERN)))


def slogan(text: Column | str = "text") -> Column:
    """Normalize case and whitespace so that copy-pasted texts compare equal."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]{2,}|[\t\r\n]", " "))
