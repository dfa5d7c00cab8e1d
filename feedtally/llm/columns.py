"""Column expressions and DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.plans.joins import broadcast_if_small
from feedtally.plans.names import unique_column_name

# Two word regexes, valid in both Java and Python: a run of anything but ASCII whitespace, and, for
# lowercased text, a run of ASCII letters, digits and non-ASCII characters.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the column as a string, with nulls replaced by the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element of a higher-order function."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses the much faster built-in ``lower``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def row_key() -> Column:
    """Return a key that identifies a document across scans, even if its ID is null or shared with another text."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add a struct's fields as columns. Spark does not push filters through a generator, so it is evaluated once."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, F.explode(F.array(struct_expr)))
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_findings(
    docs: DataFrame, findings: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``findings`` to ``docs`` and add the fields of ``build_struct(entry)`` with :func:`with_struct_fields`.

    ``findings`` must be materialized and have two columns: a unique :func:`row_key` and the entry. The entry is
    null for unmatched documents.
    """
    key_col = unique_column_name(docs, "key")
    entry_col = unique_column_name(docs, "entry")
    joined_df = docs.withColumn(key_col, row_key()).join(
        broadcast_if_small(findings.toDF(key_col, entry_col)), key_col, "left"
    )
    return with_struct_fields(joined_df, build_struct(F.col(entry_col))).drop(
        key_col, entry_col
    )


def apply_text_edit(
    docs: DataFrame, edit_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows ``edit_fn`` keeps, with the columns of ``docs`` and ``text`` replaced by ``clean_text``.

    ``n_chars`` is recomputed if present. Columns other than ``doc_id``, ``text`` and ``n_chars`` are temporarily
    aliased so that the output of ``edit_fn`` cannot overwrite them.
    """
    column_names = [name.lower() for name in docs.columns]
    aliases = [
        name if name in ("doc_id", "text", "n_chars") else f"carried_{index}"
        for index, name in enumerate(column_names)
    ]
    clean_text = F.when(F.col("text").isNotNull(), F.col("clean_text"))
    replacements = {"text": clean_text, "n_chars": F.length(clean_text).cast("long")}
    return (
        edit_fn(docs.toDF(*aliases))
        .select(*(replacements.get(name, F.col(name)) for name in aliases))
        .toDF(*docs.columns)
    )
