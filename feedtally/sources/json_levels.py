"""Parse JSON one nesting level at a time, for cases that a single typed parse cannot handle.

Parsing a level as strings keeps the last value of a duplicate key regardless of the earlier values' types, and a
type mismatch does not affect other values. Strings are marked first to distinguish ``"12"`` from ``12``.
This costs one parse per level, so use it only on a small number of records. Expressions are built as SQL strings
because the Column API would need thousands of JVM calls in every micro-batch.
"""

from pyspark.sql.types import ArrayType, DataType, StringType, StructType

# Prefix added to every string value and key in marked JSON.
STRING_MARKER = "~"

# Options that disable the parser's non-standard JSON extensions.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRICT_JSON_OPTIONS_SQL = (
    "map("
    + ", ".join(f"'{name}', '{value}'" for name, value in STRICT_JSON_OPTIONS.items())
    + ")"
)


def mark_strings_sql(expr: str) -> str:
    """Return SQL that prefixes every string in a JSON document with ``STRING_MARKER``."""
    return (
        rf"""regexp_replace({expr}, r'"((?:[^"\\]++|\\.)*+)"', '"{STRING_MARKER}$1"')"""
    )


def object_members_sql(expr: str) -> str:
    """Return SQL that parses a JSON object into a string map, keeping duplicate keys; null if not a valid object."""
    return f"from_json({expr}, 'MAP<STRING, STRING>', {_STRICT_JSON_OPTIONS_SQL})"


def elements(expr: str) -> str:
    """Return SQL that parses a JSON array into an array of strings; null if not a valid array."""
    return f"from_json({expr}, 'ARRAY<STRING>', {_STRICT_JSON_OPTIONS_SQL})"


def type_check_sql(expr: str, kind: DataType) -> str:
    """Return SQL that checks whether marked JSON is null or matches ``kind``. Any value is a valid string."""
    if isinstance(kind, StructType):
        field_checks = " AND ".join(
            type_check_sql(_field_sql(field.name), field.dataType) for field in kind
        )
        matches_type = f"{_starts_with_sql(expr, '{')} AND {_with_fields_sql(expr, kind, field_checks)}"
    elif isinstance(kind, ArrayType):
        matches_type = f"{_starts_with_sql(expr, '[')} AND forall({elements(expr)}, item -> {type_check_sql('item', kind.elementType)})"
    elif isinstance(kind, StringType):
        return "true"
    else:
        matches_type = f"{try_cast_sql(expr, kind)} IS NOT NULL"
    return f"({expr} IS NULL OR {matches_type})"


def try_cast_sql(expr: str, kind: DataType) -> str:
    """Return SQL that casts marked JSON to ``kind``, replacing values of the wrong type with null."""
    if isinstance(kind, StructType):
        fields = ", ".join(
            f"'{field.name}', {try_cast_sql(_field_sql(field.name), field.dataType)}"
            for field in kind
        )
        return f"IF({_starts_with_sql(expr, '{')}, {_with_fields_sql(expr, kind, f'named_struct({fields})')}, NULL)"
    if isinstance(kind, ArrayType):
        return f"IF({_starts_with_sql(expr, '[')}, transform({elements(expr)}, item -> {try_cast_sql('item', kind.elementType)}), NULL)"
    if isinstance(kind, StringType):
        return f"IF(startswith({expr}, '{STRING_MARKER}'), substr({expr}, 2), {expr})"
    return f"try_cast({expr} AS {kind.simpleString()})"


def _starts_with_sql(expr: str, bracket: str) -> str:
    return rf"{expr} RLIKE r'\A\s*\{bracket}'"


def _field_sql(name: str) -> str:
    return f"level.`{STRING_MARKER}{name}`"


def _with_fields_sql(expr: str, kind: StructType, body: str) -> str:
    """Return SQL that parses the object's fields once, as strings, and evaluates ``body`` against them."""
    schema = ", ".join(f"`{STRING_MARKER}{name}` STRING" for name in kind.names)
    return f"transform(array(from_json({expr}, '{schema}')), level -> {body})[0]"
