"""Detect schema drift by comparing the feed's observed fields and types with the declared message schema."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from feedtally import schemas
from feedtally.sources import json_levels
from feedtally.sources.messages import MIN_MESSAGE_LENGTH


def profile_fields(records: DataFrame) -> DataFrame:
    """Return the record count and first and last arrival times for each JSON ``path`` and ``json_type``.

    Paths use dot notation, with ``[]`` for array elements. JSON objects are profiled whether or not they match
    the schema, and duplicate keys resolve to the last value. ``declared`` flags paths that exist in the schema.
    Each record is traversed within its own row, so only per-path aggregates are shuffled.
    """
    messages = records.filter(F.length("record_value") >= MIN_MESSAGE_LENGTH)
    messages = messages.select(
        "arrived_at",
        F.explode(F.array(F.expr(json_levels.mark_strings_sql("record_value")))).alias(
            "json"
        ),
    )
    declared_paths = list(_declared_paths(StructType.fromDDL(schemas.MESSAGE)))
    return (
        messages.select("arrived_at", F.inline(_extract_fields(F.col("json"))))
        .groupBy(
            "path", "json_type", F.col("path").isin(declared_paths).alias("declared")
        )
        .agg(
            F.count("*").alias("records"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


def _declared_paths(kind: DataType, path: str = "") -> Iterator[str]:
    if path:
        yield path
    if isinstance(kind, StructType):
        for field in kind:
            yield from _declared_paths(
                field.dataType, f"{path}.{field.name}" if path else field.name
            )
    elif isinstance(kind, ArrayType):
        yield from _declared_paths(kind.elementType, f"{path}[]")


def _make_node(path: Column, text: Column) -> Column:
    return F.struct(path.alias("path"), text.alias("text"))


def _extract_fields(marked_json: Column) -> Column:
    """Extract the distinct paths and types from a JSON object whose strings have been marked.

    The traversal is breadth-first, using the number of opening brackets as an upper bound on nesting depth.
    """

    def visit_level(acc: Column, _: Column) -> Column:
        level_fields = F.transform(
            acc.level,
            lambda node: F.struct(node.path.alias("path"), _json_type(node.text)),
        )
        next_level = F.flatten(F.transform(acc.level, _child_nodes))
        next_state = F.struct(
            next_level.alias("level"), F.concat(acc.found, level_fields).alias("found")
        )
        return F.when(F.size(acc.level) > 0, next_state).otherwise(acc)

    empty_fields = F.array().cast("array<struct<path: string, json_type: string>>")
    initial_state = F.struct(
        _object_members(F.lit(None), marked_json).alias("level"),
        empty_fields.alias("found"),
    )
    return F.array_distinct(
        F.aggregate(
            F.regexp_extract_all(marked_json, F.lit(r"[{\[]"), 0),
            initial_state,
            visit_level,
        )["found"]
    )


def _child_nodes(node: Column) -> Column:
    parsed_array = F.from_json(node.text, "array<string>")
    elements = F.transform(
        parsed_array, lambda text: _make_node(F.concat(node.path, F.lit("[]")), text)
    )
    children = F.when(
        node.text.startswith("{"), _object_members(node.path, node.text)
    ).when(node.text.startswith("["), elements)
    return F.coalesce(children, F.array())


def _object_members(path: Column, text: Column) -> Column:
    """Return one node per object key, holding its last value, or null if the text is not a valid JSON object."""

    def index_entry(entry: Column, index: Column) -> Column:
        return F.struct(
            F.substr(entry.key, F.lit(2)).alias("key"),
            index.alias("at"),
            entry.value.alias("text"),
        )

    def deduplicate_keys(entries: Column) -> Column:
        last_entries = F.filter(
            entries,
            lambda entry, index: ~entry.key.eqNullSafe(
                F.get(entries, index + 1)["key"]
            ),
        )
        return F.transform(
            last_entries,
            lambda entry: _make_node(F.concat_ws(".", path, entry.key), entry.text),
        )

    entries = F.map_entries(
        F.from_json(text, "map<string, string>", json_levels.STRICT_JSON_OPTIONS)
    )
    return F.transform(
        F.array(F.sort_array(F.transform(entries, index_entry))), deduplicate_keys
    )[0]


def _json_type(text: Column) -> Column:
    return (
        F.when(text.isNull(), "null")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.startswith(json_levels.STRING_MARKER), "string")
        .when(text.isin("true", "false"), "boolean")
        .when(text.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("float")
        .alias("json_type")
    )
