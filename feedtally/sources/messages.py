"""Validate and parse topic records in batch or streaming DataFrames.

Null fields are treated as missing, and duplicate keys resolve to the last value. An unparseable record never
fails a job: it gets the outcome ``malformed``, even if only one field has the wrong type and the rest are
valid.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedtally import schemas
from feedtally.functions.posts import first_rule_id
from feedtally.functions.times import batch_start, parse_feed_timestamp
from feedtally.sources import json_levels

# The length of '{"data":{}}'. Anything shorter is a keep-alive line or noise.
MIN_MESSAGE_LENGTH = 11

# Possible parse outcomes, in order of precedence.
OUTCOMES = ("short", "malformed", "no_data", "no_rule", "post")

# The delivery ID packs the partition and offset: up to 32,768 partitions of 2^48 records each.
_OFFSET_BITS = 48

_RECORD_COLUMNS = ("partition_id", "record_offset", "arrived_at")
_UNPARSED = "_unparsed"
_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _UNPARSED,
    **json_levels.STRICT_JSON_OPTIONS,
}


def _parse(value: Column, schema: str) -> Column:
    return F.from_json(value, f"{schema}, {_UNPARSED} STRING", _STRICT_JSON)


@cache
def _second_reading() -> str:
    """Return fallback SQL to parse a ``record_value`` rejected by the typed parse; null if it really is malformed.

    The typed parse also rejects a wrongly typed value that a later duplicate key overrides.
    """
    message_schema = StructType.fromDDL(schemas.MESSAGE)
    is_valid = f"{json_levels.object_members_sql('json')} IS NOT NULL AND {json_levels.type_check_sql('json', message_schema)}"
    parse_sql = (
        f"IF({is_valid}, {json_levels.try_cast_sql('json', message_schema)}, NULL)"
    )
    return f"transform(array({json_levels.mark_strings_sql('record_value')}), json -> {parse_sql})[0]"


def _delivery_id() -> Column:
    return F.shiftleft("partition_id", _OFFSET_BITS).bitwiseXOR(F.col("record_offset"))


def parse_records(records: DataFrame) -> DataFrame:
    """Return one row per record with its ``outcome`` and message fields, using the archive's column names.

    ``record_value`` is kept only for malformed records, and fields are flattened into separate columns. This
    makes the result cheap to cache and allows column pruning on the cached data.
    """
    value, short, message = map(F.col, ("record_value", "short", "message"))
    # Check for the last required character, since computing the length would scan the whole value.
    is_short = value.isNull() | (F.substring(value, MIN_MESSAGE_LENGTH, 1) == "")
    parsed = _parse(F.when(~short, value), schemas.MESSAGE)
    parsed_with_fallback = F.when(
        message[_UNPARSED].isNull(), message.dropFields(_UNPARSED)
    ).otherwise(F.expr(_second_reading()))
    is_malformed = ~short & message.isNull()
    rule_id = first_rule_id("message.matching_rules")
    outcome = (
        F.when(short, "short")
        .when(is_malformed, "malformed")
        .when(message["data"].isNull(), "no_data")
        .when(rule_id.isNull(), "no_rule")
        .otherwise("post")
    )
    return (
        records.withColumn("short", is_short)
        # The generator blocks predicate pushdown. Without it, each downstream filter would parse the JSON again.
        .withColumn("message", F.explode(F.array(parsed)))
        .withColumn("message", F.explode(F.array(parsed_with_fallback)))
        .select(
            *_RECORD_COLUMNS,
            outcome.alias("outcome"),
            F.when(is_malformed, value).alias("record_value"),
            _delivery_id().alias("delivery_id"),
            F.col("message.data.id").alias("tweet_id"),
            parse_feed_timestamp(F.col("message.data.created_at")).alias("created_at"),
            *(f"message.data.{field}" for field in schemas.POST_FIELDS),
            "message.matching_rules",
            rule_id.alias("rule_id"),
            batch_start().alias("batch_start"),
        )
    )


def accepted_posts(parsed: DataFrame) -> DataFrame:
    """Filter parsed records to countable posts, with the same columns as archived posts."""
    return parsed.filter(F.col("outcome") == "post").drop("outcome", "record_value")


def malformed_records(parsed: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their raw value, partition and offset."""
    return parsed.filter(F.col("outcome") == "malformed").select(
        *_RECORD_COLUMNS, "record_value"
    )


def parse_posts(records: DataFrame) -> DataFrame:
    """Parse raw records and return the countable posts."""
    return accepted_posts(parse_records(records))


def repair_records(malformed: DataFrame) -> DataFrame:
    """Repair malformed records that hold a valid JSON object, optionally wrapped in a single-element array.

    Fields and array elements of the wrong type are set to null; all other values are preserved.
    """
    array_elements = F.expr(json_levels.elements("json"))
    unwrapped = F.when(F.size(array_elements) == 1, array_elements[0]).otherwise(
        F.col("json")
    )
    message = F.expr(
        json_levels.try_cast_sql("json", StructType.fromDDL(schemas.MESSAGE))
    )
    return (
        malformed.withColumn(
            "json", F.expr(json_levels.mark_strings_sql("record_value"))
        )
        .withColumn("json", F.explode(F.array(unwrapped)))
        .filter(F.expr(json_levels.object_members_sql("json")).isNotNull())
        .select(
            *_RECORD_COLUMNS,
            F.explode(F.array(F.to_json(message))).alias("record_value"),
        )
        # Numbers outside the DOUBLE range do not round-trip through JSON.
        .filter(_parse(F.col("record_value"), schemas.MESSAGE)[_UNPARSED].isNull())
    )


def defect() -> Column:
    """Return a malformed record's failure reason: ``blank``, ``not_an_object``, ``broken_json``, or a field name.

    Type mismatches are located by reparsing one field at a time, so use this only on a small number of records.
    """
    value = F.col("record_value")
    schemas_by_reason = {
        "broken_json": "data STRING",
        "data": "data STRUCT<id STRING>",
        **{
            f"data.{name}": f"data STRUCT<{name} {ddl}>"
            for name, ddl in schemas.POST_FIELDS.items()
            if ddl != "STRING"
        },
        "matching_rules": schemas.RULES,
    }
    reason = F.when(~value.rlike(r"[^ \t\r\n]"), "blank").when(
        ~value.rlike(r"\A[ \t\r\n]*\{"), "not_an_object"
    )
    for name, schema in schemas_by_reason.items():
        reason = reason.when(_parse(value, schema)[_UNPARSED].isNotNull(), name)
    return reason
