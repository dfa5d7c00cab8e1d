"""Check the schema drift report against fields found by Python's JSON parser. The edge-case records are synthetic."""

import json
from collections import defaultdict
from contextlib import suppress

import pyarrow.parquet as pq
import pytest

from feedtally.queries.ingest import message_schema_drift
from feedtally.sources.tables import table_path
from tests import feed
from tests.compare import collect_rows

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "float",
}

ODD_VALUES = [
    '{"data":[1],"data":{"id":5,"id":"5"},"Data":null}',
    ' {"a.b":1,"a":{"b":2,"":{}},"a[]":-0,"k\\u0065y\\"":"~"}\r\n',
    '{"numbers":[1e3,1.0,1E400,-7,123456789012345678901234567890,[[true,null]]],"numbers[]":"{}"}',
    '{"matching_rules":[{"id":"7"},{"id":7},{"id":7},"[1]"]}',
    '{"deep":' * 40 + "[]" + "}" * 40,
    '{"a":1234}',
    '[{"wrapped":1}]',
    '{"cut":{"off":1}',
    "{}         ",
    None,
]


def walk_fields(value, path):
    yield path, JSON_TYPES.get(type(value), "null")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from walk_fields(member, key if path is None else f"{path}.{key}")
    elif isinstance(value, list):
        for element in value:
            yield from walk_fields(element, f"{path}[]")


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_every_path_and_type_is_counted_once_per_record(
    spark, sample_dir, tmp_path, tables
):
    edge_cases = [
        feed.make_record(value, offset, at=offset)
        for offset, value in enumerate(ODD_VALUES * 2)
    ]
    data_dir = (
        feed.write_tables(tmp_path, [edge_cases])
        if tables == "odd"
        else sample_dir(0.01)
    )
    arrivals_by_field = defaultdict(list)
    for record in pq.read_table(table_path(data_dir, "topic_records")).to_pylist():
        with suppress(ValueError):
            if len(value := record["record_value"] or "") >= 11 and isinstance(
                message := json.loads(value), dict
            ):
                for field in set(walk_fields(message, None)) - {(None, "object")}:
                    arrivals_by_field[field].append(record["arrived_at"])

    rows = collect_rows(message_schema_drift(spark, data_dir))
    expected = sorted(
        (*field, len(times), min(times), max(times))
        for field, times in arrivals_by_field.items()
    )
    assert [row[:2] + row[3:] for row in rows] == expected
    if tables == "odd":
        declared_paths = {
            "data",
            "data.id",
            "matching_rules",
            "matching_rules[]",
            "matching_rules[].id",
        }
        assert {row[0] for row in rows if row[2]} == declared_paths
