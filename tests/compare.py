"""Helpers for comparing a DataFrame with the result of an equivalent DuckDB query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

INPUT_TABLES = ("topic_records", "post_archive", "stream_rules", "stop_words", "places")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and order match, and that the rows match regardless of order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the result of its reference SQL, using :func:`assert_same_table`."""
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``. Timestamps are in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the rows from :func:`run_sql`, sorted the same way as :func:`collect_rows`."""
    return _sorted_rows(run_sql(sql, data_dir))
