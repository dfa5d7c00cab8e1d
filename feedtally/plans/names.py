"""Helpers for DataFrames with arbitrary, caller-defined column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with one or more underscores to avoid a case-insensitive collision with existing columns."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
