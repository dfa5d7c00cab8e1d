"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedtally.queries import (
    authors,
    categories,
    engagement,
    estimates,
    geo,
    hashtags,
    ingest,
    live,
    predictions,
    result_tables,
    rules,
    terms,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    result_tables,
    ingest,
    live,
    categories,
    terms,
    engagement,
    geo,
    rules,
    hashtags,
    authors,
    estimates,
    predictions,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
