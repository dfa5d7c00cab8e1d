"""Check catalog queries against their reference SQL on sample and edge-case data, and run them on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedtally.queries.catalog import QUERIES, get_reference_sql
from tests.compare import assert_same_table, run_sql

WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    """Return a lookup from dataset name to directory. If the sample is missing, only tests that need it are skipped."""
    return lambda dataset: {"awkward": awkward_dir, "empty": empty_dir}.get(
        dataset
    ) or sample_dir(0.001)


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield result futures for the selected tests. Queries on tiny tables mostly wait, so they run concurrently."""

    def run_query(name, tables):
        return QUERIES[name](spark.newSession(), folders(tables)).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, tables):
    expected = run_sql(get_reference_sql(name), folders(tables))
    assert (
        expected.num_rows > 0 or tables == "sample"
    ), "the awkward feed must exercise every query"
    assert_same_table(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == 0
