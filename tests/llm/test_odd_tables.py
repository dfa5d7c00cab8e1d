"""Contract tests for every operator: nulls, duplicate rows, column name conflicts, invalid text and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from feedtally.llm import queries
from feedtally.llm.decontamination import find_leaks, remove_leaks
from feedtally.llm.language_models import score_documents
from feedtally.llm.licenses import scan_licenses
from feedtally.llm.line_dedup import find_repeated_lines, remove_repeated_lines
from feedtally.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from feedtally.llm.packing import plan_sequences
from feedtally.llm.personal_data import sanitize
from feedtally.llm.quality import assess_quality, keep_good_documents
from feedtally.llm.token_counts import Vocabulary, count_tokens
from feedtally.llm.url_filter import judge_urls
from tests.llm.corpus import generate_text

# Names that the operators use for output and intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = [
    *"id row key _key _Result __result _entry _dropped _shard _version carried_0 count group term a.b c`d".split(),
    *"n_words N_TOKENS score kept clean_text leaks item_ids licenses host rule verdict trust length offset".split(),
]

# The last text is intentionally invalid UTF-8.
ROWS = [
    *[(1, generate_text(1, 60).encode())] * 2,
    (1, generate_text(2, 60).encode()),
    *[(None, f"{generate_text(3, 60)} made-up@example.org MIT license.".encode())] * 2,
    (2, None),
    (3, b"caf\xe9 \xff\xfe the leak"),
]


def _benchmark(docs):
    return docs.sparkSession.sql("SELECT 1 AS item_id, 'leak' AS text")


# Each entry is (operator, expected row count, whether extra input columns pass through).
OPERATORS = {
    "count_tokens": (lambda docs: count_tokens(docs, Vocabulary({"a": -1.0})), 7, True),
    "plan_sequences": (
        lambda docs: plan_sequences(
            docs, queries.tokenizer_file(queries.PACKING_TOKENIZER)
        ),
        7,
        False,
    ),
    "score_documents": (
        lambda docs: score_documents(docs, F.col("doc_id") == 1, order=1),
        7,
        False,
    ),
    "scan_licenses": (scan_licenses, 7, True),
    "group_near_duplicates": (group_near_duplicates, 7, False),
    "find_leaks": (lambda docs: find_leaks(docs, _benchmark(docs)), 7, True),
    "sanitize": (sanitize, 7, True),
    "assess_quality": (assess_quality, 7, True),
    "judge_urls": (lambda pages: judge_urls(pages, queries.URL_RULES), 7, True),
    "find_repeated_lines": (lambda docs: find_repeated_lines(docs, 2), 7, True),
}
CLEANERS = {
    "keep_good_documents": (keep_good_documents, 5, True),
    "remove_repeated_lines": (remove_repeated_lines, 7, True),
    "drop_near_duplicates": (drop_near_duplicates, 5, True),
    "remove_leaks": (lambda docs: remove_leaks(docs, _benchmark(docs)), 7, True),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    df = spark.createDataFrame(ROWS, "doc_id int, text binary").withColumn(
        "text", F.col("text").cast("string")
    )
    df = df.withColumns(
        {name: F.lit("own") for name in [*CONFLICTING_COLUMNS, "url", "html"]}
    )
    df = df.withColumns(
        {
            "tags": F.create_map(F.lit("a"), F.lit(1)),
            "n_chars": F.lit(None).cast("long"),
        }
    )
    data_dir = tmp_path_factory.mktemp("odd")
    df.coalesce(2).write.parquet(f"{data_dir}/odd")
    df.limit(0).write.parquet(f"{data_dir}/empty")
    return {name: spark.read.parquet(f"{data_dir}/{name}") for name in ("odd", "empty")}


@pytest.fixture(scope="module")
def results(tables, tokenizer_dir):
    """Run every operator on every table in a thread pool, since jobs on tiny tables spend most of their time waiting."""

    def run_operator(operator, table):
        result = operator(tables[table])
        return result.columns, result.collect()

    pool = ThreadPoolExecutor(6)
    operators = (OPERATORS | CLEANERS).items()
    yield {
        (name, table): pool.submit(run_operator, entry[0], table)
        for name, entry in operators
        for table in tables
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", OPERATORS | CLEANERS)
def test_handles_edge_case_rows_and_empty_tables(results, name):
    _, expected_count, preserves_columns = (OPERATORS | CLEANERS)[name]
    columns, rows = results[name, "odd"].result()
    assert len(rows) == expected_count and len(
        {column.lower() for column in columns}
    ) == len(columns)
    assert results[name, "empty"].result() == (columns, [])
    if preserves_columns:
        assert {
            row[column]
            for row in rows
            for column in CONFLICTING_COLUMNS[: CONFLICTING_COLUMNS.index("n_words")]
        } == {"own"}


@pytest.mark.parametrize("name", CLEANERS)
def test_cleaners_return_exactly_the_input_columns(results, tables, name):
    columns, rows = results[name, "odd"].result()
    assert columns == tables["odd"].columns and {
        row[column] for row in rows for column in CONFLICTING_COLUMNS
    } == {"own"}


@pytest.mark.parametrize(
    "name", [name for name in OPERATORS if name != "plan_sequences"]
)
def test_duplicate_rows_get_identical_results(results, name):
    first, second = (
        row for row in results[name, "odd"].result()[1] if row.doc_id is None
    )
    assert first == second


def test_redacts_pii_once_per_duplicate_row_with_null_id(results):
    rows = [row for row in results["sanitize", "odd"].result()[1] if row.doc_id is None]
    assert [row.sanitized_text for row in rows] == [
        f"{generate_text(3, 60)} [email] MIT license."
    ] * 2
