"""Tests for the perfect hash table, and for both of its lookup strategies against reference SQL."""

import duckdb
import numpy as np
import pytest

from feedtally.llm import line_dedup, queries
from feedtally.llm.line_dedup import find_repeated_lines, index_lines
from feedtally.llm.perfect_hash import MAX_COUNT, CountTable
from tests.compare import assert_same_table, collect_rows


@pytest.fixture(params=["in place", "at the shards"])
def probing(request, monkeypatch):
    if request.param == "at the shards":
        monkeypatch.setattr(line_dedup, "WORKER_INDEX_BYTES", -1)
        monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 40)
    else:
        monkeypatch.delattr(line_dedup, "_probe_at_shards")


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(size):
    high, low, unknown_low = np.random.default_rng(7).integers(
        0, 2**64, (3, size), np.uint64
    )
    counts = np.arange(1, 2 * size, 2)
    table = CountTable.from_bytes(CountTable.build(high, low, counts).to_bytes())
    assert sorted(table.slots(high, low)) == list(range(size))
    assert list(table.get(high, low)) == list(np.minimum(counts, MAX_COUNT))
    assert not table.get(high, unknown_low).any()
    assert 8 * table.bits.nbytes <= 3.5 * size + 256


def test_repeated_lines_report_matches_sql(spark, folder, probing):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(queries.REPEATED_LINES_SQL).to_arrow_table()
    assert_same_table(queries.repeated_lines(spark, folder).toArrow(), expected)


def test_new_documents_can_probe_multi_shard_index(documents, probing):
    index = index_lines(
        documents(*("\n".join(map(str, range(n))) for n in range(30))),
        lines_per_shard=2,
    )
    result = find_repeated_lines(documents("19\n20\nnew\n\n 0\t", "3"), index=index)
    assert index.shards == 15
    assert collect_rows(result, "doc_id", "dropped_lines", "clean_text") == [
        (0, [0, 4], "20\nnew\n"),
        (1, [0], ""),
    ]
