"""Tests that steps commit atomically and that a retry replaces the previous attempt."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from feedtally.filesystem import FileSystem
from feedtally.jobs.compaction import compact, list_obsolete_paths
from feedtally.sinks.periods import Periods
from feedtally.sinks.store import WriteMode, Table, TableStore
from tests.compare import collect_rows

LOG = Table("log", period="hour")
STEPS = [
    ([(1, "a", 1), (2, "a", 1), (2, "b", 1)], [1, 2]),
    ([(2, "a", 2), (3, "a", 2)], [2, 3]),
    ([(3, "a", 3)], [1, 3]),
    ([(4, "a", 4)], [4]),
]
RESULTS = {
    WriteMode.APPEND: sorted(row for rows, _ in STEPS for row in rows),
    WriteMode.UPSERT: [(1, "a", 1), (2, "a", 2), (2, "b", 1), (3, "a", 3), (4, "a", 4)],
    WriteMode.REPLACE_PERIODS: [(2, "a", 2), (3, "a", 3), (4, "a", 4)],
    WriteMode.REPLACE_ALL: [(4, "a", 4)],
}


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def listed(monkeypatch):
    """Record the names returned by directory listings."""
    names, list_names = [], FileSystem.names
    monkeypatch.setattr(
        FileSystem,
        "names",
        lambda *args: names.extend(entries := list_names(*args)) or entries,
    )
    return names


def hour_periods(*hours):
    return Periods.starting(hours, 1)


def write(store, table, rows, step_number=None):
    step = store.begin(step_number)
    step.write(
        table,
        store.spark.createDataFrame(
            rows, "hour BIGINT, name STRING, value BIGINT"
        ).coalesce(1),
    )
    return step


def write_steps(store, table):
    for rows, periods in STEPS:
        write(store, table, rows).commit(hour_periods(*periods))


@pytest.mark.parametrize("mode", WriteMode)
def test_write_modes_before_and_after_compaction(store, mode):
    write_steps(store, Table("rows", mode, key=["hour", "name"], period="hour"))
    assert collect_rows(store.read("rows")) == RESULTS[mode]
    assert list_obsolete_paths(store) == []

    compact(store)
    assert [(commit.first_step, commit.last_step) for commit in store.commits()] == [
        (0, 0),
        (1, 2),
        (3, 3),
    ]
    assert collect_rows(store.read("rows")) == RESULTS[mode]
    assert collect_rows(store.read("rows", after_step=0)) == STEPS[0][0]


def test_obsolete_paths_are_listed_but_not_read_or_deleted(store):
    write_steps(store, LOG)
    compact(store)
    obsolete_paths = list_obsolete_paths(store)
    assert len(obsolete_paths) == 4 and all(
        Path(path).exists() for path in obsolete_paths
    )
    assert not any(
        path in file
        for path in obsolete_paths
        for file in store.read("log").inputFiles()
    )


def test_uncommitted_step_is_not_visible(store):
    write(store, LOG, [(1, "kept", 1)]).commit(hour_periods(1))
    write(store, LOG, [(1, "crashed", 1)])
    assert collect_rows(store.read("log"), "name") == [("kept",)]


def test_retried_step_ignores_and_replaces_first_attempt(store):
    write(store, LOG, [(1, "before", 1)]).commit(hour_periods(1))
    write(store, LOG, [(1, "first attempt", 1)], 1).commit(hour_periods(1))
    snapshot_df = store.read("log")
    retry = write(store, LOG, [(1, "second attempt", 1)], 1)
    assert collect_rows(retry.earlier(LOG), "name") == [("before",)]
    retry.commit(hour_periods(1))
    assert collect_rows(store.read("log"), "name") == [("before",), ("second attempt",)]
    assert collect_rows(snapshot_df, "name") == [("before",), ("first attempt",)]


def test_step_prunes_commits_by_period(store):
    write_steps(store, LOG)
    step = store.begin()
    for recent_df in (
        step.earlier_in(LOG, hour_periods(4, 9)),
        step.earlier_since(LOG, 4),
    ):
        assert collect_rows(recent_df) == [(4, "a", 4)]
        assert len(recent_df.inputFiles()) == 1
    assert step.earlier_in(LOG, hour_periods(0, 5)) is None


def test_conflicting_commit_fails_without_overwriting_first_commit(store):
    slower, faster = (
        write(store, LOG, [(1, name, 1)]) for name in ("slower", "faster")
    )
    faster.commit(hour_periods(1))
    with pytest.raises(RuntimeError, match="another job"):
        slower.commit(hour_periods(1))
    assert collect_rows(store.read("log"), "name") == [("faster",)]


def test_compaction_does_not_affect_step_in_progress(store):
    write_steps(store, LOG)
    step = write(store, LOG, [(5, "a", 5)])
    compact(store)
    step.commit(hour_periods(5))
    assert collect_rows(store.read("log")) == [*RESULTS[WriteMode.APPEND], (5, "a", 5)]


def test_store_rejects_unknown_tables(store):
    with pytest.raises(LookupError, match="nothing has been written"):
        store.read("log")
    write(store, LOG, []).commit()
    with pytest.raises(LookupError, match="holds log, but not other"):
        store.read("other")
    with pytest.raises(ValueError, match="other tables"):
        write(store, Table("other"), []).commit()


def test_direct_parquet_read_fails_instead_of_returning_replaced_rows(spark, store):
    write_steps(store, Table("rows", WriteMode.REPLACE_PERIODS, period="hour"))
    for directory in (f"{store.root}/rows", store.root):
        with pytest.raises(AnalysisException):
            spark.read.parquet(directory)


def test_running_job_detects_compaction_after_obsolete_paths_are_deleted(store):
    write_steps(store, LOG)
    compact(TableStore(store.spark, store.root))
    for path in map(Path, list_obsolete_paths(store)):
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    assert collect_rows(store.begin().earlier_in(LOG, hour_periods(3))) == [
        (3, "a", 2),
        (3, "a", 3),
    ]


def test_adjacent_periods_merge_into_one_range(spark):
    assert Periods.starting([50, 0, 10, 30, 40], 10).ranges == ((0, 20), (30, 60))
    year_df = spark.range(-20, 31_536_000, 10).filter("id <> 500")
    assert Periods.of(year_df.union(year_df), "id", 10) == Periods(
        10, ((-20, 500), (510, 31_536_000))
    )


@pytest.mark.parametrize("count", [0, 3, 2000])
def test_select_filters_rows_by_any_number_of_ranges(spark, count):
    df = (
        Periods.starting(range(0, 30 * count, 30), 10)
        .widened(after=1)
        .select(spark.range(0, 70_000, 10), "id")
    )
    assert collect_rows(df) == [
        (start,) for start in range(0, 30 * count, 10) if start % 30 < 20
    ]
