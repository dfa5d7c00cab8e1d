"""Parquet tables that a job updates in atomically committed steps.

Overwriting a Parquet directory is not atomic, and appending to it duplicates rows when a step is retried. So
each attempt at a step writes its own plain Parquet directories, and a single commit marker then publishes them::

    <root>/_attempts/<table>/commit=<id>/part-*.parquet
    <root>/_commits/<group>/<id>_<first period>_<last period>.json

Files are never modified or deleted, so readers are isolated from the writer. Attempt directories include superseded
rows; they are hidden so that a plain Parquet read fails instead of returning them. Each root has a single writer.
"""

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from enum import StrEnum
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedtally.plans.ranking import top_rows
from feedtally.sinks.buckets import read_buckets, write_buckets
from feedtally.sinks.commits import Commit, CommitMarkers, History, current
from feedtally.sinks.periods import Periods

_log = logging.getLogger(__name__)

# The step that loads a table's historical data. Later steps are incremental.
INITIAL_LOAD = 0

# Filters a DataFrame by period, given the SQL expression that computes each row's period.
PeriodFilter = Callable[[DataFrame, str], DataFrame]


class WriteMode(StrEnum):
    """How a step's rows are merged with the rows of earlier steps."""

    APPEND = "append"
    UPSERT = "upsert"
    REPLACE_PERIODS = "replace_periods"
    REPLACE_ALL = "replace_all"


@dataclass(frozen=True)
class Table:
    """The definition of an output table.

    ``UPSERT`` replaces the existing row with the same ``key``. ``REPLACE_PERIODS`` overwrites every period that
    the step commits, even if it writes no rows for it. ``period`` is the column or SQL expression that identifies
    a row's period. The initial load of a ``bucketed`` table can be joined on its key without a shuffle, and
    compaction merges later steps into it. ``folders`` are the partition columns for a step's files.
    """

    name: str
    mode: WriteMode = WriteMode.APPEND
    key: Sequence[str] = ()
    period: str | None = None
    bucketed: bool = False
    folders: Sequence[str] = ()


class TableStore:
    """A store of versioned Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.markers = CommitMarkers(spark, f"{self.root}/_commits")
        self.history = History(self.markers)

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first."""
        return self.markers.counting()

    def begin(self, step: int | None = None) -> "Step":
        """Begin the next step, or the given ``step``, which may be a retry of the latest one."""
        self.history.refresh()
        latest_commit = self.history.latest()
        latest_step = latest_commit.last_step if latest_commit else INITIAL_LOAD
        if step is None:
            step = latest_step + 1 if latest_commit else INITIAL_LOAD
        if step not in (latest_step, latest_step + 1):
            raise ValueError(
                f"{self.root} is at step {latest_step}, so step {step} belongs to another output"
            )
        return Step(self, Commit.new(step, step))

    def read(self, name: str, after_step: int | None = None) -> DataFrame:
        """Read a table's current rows, or its rows as of ``after_step``, which must not have been compacted."""
        return self.read_all([name], after_step)[name]

    def read_all(
        self, names: Iterable[str], after_step: int | None = None
    ) -> dict[str, DataFrame]:
        """Read several tables from the same snapshot."""
        snapshot = self.contents(after_step)
        return {name: snapshot.read(name) for name in names}

    def contents(self, after_step: int | None = None) -> "Contents":
        """Return a snapshot of all tables as of ``after_step``, by default the latest step."""
        commits = [
            c for c in self.commits() if after_step is None or c.last_step <= after_step
        ]
        if not commits:
            raise LookupError(f"nothing has been written to {self.root} yet")
        return Contents(self, commits)

    def folder(self, name: str, commit: Commit) -> str:
        """Return a table's data directory for a commit."""
        return f"{self.root}/_attempts/{name}/commit={commit.id}"

    def scan(
        self, name: str, schema: StructType, commits: Sequence[Commit]
    ) -> DataFrame:
        """Read all rows that ``commits`` wrote to a table, with the commit id in a ``commit`` column."""
        reader = self.spark.read.schema(
            StructType(list(schema)).add("commit", "string")
        )
        reader = reader.option("basePath", f"{self.root}/_attempts/{name}")
        return reader.parquet(*(self.folder(name, commit) for commit in commits))


class Contents:
    """A snapshot of a store's tables built from ``commits``, optionally restricted by ``period_filter``."""

    def __init__(
        self,
        store: TableStore,
        commits: Sequence[Commit],
        period_filter: PeriodFilter | None = None,
    ):
        self._store = store
        self._commits = commits
        self._when = period_filter
        metadata = store.markers.tables(commits[-1])
        self.tables = {
            name: Table(**entry["table"]) for name, entry in metadata.items()
        }
        self._schemas = {
            name: StructType.fromJson(entry["schema"])
            for name, entry in metadata.items()
        }

    def read(self, name: str) -> DataFrame:
        """Read one table, merging its commits according to its write mode."""
        if name not in self.tables:
            raise LookupError(
                f"{self._store.root} holds {', '.join(sorted(self.tables))}, but not {name}"
            )
        table = self.tables[name]
        if table.mode == WriteMode.APPEND:
            df = self._scan(table, self._commits)
        elif table.mode == WriteMode.REPLACE_ALL or len(self._commits) == 1:
            df = self._scan(table, self._commits[-1:])
        elif table.mode == WriteMode.UPSERT:
            df = self._latest_per_key(table)
        else:
            df = self._latest_per_period(table)
        if self._when:
            df = self._when(df, table.period)
        return df.select(self._schemas[name].names)

    def _scan(self, table: Table, commits: Sequence[Commit]) -> DataFrame:
        store = self._store
        schema = self._schemas[table.name]
        if table.bucketed and [commit.first_step for commit in commits] == [
            INITIAL_LOAD
        ]:
            num_buckets = store.markers.tables(commits[0])[table.name]["buckets"]
            return read_buckets(
                store.spark,
                store.folder(table.name, commits[0]),
                schema,
                table.key,
                num_buckets,
            )
        return store.scan(table.name, schema, commits)

    def _latest_per_key(self, table: Table) -> DataFrame:
        """Return the latest row per key. The base commit is usually the largest, so it is anti-joined, not sorted."""
        base_commit, *later_commits = self._commits
        updates_df = self._scan(table, later_commits)
        latest_df = (
            updates_df
            if len(later_commits) == 1
            else top_rows(updates_df, table.key, [F.desc("commit")], 1)
        )
        unchanged_df = self._scan(table, [base_commit]).join(
            updates_df, list(table.key), "left_anti"
        )
        return unchanged_df.drop("commit").unionByName(latest_df.drop("commit"))

    def _latest_per_period(self, table: Table) -> DataFrame:
        df = self._scan(table, self._owning_commits).withColumn(
            "period", F.expr(table.period)
        )
        latest_df = df.join(self._owners, ["period", "commit"], "left_semi").drop(
            "period"
        )
        base = self._commits[0]
        if base.first_step == INITIAL_LOAD and base.first_period is None:
            # An initial load committed without periods is never overwritten.
            return latest_df.unionByName(self._scan(table, [base]))
        return latest_df

    @cached_property
    def _owners(self) -> DataFrame:
        latest_commits_df = self._store.markers.latest_per_period(self._commits)
        return (
            self._when(latest_commits_df, "period") if self._when else latest_commits_df
        )

    @cached_property
    def _owning_commits(self) -> Sequence[Commit]:
        """The commits to scan, pruning those whose periods have all been overwritten."""
        commit_ids = {
            row.commit for row in self._owners.select("commit").distinct().collect()
        }
        return [
            commit for commit in self._commits if commit.id in commit_ids
        ] or self._commits[-1:]


class Step:
    """One attempt at a step. It sees only earlier steps, and its writes are not visible until :meth:`commit`."""

    def __init__(self, store: TableStore, commit: Commit):
        self._store = store
        self._commit = commit
        self._previous = store.history.latest(before=commit.first_step)
        self._replaced = store.history.latest(before=commit.last_step + 1)
        self._written: dict[str, dict] = {}

    def earlier(self, table: Table) -> DataFrame | None:
        """Read the table as of the previous step, or return ``None`` in the first step."""
        if self._previous and table.mode == WriteMode.REPLACE_ALL:
            return self._read(table, [self._previous], None)
        return self._read(
            table, self._store.history.earlier(self._commit.first_step), None
        )

    def earlier_in(self, table: Table, periods: Periods) -> DataFrame | None:
        """Read earlier steps' rows in ``periods``, or return ``None`` if no earlier commit overlaps them."""
        commits = (
            self._store.history.earlier(self._commit.first_step, periods.first)
            if periods
            else []
        )
        return self._read(
            table,
            [commit for commit in commits if commit.spans_any(periods)],
            periods.select,
        )

    def earlier_since(self, table: Table, first_period: int) -> DataFrame | None:
        """Read earlier steps' rows from ``first_period`` on, or return ``None`` if no commit overlaps that range."""
        commits = self._store.history.earlier(self._commit.first_step, first_period)
        return self._read(
            table,
            commits,
            lambda df, period_expr: df.filter(f"{period_expr} >= {first_period}"),
        )

    def write(self, table: Table, df: DataFrame) -> None:
        """Stage this step's rows for a table."""
        path = self._store.folder(table.name, self._commit)
        metadata = {"table": asdict(table), "schema": df.schema.jsonValue()}
        if table.bucketed and self._commit.first_step == INITIAL_LOAD:
            metadata["buckets"] = write_buckets(df, path, table.key)
        else:
            df.write.parquet(path, partitionBy=list(table.folders) or None)
        self._written[table.name] = metadata

    def written(self, table: Table) -> DataFrame:
        """Read this step's staged rows for a table back from storage, to avoid recomputing them."""
        schema = StructType.fromJson(self._written[table.name]["schema"])
        return self._store.scan(table.name, schema, [self._commit]).select(schema.names)

    def commit(self, periods: Periods = Periods()) -> None:
        """Atomically publish all staged writes. ``periods`` are the periods that the step writes or overwrites."""
        markers = self._store.markers
        step = self._commit.last_step
        if self._previous and set(markers.tables(self._previous)) != set(self._written):
            raise ValueError(
                f"{self._store.root} holds other tables than {sorted(self._written)}"
            )
        same_step_commits = current(
            [other for other in markers.finished_since(step) if other.last_step == step]
        )
        if same_step_commits not in ([], [self._replaced]):
            raise RuntimeError(
                f"another job has written to {self._store.root} meanwhile; run this one again"
            )
        markers.create(self._commit, periods, self._written)
        elapsed_seconds = (time.time_ns() - self._commit.attempt) / 1e9
        _log.info(
            "committed step %d to %s after %.1f s",
            self._commit.last_step,
            self._store.root,
            elapsed_seconds,
        )

    def _read(
        self,
        table: Table,
        commits: Sequence[Commit],
        period_filter: PeriodFilter | None,
    ) -> DataFrame | None:
        return (
            Contents(self._store, commits, period_filter).read(table.name)
            if commits
            else None
        )
