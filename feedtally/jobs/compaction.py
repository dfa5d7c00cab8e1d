"""Compaction for the output of a long-running stream, which adds a few small files with every step."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.sinks.commits import Commit, current
from feedtally.sinks.store import INITIAL_LOAD, Contents, Step, Table, TableStore


def compact(store: TableStore) -> None:
    """Rewrite the steps since the last compaction as a single commit, so that readers open fewer files.

    Safe to run concurrently with the writer. The latest step is skipped because the writer may still retry it.
    The initial load is also skipped, unless its tables are bucketed.
    """
    store.history.refresh()
    if len(commits := _select_commits_to_compact(store)) > 1:
        contents = Contents(store, commits)
        compaction_step = Step(
            store, Commit.new(commits[0].first_step, commits[-1].last_step)
        )
        for name, table in contents.tables.items():
            compaction_step.write(
                table, _repartition_for_write(contents.read(name), table)
            )
        compaction_step.commit(store.markers.periods(commits))
    store.markers.announce_compaction()


def _select_commits_to_compact(store: TableStore) -> list[Commit]:
    """Select the commits to compact, including an earlier compaction once later commits span as many steps.

    This keeps the commit count and write amplification logarithmic in the length of the history.
    """
    if not (latest_commit := store.history.latest()):
        return []
    finalized_commits = store.history.earlier(latest_commit.first_step)
    if all(
        table.bucketed for table in Contents(store, [latest_commit]).tables.values()
    ):
        return finalized_commits
    selected_commits: list[Commit] = []
    for commit in reversed(finalized_commits):
        num_later_steps = latest_commit.first_step - 1 - commit.last_step
        if (
            commit.first_step == INITIAL_LOAD
            or commit.last_step - commit.first_step >= max(num_later_steps, 1)
        ):
            break
        selected_commits.append(commit)
    return selected_commits[::-1]


def _repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Sort by period for data skipping, or rebalance if the table has none. The row hash splits skewed periods."""
    if table.period is None:
        return df.hint("rebalance")
    return df.sort(F.expr(table.period), F.xxhash64(*df.columns))


def list_obsolete_paths(store: TableStore) -> list[str]:
    """List the directories and markers of commits superseded by a retry or compaction.

    They are not deleted automatically: only the operator knows when all readers of an old snapshot have finished.
    """
    completed_commits = store.markers.finished()
    paths = []
    for commit in sorted(set(completed_commits) - set(current(completed_commits))):
        paths += [store.folder(name, commit) for name in store.markers.tables(commit)]
        paths.append(store.markers.path(commit))
    return paths
