"""Rebuild the ten result tables from archived posts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.functions.times import DAY, day_start_sql, day_starts
from feedtally.operators.deliveries import filter_by_arrival_date
from feedtally.operators.result_tables import (
    DEFAULT_ROW_LIMITS,
    TABLES,
    RowLimits,
    Summary,
    build_summaries,
)
from feedtally.plans.concurrent import run_concurrently
from feedtally.plans.scratch import materialize
from feedtally.schemas import ARCHIVE_ORDER
from feedtally.sinks.database import Database
from feedtally.sinks.periods import Periods
from feedtally.sinks.store import WriteMode, Step, Table, TableStore

_DAY_START = day_start_sql("batch_start")


def backfill(
    posts: DataFrame,
    stop_words: DataFrame,
    output_path: str,
    first_day: date,
    last_day: date,
    row_limits: RowLimits = DEFAULT_ROW_LIMITS,
    database: Database | None = None,
) -> TableStore:
    """Backfill the store at ``output_path`` for the UTC days from ``first_day`` to ``last_day``, inclusive.

    The tables have the same columns as the streaming job's. A run atomically overwrites only those days in all
    tables, including days that now have no rows. If ``database`` is set, the same days are then overwritten there.
    """
    days = Periods.starting(day_starts(first_day, last_day), DAY)
    return rebuild_days(
        filter_by_arrival_date(posts, first_day, last_day),
        stop_words,
        output_path,
        days,
        row_limits,
        database,
    )


def rebuild_days(
    posts: DataFrame,
    stop_words: DataFrame,
    output_path: str,
    days: Periods,
    row_limits: RowLimits = DEFAULT_ROW_LIMITS,
    database: Database | None = None,
) -> TableStore:
    """Rebuild any set of days as in :func:`backfill`. ``posts`` must contain exactly the posts of those days."""
    store = TableStore(posts.sparkSession, output_path)
    step = store.begin()
    # With column pruning, rescanning the archive for each summary is cheaper than caching the posts.
    summaries = build_summaries(TABLES, stop_words, ARCHIVE_ORDER, row_limits)
    run_concurrently(
        store.spark,
        [partial(_write_tables, summary, posts, step) for summary in summaries],
    )
    step.commit(days)
    if database:
        database.replace(
            {name: step.written(_daily_table(name)) for name in TABLES}, days
        )
    return store


def _daily_table(name: str) -> Table:
    return Table(name, WriteMode.REPLACE_PERIODS, period=_DAY_START)


def _write_tables(summary: Summary, posts: DataFrame, step: Step) -> None:
    summary_df = summary.build(posts)
    if len(summary.tables) > 1:
        summary_df = materialize(summary_df)

    def write_table(name: str) -> None:
        # Result rows per day are bounded. Sorting by time enables data skipping with min/max statistics.
        df = (
            summary.tables[name](summary_df)
            .repartition(F.expr(_DAY_START))
            .sortWithinPartitions("batch_start")
        )
        step.write(_daily_table(name), df)

    run_concurrently(
        posts.sparkSession, [partial(write_table, name) for name in summary.tables]
    )
