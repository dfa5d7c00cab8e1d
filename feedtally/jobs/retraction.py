"""Remove retracted posts, such as deleted posts or spam, from a stored archive and its derived result tables.

The archive is partitioned by UTC arrival day. Only partitions containing a retracted post are rewritten. The same
days of the result tables are rebuilt from the remaining posts, which refills any slots freed under a row limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.filesystem import FileSystem
from feedtally.functions.times import DAY, utc_date, utc_day
from feedtally.jobs.backfill import rebuild_days
from feedtally.operators.deliveries import countable_posts
from feedtally.operators.result_tables import DEFAULT_ROW_LIMITS, RowLimits
from feedtally.plans.joins import skew_join
from feedtally.plans.scratch import materialize
from feedtally.schemas import ARCHIVE_ORDER
from feedtally.sinks.database import Database
from feedtally.sinks.periods import Periods
from feedtally.sinks.store import WriteMode, Table, TableStore

ARCHIVE = Table(
    "post_archive",
    WriteMode.REPLACE_PERIODS,
    period=f"unix_date(day) * {DAY}L",
    folders=["day"],
)


def store_archive(archive: TableStore, deliveries: DataFrame) -> None:
    """Write complete days of deliveries to the archive used by :func:`retract`, overwriting those partitions."""
    step = archive.begin()
    step.write(ARCHIVE, deliveries.withColumn("day", utc_day()))
    step.commit(_get_affected_days(step.written(ARCHIVE)))


def retract(
    retractions: DataFrame,
    archive: TableStore,
    results_path: str,
    stop_words: DataFrame,
    caps: RowLimits = DEFAULT_ROW_LIMITS,
    database: Database | None = None,
) -> Periods:
    """Delete all deliveries of each ``tweet_id`` in ``retractions`` and correct the backfill at ``results_path``.

    Returns the affected days. IDs are matched exactly; ``retractions`` may be any size and contain duplicates, and
    nulls match nothing. The archive is committed last, so a rerun finds the same days after an interrupted run
    and none after a completed one.
    """
    retracted_ids = materialize(retractions.select("tweet_id").dropna().distinct())
    deliveries = archive.read(ARCHIVE.name)
    affected_days = _get_affected_days(
        skew_join(
            deliveries, retracted_ids, ["tweet_id"], "left_semi", deal_by=ARCHIVE_ORDER
        )
    )
    if affected_days:
        affected_df = deliveries.filter(F.col("day").isin(affected_days.dates()))
        remaining_df = skew_join(
            affected_df, retracted_ids, ["tweet_id"], "left_anti", deal_by=ARCHIVE_ORDER
        )
        step = archive.begin()
        step.write(ARCHIVE, remaining_df.select(deliveries.columns))
        rebuild_days(
            countable_posts(step.written(ARCHIVE)),
            stop_words,
            results_path,
            affected_days,
            caps,
            database,
        )
        step.commit(affected_days)
    return affected_days


def list_superseded_partitions(archive: TableStore) -> list[str]:
    """Return the paths of superseded day partitions, the only archive files that still contain retracted posts.

    These partitions are never read. As with all cleanup, deleting them is left to the operator.
    """
    fs = FileSystem(archive.spark, archive.root)
    commits = archive.commits()
    latest_commit_by_partition = {
        f"day={utc_date(day)}": commit_id
        for day, commit_id in archive.markers.latest_per_period(commits).collect()
    }
    commit_dirs = {
        commit.id: archive.folder(ARCHIVE.name, commit)
        for commit in archive.markers.finished()
    }
    return [
        f"{commit_dir}/{partition}"
        for commit_id, commit_dir in sorted(commit_dirs.items())
        for partition in sorted(fs.names(commit_dir))
        if latest_commit_by_partition.get(partition, commit_id) != commit_id
    ]


def _get_affected_days(deliveries: DataFrame) -> Periods:
    return Periods.of(
        deliveries.selectExpr(f"{ARCHIVE.period} AS day_start"), "day_start", DAY
    )
