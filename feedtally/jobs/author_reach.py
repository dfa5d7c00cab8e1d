"""Daily author sketches per rule, used to estimate reach without rescanning historical posts."""

from pyspark.sql import DataFrame

from feedtally.operators import sketches
from feedtally.sinks.store import WriteMode, Table, TableStore

_DAILY_SKETCHES = Table(
    "daily_author_sketches", WriteMode.UPSERT, key=("rule_id", "day")
)


def upsert_daily_sketches(store: TableStore, posts: DataFrame) -> None:
    """Upsert one author sketch per rule and day. Existing sketches are replaced, so ``posts`` must cover whole days."""
    step = store.begin()
    step.write(_DAILY_SKETCHES, sketches.daily_author_sketches(posts))
    step.commit()


def read_reach(store: TableStore) -> DataFrame:
    """Return post counts and daily and seven-day distinct author counts per rule and stored day."""
    return sketches.author_reach(store.read(_DAILY_SKETCHES.name))
