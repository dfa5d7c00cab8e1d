"""Time-based train/test split. Holding out the most recent posts evaluates a model the way it will be used."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.functions.times import DAY, period_start
from feedtally.plans.scratch import materialize

HELD_OUT_DAYS = 3


def with_held_out(posts: DataFrame, days: int = HELD_OUT_DAYS) -> DataFrame:
    """Materialize the posts and add a ``held_out`` flag for the latest ``days`` UTC dates present in the data."""
    posts = materialize(posts)
    day = period_start(DAY)
    latest_days = (
        posts.select(day.alias("day")).distinct().orderBy(F.desc("day")).take(days)
    )
    return posts.withColumn("held_out", day.isin([row.day for row in latest_days]))
