"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based ``rank``.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so each task shuffles at most
    ``limit`` rows per group, regardless of group size. This optimization applies to limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    ranked = df.withColumn("rank", rank).filter(F.col("rank") <= limit)
    return ranked.withColumn("rank", F.col("rank").cast("bigint"))


def top_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, or of the whole DataFrame if ``by`` is empty."""
    if not by:
        return df.orderBy(*order).limit(limit)
    return ranked_rows(df, by, order, limit).drop("rank")


def ranked_with_share(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    value_col: str,
) -> DataFrame:
    """Return :func:`ranked_rows` with each row's ``share`` of the whole group's ``value_col`` total.

    Totals use an aggregation because a window sum would shuffle each entire group to a single task.
    """
    totals = df.groupBy(*by).agg(F.sum(value_col).alias("_total"))
    ranked = ranked_rows(df, by, order, limit).join(totals, list(by))
    return ranked.withColumn("share", F.col(value_col) / F.col("_total")).drop("_total")
