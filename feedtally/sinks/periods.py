"""Sets of periods (batches, minutes or days), stored as time ranges to stay compact during long replays."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions.times import DAY, utc_date

# Maximum number of ranges to inline in a filter predicate; above this, a semi join is used.
_RANGES_PER_FILTER = 32


@dataclass(frozen=True)
class Periods:
    """A set of periods of ``width`` seconds, each identified by its start time in epoch seconds.

    ``ranges`` are sorted, disjoint, half-open ``[start, end)`` intervals.
    """

    width: int = 1
    ranges: tuple[tuple[int, int], ...] = ()

    @classmethod
    def covering(cls, ranges: Iterable[tuple[int, int]], width: int) -> Self:
        """Build a set from time ranges, merging any that are adjacent or overlap."""
        merged: list[tuple[int, int]] = []
        for start, end in sorted(ranges):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return cls(width, tuple(merged))

    @classmethod
    def starting(cls, starts: Iterable[int], width: int) -> Self:
        """Build a set from period start times."""
        return cls.covering(((start, start + width) for start in starts), width)

    @classmethod
    def of(cls, df: DataFrame, column: str, width: int) -> Self:
        """Build a set from a column of period starts, collecting only the merged range boundaries to the driver."""
        edges = df.selectExpr(
            f"stack(2, {column}, true, {column} + {width}, false) AS (edge, opens)"
        )
        outer_edges = (
            edges.groupBy("edge")
            .agg((F.min("opens") == F.max("opens")).alias("is_outer"))
            .filter("is_outer")
        )
        boundaries = sorted(row.edge for row in outer_edges.collect())
        return cls(width, tuple(zip(boundaries[0::2], boundaries[1::2], strict=True)))

    def __bool__(self) -> bool:
        return bool(self.ranges)

    @property
    def first(self) -> int:
        """The start time of the earliest period."""
        return self.ranges[0][0]

    @property
    def last(self) -> int:
        """The start time of the latest period."""
        return self.ranges[-1][1] - self.width

    def widened(self, before: int = 0, after: int = 0) -> Self:
        """Return a copy with each range padded by ``before`` preceding and ``after`` following periods."""
        padded_ranges = (
            (start - before * self.width, end + after * self.width)
            for start, end in self.ranges
        )
        return self.covering(padded_ranges, self.width)

    def coarsened(self, width: int) -> Self:
        """Return the periods of a coarser ``width`` that overlap this set."""
        return self.covering(
            ((start - start % width, end + -end % width) for start, end in self.ranges),
            width,
        )

    def dates(self) -> list[date]:
        """Return the UTC dates that these periods overlap."""
        return [
            utc_date(day)
            for start, end in self.coarsened(DAY).ranges
            for day in range(start, end, DAY)
        ]

    def select(self, df: DataFrame, period_expr: str) -> DataFrame:
        """Filter to rows where the SQL expression ``period_expr`` evaluates to a period in this set."""
        if len(self.ranges) <= _RANGES_PER_FILTER:
            predicates = [
                f"{period_expr} >= {start} AND {period_expr} < {end}"
                for start, end in self.ranges
            ]
            return df.filter(" OR ".join(predicates) or "false")
        ranges = F.from_json(F.lit(json.dumps(self.ranges)), "ARRAY<ARRAY<BIGINT>>")
        periods_df = df.sparkSession.sql("SELECT 1").select(
            explode_periods(ranges, F.lit(self.width)).alias("listed")
        )
        in_range_df = df.filter(F.expr(period_expr).between(self.first, self.last))
        return in_range_df.join(
            periods_df, F.expr(period_expr) == F.col("listed"), "left_semi"
        )


def explode_periods(ranges: Column, width: Column) -> Column:
    """Explode an array of :attr:`Periods.ranges` into one row per period."""
    return F.explode(
        F.flatten(
            F.transform(
                ranges, lambda bounds: F.sequence(bounds[0], bounds[1] - width, width)
            )
        )
    )
