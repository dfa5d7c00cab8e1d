"""Overflow-safe sums for counts supplied by the feed, which can be arbitrarily large.

Values are summed exactly and the result is clamped to the BIGINT range. Otherwise a single extreme count
would crash a stream, and crash it again on every restart.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BIGINT = 2**63 - 1
MIN_BIGINT = -(2**63)


def exact(amount: Column | str) -> Column:
    """Cast an amount to ``decimal(38, 0)`` so it can be summed without overflow."""
    return (F.col(amount) if isinstance(amount, str) else amount).cast("decimal(38, 0)")


def clamp_to_bigint(amount: Column) -> Column:
    """Clamp an amount to the BIGINT range, preserving nulls."""
    clamped = F.when(amount > MAX_BIGINT, MAX_BIGINT).when(
        amount < MIN_BIGINT, MIN_BIGINT
    )
    return clamped.otherwise(amount.cast("bigint"))


def saturating_add(*amounts: Column) -> Column:
    """Add BIGINT columns, clamping on overflow. Only rows that overflow use the slower decimal arithmetic."""
    return F.coalesce(
        reduce(F.try_add, amounts), clamp_to_bigint(sum(map(exact, amounts)))
    )


def total(amount: Column | str) -> Column:
    """Sum an amount over a group and apply :func:`clamp_to_bigint`."""
    return clamp_to_bigint(F.sum(exact(amount)))
