"""Time arithmetic on epoch values, so that results are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_SECONDS = 10
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000

EPOCH = date(1970, 1, 1)

# The epoch fell on a Thursday.
FIRST_MONDAY = 4 * DAY

_FEED_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"


def floor_to(value: Column, width: int, origin: int = 0) -> Column:
    """Round ``value`` down to the nearest ``origin + n * width``."""
    return value - F.pmod(value - origin if origin else value, F.lit(width))


def period_start(width: int, timestamp: Column | str = "arrived_at") -> Column:
    """Return the start, in epoch seconds, of the ``width``-second period containing the timestamp."""
    return floor_to(F.unix_seconds(timestamp), width)


def batch_start() -> Column:
    """Return the start of the ten-second batch in which a record arrived."""
    return period_start(BATCH_SECONDS)


def utc_day(timestamp: Column | str = "arrived_at") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def batch_day() -> Column:
    """Return the UTC date of a result row's ``batch_start``."""
    return utc_day(F.timestamp_seconds("batch_start"))


def utc_date(epoch_seconds: int) -> date:
    """Convert epoch seconds to a UTC date."""
    return EPOCH + timedelta(days=epoch_seconds // DAY)


def day_start_sql(seconds_expr: str) -> str:
    """Return SQL that truncates an expression to the start of its UTC day, both in epoch seconds."""
    return f"{seconds_expr} - pmod({seconds_expr}, {DAY})"


def day_starts(first_day: date, last_day: date) -> range:
    """Return the start, in epoch seconds, of each UTC day in the inclusive date range."""
    if first_day > last_day:
        raise ValueError(f"the first day {first_day} is after the last day {last_day}")
    return range(
        (first_day - EPOCH).days * DAY, ((last_day - EPOCH).days + 1) * DAY, DAY
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def micros_to_millis(micros: Column) -> Column:
    """Convert microseconds to whole milliseconds, rounding toward negative infinity."""
    return F.call_function("div", floor_to(micros, 1000), F.lit(1000))


def parse_feed_timestamp(text: Column) -> Column:
    """Parse a timestamp like ``2024-03-04T23:18:47.000Z``, returning null for other formats or invalid times."""
    return F.when(text.rlike(_FEED_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
