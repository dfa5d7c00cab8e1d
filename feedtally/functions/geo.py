"""Column expressions for a post's coordinates. The feed uses GeoJSON order: longitude first."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LAT = 90
MAX_LONG = 180

_COORDINATES = "geo.coordinates.coordinates"


def longitude() -> Column:
    """Return the raw longitude in degrees east."""
    return F.get(_COORDINATES, 0)


def latitude() -> Column:
    """Return the raw latitude in degrees north."""
    return F.get(_COORDINATES, 1)


def has_point() -> Column:
    """Return whether a post has both coordinates, in range or not. A place tag alone does not count."""
    return longitude().isNotNull() & latitude().isNotNull()


def coordinates_in_range(lat: Column, long: Column) -> Column:
    """Return whether both coordinates are in range."""
    return (F.abs(lat) <= MAX_LAT) & (F.abs(long) <= MAX_LONG)


def has_valid_point() -> Column:
    """Return whether a post has both coordinates and they are in range. Never null."""
    return has_point() & coordinates_in_range(latitude(), longitude())
