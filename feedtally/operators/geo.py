"""Geospatial analytics: point lists, samples, heat maps and counts per place."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions.geo import (
    MAX_LAT,
    MAX_LONG,
    has_point,
    has_valid_point,
    latitude,
    longitude,
    coordinates_in_range,
)
from feedtally.operators.deliveries import BY_BATCH
from feedtally.plans.joins import skew_join
from feedtally.plans.ranking import top_rows
from feedtally.plans.scratch import materialize
from feedtally.schemas import TOPIC_ORDER

POINTS_PER_BATCH = 100

_SIDES = ("west", "south", "east", "north")

# Cell sizes in degrees. A bounding box is indexed on the finest grid where it is at most eight cells long.
_INDEX_GRIDS = (0.125, 1.0, 8.0, 64.0)
_MAX_CELLS_PER_SIDE = 8


def points(posts: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Select ``lat``, ``long`` and ``rule_id`` for every post with a point, without validating coordinates."""
    located = posts.filter(has_point())
    return located.select(
        *extra_columns, latitude().alias("lat"), longitude().alias("long"), "rule_id"
    )


def first_points(
    located: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    limit: int = POINTS_PER_BATCH,
) -> DataFrame:
    """Return the first :func:`points` in read order, across all rules."""
    return top_rows(located, by, order, limit)


def position_counts(posts: DataFrame) -> DataFrame:
    """Count the ``points`` at each valid ``lat`` and ``long``."""
    return (
        points(posts.filter(has_valid_point()))
        .groupBy("lat", "long")
        .agg(F.count("*").alias("points"))
    )


def sample_points(
    posts: DataFrame, size: int = POINTS_PER_BATCH, seed: int = 0
) -> DataFrame:
    """Sample each batch's points uniformly; ``weight`` is the number of points a sampled row represents.

    Sampling is deterministic: it selects the records whose topic position has the lowest hash.
    """
    located = materialize(points(posts, [*BY_BATCH, *TOPIC_ORDER]))
    sampled = top_rows(
        located, BY_BATCH, [F.xxhash64(F.lit(seed), *TOPIC_ORDER), *TOPIC_ORDER], size
    )
    weights = located.groupBy(*BY_BATCH).agg(
        F.greatest(F.count("*") / size, F.lit(1.0)).alias("weight")
    )
    return sampled.join(weights, list(BY_BATCH))


def grid_counts(posts: DataFrame, zoom_levels: Sequence[int] = (1, 4, 16)) -> DataFrame:
    """Compute the point count and mean position per rule and grid cell at each zoom level (cells per degree)."""
    zoom = F.col("cells_per_degree")
    return (
        points(posts.filter(has_valid_point()))
        .withColumn(
            "cells_per_degree",
            F.explode(F.lit(list(zoom_levels)).cast("array<bigint>")),
        )
        .withColumns(
            {
                "cell_y": F.floor(F.col("lat") * zoom),
                "cell_x": F.floor(F.col("long") * zoom),
            }
        )
        .groupBy("rule_id", "cells_per_degree", "cell_y", "cell_x")
        .agg(
            F.count("*").alias("points"),
            F.avg("lat").alias("mean_lat"),
            F.avg("long").alias("mean_long"),
        )
    )


def point_quality(posts: DataFrame, places: DataFrame) -> DataFrame:
    """Validate points against their tagged place's bounding box and count them per rule and ``verdict``.

    The first matching verdict applies: ``zero`` for (0, 0), ``in_place``, ``swapped`` if swapping latitude and
    longitude puts the point in the box, ``off_globe``, ``outside_place``, or ``unchecked`` if there is no box.
    """
    lat, long = F.col("lat"), F.col("long")
    west, south, east, north = map(F.col, _SIDES)

    def in_box(y: Column, x: Column) -> Column:
        in_wrapped_range = (x >= west) | (x <= east)
        return y.between(south, north) & F.when(
            west > east, in_wrapped_range
        ).otherwise(x.between(west, east))

    verdict = (
        F.when((lat == 0) & (long == 0), "zero")
        .when(in_box(lat, long), "in_place")
        .when(in_box(long, lat), "swapped")
        .when(~coordinates_in_range(lat, long), "off_globe")
        .when(west.isNotNull(), "outside_place")
        .otherwise("unchecked")
    )
    counts = (
        points(posts, ["geo.place_id"])
        .groupBy("rule_id", "place_id", "lat", "long")
        .count()
    )
    bounding_boxes = places.select("place_id", *_SIDES).dropna()
    return (
        skew_join(counts, bounding_boxes, ["place_id"], "left")
        .groupBy("rule_id", verdict.alias("verdict"))
        .agg(F.sum("count").alias("points"))
    )


def place_counts(posts: DataFrame, places: DataFrame) -> DataFrame:
    """For each place, count the posts inside its bounding box and the posts that tag it without a valid point.

    The spatial join is an equi-join on grid cells, so each point is tested against nearby boxes only.
    """
    cell_size = F.col("grid")
    point_cells = (
        position_counts(posts)
        .withColumn("grid", F.explode(F.lit(list(_INDEX_GRIDS))))
        .withColumns(
            {
                "cell_y": F.floor(F.col("lat") / cell_size),
                "cell_x": F.floor(F.col("long") / cell_size),
            }
        )
    )
    inside_counts = (
        skew_join(point_cells, _box_cells(places), ["grid", "cell_y", "cell_x"])
        .filter(F.col("lat").between(F.col("south"), F.col("north")))
        .filter(F.col("long").between(F.col("west"), F.col("east")))
        .groupBy("place_id")
        .agg(F.sum("points").alias("inside_posts"))
    )
    tagged_counts = (
        posts.filter(~has_valid_point())
        .groupBy(F.col("geo.place_id").alias("place_id"))
        .agg(F.count("*").alias("named_posts"))
    )
    return (
        places.select("place_id", "full_name", "place_type")
        .join(inside_counts, "place_id", "left")
        .join(tagged_counts, "place_id", "left")
        .fillna(0, ["inside_posts", "named_posts"])
    )


def _box_cells(places: DataFrame) -> DataFrame:
    """Return one row per bounding box and intersecting grid cell, splitting boxes at the antimeridian."""
    west, south, east, north = map(F.col, _SIDES)

    def make_span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("west"), end.alias("east"))

    def explode_cells(start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(start / F.col("grid")), F.floor(end / F.col("grid")))
        )

    split_spans = F.array(
        make_span(west, F.lit(math.inf)), make_span(F.lit(-math.inf), east)
    )
    spans = F.when(west > east, split_spans).otherwise(F.array(make_span(west, east)))
    clipped_bounds = {
        "west": F.greatest(west, F.lit(-MAX_LONG)),
        "south": F.greatest(south, F.lit(-MAX_LAT)),
        "east": F.least(east, F.lit(MAX_LONG)),
        "north": F.least(north, F.lit(MAX_LAT)),
    }
    max_side = F.greatest(east - west, north - south)
    cell_size = F.coalesce(
        *(F.when(max_side <= size * _MAX_CELLS_PER_SIDE, size) for size in _INDEX_GRIDS)
    )
    return (
        places.dropna(subset=_SIDES)
        .select("place_id", south, north, F.inline(spans))
        .withColumns(clipped_bounds)
        .filter((west <= east) & (south <= north))
        .withColumn("grid", cell_size)
        .withColumn("cell_y", explode_cells(south, north))
        .withColumn("cell_x", explode_cells(west, east))
    )
