"""Hotspot detection for exact locations, using k-means on the unit sphere so clusters can span the antimeridian.

K-means is sensitive to initialization, and each restart on the full dataset takes many passes. Spark therefore
first aggregates the points into a fixed-size grid. The restarts run on that grid, and only the best result is
refined on the full dataset.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions.geo import MAX_LAT, MAX_LONG
from feedtally.operators.geo import position_counts
from feedtally.plans.scratch import materialize

_AXES = ("x", "y", "z")

# The grid covers the points' bounding cube, so it has at most 33^3 cells regardless of input size.
_GRID_STEPS = 32
_NUM_RESTARTS = 16
_GRID_ITERATIONS = 15

_MAX_REFINEMENTS = 10
_MIN_IMPROVEMENT = 0.01


def find_hotspots(posts: DataFrame, count: int = 12, seed: int = 0) -> DataFrame:
    """Return ``count`` centroids and the ``points`` assigned to each; fewer only if there are fewer positions."""
    positions = materialize(position_counts(posts).select(*_unit_vector(), "points"))
    centroids = _initialize_centroids(
        *_aggregate_by_grid_cell(positions), count, np.random.default_rng(seed)
    )
    centroids = (
        _refine_centroids(positions, centroids, count)
        if len(centroids)
        else np.eye(3)[:1]
    )

    x, y, z = centroids.T
    coordinates = {
        "lat": np.degrees(np.arctan2(z, np.hypot(x, y))),
        "long": np.degrees(np.arctan2(y, x)),
    }
    sizes = positions.groupBy(_nearest_centroid(centroids).alias("hotspot")).agg(
        F.sum("points").alias("points")
    )
    index = F.col("hotspot").cast("int")
    return sizes.select(
        "hotspot",
        *(
            F.element_at(F.lit(values.tolist()), index).alias(name)
            for name, values in coordinates.items()
        ),
        "points",
    )


def _unit_vector() -> list[Column]:
    """Convert lat/long to a canonical unit vector, ignoring longitude at the poles and treating -180 as 180."""
    lat, long = F.col("lat"), F.col("long")
    long = F.radians(
        F.when(F.abs(lat) == MAX_LAT, 0)
        .when(long == -MAX_LONG, MAX_LONG)
        .otherwise(long)
    )
    lat = F.radians(lat)
    components = (F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat))
    return [
        component.alias(axis) for component, axis in zip(components, _AXES, strict=True)
    ]


def _squared_distances(centroids: np.ndarray) -> Column:
    def build_distance_sql(centroid: list[float]) -> str:
        differences = (
            f"({axis} - {value!r}D)"
            for axis, value in zip(_AXES, centroid, strict=True)
        )
        return " + ".join(f"{difference} * {difference}" for difference in differences)

    return F.array(
        *(F.expr(build_distance_sql(centroid)) for centroid in centroids.tolist())
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the 1-based index of the centroid nearest to each position."""
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances))


def _vector_sums() -> list[Column]:
    return [F.sum(F.col(axis) * F.col("points")) for axis in _AXES]


def _normalize_centroids(sums: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    """Normalize each cluster's vector sum to get its optimal centroid, using ``fallback`` where the sum is zero."""
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.divide(sums, norms, out=fallback.copy(), where=norms > 0)


def _aggregate_by_grid_cell(positions: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean direction and point count of each non-empty grid cell."""
    side_length = (
        positions.agg(
            F.greatest(*(F.max(axis) - F.min(axis) for axis in _AXES))
        ).first()[0]
        or 0
    )
    cell_size = max(side_length / _GRID_STEPS, 1e-12)
    cells = positions.groupBy(*(F.floor(F.col(axis) / cell_size) for axis in _AXES))
    cell_stats = np.array(
        sorted(cells.agg(*_vector_sums(), F.sum("points")).collect()), float
    ).reshape(-1, 7)
    sums = cell_stats[:, 3:6]
    weights = cell_stats[:, 6]
    return _normalize_centroids(sums, sums), weights


def _initialize_centroids(
    cells: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means++ on the grid cells several times and return the lowest-cost centroids."""
    if len(cells) <= count:
        return cells

    def sq_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids[None]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, 3))
        sampling_weights = weights
        while len(centroids) < count and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * sq_distances(centroids).min(axis=1)
        for _ in range(_GRID_ITERATIONS):
            sums = np.zeros_like(centroids)
            np.add.at(
                sums, sq_distances(centroids).argmin(axis=1), cells * weights[:, None]
            )
            centroids = _normalize_centroids(sums, centroids)
        return centroids

    return min(
        (run_kmeans() for _ in range(_NUM_RESTARTS)),
        key=lambda c: weights @ sq_distances(c).min(axis=1),
    )


def _refine_centroids(
    positions: DataFrame, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Refine the centroids with Lloyd's algorithm over all points. The result has no empty clusters."""
    previous_cost, refinements = np.inf, 0
    while True:
        distance = F.array_min(_squared_distances(centroids))
        stats = positions.groupBy(_nearest_centroid(centroids)).agg(
            *_vector_sums(), F.sum(distance * F.col("points"))
        )
        stats = np.array(sorted(stats.collect()))
        centroids = centroids[stats[:, 0].astype(int) - 1]
        sums = stats[:, 1:4]
        cost = stats[:, 4].sum()
        if len(centroids) < count and cost > 0:
            farthest_point = (
                positions.orderBy(distance.desc(), *_AXES).select(*_AXES).first()
            )
            centroids = np.vstack([centroids, farthest_point])
        elif (
            cost == 0
            or cost > previous_cost * (1 - _MIN_IMPROVEMENT)
            or refinements == _MAX_REFINEMENTS
        ):
            return centroids
        else:
            centroids = _normalize_centroids(sums, centroids)
            previous_cost = cost
            refinements = refinements + 1
