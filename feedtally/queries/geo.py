"""Geospatial queries over post locations."""

from pyspark.sql import DataFrame, SparkSession

from feedtally.models.hotspots import find_hotspots
from feedtally.operators import geo
from feedtally.queries.common_sql import ARCHIVE_POSTS, HAS_VALID_COORDINATES
from feedtally.schemas import ARCHIVE_ORDER
from feedtally.sources.tables import archived_posts, places, topic_posts

_IN_BOX = """{y} BETWEEN south AND north AND CASE WHEN west <= east THEN {x} BETWEEN west AND east
    WHEN west > east THEN {x} >= west OR {x} <= east END"""


def geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all point coordinates in the archive with their rule IDs, with no row limit."""
    return geo.points(archived_posts(spark, data_dir))


GEO_POINTS_SQL = f"""WITH {ARCHIVE_POSTS}
SELECT lat, long, rule_id FROM posts WHERE lat IS NOT NULL AND long IS NOT NULL"""


def geo_points_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``tweet_geolocations`` rows, treating the archive as a single batch."""
    points_df = geo.points(archived_posts(spark, data_dir), ARCHIVE_ORDER)
    return geo.first_points(points_df, ARCHIVE_ORDER).drop(*ARCHIVE_ORDER)


GEO_POINTS_TOP100_SQL = f"{GEO_POINTS_SQL} ORDER BY delivery_id LIMIT 100"


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per rule and heatmap grid cell at three zoom levels."""
    return geo.grid_counts(archived_posts(spark, data_dir))


GEO_GRID_COUNTS_SQL = f"""WITH {ARCHIVE_POSTS}
SELECT rule_id, cells_per_degree, floor(lat * cells_per_degree)::BIGINT AS cell_y,
    floor(long * cells_per_degree)::BIGINT AS cell_x, count(*) AS points,
    avg(lat) AS mean_lat, avg(long) AS mean_long
FROM (SELECT *, unnest([1, 4, 16])::BIGINT AS cells_per_degree FROM posts WHERE {HAS_VALID_COORDINATES})
GROUP BY ALL"""


def place_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per place, matching by bounding box, or by place ID for posts without valid coordinates."""
    return geo.place_counts(archived_posts(spark, data_dir), places(spark, data_dir))


PLACE_POST_COUNTS_SQL = f"""WITH {ARCHIVE_POSTS}
SELECT place_id, full_name, place_type,
    (SELECT count(*) FROM posts WHERE {HAS_VALID_COORDINATES} AND {_IN_BOX.format(y="lat", x="long")}) AS inside_posts,
    (SELECT count(*) FROM posts WHERE NOT {HAS_VALID_COORDINATES} AND geo.place_id = places.place_id) AS named_posts
FROM places"""


def geo_point_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per rule by quality (swapped, zero, out of bounds, etc.); the map does not validate them."""
    return geo.point_quality(archived_posts(spark, data_dir), places(spark, data_dir))


GEO_POINT_QUALITY_SQL = f"""WITH {ARCHIVE_POSTS}
SELECT rule_id, CASE WHEN lat = 0 AND long = 0 THEN 'zero'
        WHEN {_IN_BOX.format(y="lat", x="long")} THEN 'in_place'
        WHEN {_IN_BOX.format(y="long", x="lat")} THEN 'swapped'
        WHEN NOT {HAS_VALID_COORDINATES} THEN 'off_globe'
        WHEN west + south + east + north IS NOT NULL THEN 'outside_place' ELSE 'unchecked' END AS verdict,
    count(*) AS points
FROM posts LEFT JOIN places ON geo.place_id = places.place_id
WHERE lat IS NOT NULL AND long IS NOT NULL GROUP BY ALL"""


def geo_sample_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of 100 points per topic batch instead of the first 100."""
    return geo.sample_points(topic_posts(spark, data_dir))


def geo_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archive's point coordinates into twelve hotspots for an overview map."""
    return find_hotspots(archived_posts(spark, data_dir))
