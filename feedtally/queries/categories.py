"""Post type, language, client and engagement aggregates per rule over the full archive."""

from pyspark.sql import DataFrame, SparkSession

from feedtally.functions.posts import client_bucket, language_bucket, post_type
from feedtally.operators import categories
from feedtally.queries.common_sql import ARCHIVE_POSTS, select_counters
from feedtally.sources.tables import archived_posts


def _category_counts_sql(column: str) -> str:
    return f"""WITH {ARCHIVE_POSTS}
SELECT {column} AS category, rule_id, count(*) AS count FROM posts WHERE {column} IS NOT NULL GROUP BY ALL"""


def _compute_counters(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    return categories.counter_group(
        categories.rule_counters(archived_posts(spark, data_dir), [group]), group
    )


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per type and rule."""
    return categories.category_counts(archived_posts(spark, data_dir), post_type())


TYPE_COUNTS_SQL = _category_counts_sql("post_type")


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per language bucket and rule."""
    return categories.category_counts(
        archived_posts(spark, data_dir), language_bucket()
    )


LANGUAGE_COUNTS_SQL = _category_counts_sql("language")


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per client application and rule."""
    return categories.category_counts(archived_posts(spark, data_dir), client_bucket())


SOURCE_COUNTS_SQL = _category_counts_sql("client")


def metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum retweets, replies, likes and quotes, returning one row per rule and metric."""
    return categories.metric_totals(archived_posts(spark, data_dir))


METRIC_TOTALS_SQL = f"""WITH {ARCHIVE_POSTS}
SELECT metric, rule_id, total FROM ({select_counters("metric")})
UNPIVOT (total FOR metric IN (retweet_count, reply_count, like_count, quote_count))"""


def type_counts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``tweet_types`` rows, treating the archive as a single batch."""
    return _compute_counters(spark, data_dir, "type")


TYPE_COUNTS_BY_RULE_SQL = f"WITH {ARCHIVE_POSTS} {select_counters('type')}"


def language_counts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``tweet_languages`` rows, treating the archive as a single batch."""
    return _compute_counters(spark, data_dir, "lang")


LANGUAGE_COUNTS_BY_RULE_SQL = f"WITH {ARCHIVE_POSTS} {select_counters('lang')}"


def metric_totals_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``tweet_metrics`` rows, treating the archive as a single batch."""
    return _compute_counters(spark, data_dir, "metric")


METRIC_TOTALS_BY_RULE_SQL = f"WITH {ARCHIVE_POSTS} {select_counters('metric')}"


def source_counts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``tweet_sources`` rows, treating the archive as a single batch."""
    return _compute_counters(spark, data_dir, "source")


SOURCE_COUNTS_BY_RULE_SQL = f"WITH {ARCHIVE_POSTS} {select_counters('source')}"


def fused_category_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per rule with all four counter groups; groups with no matching posts are null."""
    return categories.rule_counters(archived_posts(spark, data_dir))


FUSED_CATEGORY_PIVOTS_SQL = rf"""WITH {ARCHIVE_POSTS}
SELECT * FROM (SELECT rule_id, COLUMNS('.*_count') AS "type_\0" FROM ({select_counters("type")}))
NATURAL LEFT JOIN (SELECT rule_id, COLUMNS('.*_count') AS "lang_\0" FROM ({select_counters("lang")}))
NATURAL LEFT JOIN (SELECT rule_id, COLUMNS('.*_count') AS "metric_\0" FROM ({select_counters("metric")}))
NATURAL LEFT JOIN (SELECT rule_id, COLUMNS('.*_count') AS "source_\0" FROM ({select_counters("source")}))"""


def other_bucket_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the ``other`` language and client buckets by raw value."""
    return categories.other_bucket_breakdown(archived_posts(spark, data_dir))


OTHER_BUCKET_BREAKDOWN_SQL = f"""WITH {ARCHIVE_POSTS},
hidden AS (
    SELECT 'lang' AS field, lang AS raw_value, rule_id FROM posts WHERE language = 'other'
    UNION ALL SELECT 'source', source, rule_id FROM posts WHERE client = 'other')
SELECT field, raw_value, count(*) AS posts, count(DISTINCT rule_id) AS rules,
    count(*) / sum(count(*)) OVER (PARTITION BY field) AS share
FROM hidden GROUP BY field, raw_value"""
