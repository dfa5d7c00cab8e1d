"""Queries that stream, resume, backfill and correct the result tables of each ten-second batch."""

from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.functions.amounts import total
from feedtally.functions.times import batch_day, batch_start
from feedtally.jobs.backfill import backfill
from feedtally.jobs.quarantine_replay import submit_repairs
from feedtally.jobs.recovery_drill import run_recovery_drill
from feedtally.jobs.retraction import ARCHIVE, retract, store_archive
from feedtally.operators import terms
from feedtally.operators.authors import posts_with_duplicate_text
from feedtally.operators.categories import client_preview
from feedtally.operators.deliveries import BY_BATCH, countable_posts, days_covered
from feedtally.operators.result_tables import TABLES, control_totals
from feedtally.plans.scratch import materialize, new_scratch_path
from feedtally.queries.common_sql import (
    ARCHIVE_POSTS,
    ARCHIVED,
    LATEST_POSTS,
    TERMS,
    TOPIC_POSTS,
    select_counters,
)
from feedtally.queries.replay import replay, replay_config
from feedtally.sinks.database import Database
from feedtally.sinks.embedded import embedded_database
from feedtally.sinks.store import TableStore
from feedtally.sources import tables
from feedtally.streaming.results import (
    read_quarantine,
    start_live_job,
    start_result_tables,
)

JDBC_URL = "spark.feedtally.jdbcUrl"
SOURCE = "spark.feedtally.source"

_BATCH_TERMS = f"""{TERMS},
batch_counts AS (SELECT kind, batch_start, name, count(*) AS count, rule_id FROM terms GROUP BY ALL),
batch_top AS (
    SELECT * FROM batch_counts
    QUALIFY row_number() OVER (PARTITION BY kind, batch_start ORDER BY count DESC, name, rule_id) <= 100
        AND NOT contains(name, '|'))"""


def _table_selects(geo_order_by: str) -> dict[str, tuple[str, str]]:
    """Map each result table to its SELECT statement and the expression summed for its control total."""
    top_terms_template = (
        "SELECT batch_start, name, count, rule_id FROM batch_top WHERE kind = '{}'"
    )
    counter_sum_expr = "list_sum([*COLUMNS('_count')])"
    popularity_sql = """SELECT batch_start, tweet_id, popularity, rule_id FROM posts WHERE tweet_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY batch_start ORDER BY popularity DESC, tweet_id, rule_id) <= 3
            AND tweet_id <> '' AND popularity > 0"""
    geo_sql = f"""SELECT batch_start, lat, long, rule_id FROM posts WHERE lat IS NOT NULL AND long IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY batch_start ORDER BY {geo_order_by}) <= 100"""
    return {
        "tweet_types": (select_counters("type", per_batch=True), counter_sum_expr),
        "tweet_languages": (select_counters("lang", per_batch=True), counter_sum_expr),
        "tweet_sources": (select_counters("source", per_batch=True), counter_sum_expr),
        "tweet_metrics": (select_counters("metric", per_batch=True), counter_sum_expr),
        "tweet_domains": (top_terms_template.format("domain"), "count"),
        "tweet_annotations": (top_terms_template.format("annotation"), "count"),
        "tweet_hashtags": (top_terms_template.format("hashtag"), "count"),
        "tweet_words": (top_terms_template.format("word"), "count"),
        "tweet_popularities": (popularity_sql, "popularity"),
        "tweet_geolocations": (geo_sql, "NULL"),
    }


def _amounts_cte(selects: Mapping[str, tuple[str, str]]) -> str:
    """Build the ``amounts`` CTE: the union of all result tables, with each row's control total contribution."""
    subqueries = (
        f"SELECT '{name}' AS table_name, batch_start, rule_id, {amount} AS amount FROM ({select})"
        for name, (select, amount) in selects.items()
    )
    return f"{_BATCH_TERMS}, amounts AS ({' UNION ALL '.join(subqueries)})"


_TOPIC_SELECTS = _table_selects("partition_id, record_offset")


def _streamed_table_sql(name: str) -> str:
    return f"WITH {TOPIC_POSTS}, {_BATCH_TERMS} {_TOPIC_SELECTS[name][0]}"


def _stream_result_table(
    spark: SparkSession, data_dir: str, name: str, preview: bool = False
) -> DataFrame:
    output_path = replay(
        spark,
        data_dir,
        start_result_tables,
        stop_words=tables.stop_words(spark, data_dir),
        tables=[name],
        quarantine=False,
        preview=preview,
    )
    return TableStore(spark, output_path).read(name)


def type_counts_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream counts of original posts, retweets, quotes and replies per batch and rule into ``tweet_types``."""
    return _stream_result_table(spark, data_dir, "tweet_types")


TYPE_COUNTS_BY_BATCH_SQL = _streamed_table_sql("tweet_types")


def language_counts_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream counts of English, Indonesian and other posts per batch and rule into ``tweet_languages``."""
    return _stream_result_table(spark, data_dir, "tweet_languages")


LANGUAGE_COUNTS_BY_BATCH_SQL = _streamed_table_sql("tweet_languages")


def source_counts_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream post counts by client application per batch and rule into ``tweet_sources``."""
    return _stream_result_table(spark, data_dir, "tweet_sources")


SOURCE_COUNTS_BY_BATCH_SQL = _streamed_table_sql("tweet_sources")


def metric_totals_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the four engagement totals per batch and rule into ``tweet_metrics``."""
    return _stream_result_table(spark, data_dir, "tweet_metrics")


METRIC_TOTALS_BY_BATCH_SQL = _streamed_table_sql("tweet_metrics")


def domain_top_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each batch's 100 most frequent topic domains into ``tweet_domains``."""
    return _stream_result_table(spark, data_dir, "tweet_domains")


DOMAIN_TOP_BY_BATCH_SQL = _streamed_table_sql("tweet_domains")


def annotation_top_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each batch's 100 most frequent named entities into ``tweet_annotations``."""
    return _stream_result_table(spark, data_dir, "tweet_annotations")


ANNOTATION_TOP_BY_BATCH_SQL = _streamed_table_sql("tweet_annotations")


def hashtag_top_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each batch's 100 most frequent hashtags into ``tweet_hashtags``."""
    return _stream_result_table(spark, data_dir, "tweet_hashtags")


HASHTAG_TOP_BY_BATCH_SQL = _streamed_table_sql("tweet_hashtags")


def word_top_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each batch's 100 most frequent words, excluding stop words, into ``tweet_words``."""
    return _stream_result_table(spark, data_dir, "tweet_words")


WORD_TOP_BY_BATCH_SQL = _streamed_table_sql("tweet_words")


def popularity_top_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each batch's three most popular posts into ``tweet_popularities``."""
    return _stream_result_table(spark, data_dir, "tweet_popularities")


POPULARITY_TOP_BY_BATCH_SQL = _streamed_table_sql("tweet_popularities")


def geo_points_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each batch's first 100 exact locations into ``tweet_geolocations``."""
    return _stream_result_table(spark, data_dir, "tweet_geolocations")


GEO_POINTS_BY_BATCH_SQL = _streamed_table_sql("tweet_geolocations")


def source_counts_preview10(
    spark: SparkSession, data_dir: str, *, show: bool = False
) -> DataFrame:
    """Return each batch's first ten client counts for monitoring. ``show`` also prints them while streaming."""
    return client_preview(
        _stream_result_table(spark, data_dir, "tweet_sources", preview=show)
    )


SOURCE_COUNTS_PREVIEW10_SQL = f"""WITH {TOPIC_POSTS}
SELECT batch_start, client AS category, rule_id, count(*) AS count
FROM posts WHERE client IS NOT NULL GROUP BY batch_start, client, rule_id
QUALIFY row_number() OVER (PARTITION BY batch_start ORDER BY client, rule_id) <= 10"""


def stream_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream into all ten tables and the quarantine in one job, and return control totals per batch and rule."""
    output_path = replay(
        spark,
        data_dir,
        start_result_tables,
        stop_words=tables.stop_words(spark, data_dir),
    )
    return control_totals(TableStore(spark, output_path).read_all(TABLES))


STREAM_ALL_TABLES_SQL = f"""WITH {TOPIC_POSTS}, {_amounts_cte(_TOPIC_SELECTS)}
SELECT table_name, batch_start, rule_id, count(*) AS row_count, sum(amount)::BIGINT AS total
FROM amounts GROUP BY ALL"""


def live_topic_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the production job on all available input and return control totals read back from its SQL tables.

    The source is the session setting ``spark.feedtally.source``, such as ``kafka://brokers/topic``, and defaults
    to the stored topic. The sink is the database at ``spark.feedtally.jdbcUrl`` and defaults to an embedded
    database (single machine only).
    """
    config = replay_config(spark, data_dir)
    stop_words = tables.stop_words(spark, data_dir)
    config = replace(config, source=spark.conf.get(SOURCE, config.source))
    url = spark.conf.get(JDBC_URL, None)
    with (
        nullcontext(Database(spark, url)) if url else embedded_database(spark)
    ) as database:
        job = start_live_job(spark, config, stop_words, database)
        try:
            job.processAllAvailable()
        finally:
            job.stop()
        return materialize(
            control_totals({name: database.read(name) for name in TABLES})
        )


LIVE_TOPIC_TO_DATABASE_SQL = STREAM_ALL_TABLES_SQL


def stream_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and resume the job that writes all tables, and return control totals per table and rule."""
    topic_path = tables.table_path(data_dir, "topic_records")
    stop_words = tables.stop_words(spark, data_dir)
    store = run_recovery_drill(
        spark, topic_path, stop_words, new_scratch_path(spark)
    ).store
    return (
        control_totals(store.read_all(TABLES))
        .groupBy("table_name", "rule_id")
        .agg(
            F.count("*").alias("batches"),
            *(total(name).alias(name) for name in ("row_count", "total")),
        )
    )


STREAM_RESTART_RESUME_SQL = f"""WITH {TOPIC_POSTS}, {_amounts_cte(_TOPIC_SELECTS)}
SELECT table_name, rule_id, count(DISTINCT batch_start) AS batches, count(*) AS row_count,
    sum(amount)::BIGINT AS total
FROM amounts GROUP BY ALL"""


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all tables, reprocess quarantined posts, and return control totals, including the remaining quarantine."""
    config = replay_config(spark, data_dir)
    stop_words = tables.stop_words(spark, data_dir)
    store = TableStore(spark, config.output)
    start_result_tables(spark, config, stop_words, repairs=True).awaitTermination()
    if submit_repairs(store):
        start_result_tables(spark, config, stop_words, repairs=True).awaitTermination()
    quarantined_df = read_quarantine(store).select(
        batch_start().alias("batch_start"), F.lit("").alias("rule_id")
    )
    return control_totals({**store.read_all(TABLES), "quarantine": quarantined_df})


def _daily_totals(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    by_day = control_totals(dfs_by_table).groupBy(
        "table_name", batch_day().alias("day"), "rule_id"
    )
    return by_day.agg(*(total(name).alias(name) for name in ("row_count", "total")))


def backfill_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all tables from the archive, rerun the latest day, and return daily control totals."""
    posts = tables.archived_posts(spark, data_dir)
    stop_words = tables.stop_words(spark, data_dir)
    first_day, last_day = days_covered(posts)
    output_path = new_scratch_path(spark)
    backfill(posts, stop_words, output_path, first_day, last_day)
    store = backfill(posts, stop_words, output_path, last_day, last_day)
    return _daily_totals(store.read_all(TABLES))


BACKFILL_ALL_TABLES_SQL = f"""WITH {ARCHIVE_POSTS}, {_amounts_cte(_table_selects("delivery_id"))}
SELECT table_name, make_timestamp(batch_start * 1000000)::DATE AS day, rule_id, count(*) AS row_count,
    sum(amount)::BIGINT AS total
FROM amounts GROUP BY ALL"""


def retract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract posts with duplicate text from an archive copy and its backfill, and return daily totals for both."""
    archive = TableStore(spark, new_scratch_path(spark))
    results_path = new_scratch_path(spark)
    store_archive(archive, tables.post_archive(spark, data_dir))
    posts = countable_posts(archive.read(ARCHIVE.name))
    stop_words = tables.stop_words(spark, data_dir)
    store = backfill(posts, stop_words, results_path, *days_covered(posts))
    retract(posts_with_duplicate_text(posts), archive, results_path, stop_words)
    return _daily_totals(
        {
            **store.read_all(TABLES),
            ARCHIVE.name: countable_posts(archive.read(ARCHIVE.name)),
        }
    )


RETRACT_POSTS_SQL = rf"""WITH pasted AS (
    WITH {LATEST_POSTS}
    SELECT tweet_id, trim(regexp_replace(lower(text), '[ \t\r\n]+', ' ', 'g'), ' ') AS slogan
    FROM posts WHERE post_type <> 'retweet' AND length(slogan) >= 20
    QUALIFY count(DISTINCT author_id) OVER (PARTITION BY slogan) >= 3),
{ARCHIVED},
posts AS (SELECT * FROM archived ANTI JOIN pasted USING (tweet_id) WHERE rule_id IS NOT NULL),
{_amounts_cte(_table_selects("delivery_id"))}
SELECT table_name, make_timestamp(batch_start * 1000000)::DATE AS day, rule_id, count(*) AS row_count,
    sum(amount)::BIGINT AS total
FROM (FROM amounts UNION ALL SELECT 'post_archive', batch_start, rule_id, NULL FROM posts) GROUP BY ALL"""


def batch_cap_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a dashboard undercounts by summing each batch's top 100 terms instead of counting every post."""
    posts = tables.topic_posts(spark, data_dir)
    stop_words = tables.stop_words(spark, data_dir)
    return terms.cap_undercount(
        terms.term_counts(posts, terms.KINDS, stop_words, BY_BATCH)
    )


BATCH_CAP_UNDERCOUNT_SQL = f"""WITH {TOPIC_POSTS}, {_BATCH_TERMS}
SELECT kind, rule_id, sum(c.count)::BIGINT AS true_total, coalesce(sum(t.count), 0)::BIGINT AS stored_total,
    count(DISTINCT c.name) AS true_names, count(DISTINCT t.name) AS stored_names
FROM batch_counts c LEFT JOIN batch_top t USING (kind, batch_start, name, rule_id)
GROUP BY ALL"""
