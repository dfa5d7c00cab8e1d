"""Topic ingestion queries and data quality audits of the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.operators import audits, schema_drift
from feedtally.queries.common_sql import ARCHIVED, RECORDS, TOPIC_POSTS, TYPE_CHECKS
from feedtally.queries.replay import replay
from feedtally.sources import tables
from feedtally.sources.messages import malformed_records
from feedtally.streaming import ingest


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid posts with a matching rule from the topic into a typed table and return them."""
    return ingest.read_posts(
        spark, replay(spark, data_dir, ingest.start_post_ingest)
    ).select(
        "partition_id",
        "record_offset",
        "arrived_at",
        "rule_id",
        "tweet_id",
        "author_id",
        "lang",
        "source",
        "created_at",
        F.length("text").cast("bigint").alias("text_len"),
    )


INGEST_POSTS_SQL = f"""WITH {TOPIC_POSTS}
SELECT partition_id, record_offset, arrived_at, rule_id, tweet_id, author_id, lang, source, created_at,
    length(text) AS text_len
FROM posts"""


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream malformed topic records into a quarantine table, keeping the raw value, partition and offset."""
    return ingest.read_quarantine(
        spark, replay(spark, data_dir, ingest.start_quarantine)
    ).drop("day")


INGEST_QUARANTINE_SQL = f"""WITH {RECORDS}
SELECT partition_id, record_offset, arrived_at, record_value
FROM records WHERE long_enough AND NOT well_formed"""


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's observed fields and types to detect schema drift and fields the schema omits."""
    return schema_drift.profile_fields(
        tables.repartitioned_topic_records(spark, data_dir)
    )


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarantined records by reason, to distinguish transport errors from schema changes."""
    return audits.quarantine_reasons(
        malformed_records(tables.parsed_topic(spark, data_dir))
    )


_WRONG_FIELD = " ".join(
    f"WHEN NOT {check} THEN '{path}'" for path, check in TYPE_CHECKS.items()
)

QUARANTINE_REASONS_SQL = rf"""WITH {RECORDS},
defects AS (
    SELECT *, regexp_extract(record_value, '[^ \t\r\n]') AS opening,
        CASE WHEN opening = '' THEN 'blank' WHEN opening <> '{{' THEN 'not_an_object'
            WHEN doc IS NULL THEN 'broken_json'
            ELSE regexp_extract(CASE {_WRONG_FIELD} END, '\w+(\.\w+)?') END AS defect
    FROM records WHERE long_enough AND NOT well_formed)
SELECT defect, count(*) OVER alike AS records, arrived_at AS first_arrived_at,
    max(arrived_at) OVER alike AS last_arrived_at, partition_id, record_offset
FROM defects WINDOW alike AS (PARTITION BY defect)
QUALIFY row_number() OVER (PARTITION BY defect ORDER BY arrived_at, partition_id, record_offset) = 1"""


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts per batch: accepted posts and dropped records by reason."""
    return audits.ingest_audit(tables.parsed_topic(spark, data_dir))


INGEST_AUDIT_SQL = f"""WITH {RECORDS}
SELECT floor(epoch_us(arrived_at) / 1e7)::BIGINT * 10 AS batch_start, count(*) AS records,
    count(*) FILTER (NOT long_enough) AS short_count,
    count(*) FILTER (long_enough AND NOT well_formed) AS malformed_count,
    count(*) FILTER (well_formed AND message.data IS NULL) AS no_data_count,
    count(*) FILTER (message.data IS NOT NULL AND message.matching_rules[1].id IS NULL) AS no_rule_count,
    count(*) FILTER (message.data IS NOT NULL AND message.matching_rules[1].id IS NOT NULL) AS post_count
FROM records GROUP BY ALL"""


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the next offset, lag and offset gaps for each topic partition."""
    return audits.offset_audit(tables.topic_records(spark, data_dir))


PARTITION_OFFSET_AUDIT_SQL = """WITH steps AS (
    SELECT *, record_offset - lag(record_offset) OVER (PARTITION BY partition_id ORDER BY record_offset) - 1
        AS gap
    FROM topic_records)
SELECT partition_id, count(*) AS records, min(record_offset) AS first_offset,
    max(record_offset) + 1 AS next_offset, count(*) FILTER (gap > 0) AS gaps,
    coalesce(sum(gap), 0)::BIGINT AS missing_offsets, coalesce(max(gap), 0) AS longest_gap,
    ((SELECT epoch_us(max(arrived_at)) FROM topic_records) - epoch_us(max(arrived_at))) // 1000 AS lag_ms
FROM steps GROUP BY partition_id"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arrival gaps longer than 30 seconds and count the backlog records that followed each."""
    return audits.feed_outages(tables.topic_records(spark, data_dir))


FEED_OUTAGES_SQL = """WITH pauses AS (
    SELECT lag(arrived_at) OVER (ORDER BY arrived_at) AS silent_from, arrived_at AS resumed_at
    FROM (SELECT DISTINCT arrived_at FROM topic_records))
SELECT silent_from, resumed_at, (epoch_us(resumed_at) - epoch_us(silent_from)) // 1000 AS silent_ms,
    (SELECT count(*) FROM topic_records
     WHERE arrived_at >= resumed_at AND arrived_at < resumed_at + INTERVAL 10 SECOND) AS backlog_records
FROM pauses WHERE epoch_us(resumed_at) - epoch_us(silent_from) > 30000000"""


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the archived deliveries that populate each field the result tables depend on."""
    return audits.field_completeness(tables.post_archive(spark, data_dir))


FIELD_COMPLETENESS_SQL = f"""WITH {ARCHIVED}
SELECT day, count(*) AS deliveries, count(rule_id) AS with_rule, count(tweet_id) AS with_id,
    count(text) AS with_text, count(lang) AS with_lang, count(source) AS with_source,
    count(public_metrics) AS with_metrics, count(lat + long) AS with_point,
    count(domains[1]) AS with_domain, count(hashtags[1]) AS with_hashtag,
    count(annotations[1]) AS with_annotation
FROM archived GROUP BY day"""
