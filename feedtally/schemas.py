"""Spark DDL schemas for the feed's messages and the stored tables."""

METRICS = ("retweet_count", "reply_count", "like_count", "quote_count")

# Post fields other than the id and creation time, shared by the message and archive schemas.
POST_FIELDS = {
    "author_id": "STRING",
    "text": "STRING",
    "lang": "STRING",
    "source": "STRING",
    "referenced_tweets": "ARRAY<STRUCT<type STRING, id STRING>>",
    "public_metrics": f"STRUCT<{', '.join(f'{metric} BIGINT' for metric in METRICS)}>",
    "geo": "STRUCT<place_id STRING, coordinates STRUCT<coordinates ARRAY<DOUBLE>>>",
    "context_annotations": "ARRAY<STRUCT<domain STRUCT<name STRING>>>",
    "entities": "STRUCT<hashtags ARRAY<STRUCT<tag STRING>>, "
    "annotations ARRAY<STRUCT<normalized_text STRING>>>",
}
_POST = ", ".join(f"{name} {ddl}" for name, ddl in POST_FIELDS.items())
RULES = "matching_rules ARRAY<STRUCT<id STRING>>"

MESSAGE = f"data STRUCT<id STRING, created_at STRING, {_POST}>, {RULES}"

_RECORD = "partition_id BIGINT, record_offset BIGINT, arrived_at TIMESTAMP"
_DELIVERY = f"tweet_id STRING, created_at TIMESTAMP, {_POST}, {RULES}"

TOPIC_RECORDS = f"{_RECORD}, record_key STRING, record_value STRING"
QUARANTINE = f"{_RECORD}, record_value STRING"
INGESTED_POSTS = (
    f"{_RECORD}, delivery_id BIGINT, {_DELIVERY}, rule_id STRING, batch_start BIGINT"
)
POST_ARCHIVE = f"delivery_id BIGINT, arrived_at TIMESTAMP, {_DELIVERY}"
STREAM_RULES = "rule_id STRING, rule_text STRING, rule_tag STRING"
STOP_WORDS = "word STRING, lang STRING"
PLACES = (
    "place_id STRING, full_name STRING, place_type STRING, country_code STRING, "
    "west DOUBLE, south DOUBLE, east DOUBLE, north DOUBLE"
)

# Key columns that uniquely identify a delivery and define the ingestion order.
TOPIC_ORDER = ("partition_id", "record_offset")
ARCHIVE_ORDER = ("delivery_id",)
