"""Shared DuckDB fragments for the ``*_SQL`` constants. Each input table is a view with the same name."""

# Allowed non-null JSON types per message field. Text fields are omitted because any value parses as text.
_OBJECT = "'OBJECT'"
_ARRAY = "'ARRAY'"
_WHOLE = "'BIGINT', 'UBIGINT'"
_FIELD_TYPES = {
    "data": _OBJECT,
    "data.referenced_tweets": _ARRAY,
    "data.referenced_tweets[*]": _OBJECT,
    "data.public_metrics": _OBJECT,
    "data.public_metrics.retweet_count": _WHOLE,
    "data.public_metrics.reply_count": _WHOLE,
    "data.public_metrics.like_count": _WHOLE,
    "data.public_metrics.quote_count": _WHOLE,
    "data.geo": _OBJECT,
    "data.geo.coordinates": _OBJECT,
    "data.geo.coordinates.coordinates": _ARRAY,
    "data.geo.coordinates.coordinates[*]": f"{_WHOLE}, 'DOUBLE'",
    "data.context_annotations": _ARRAY,
    "data.context_annotations[*]": _OBJECT,
    "data.context_annotations[*].domain": _OBJECT,
    "data.entities": _OBJECT,
    "data.entities.hashtags": _ARRAY,
    "data.entities.hashtags[*]": _OBJECT,
    "data.entities.annotations": _ARRAY,
    "data.entities.annotations[*]": _OBJECT,
    "matching_rules": _ARRAY,
    "matching_rules[*]": _OBJECT,
}

# Maps each field path to a predicate that validates its type in the JSON `doc`.
TYPE_CHECKS = {
    path: (
        f"list_has_all([{types}, 'NULL'], json_type(doc, '$.{path}'))"
        if "*" in path
        else f"coalesce(json_type(doc, '$.{path}'), 'NULL') IN ({types}, 'NULL')"
    )
    for path, types in _FIELD_TYPES.items()
}
_WELL_TYPED = " AND ".join(TYPE_CHECKS.values())
_MESSAGE_SCHEMA = """{
    "data": {"id": "TEXT", "author_id": "TEXT", "created_at": "TEXT", "text": "TEXT", "lang": "TEXT",
        "source": "TEXT", "referenced_tweets": [{"type": "TEXT", "id": "TEXT"}],
        "public_metrics": {"retweet_count": "BIGINT", "reply_count": "BIGINT", "like_count": "BIGINT",
            "quote_count": "BIGINT"},
        "geo": {"place_id": "TEXT", "coordinates": {"coordinates": ["DOUBLE"]}},
        "context_annotations": [{"domain": {"name": "TEXT"}}],
        "entities": {"hashtags": [{"tag": "TEXT"}], "annotations": [{"normalized_text": "TEXT"}]}},
    "matching_rules": [{"id": "TEXT"}]}"""

# `records` CTE: topic records with the `long_enough` and `well_formed` flags and the parsed `message`.
RECORDS = f"""
records AS (
    SELECT *, coalesce(length(record_value) >= 11, false) AS long_enough,
        CASE WHEN long_enough AND json_valid(record_value) THEN record_value::JSON END AS doc,
        coalesce(json_type(doc) = 'OBJECT' AND {_WELL_TYPED}, false) AS well_formed,
        CASE WHEN well_formed THEN json_transform(doc, '{_MESSAGE_SCHEMA}') END AS message
    FROM topic_records)"""

_DERIVED_COLUMNS = """
        matching_rules[1].id AS rule_id,
        floor(epoch_us(arrived_at) / 1e7)::BIGINT * 10 AS batch_start,
        make_timestamp(epoch_us(arrived_at))::DATE AS day,
        referenced_tweets[1].type AS reaction, referenced_tweets[1].id AS target_id,
        CASE reaction WHEN 'retweeted' THEN 'retweet' WHEN 'quoted' THEN 'quote'
            WHEN 'replied_to' THEN 'replied_to' ELSE 'tweet' END AS post_type,
        CASE WHEN lang IN ('en', 'in') THEN lang WHEN lang IS NOT NULL THEN 'other' END AS language,
        CASE WHEN source = 'Twitter Web App' THEN 'web' WHEN source = 'Twitter for iPhone' THEN 'iphone'
            WHEN source = 'Twitter for Android' THEN 'android' WHEN source IS NOT NULL THEN 'other'
        END AS client,
        coalesce(public_metrics.retweet_count, 0) + coalesce(public_metrics.reply_count, 0)
            + coalesce(public_metrics.like_count, 0) + coalesce(public_metrics.quote_count, 0) AS popularity,
        geo.coordinates.coordinates[2] AS lat, geo.coordinates.coordinates[1] AS long,
        list_distinct([lower(item.domain.name) FOR item IN context_annotations]) AS domains,
        [lower(item.normalized_text) FOR item IN entities.annotations
            IF item.normalized_text IS NOT NULL] AS annotations,
        list_distinct([lower(item.tag) FOR item IN entities.hashtags]) AS hashtags"""

# `archived` and `streamed` CTEs: all deliveries, with or without a matching rule.
ARCHIVED = f"""
archived AS (SELECT *, {_DERIVED_COLUMNS} FROM post_archive)"""

STREAMED = rf"""{RECORDS},
streamed AS (
    SELECT * EXCLUDE (id, created_at), id AS tweet_id,
        CASE WHEN regexp_full_match(created_at, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{{3}}Z')
            AND created_at >= '0001' THEN try_cast(created_at AS TIMESTAMPTZ) END AS created_at,
        {_DERIVED_COLUMNS}
    FROM (SELECT partition_id, record_offset, arrived_at, unnest(message.data), message.matching_rules
          FROM records WHERE message.data IS NOT NULL))"""

# `posts` CTE variants, all requiring a matching rule: archive deliveries, topic deliveries,
# or the archive deduplicated to the latest delivery per post.
ARCHIVE_POSTS = f"""{ARCHIVED},
posts AS (SELECT * FROM archived WHERE rule_id IS NOT NULL)"""

TOPIC_POSTS = f"""{STREAMED},
posts AS (SELECT * FROM streamed WHERE rule_id IS NOT NULL)"""

LATEST_POSTS = f"""{ARCHIVED},
posts AS (
    SELECT * FROM archived WHERE rule_id IS NOT NULL AND tweet_id <> ''
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY arrived_at DESC, delivery_id DESC) = 1)"""

TOKENS = """list_distinct([
    rtrim(rtrim(rtrim(rtrim(lower(token), '.'), ','), ';'), ':') FOR token IN string_split(text, ' ')])"""

# `terms` CTE: `posts` exploded to one row per term, with the term's `kind` and `name`.
TERMS = f"""
tokens AS (SELECT *, 'word' AS kind, unnest({TOKENS}) AS name FROM posts WHERE lang IS NOT NULL),
terms AS (
    SELECT * FROM tokens
    WHERE name <> 'rt' AND length(name) >= 2 AND name[1] NOT IN ('@', '&') AND NOT EXISTS (
        SELECT 1 FROM stop_words s WHERE s.word = name AND s.lang = tokens.lang AND s.lang IN ('en', 'in'))
    UNION ALL SELECT *, 'domain', unnest(domains) FROM posts
    UNION ALL SELECT *, 'annotation', unnest(annotations) FROM posts
    UNION ALL SELECT *, 'hashtag', unnest(hashtags) FROM posts)"""

# `uses` CTE: `posts` exploded to one row per hashtag (`name`).
HASHTAG_USES = """
uses AS (SELECT *, unnest(hashtags) AS name FROM posts)"""

HAS_VALID_COORDINATES = "coalesce(abs(lat) <= 90 AND abs(long) <= 180, false)"

# Maps each counter group to its filter predicate and aggregate expressions.
_COUNTERS = {
    "type": (
        "post_type IS NOT NULL",
        """count(*) FILTER (post_type = 'tweet') AS tweet_count,
        count(*) FILTER (post_type = 'retweet') AS retweet_count,
        count(*) FILTER (post_type = 'quote') AS quote_count,
        count(*) FILTER (post_type = 'replied_to') AS reply_count""",
    ),
    "lang": (
        "lang IS NOT NULL",
        """count(*) FILTER (language = 'en') AS en_count, count(*) FILTER (language = 'in') AS in_count,
        count(*) FILTER (language = 'other') AS other_count""",
    ),
    "metric": (
        "public_metrics IS NOT NULL",
        """coalesce(sum(public_metrics.retweet_count), 0)::BIGINT AS retweet_count,
        coalesce(sum(public_metrics.reply_count), 0)::BIGINT AS reply_count,
        coalesce(sum(public_metrics.like_count), 0)::BIGINT AS like_count,
        coalesce(sum(public_metrics.quote_count), 0)::BIGINT AS quote_count""",
    ),
    "source": (
        "source IS NOT NULL",
        """count(*) FILTER (client = 'web') AS web_count, count(*) FILTER (client = 'iphone') AS iphone_count,
        count(*) FILTER (client = 'android') AS android_count,
        count(*) FILTER (client = 'other') AS other_count""",
    ),
}
METRIC_SUMS = _COUNTERS["metric"][1]


def select_counters(group: str, per_batch: bool = False) -> str:
    """Build a SELECT that aggregates one counter group per rule from ``posts``."""
    predicate, agg_exprs = _COUNTERS[group]
    batch_column = "batch_start, " if per_batch else ""
    return f"SELECT {batch_column}{agg_exprs}, rule_id FROM posts WHERE {predicate} GROUP BY ALL"
