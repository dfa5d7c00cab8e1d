"""Queries on the traffic of each stream rule in the archive."""

from pyspark.sql import DataFrame, SparkSession

from feedtally.operators import rules
from feedtally.queries.common_sql import ARCHIVE_POSTS, ARCHIVED
from feedtally.sources.tables import archived_posts, post_archive, stream_rules

_MATCHES = f"""{ARCHIVED},
matches AS (
    SELECT post, rule_id AS credited, popularity, unnest(list_distinct([r.id FOR r IN matching_rules])) AS rule
    FROM (SELECT *, row_number() OVER (ORDER BY delivery_id) AS post FROM archived))"""


def rule_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up post type counts and popularity per rule by hour, day and week for dashboards."""
    return rules.activity_rollup(archived_posts(spark, data_dir))


RULE_ACTIVITY_ROLLUP_SQL = f"""WITH {ARCHIVE_POSTS}
SELECT level, epoch(date_trunc(level, make_timestamp(epoch_us(arrived_at))))::BIGINT AS period_start, rule_id,
    count(*) FILTER (post_type = 'tweet') AS tweet_count,
    count(*) FILTER (post_type = 'retweet') AS retweet_count,
    count(*) FILTER (post_type = 'quote') AS quote_count,
    count(*) FILTER (post_type = 'replied_to') AS reply_count, sum(popularity)::BIGINT AS popularity
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS level FROM posts) GROUP BY ALL"""


def rule_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's tag and traffic summary, including rules with no traffic and unregistered rules."""
    return rules.scoreboard(
        archived_posts(spark, data_dir), stream_rules(spark, data_dir)
    )


RULE_SCOREBOARD_SQL = f"""WITH {ARCHIVE_POSTS}
SELECT rule_id, min(rule_tag) AS rule_tag,
    CASE WHEN count(rule_text) = 0 THEN 'unregistered' WHEN count(delivery_id) = 0 THEN 'silent'
        ELSE 'active' END AS status,
    count(delivery_id) AS deliveries, count(DISTINCT nullif(tweet_id, '')) AS distinct_posts,
    count(DISTINCT author_id) AS authors, max(arrived_at) AS last_arrived_at
FROM stream_rules FULL JOIN posts USING (rule_id) GROUP BY rule_id"""


def all_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute posts to every matching rule, to show how much first-match attribution undercounts."""
    return rules.all_match_totals(post_archive(spark, data_dir))


ALL_RULE_MATCHES_SQL = f"""WITH {_MATCHES}
SELECT rule AS rule_id, count(*) AS matched_posts, sum(popularity)::BIGINT AS matched_popularity,
    count(*) FILTER (rule = credited) AS first_posts,
    coalesce(sum(popularity) FILTER (rule = credited), 0)::BIGINT AS first_popularity
FROM matches GROUP BY rule"""


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of rules that match the same posts, with their Jaccard similarity, to find redundant rules."""
    return rules.pairwise_overlap(post_archive(spark, data_dir))


RULE_OVERLAP_SQL = f"""WITH {_MATCHES},
sized AS (SELECT post, rule, count(*) OVER (PARTITION BY rule) AS size FROM matches)
SELECT a.rule AS rule_a, b.rule AS rule_b, count(*) AS shared_posts,
    count(*) / (min(a.size) + min(b.size) - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.post = b.post AND a.rule < b.rule GROUP BY ALL"""


def rule_keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts each rule keyword matches, in total and exclusively, to find redundant keywords."""
    return rules.keyword_hits(
        post_archive(spark, data_dir), stream_rules(spark, data_dir)
    )


RULE_KEYWORD_HITS_SQL = rf"""WITH {ARCHIVED},
affirmed AS (
    SELECT rule_id, regexp_replace(rule_text, '-\(([^()]|\([^()]*\))*\)', ' ', 'g') AS terms FROM stream_rules),
wanted AS (
    SELECT rule_id, list_distinct([
        CASE WHEN part[1] = '#' THEN lower(part)
            ELSE nullif(array_to_string(regexp_extract_all(lower(part), '[\pL\pM\pN_]+'), ' '), '') END
        FOR part IN regexp_extract_all(terms, '[^\s()"]*"[^"]*"|[^\s()]+')
        IF NOT regexp_matches(part, '^(OR$|[-@$]|[^"]*:)')]) AS keywords
    FROM affirmed),
matched AS (SELECT text, hashtags, unnest(list_distinct([r.id FOR r IN matching_rules])) AS rule_id FROM archived),
hits AS (
    SELECT rule_id, [k FOR k IN keywords IF CASE WHEN k[1] = '#' THEN list_contains(hashtags, k[2:])
        ELSE contains(regexp_replace(' ' || lower(text) || ' ', '[^\pL\pM\pN_]+', ' ', 'g'), ' ' || k || ' ') END
    ] AS found
    FROM matched JOIN wanted USING (rule_id))
SELECT rule_id, keyword, count(*) FILTER (list_contains(found, keyword)) AS posts,
    count(*) FILTER (found = [keyword]) AS sole_posts
FROM (SELECT rule_id, unnest(keywords) AS keyword FROM wanted) LEFT JOIN hits USING (rule_id) GROUP BY ALL"""


def rule_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a rule's volume spikes above its trailing 24-hour baseline."""
    return rules.volume_spikes(archived_posts(spark, data_dir))


RULE_VOLUME_SPIKES_SQL = f"""WITH {ARCHIVE_POSTS},
hourly AS (
    SELECT rule_id, floor(batch_start / 3600)::BIGINT * 3600 AS hour_start, count(*) AS n
    FROM posts GROUP BY ALL),
compared AS (
    SELECT h.rule_id, h.hour_start, h.n, coalesce(sum(b.n), 0) AS total,
        24 * coalesce(sum(b.n * b.n), 0) - total * total AS spread
    FROM hourly h LEFT JOIN hourly b
        ON b.rule_id = h.rule_id AND b.hour_start BETWEEN h.hour_start - 86400 AND h.hour_start - 1
    GROUP BY h.rule_id, h.hour_start, h.n)
SELECT rule_id, hour_start, n AS posts, total / 24 AS baseline_mean, sqrt(spread) / 24 AS baseline_sd
FROM compared
WHERE hour_start >= (SELECT min(hour_start) FROM hourly) + 86400 AND n >= 5
    AND 24 * n > total AND (24 * n - total) * (24 * n - total) > 9 * spread"""
