"""Tables updated incrementally from the topic. Each query runs its job and returns the final table."""

from pyspark.sql import DataFrame, SparkSession

from feedtally.jobs import current_posts
from feedtally.plans.scratch import new_scratch_path
from feedtally.queries.common_sql import (
    ARCHIVED,
    HASHTAG_USES,
    METRIC_SUMS,
    STREAMED,
    TOPIC_POSTS,
)
from feedtally.queries.replay import replay
from feedtally.sinks.store import TableStore
from feedtally.sources import tables
from feedtally.streaming import hashtags, posts, totals


def merge_latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive, upsert the topic's deliveries and return the latest row per post."""
    store = TableStore(spark, new_scratch_path(spark))
    current_posts.merge_archive(store, tables.archived_posts(spark, data_dir))
    current_posts.merge_topic(store, tables.topic_posts(spark, data_dir))
    return current_posts.read_current_posts(store)


MERGE_LATEST_POSTS_SQL = f"""WITH {ARCHIVED}, {STREAMED},
deliveries AS (
    SELECT *, 'archive' AS origin FROM archived UNION ALL BY NAME SELECT *, 'topic' AS origin FROM streamed)
SELECT tweet_id, rule_id, arrived_at, lang, popularity, min(arrived_at) OVER post AS first_arrived_at,
    CASE WHEN count(DISTINCT origin) OVER post = 2 THEN 'both' ELSE origin END AS seen_in
FROM deliveries WHERE tweet_id <> '' AND rule_id IS NOT NULL
WINDOW post AS (PARTITION BY tweet_id)
QUALIFY row_number() OVER (PARTITION BY tweet_id
    ORDER BY arrived_at DESC, origin DESC, delivery_id DESC, partition_id DESC, record_offset DESC) = 1"""


def daily_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily post and engagement totals per rule from the archive, then upsert from the stream."""
    archive_path = tables.table_path(data_dir, "post_archive")
    store = TableStore(
        spark, replay(spark, data_dir, totals.start_daily_totals, archive=archive_path)
    )
    return store.read(totals.DAILY_TOTALS.name)


DAILY_TOTALS_UPSERT_SQL = f"""WITH {ARCHIVED}, {STREAMED}
SELECT day, rule_id, count(*) AS posts, {METRIC_SUMS}
FROM (SELECT * FROM archived UNION ALL BY NAME SELECT * FROM streamed)
WHERE rule_id IS NOT NULL GROUP BY ALL"""


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of posts and popularity per rule across batches."""
    store = TableStore(spark, replay(spark, data_dir, totals.start_running_totals))
    return store.read(totals.RUNNING_TOTALS.name).drop("popularity")


STREAM_RUNNING_TOTALS_SQL = f"""WITH {TOPIC_POSTS}
SELECT rule_id, batch_start, count(*) AS posts, (sum(count(*)) OVER so_far)::BIGINT AS running_posts,
    (sum(sum(popularity)) OVER so_far)::BIGINT AS running_popularity
FROM posts GROUP BY rule_id, batch_start WINDOW so_far AS (PARTITION BY rule_id ORDER BY batch_start)"""


def stream_event_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per rule in one-minute event-time windows, counting late posts separately."""
    store = TableStore(spark, replay(spark, data_dir, totals.start_event_time_counts))
    return store.read(totals.EVENT_TIME_COUNTS.name)


STREAM_EVENT_TIME_COUNTS_SQL = f"""WITH {TOPIC_POSTS},
timed AS (
    SELECT rule_id, epoch_us(coalesce(created_at, arrived_at)) AS written,
        epoch_us(arrived_at) - written AS delay
    FROM posts)
SELECT rule_id, floor(written / 6e7)::BIGINT * 60 AS minute_start,
    count(*) FILTER (delay <= 600000000) AS on_time_posts, count(*) FILTER (delay > 600000000) AS late_posts,
    max(delay) // 1000 - (max(delay) % 1000 < 0)::BIGINT AS max_delay_ms
FROM timed GROUP BY ALL"""


def stream_sliding_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags per five-minute window, sliding every minute."""
    store = TableStore(spark, replay(spark, data_dir, hashtags.start_sliding_top))
    return store.read(hashtags.SLIDING_TOP.name)


STREAM_SLIDING_HASHTAGS_SQL = f"""WITH {TOPIC_POSTS}, {HASHTAG_USES}
SELECT window_start, name, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, name) AS rank,
    count(*) AS count
FROM (SELECT name, (floor(batch_start / 60)::BIGINT - unnest(range(5))) * 60 AS window_start FROM uses)
GROUP BY window_start, name QUALIFY rank <= 10"""


def stream_hashtag_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize activity per hashtag; a gap of more than five minutes ends a session."""
    store = TableStore(spark, replay(spark, data_dir, hashtags.start_sessions))
    return hashtags.read_sessions(store)


STREAM_HASHTAG_SESSIONS_SQL = f"""WITH {TOPIC_POSTS}, {HASHTAG_USES},
paused AS (
    SELECT name, arrived_at,
        epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER (PARTITION BY name ORDER BY arrived_at)) AS pause
    FROM uses),
numbered AS (
    SELECT *, count(*) FILTER (pause > 300000000) OVER (PARTITION BY name ORDER BY arrived_at) AS session
    FROM paused)
SELECT name, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at, count(*) AS posts
FROM numbered GROUP BY name, session"""


def stream_new_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtags that appear in the stream but not in the archive for the same rule."""
    archive_path = tables.table_path(data_dir, "post_archive")
    store = TableStore(
        spark,
        replay(spark, data_dir, hashtags.start_new_hashtags, archive=archive_path),
    )
    return hashtags.read_new_hashtags(store)


STREAM_NEW_HASHTAGS_SQL = f"""WITH {ARCHIVED}, {TOPIC_POSTS}, {HASHTAG_USES}
SELECT rule_id, name, min(arrived_at) AS first_arrived_at, count(*) AS posts
FROM uses ANTI JOIN (SELECT rule_id, unnest(hashtags) AS name FROM archived) USING (rule_id, name)
GROUP BY ALL"""


def stream_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping the first delivery of each post."""
    store = TableStore(spark, replay(spark, data_dir, posts.start_distinct_posts))
    return store.read(posts.DISTINCT_POSTS.name)


STREAM_DISTINCT_POSTS_SQL = f"""WITH {TOPIC_POSTS}
SELECT tweet_id, rule_id, arrived_at, partition_id, record_offset, popularity FROM posts WHERE tweet_id <> ''
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY arrived_at, partition_id, record_offset) = 1"""


def stream_early_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retweets, quotes and replies that streamed posts receive within ten minutes of arrival."""
    return posts.read_early_reactions(
        TableStore(spark, replay(spark, data_dir, posts.start_early_reactions))
    )


STREAM_EARLY_REACTIONS_SQL = f"""WITH {TOPIC_POSTS}
SELECT target.tweet_id, count(DISTINCT r.tweet_id) FILTER (r.reaction = 'retweeted') AS retweets,
    count(DISTINCT r.tweet_id) FILTER (r.reaction = 'quoted') AS quotes,
    count(DISTINCT r.tweet_id) FILTER (r.reaction = 'replied_to') AS replies
FROM posts target JOIN posts r ON r.target_id = target.tweet_id
WHERE r.post_type <> 'tweet' AND target.tweet_id <> '' AND r.tweet_id NOT IN ('', target.tweet_id)
    AND epoch_us(r.arrived_at) - epoch_us(target.arrived_at) BETWEEN 0 AND 600000000
GROUP BY ALL"""
