"""Author and conversation queries over archived posts."""

from pyspark.sql import DataFrame, SparkSession

from feedtally.operators import authors, conversations
from feedtally.queries.common_sql import LATEST_POSTS
from feedtally.sources.tables import archived_posts


def top_authors_per_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active accounts per rule and their share of its post volume."""
    return authors.top_authors(archived_posts(spark, data_dir))


TOP_AUTHORS_PER_RULE_SQL = f"""WITH {LATEST_POSTS},
totals AS (
    SELECT rule_id, author_id, count(*) AS posts, sum(popularity)::BIGINT AS popularity
    FROM posts WHERE author_id IS NOT NULL GROUP BY ALL)
SELECT rule_id, author_id,
    row_number() OVER (PARTITION BY rule_id ORDER BY posts DESC, popularity DESC, author_id) AS rank,
    posts, popularity, posts / sum(posts) OVER (PARTITION BY rule_id) AS share
FROM totals QUALIFY rank <= 10"""


def top_mentions_per_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned accounts per rule. The word counts exclude these mentions."""
    return authors.top_mentions(archived_posts(spark, data_dir))


TOP_MENTIONS_PER_RULE_SQL = rf"""WITH {LATEST_POSTS}
SELECT rule_id, handle, row_number() OVER (PARTITION BY rule_id ORDER BY count(*) DESC, handle) AS rank,
    count(*) AS posts
FROM (SELECT rule_id, unnest(list_distinct(regexp_extract_all(lower(text), '\B@(\w+)', 1))) AS handle
      FROM posts WHERE post_type <> 'retweet')
GROUP BY rule_id, handle QUALIFY rank <= 10"""


def copied_text_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate texts posted by at least three accounts, which inflate a rule's word counts."""
    return authors.duplicate_texts(archived_posts(spark, data_dir))


COPIED_TEXT_CAMPAIGNS_SQL = rf"""WITH {LATEST_POSTS}
SELECT trim(regexp_replace(lower(text), '[ \t\r\n]+', ' ', 'g'), ' ') AS slogan, count(*) AS posts,
    count(DISTINCT author_id) AS authors, count(DISTINCT rule_id) AS rules,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM posts WHERE post_type <> 'retweet' AND length(slogan) >= 20 GROUP BY slogan HAVING authors >= 3"""


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by PageRank on the graph of retweets, quotes and replies."""
    return authors.influence(archived_posts(spark, data_dir))


AUTHOR_INFLUENCE_SQL = f"""WITH RECURSIVE {LATEST_POSTS},
edges AS (
    SELECT a.author_id AS sender, b.author_id AS receiver, count(*) AS weight,
        count(*) / sum(count(*)) OVER (PARTITION BY a.author_id) AS share
    FROM posts a JOIN posts b ON a.target_id = b.tweet_id AND a.author_id <> b.author_id
    GROUP BY sender, receiver),
nodes AS (
    SELECT author_id, count(*) OVER () AS n
    FROM (SELECT sender AS author_id FROM edges UNION SELECT receiver FROM edges)),
ranks(step, author_id, score) AS (
    SELECT 0, author_id, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, nodes.author_id, 0.15 / n + 0.85 * (coalesce(received, 0) + unspent / n)
    FROM nodes
    JOIN (SELECT step, coalesce(sum(score) FILTER (author_id NOT IN (SELECT sender FROM edges)), 0) AS unspent
          FROM ranks GROUP BY step) ON step < 20
    LEFT JOIN (SELECT receiver, sum(score * share) AS received
               FROM ranks JOIN edges ON sender = author_id GROUP BY receiver) ON receiver = nodes.author_id)
SELECT author_id, score,
    (SELECT coalesce(sum(weight), 0)::BIGINT FROM edges WHERE receiver = author_id) AS references_received
FROM ranks WHERE step = 20"""


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct conversations by resolving each reply to the root post of its thread."""
    return conversations.thread_roots(archived_posts(spark, data_dir))


REPLY_THREAD_ROOTS_SQL = f"""WITH RECURSIVE {LATEST_POSTS},
replies AS (SELECT tweet_id, target_id FROM posts WHERE reaction = 'replied_to' AND target_id <> ''),
threads(tweet_id, root_id, depth) AS (
    SELECT tweet_id, target_id, 1::BIGINT FROM replies WHERE target_id NOT IN (SELECT tweet_id FROM replies)
    UNION ALL
    SELECT replies.tweet_id, root_id, depth + 1 FROM threads JOIN replies ON target_id = threads.tweet_id)
SELECT tweet_id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_replies
FROM replies LEFT JOIN threads USING (tweet_id)"""
