"""Hashtag trend, co-occurrence and engagement queries over the archive."""

from pyspark.sql import DataFrame, SparkSession

from feedtally.operators import hashtags
from feedtally.queries.common_sql import ARCHIVE_POSTS, HASHTAG_USES, LATEST_POSTS
from feedtally.sources.tables import archived_posts

_PAIRS = f"""{ARCHIVE_POSTS},
sized AS (
    SELECT post, name, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT post, unnest(hashtags) AS name
          FROM (SELECT hashtags, row_number() OVER (ORDER BY delivery_id) AS post FROM posts))),
pairs AS (
    SELECT a.name AS name_a, b.name AS name_b, a.size AS size_a, b.size AS size_b, count(*) AS shared
    FROM sized a JOIN sized b ON a.post = b.post AND a.name < b.name GROUP BY ALL HAVING shared >= 2)"""


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags per rule and day by day-over-day increase in count."""
    return hashtags.trending(archived_posts(spark, data_dir))


TRENDING_HASHTAGS_SQL = f"""WITH {ARCHIVE_POSTS}, {HASHTAG_USES},
daily AS (SELECT day, rule_id, name, count(*) AS count FROM uses GROUP BY ALL),
compared AS (
    SELECT d.*, coalesce(p.count, 0) AS previous_count
    FROM daily d LEFT JOIN daily p ON p.rule_id = d.rule_id AND p.name = d.name AND p.day = d.day - 1)
SELECT day, rule_id, name,
    row_number() OVER (PARTITION BY day, rule_id ORDER BY count - previous_count DESC, name) AS rank,
    count, previous_count
FROM compared WHERE count > previous_count AND day > (SELECT min(day) FROM posts) QUALIFY rank <= 10"""


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring hashtag pairs with their post count and lift."""
    return hashtags.pairs(archived_posts(spark, data_dir))


HASHTAG_PAIRS_SQL = f"""WITH {_PAIRS}
SELECT name_a, name_b, shared AS posts,
    shared * (SELECT count(DISTINCT post) FROM sized) / (size_a * size_b) AS lift
FROM pairs"""


def hashtag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hashtags into campaigns using connected components of strongly co-occurring pairs."""
    return hashtags.clusters(archived_posts(spark, data_dir))


HASHTAG_CLUSTERS_SQL = f"""WITH RECURSIVE {_PAIRS},
links AS (
    SELECT unnest([name_a, name_b]) AS name, unnest([name_b, name_a]) AS other
    FROM pairs WHERE shared * 5 >= size_a + size_b - shared),
reachable(name, other) AS (
    SELECT name, name FROM links
    UNION SELECT links.name, reachable.other FROM reachable JOIN links ON links.other = reachable.name)
SELECT name, min(other) AS cluster, count(*) AS cluster_size FROM reachable GROUP BY name"""


def hashtag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement per rule and hashtag, excluding retweets and duplicate deliveries."""
    return hashtags.engagement(archived_posts(spark, data_dir))


HASHTAG_ENGAGEMENT_SQL = f"""WITH {LATEST_POSTS}, {HASHTAG_USES}
SELECT rule_id, name, count(*) AS posts, sum(popularity)::BIGINT AS total_popularity,
    median(popularity) AS median_popularity,
    first(tweet_id ORDER BY popularity DESC, tweet_id) AS top_tweet_id
FROM uses WHERE post_type <> 'retweet' GROUP BY ALL"""
