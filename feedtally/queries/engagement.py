"""Post popularity and segment engagement queries over the archive."""

from pyspark.sql import DataFrame, SparkSession

from feedtally.operators import engagement
from feedtally.queries.common_sql import ARCHIVE_POSTS, LATEST_POSTS
from feedtally.sources.tables import archived_posts


def popularity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the popularity score of every delivered post, with no row limit."""
    return engagement.popularity_scores(archived_posts(spark, data_dir))


POPULARITY_SCORES_SQL = f"""WITH {ARCHIVE_POSTS}
SELECT tweet_id, popularity, rule_id FROM posts WHERE tweet_id IS NOT NULL"""


def popularity_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``tweet_popularities`` rows, treating the archive as a single batch."""
    return engagement.publishable_scores(
        engagement.leading_scores(popularity_scores(spark, data_dir))
    )


POPULARITY_TOP3_SQL = f"""
SELECT * FROM ({POPULARITY_SCORES_SQL} ORDER BY popularity DESC, tweet_id, rule_id LIMIT 3)
WHERE tweet_id <> '' AND popularity > 0"""


def top_posts_per_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most popular posts per rule and day, deduplicated to each post's latest delivery."""
    return engagement.top_posts_per_rule(archived_posts(spark, data_dir))


TOP_POSTS_PER_RULE_SQL = f"""WITH {LATEST_POSTS}
SELECT rule_id, day, row_number() OVER (PARTITION BY rule_id, day ORDER BY popularity DESC, tweet_id) AS rank,
    tweet_id, popularity, author_id, text
FROM posts WHERE popularity > 0 QUALIFY rank <= 3"""


def engagement_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post counts and popularity over a cube of post type, language and client."""
    return engagement.engagement_by_segment(archived_posts(spark, data_dir))


ENGAGEMENT_BY_SEGMENT_SQL = f"""WITH {ARCHIVE_POSTS},
segments(t, l, c, score) AS (
    SELECT post_type, coalesce(language, 'unknown'), coalesce(client, 'unknown'), popularity FROM posts)
SELECT coalesce(t, 'all') AS post_type, coalesce(l, 'all') AS language, coalesce(c, 'all') AS client,
    count(*) AS posts, sum(score)::BIGINT AS popularity, avg(score) AS mean_popularity
FROM segments GROUP BY CUBE (t, l, c) HAVING count(*) > 0"""


def repeat_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure overcounting per rule from duplicate deliveries, which the result tables do not deduplicate."""
    return engagement.repeat_inflation(archived_posts(spark, data_dir))


REPEAT_INFLATION_SQL = f"""WITH {LATEST_POSTS}
SELECT rule_id, count(*) AS deliveries, (SELECT count(*) FROM posts p WHERE p.rule_id = a.rule_id) AS posts,
    sum(popularity)::BIGINT AS counted_popularity,
    (SELECT coalesce(sum(popularity), 0)::BIGINT FROM posts p WHERE p.rule_id = a.rule_id)
        AS current_popularity
FROM archived a WHERE rule_id IS NOT NULL AND tweet_id <> '' GROUP BY rule_id"""


def most_referenced_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 posts by retweets, quotes and replies in the feed, even if not in the archive."""
    return engagement.most_referenced_posts(archived_posts(spark, data_dir))


MOST_REFERENCED_POSTS_SQL = f"""WITH {LATEST_POSTS},
leaders AS (
    SELECT target_id, count(*) FILTER (reaction = 'retweeted') AS retweets,
        count(*) FILTER (reaction = 'quoted') AS quotes, count(*) FILTER (reaction = 'replied_to') AS replies,
        count(*) AS total
    FROM posts WHERE post_type <> 'tweet' AND target_id NOT IN ('', tweet_id)
    GROUP BY target_id ORDER BY total DESC, target_id LIMIT 100)
SELECT leaders.*, tweet_id IS NOT NULL AS archived, author_id
FROM leaders LEFT JOIN posts ON tweet_id = leaders.target_id"""
