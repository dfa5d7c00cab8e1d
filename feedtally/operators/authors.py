"""Author analytics: activity, mentions, influence and duplicate text detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions.amounts import total
from feedtally.functions.posts import is_retweet, popularity, target_id
from feedtally.functions.terms import extract_mentions, slogan
from feedtally.operators.deliveries import latest_deliveries, with_delivery_columns
from feedtally.plans.graphs import page_rank
from feedtally.plans.joins import skew_join
from feedtally.plans.ranking import ranked_rows, ranked_with_share
from feedtally.plans.scratch import materialize


def top_authors(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each rule's most active authors and their share of its posts, breaking ties by popularity."""
    latest = latest_deliveries(
        posts, "rule_id", "author_id", popularity().alias("popularity")
    )
    totals = materialize(
        latest.filter(F.col("author_id").isNotNull())
        .groupBy("rule_id", "author_id")
        .agg(F.count("*").alias("posts"), total("popularity").alias("popularity"))
    )
    order = [F.desc("posts"), F.desc("popularity"), "author_id"]
    ranked = ranked_with_share(totals, ["rule_id"], order, limit, "posts")
    return ranked.select("rule_id", "author_id", "rank", "posts", "popularity", "share")


def top_mentions(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each rule's most mentioned handles, excluding retweets because they mention their source."""
    latest = latest_deliveries(
        posts, "rule_id", F.when(~is_retweet(), extract_mentions()).alias("handles")
    )
    counts = (
        latest.select("rule_id", F.explode("handles").alias("handle"))
        .groupBy("rule_id", "handle")
        .agg(F.count("*").alias("posts"))
    )
    ranked = ranked_rows(counts, ["rule_id"], [F.desc("posts"), "handle"], limit)
    return ranked.select("rule_id", "handle", "rank", "posts")


def interaction_edges(posts: DataFrame) -> DataFrame:
    """Build author edges, where ``weight`` counts the posts by ``source`` that reference posts by ``target``."""
    latest = latest_deliveries(posts, "author_id", target_id().alias("target_id"))
    posts_with_author = materialize(
        latest.filter(F.col("author_id").isNotNull()).select(
            "tweet_id", "author_id", "target_id"
        )
    )
    references = posts_with_author.filter(
        F.col("target_id").isNotNull()
    ).withColumnRenamed("author_id", "source")
    targets = posts_with_author.select(
        F.col("tweet_id").alias("target_id"), F.col("author_id").alias("target")
    )
    return (
        skew_join(references, targets, ["target_id"])
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def influence(
    posts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for every author who references, or is referenced by, another author."""
    scores = page_rank(materialize(interaction_edges(posts)), iterations, damping)
    return scores.toDF("author_id", "score", "references_received")


def duplicate_texts(
    posts: DataFrame, min_length: int = 20, min_authors: int = 3
) -> DataFrame:
    """Find texts posted by multiple authors, ignoring differences in case and spacing. Retweets are excluded.

    Posts are grouped by the SHA-256 of their full normalized text, so only a 32-byte hash is shuffled. The
    text is joined back afterwards, from one delivery per duplicate group.
    """
    text_stats = (
        latest_deliveries(
            posts, "author_id", "rule_id", _fingerprint().alias("fingerprint")
        )
        .filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min("delivery_id").alias("delivery_id"),
            F.count("*").alias("posts"),
            F.count_distinct("author_id").alias("authors"),
            F.count_distinct("rule_id").alias("rules"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
    duplicates = materialize(
        text_stats.filter(F.col("authors") >= min_authors).drop("fingerprint")
    )
    return (
        with_delivery_columns(duplicates, posts, slogan().alias("slogan"))
        .filter(F.length("slogan") >= min_length)
        .select(
            "slogan", "posts", "authors", "rules", "first_arrived_at", "last_arrived_at"
        )
    )


def posts_with_duplicate_text(
    posts: DataFrame, min_length: int = 20, min_authors: int = 3
) -> DataFrame:
    """Return the ``tweet_id`` of every post counted by :func:`duplicate_texts`."""
    fingerprint = F.when(F.length(slogan()) >= min_length, _fingerprint()).alias(
        "fingerprint"
    )
    latest = latest_deliveries(posts, "author_id", fingerprint).filter(
        F.col("fingerprint").isNotNull()
    )
    latest = materialize(latest.select("tweet_id", "author_id", "fingerprint"))
    author_counts = latest.groupBy("fingerprint").agg(
        F.count_distinct("author_id").alias("authors")
    )
    duplicates = materialize(
        author_counts.filter(F.col("authors") >= min_authors).select("fingerprint")
    )
    return skew_join(latest, duplicates, ["fingerprint"], "left_semi").select(
        "tweet_id"
    )


def _fingerprint() -> Column:
    return F.when(
        ~is_retweet() & F.col("text").isNotNull(), F.unhex(F.sha2(slogan(), 256))
    )
