"""Popularity metrics for posts and feed segments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.functions.amounts import exact, clamp_to_bigint, total
from feedtally.functions.posts import (
    client_bucket,
    is_reaction,
    language_bucket,
    popularity,
    post_type,
    reaction_counts,
    reaction_type,
    target_id,
)
from feedtally.functions.times import utc_day
from feedtally.operators.deliveries import (
    filter_posts_with_id,
    latest_deliveries,
    with_delivery_columns,
)
from feedtally.plans.ranking import ranked_rows, top_rows
from feedtally.plans.scratch import materialize

TOP_POSTS = 3


def popularity_scores(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the popularity of every delivery with a non-null id, including empty ids."""
    posts_with_id = posts.filter(F.col("tweet_id").isNotNull())
    return posts_with_id.select(
        *by, "tweet_id", popularity().alias("popularity"), "rule_id"
    )


def leading_scores(
    scores: DataFrame, by: Sequence[str] = (), limit: int = TOP_POSTS
) -> DataFrame:
    """Return the top scores across all rules. A post that was delivered twice can appear twice."""
    return top_rows(scores, by, [F.desc("popularity"), "tweet_id", "rule_id"], limit)


def publishable_scores(leaders: DataFrame) -> DataFrame:
    """Keep the top scores with a non-empty id and positive popularity. Dropped rows are not replaced."""
    return leaders.filter((F.col("tweet_id") != "") & (F.col("popularity") > 0))


def top_posts_per_rule(posts: DataFrame, limit: int = TOP_POSTS) -> DataFrame:
    """Return each rule's most popular posts per day, using the latest delivery of each post.

    Only ids and scores are ranked. Text is joined onto the top posts afterwards to keep it out of the shuffle.
    """
    latest = latest_deliveries(posts, "rule_id", popularity().alias("popularity"))
    candidates = (
        latest.filter(F.col("popularity") > 0)
        .withColumn("day", utc_day())
        .drop("arrived_at")
    )
    order = [F.desc("popularity"), "tweet_id"]
    top_posts = materialize(ranked_rows(candidates, ["rule_id", "day"], order, limit))
    return with_delivery_columns(top_posts, posts, "author_id", "text").select(
        "rule_id", "day", "rank", "tweet_id", "popularity", "author_id", "text"
    )


def engagement_by_segment(posts: DataFrame) -> DataFrame:
    """Aggregate post counts and popularity by type, language and client, with subtotals labeled ``all``."""
    dimensions = {
        "post_type": post_type(),
        "language": language_bucket(),
        "client": client_bucket(),
    }
    segment_totals = posts.groupBy(
        *(
            F.coalesce(category, F.lit("unknown")).alias(name)
            for name, category in dimensions.items()
        )
    ).agg(F.count("*").alias("posts"), F.sum(exact(popularity())).alias("popularity"))
    # The cube expands each input row eight times, so run it on the pre-aggregated totals instead of the posts.
    return (
        segment_totals.cube(*dimensions)
        .agg(F.sum("posts").alias("posts"), F.sum("popularity").alias("popularity"))
        .fillna("all", list(dimensions))
        .withColumn(
            "mean_popularity", F.col("popularity").cast("double") / F.col("posts")
        )
        .withColumn("popularity", clamp_to_bigint(F.col("popularity")))
    )


def repeat_inflation(posts: DataFrame) -> DataFrame:
    """Compare each rule's raw totals, as counted in the result tables, with its deduplicated totals.

    Only posts with an id are compared. Deduplication attributes a post to the rule of its latest delivery.
    """
    score = popularity().alias("popularity")
    all_deliveries = filter_posts_with_id(posts).select(
        "rule_id", score, F.lit(False).alias("latest")
    )
    deduplicated = latest_deliveries(posts, "rule_id", score).select(
        "rule_id", "popularity", F.lit(True)
    )
    is_latest = F.col("latest")
    return (
        all_deliveries.union(deduplicated)
        .groupBy("rule_id")
        .agg(
            F.count_if(~is_latest).alias("deliveries"),
            F.count_if(is_latest).alias("posts"),
            total(F.when(~is_latest, F.col("popularity"))).alias("counted_popularity"),
            total(F.when(is_latest, F.col("popularity")).otherwise(0)).alias(
                "current_popularity"
            ),
        )
    )


def most_referenced_posts(posts: DataFrame, limit: int = 100) -> DataFrame:
    """Return the posts with the most reactions in the feed, including posts that were never delivered."""
    latest = latest_deliveries(
        posts,
        F.when(is_reaction(), target_id()).alias("target_id"),
        reaction_type().alias("reaction"),
    )
    counts = (
        latest.filter(F.col("target_id").isNotNull())
        .groupBy("target_id")
        .agg(*reaction_counts(F.col("reaction")), F.count("*").alias("total"))
    )
    top_targets = materialize(
        top_rows(counts, [], [F.desc("total"), "target_id"], limit)
    )
    top_target_ids = F.broadcast(
        top_targets.select(F.col("target_id").alias("tweet_id"))
    )
    archived_targets = latest_deliveries(
        posts.join(top_target_ids, "tweet_id", "left_semi"), "author_id"
    )
    return top_targets.join(
        archived_targets, F.col("target_id") == F.col("tweet_id"), "left"
    ).select(
        *top_targets.columns,
        F.col("tweet_id").isNotNull().alias("archived"),
        "author_id"
    )
