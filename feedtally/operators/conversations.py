"""Conversation analytics: reply threads and early reactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.functions.posts import (
    is_reaction,
    reaction_counts,
    reaction_type,
    target_id,
)
from feedtally.functions.times import MICROS_PER_SECOND, period_start
from feedtally.operators.deliveries import filter_posts_with_id, latest_deliveries
from feedtally.plans.graphs import find_roots
from feedtally.plans.joins import skew_join, prefilter_by_keys, with_group_size
from feedtally.plans.scratch import materialize

EARLY_SECONDS = 600


def thread_roots(posts: DataFrame) -> DataFrame:
    """Return the thread root, depth and thread reply count for every reply.

    The root need not have been delivered. All three are null if the parent chain contains a cycle.
    """
    parent = F.when(reaction_type() == "replied_to", target_id()).alias("parent")
    replies = latest_deliveries(posts, parent).filter(F.col("parent") != "")
    roots = find_roots(replies.select(F.col("tweet_id").alias("node"), "parent"))
    return with_group_size(
        roots.toDF("tweet_id", "root_id", "depth"), "root_id", "thread_replies"
    )


def sightings(posts: DataFrame, within_seconds: int = EARLY_SECONDS) -> DataFrame:
    """Return each post's first and last arrival, in microseconds, per ``slot`` of ``within_seconds``.

    ``target_id`` is null unless the post is a reaction. The two timestamps are enough to tell whether any
    pair of deliveries is within the time limit, so duplicate deliveries add no work to the join.
    """
    arrival_micros = F.unix_micros("arrived_at")
    return (
        filter_posts_with_id(posts)
        .groupBy(
            period_start(within_seconds).alias("slot"),
            "tweet_id",
            F.when(is_reaction(), target_id()).alias("target_id"),
            reaction_type().alias("reaction"),
        )
        .agg(
            F.min(arrival_micros).alias("first_seen"),
            F.max(arrival_micros).alias("last_seen"),
        )
    )


def early_reactions(
    candidates: DataFrame, targets: DataFrame, within_seconds: int = EARLY_SECONDS
) -> DataFrame:
    """Join two :func:`sightings` results to find reactions 0 to ``within_seconds`` after their target arrived."""
    reactions = candidates.filter(F.col("target_id").isNotNull())
    targets = prefilter_by_keys(
        targets, reactions.select(F.col("target_id").alias("tweet_id"))
    )
    # A target's reaction window starts at its first arrival in a slot and extends into the next slot.
    same_slot = F.struct(
        "slot", F.col("first_seen").alias("opens"), F.lit(None).alias("closes")
    )
    next_slot = F.struct(
        (F.col("slot") + within_seconds).alias("slot"),
        F.lit(None).alias("opens"),
        (F.col("last_seen") + within_seconds * MICROS_PER_SECOND).alias("closes"),
    )
    reaction_windows = materialize(
        targets.select(
            F.col("tweet_id").alias("target_id"),
            F.inline(F.array(same_slot, next_slot)),
        )
        .groupBy("target_id", "slot")
        .agg(F.min("opens").alias("opens"), F.max("closes").alias("closes"))
    )
    return (
        skew_join(reactions, reaction_windows, ["target_id", "slot"])
        .filter(
            (F.col("last_seen") >= F.col("opens"))
            | (F.col("first_seen") <= F.col("closes"))
        )
        .select("target_id", "tweet_id", "reaction")
    )


def count_reactions(reactions: DataFrame) -> DataFrame:
    """Count the distinct reactions of each type per target. ``reactions`` may contain duplicates."""
    per_target = reactions.distinct().groupBy(F.col("target_id").alias("tweet_id"))
    return per_target.agg(*reaction_counts(F.col("reaction")))
