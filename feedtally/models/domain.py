"""Topic domain classification of posts from their words, hashtags and named entities.

Each feature (the ``cue`` column) casts a weighted vote for the domains it co-occurred with in training. The
model is a table of feature weights, trained by aggregation and applied with a join. Unlike a dense
feature-by-domain matrix, it does not need to fit on a single machine.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions import terms
from feedtally.models.holdout import HELD_OUT_DAYS, with_held_out
from feedtally.operators.deliveries import latest_deliveries
from feedtally.plans.joins import skew_join
from feedtally.plans.ranking import top_rows
from feedtally.plans.scratch import materialize

# Added to each feature's post count so that a feature seen only once does not get full confidence.
_VOTE_SMOOTHING = 2

# Weaker associations are dropped as noise. This also keeps common words from voting for every domain.
_MIN_CONFIDENCE = 0.2

# Votes are scaled to integers so that totals do not depend on summation order.
_VOTE_SCALE = 1_000_000


def predict_domain(posts: DataFrame, held_out_days: int = HELD_OUT_DAYS) -> DataFrame:
    """Return ``tweet_id``, ``labelled`` and the ``predicted`` domain for held-out and unlabelled posts.

    Posts with no informative feature fall back to the most frequent domain in the training set.
    """
    latest = latest_deliveries(
        posts, "text", "entities", terms.domains().alias("domains")
    )
    examples = with_held_out(
        latest.filter(F.col("text").isNotNull()), held_out_days
    ).withColumn("labelled", F.get("domains", 0).isNotNull())
    is_training = ~F.col("held_out") & F.col("labelled")
    training = examples.filter(is_training)
    to_predict = examples.filter(~is_training)

    vote_totals = (
        skew_join(
            to_predict.select("tweet_id", F.explode(_extract_features()).alias("cue")),
            _fit_feature_weights(training),
            ["cue"],
        )
        .groupBy("tweet_id", "domain")
        .agg(F.sum("vote").alias("votes"))
    )
    top_domains = top_rows(vote_totals, ["tweet_id"], [F.desc("votes"), "domain"], 1)
    domain_counts = (
        training.select(F.explode("domains").alias("domain")).groupBy("domain").count()
    )
    default_domain = (
        top_rows(domain_counts, [], [F.desc("count"), "domain"], 1)
        .select("domain")
        .scalar()
    )
    return to_predict.join(top_domains, "tweet_id", "left").select(
        "tweet_id", "labelled", F.coalesce("domain", default_domain).alias("predicted")
    )


def _extract_features() -> Column:
    """Return a post's distinct features as hashes, namespaced by type (word, hashtag or annotation)."""

    def hash_features(namespace: str, values: Column) -> Column:
        return F.coalesce(
            F.transform(values, lambda value: F.xxhash64(F.lit(namespace), value)),
            F.array(),
        )

    return F.concat(
        hash_features("word", terms.tokens()),
        hash_features("hashtag", terms.hashtags()),
        hash_features("annotation", F.array_distinct(terms.annotations())),
    )


def _fit_feature_weights(training: DataFrame) -> DataFrame:
    """Weight each (feature, domain) pair by the squared, smoothed fraction of the feature's posts in that domain."""
    # Also count every post under a null domain to get each feature's total in the same pass.
    cooccurrences = (
        training.select(F.explode(_extract_features()).alias("cue"), "domains")
        .select(
            "cue",
            F.explode(F.array_append("domains", F.lit(None).cast("string"))).alias(
                "domain"
            ),
        )
        .groupBy("cue", "domain")
        .count()
    )
    feature_post_count = F.max("count").over(Window.partitionBy("cue"))
    confidence = F.col("confidence")
    return materialize(
        cooccurrences.withColumn(
            "confidence", F.col("count") / (feature_post_count + _VOTE_SMOOTHING)
        )
        .filter(F.col("domain").isNotNull() & (confidence >= _MIN_CONFIDENCE))
        .select(
            "cue",
            "domain",
            F.floor(confidence * confidence * _VOTE_SCALE).alias("vote"),
        )
    )
