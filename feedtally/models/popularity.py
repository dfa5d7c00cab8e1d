"""Popularity prediction for new posts, based on the historical performance of their author and hashtags."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.functions.posts import has_metrics, is_retweet, popularity
from feedtally.functions.terms import hashtags
from feedtally.models.holdout import HELD_OUT_DAYS, with_held_out
from feedtally.operators.deliveries import latest_deliveries
from feedtally.plans.joins import skew_join
from feedtally.plans.scratch import materialize

# Pseudo-counts for target encoding, which shrink keys with few posts toward the global mean.
_AUTHOR_PRIOR_POSTS = 2
_HASHTAG_PRIOR_POSTS = 10


def predict_popular(
    posts: DataFrame, threshold: int = 10, held_out_days: int = HELD_OUT_DAYS
) -> DataFrame:
    """Return ``tweet_id``, the actual ``popular`` label and a predicted ``score`` from 0 to 1 for held-out posts.

    Retweets are excluded because they carry the original post's metrics. Held-out metrics never leak into scores.
    """
    latest = latest_deliveries(
        posts,
        "author_id",
        hashtags().alias("hashtags"),
        F.length("text").alias("text_length"),
        F.when(has_metrics() & ~is_retweet(), popularity()).alias("popularity"),
    )
    examples = with_held_out(
        latest.filter(F.col("popularity").isNotNull()), held_out_days
    ).withColumns(
        {
            "popular": F.col("popularity") >= threshold,
            "outcome": F.when(
                ~F.col("held_out"), F.log1p(F.greatest("popularity", F.lit(0)))
            ),
        }
    )
    label = F.col("popular").cast("double")
    base_rate, mean_outcome = (
        examples.filter(~F.col("held_out")).agg(F.avg(label), F.avg("outcome")).first()
    )
    if base_rate in (None, 0, 1):
        default_score = 0.5 if base_rate is None else base_rate
        return examples.filter("held_out").select(
            "tweet_id", "popular", F.lit(default_score).alias("score")
        )

    featurized = materialize(
        _build_features(examples.withColumn("outcome", F.col("outcome") - mean_outcome))
    )
    classifier = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4)
    model = classifier.fit(
        featurized.filter(~F.col("held_out")).withColumn("label", label)
    )
    return model.transform(featurized.filter("held_out")).select(
        "tweet_id", "popular", vector_to_array("probability")[1].alias("score")
    )


def _build_features(examples: DataFrame) -> DataFrame:
    post_hashtags = examples.select(
        "tweet_id", "outcome", F.explode("hashtags").alias("hashtag")
    )
    best_hashtags = (
        _with_target_encoding(post_hashtags, "hashtag", _HASHTAG_PRIOR_POSTS)
        .groupBy("tweet_id")
        .agg(F.max("track_record").alias("best_hashtag"))
    )
    features = [
        F.col("track_record"),
        F.log1p("other_posts"),
        F.col("best_hashtag"),
        F.log1p(F.array_size("hashtags")),
        F.log1p("text_length"),
    ]
    vector = array_to_vector(
        F.array(*(F.coalesce(feature, F.lit(0.0)) for feature in features))
    )
    return (
        _with_target_encoding(examples, "author_id", _AUTHOR_PRIOR_POSTS)
        .join(best_hashtags, "tweet_id", "left")
        .select("tweet_id", "held_out", "popular", vector.alias("features"))
    )


def _with_target_encoding(df: DataFrame, key: str, prior_posts: int) -> DataFrame:
    """Add the count and smoothed mean outcome of the other training posts that share each row's ``key``.

    The encoding is leave-one-out: including a post's own outcome would leak the target and overfit the regression.
    """
    training = df.filter(F.col(key).isNotNull() & F.col("outcome").isNotNull())
    key_stats = materialize(
        training.groupBy(key).agg(
            F.sum("outcome").alias("total"), F.count("*").alias("posts")
        )
    )
    other_posts = F.zeroifnull(
        F.col("posts") - F.col("outcome").isNotNull().cast("int")
    )
    other_total = F.zeroifnull(F.col("total") - F.zeroifnull("outcome"))
    return skew_join(df, key_stats, [key], "left").withColumns(
        {
            "other_posts": other_posts,
            "track_record": other_total / (other_posts + prior_posts),
        }
    )
