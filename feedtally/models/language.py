"""Naive Bayes classification of a post's language bucket from its text."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.functions.posts import OTHER, language_bucket
from feedtally.functions.terms import tokens
from feedtally.models.holdout import HELD_OUT_DAYS, with_held_out
from feedtally.operators.deliveries import latest_deliveries

# Language codes the feed sends when the language is unknown.
_UNDETERMINED = ("", "und")

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_FEATURES = 2**17
_SMOOTHING = 0.01


def predict_language(posts: DataFrame, held_out_days: int = HELD_OUT_DAYS) -> DataFrame:
    """Return ``tweet_id``, the feed's ``label`` and the ``predicted`` bucket for held-out and unlabelled posts."""
    label = F.when(~F.col("lang").isin(*_UNDETERMINED), language_bucket()).alias(
        "label"
    )
    texts = latest_deliveries(posts, "text", label).filter(F.col("text").isNotNull())
    examples = with_held_out(texts, held_out_days).withColumn("tokens", tokens())
    is_training = ~F.col("held_out") & F.col("label").isNotNull()
    training = examples.filter(is_training)
    to_predict = examples.filter(~is_training)
    if training.isEmpty():
        return to_predict.select("tweet_id", "label", F.lit(OTHER).alias("predicted"))

    stages = [
        StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="keep"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES),
        NaiveBayes(labelCol="label_index", smoothing=_SMOOTHING),
    ]
    model = Pipeline(stages=stages).fit(training)
    predicted = F.get(F.lit(model.stages[0].labels), F.col("prediction").cast("int"))
    return model.transform(to_predict).select(
        "tweet_id", "label", predicted.alias("predicted")
    )
