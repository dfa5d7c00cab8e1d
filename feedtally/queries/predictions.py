"""Models trained on the archive. Predictions cover its last three days, which are held out from training."""

from pyspark.sql import DataFrame, SparkSession

from feedtally.models import domain, language, popularity, topics
from feedtally.sources.tables import (
    archived_posts,
    repartitioned_archived_posts,
    stop_words,
)


def predict_post_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language bucket from text, so posts without a usable language can also be counted."""
    return language.predict_language(archived_posts(spark, data_dir))


def predict_post_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a topic domain for unannotated posts, using a model trained on annotated posts."""
    return domain.predict_domain(archived_posts(spark, data_dir))


def predict_popular_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each new post becomes popular, using author and content features."""
    return popularity.predict_popular(archived_posts(spark, data_dir))


def word_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to post text and return each topic's top words and its share per rule."""
    return topics.word_topics(
        repartitioned_archived_posts(spark, data_dir), stop_words(spark, data_dir)
    )
