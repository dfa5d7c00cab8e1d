"""Topic clustering of posts, using k-means with cosine distance on TF-IDF vectors.

Posts are too short to mix topics, so each is assigned exactly one. This takes one sparse dot product per post and
topic, whereas latent Dirichlet allocation would fit a mixture to every post.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.operators.terms import words_per_post
from feedtally.plans.ranking import ranked_rows
from feedtally.plans.scratch import materialize

_SCHEMA = (
    "topic BIGINT, leading_words STRING, rule_id STRING, posts BIGINT, share DOUBLE"
)
_ITERATIONS = 15

# Words that occur in every post have an IDF of 0. This offset avoids a zero vector for posts with only such words.
_MIN_WEIGHT = 0.01


def word_topics(
    posts: DataFrame,
    stop_words: DataFrame,
    num_topics: int = 20,
    leading_words: int = 10,
    num_features: int = 2**15,
    seed: int = 0,
) -> DataFrame:
    """Return one row per ``topic`` and rule, with its ``leading_words``, count of ``posts`` and their ``share``.

    Words are hashed into ``num_features`` buckets, so the model has a fixed size and no word is dropped. Every
    post with at least one word is used for training and assigned a topic. Shares sum to 1 for each rule.
    """
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=num_features
    )
    term_counts = materialize(
        hashing_tf.transform(words_per_post(posts, stop_words))
    ).filter(F.size("words") > 0)
    if not (post_count := term_counts.count()):
        return posts.sparkSession.createDataFrame([], _SCHEMA)
    idf_weights = IDF(inputCol="counts").fit(term_counts).idf + _MIN_WEIGHT
    tfidf = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="counts", outputCol="weighted"
    ).transform(term_counts)
    # Initial centroids are chosen by Euclidean distance, which agrees with cosine distance only for unit vectors.
    documents = Normalizer(inputCol="weighted", outputCol="features").transform(tfidf)

    model = KMeans(
        k=num_topics, distanceMeasure="cosine", maxIter=_ITERATIONS, seed=seed
    ).fit(documents)
    clustered = model.transform(documents).withColumn(
        "topic", (F.col("prediction") + 1).cast("bigint")
    )
    share = F.col("posts") / F.sum("posts").over(Window.partitionBy("rule_id"))
    return (
        clustered.groupBy("topic", "rule_id")
        .agg(F.count("*").alias("posts"))
        .join(F.broadcast(_label_topics(clustered, post_count, leading_words)), "topic")
        .select("topic", "leading_words", "rule_id", "posts", share.alias("share"))
    )


def _label_topics(clustered: DataFrame, post_count: int, limit: int) -> DataFrame:
    """Return one row per topic with its top words by TF-IDF, using exact counts rather than hashed features."""
    word_counts = (
        clustered.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    idf = F.ln((post_count + 1) / F.sum("count").over(Window.partitionBy("word")))
    scored = word_counts.withColumn("score", F.col("count") * idf)
    top_words = ranked_rows(scored, ["topic"], [F.desc("score"), "word"], limit)
    sorted_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return top_words.groupBy("topic").agg(
        F.array_join(sorted_words, " ").alias("leading_words")
    )
