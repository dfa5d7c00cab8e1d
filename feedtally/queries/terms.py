"""Queries on topic domains, named entities, hashtags and words across the whole archive."""

from pyspark.sql import DataFrame, SparkSession

from feedtally.operators import terms
from feedtally.queries.common_sql import ARCHIVE_POSTS, TERMS
from feedtally.sources.tables import (
    archived_posts,
    repartitioned_archived_posts,
    stop_words,
)

_COUNTS = f"""{ARCHIVE_POSTS}, {TERMS},
counts AS (SELECT kind, name, count(*) AS count, rule_id FROM terms GROUP BY ALL),
leaders AS (
    SELECT * FROM counts
    QUALIFY row_number() OVER (PARTITION BY kind ORDER BY count DESC, name, rule_id) <= 100
        AND NOT contains(name, '|'))"""


def _term_counts_sql(relation: str, kind: str) -> str:
    return f"WITH {_COUNTS} SELECT name, count, rule_id FROM {relation} WHERE kind = '{kind}'"


def _count_terms_of_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return terms.name_counts(archived_posts(spark, data_dir), kind)


def _count_all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.term_counts(
        repartitioned_archived_posts(spark, data_dir),
        terms.KINDS,
        stop_words(spark, data_dir),
    )


def domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per topic domain and rule, with no top-k limit."""
    return _count_terms_of_kind(spark, data_dir, "domain")


DOMAIN_COUNTS_SQL = _term_counts_sql("counts", "domain")


def annotation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per named entity and rule, with no top-k limit."""
    return _count_terms_of_kind(spark, data_dir, "annotation")


ANNOTATION_COUNTS_SQL = _term_counts_sql("counts", "annotation")


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per hashtag and rule, with no top-k limit."""
    return _count_terms_of_kind(spark, data_dir, "hashtag")


HASHTAG_COUNTS_SQL = _term_counts_sql("counts", "hashtag")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per word and rule, excluding stop words, with no top-k limit."""
    return terms.name_counts(
        repartitioned_archived_posts(spark, data_dir),
        "word",
        stop_words(spark, data_dir),
    )


WORD_COUNTS_SQL = _term_counts_sql("counts", "word")


def domain_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rows of ``tweet_domains``, treating the archive as a single batch."""
    return terms.top_terms(domain_counts(spark, data_dir))


DOMAIN_TOP100_SQL = _term_counts_sql("leaders", "domain")


def annotation_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rows of ``tweet_annotations``, treating the archive as a single batch."""
    return terms.top_terms(annotation_counts(spark, data_dir))


ANNOTATION_TOP100_SQL = _term_counts_sql("leaders", "annotation")


def hashtag_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rows of ``tweet_hashtags``, treating the archive as a single batch."""
    return terms.top_terms(hashtag_counts(spark, data_dir))


HASHTAG_TOP100_SQL = _term_counts_sql("leaders", "hashtag")


def word_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rows of ``tweet_words``, treating the archive as a single batch."""
    return terms.top_terms(word_counts(spark, data_dir))


WORD_TOP100_SQL = _term_counts_sql("leaders", "word")


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct, normalized word tokens of each delivery, for search and text analysis."""
    words = terms.term_occurrences(
        repartitioned_archived_posts(spark, data_dir),
        ["word"],
        ["delivery_id", "tweet_id"],
        stop_words(spark, data_dir),
    )
    return words.drop("kind").withColumnRenamed("name", "word")


WORD_TOKENS_SQL = f"""WITH {ARCHIVE_POSTS}, {TERMS}
SELECT delivery_id, tweet_id, name AS word FROM terms WHERE kind = 'word'"""


def fused_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 100 terms for each of the four kinds in a single pass over the archive."""
    return terms.top_terms(_count_all_terms(spark, data_dir), by=["kind"])


FUSED_TOP_TERMS_SQL = f"WITH {_COUNTS} SELECT * FROM leaders"


def top_terms_per_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 terms per rule and kind, so that high-volume rules cannot displace low-volume ones."""
    return terms.top_terms_per_rule(_count_all_terms(spark, data_dir))


TOP_TERMS_PER_RULE_SQL = f"""WITH {_COUNTS}
SELECT rule_id, kind, name, row_number() OVER (PARTITION BY rule_id, kind ORDER BY count DESC, name) AS rank,
    count, count / sum(count) OVER (PARTITION BY rule_id, kind) AS share
FROM counts QUALIFY rank <= 100"""


def rule_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's 20 most distinctive words, ranked by TF-IDF."""
    return terms.distinctive_words(word_counts(spark, data_dir))


RULE_DISTINCTIVE_WORDS_SQL = f"""WITH {_COUNTS},
scored AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS rules, count(DISTINCT rule_id) OVER () AS all_rules,
        count * ln(all_rules / rules) AS score
    FROM counts WHERE kind = 'word')
SELECT rule_id, name, row_number() OVER (PARTITION BY rule_id ORDER BY round(score, 6) DESC, name) AS rank,
    count, rules, score
FROM scored WHERE rules < all_rules QUALIFY rank <= 20"""


def domain_top_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten named entities in each topic domain by post count."""
    return terms.domain_top_annotations(archived_posts(spark, data_dir))


DOMAIN_TOP_ANNOTATIONS_SQL = f"""WITH {ARCHIVE_POSTS}
SELECT domain, annotation, row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, annotation) AS rank,
    count(*) AS posts
FROM (SELECT domain, unnest(list_distinct(annotations)) AS annotation
      FROM (SELECT unnest(domains) AS domain, annotations FROM posts))
GROUP BY domain, annotation QUALIFY rank <= 10"""


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate stop words: unlisted words that are frequent in a language and occur across many rules."""
    return terms.stop_word_candidates(
        repartitioned_archived_posts(spark, data_dir), stop_words(spark, data_dir)
    )


STOP_WORD_CANDIDATES_SQL = f"""WITH {ARCHIVE_POSTS}, {TERMS},
languages AS (
    SELECT lang, count(*) AS lang_posts, count(DISTINCT rule_id) AS lang_rules
    FROM posts WHERE text IS NOT NULL GROUP BY lang),
words AS (
    SELECT lang, name AS word, count(*) AS posts, count(DISTINCT rule_id) AS rules
    FROM terms WHERE kind = 'word' GROUP BY ALL)
SELECT lang, word, posts, rules, posts / lang_posts AS share
FROM words JOIN languages USING (lang)
WHERE posts >= 5 AND posts * 50 >= lang_posts AND rules * 4 >= lang_rules"""
