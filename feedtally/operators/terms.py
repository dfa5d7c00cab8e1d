"""Counts and rankings of topic domains, named entities, hashtags and words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions import terms
from feedtally.functions.posts import LANGUAGES
from feedtally.operators.deliveries import BY_BATCH
from feedtally.plans.joins import skew_join
from feedtally.plans.ranking import ranked_rows, ranked_with_share, top_rows
from feedtally.plans.scratch import materialize

TOP_TERMS = 100

# Annotations count once per mention, the other kinds once per post. Words require a non-null language.
_TERM_EXTRACTORS = {
    "domain": terms.domains,
    "annotation": terms.annotations,
    "hashtag": terms.hashtags,
    "word": lambda: F.when(F.col("lang").isNotNull(), terms.tokens()),
}
KINDS = tuple(_TERM_EXTRACTORS)


def term_occurrences(
    posts: DataFrame,
    kinds: Sequence[str],
    keep_cols: Sequence[str],
    stop_words: DataFrame | None = None,
) -> DataFrame:
    """Explode posts into one row per term, with the post's ``keep_cols``, ``kind`` and ``name``.

    All kinds are extracted in a single pass. A word is dropped if it exactly matches a ``stop_words`` entry, as
    stored, for the post's language; only the English and Indonesian lists apply.
    """
    if len(kinds) == 1:
        occurrences = posts.select(
            "*",
            F.lit(kinds[0]).alias("kind"),
            F.explode(_TERM_EXTRACTORS[kinds[0]]()).alias("name"),
        )
    else:
        kind_structs = [
            F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("names"))
            for kind in kinds
        ]
        occurrences = (
            posts.withColumns({kind: _TERM_EXTRACTORS[kind]() for kind in kinds})
            .select("*", F.inline(F.array(*kind_structs)))
            .withColumn("name", F.explode("names"))
        )
    if "word" in kinds:
        occurrences = occurrences.filter(
            (F.col("kind") != "word") | terms.is_word(F.col("name"))
        )
        if stop_words is not None:
            occurrences = _remove_stop_words(occurrences, stop_words)
    return occurrences.select(*keep_cols, "kind", "name")


def _remove_stop_words(occurrences: DataFrame, stop_words: DataFrame) -> DataFrame:
    stop_terms = stop_words.filter(F.col("lang").isin(*LANGUAGES)).select(
        F.lit("word").alias("kind"), "lang", F.col("word").alias("name")
    )
    return skew_join(
        occurrences,
        stop_terms,
        ["kind", "lang", "name"],
        "left_anti",
        deal_by=["tweet_id", "arrived_at"],
    )


def words_per_post(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``rule_id`` and a ``words`` array for each post with non-null text and language.

    Words are extracted and filtered as in :func:`term_occurrences`.
    """
    stop_lists = (
        stop_words.filter(F.col("lang").isin(*LANGUAGES))
        .groupBy("lang")
        .agg(F.collect_set("word").alias("stopped"))
    )
    text_posts = posts.select("delivery_id", "rule_id", "lang", "text").dropna(
        subset=["lang", "text"]
    )
    words = F.array_except(
        F.filter(terms.tokens(), terms.is_word), F.coalesce("stopped", F.array())
    )
    return skew_join(text_posts, stop_lists, ["lang"], "left").select(
        "rule_id", words.alias("words")
    )


def term_counts(
    posts: DataFrame,
    kinds: Sequence[str],
    stop_words: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count occurrences per ``kind``, ``name`` and ``rule_id``, with no top-N limit."""
    occurrences = term_occurrences(posts, kinds, [*by, "rule_id"], stop_words)
    counts = occurrences.groupBy(*by, "kind", "name", "rule_id").count()
    return counts.select(*by, "kind", "name", "count", "rule_id")


def name_counts(
    posts: DataFrame,
    kind: str,
    stop_words: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return :func:`term_counts` for a single kind, without the ``kind`` column."""
    occurrences = term_occurrences(posts, [kind], [*by, "rule_id"], stop_words)
    return (
        occurrences.groupBy(*by, "name", "rule_id")
        .count()
        .select(*by, "name", "count", "rule_id")
    )


def top_terms(
    counts: DataFrame,
    by: Sequence[str] = (),
    limit: int = TOP_TERMS,
    drop_piped_names: bool = True,
) -> DataFrame:
    """Return the top terms by count across all rules, breaking ties by name, then rule.

    Published lists exclude names containing ``|``. This filter runs after the limit, so a list may have
    fewer than ``limit`` rows. Pass ``drop_piped_names=False`` to keep those names.
    """
    top_counts = top_rows(counts, by, [F.desc("count"), "name", "rule_id"], limit)
    return (
        top_counts.filter(~F.col("name").contains("|"))
        if drop_piped_names
        else top_counts
    )


def top_terms_per_rule(counts: DataFrame, limit: int = TOP_TERMS) -> DataFrame:
    """Return the top terms per rule and kind, with each term's share of the group total."""
    ranked = ranked_with_share(
        counts, ["rule_id", "kind"], [F.desc("count"), "name"], limit, "count"
    )
    return ranked.select("rule_id", "kind", "name", "rank", "count", "share")


def cap_undercount(batch_counts: DataFrame, limit: int = TOP_TERMS) -> DataFrame:
    """Compare the true totals with the totals of the per-batch top-N lists, by kind and rule."""
    key = ["kind", "rule_id", "name"]
    true_counts = batch_counts.select(
        *key, F.col("count").alias("true_count"), F.lit(0).alias("stored_count")
    )
    stored_counts = top_terms(batch_counts, [*BY_BATCH, "kind"], limit).select(
        *key, F.lit(0), "count"
    )
    name_totals = (
        true_counts.union(stored_counts)
        .groupBy(*key)
        .agg(
            F.sum("true_count").alias("true_count"),
            F.sum("stored_count").alias("stored_count"),
        )
    )
    return name_totals.groupBy("kind", "rule_id").agg(
        F.sum("true_count").alias("true_total"),
        F.sum("stored_count").alias("stored_total"),
        F.count("*").alias("true_names"),
        F.count_if(F.col("stored_count") > 0).alias("stored_names"),
    )


def distinctive_words(word_counts: DataFrame, limit: int = 20) -> DataFrame:
    """Return each rule's top words by TF-IDF, treating rules as documents. Words found in every rule are excluded."""
    counts = materialize(word_counts)
    rule_count = counts.select("rule_id").distinct().count()
    # Window partitions are bounded: a word has at most one row per rule, regardless of its frequency.
    scored = (
        counts.withColumn("rules", F.count("*").over(Window.partitionBy("name")))
        .filter(F.col("rules") < rule_count)
        .withColumn("score", F.col("count") * F.ln(rule_count / F.col("rules")))
    )
    ranked = ranked_rows(
        scored, ["rule_id"], [F.round("score", 6).desc(), "name"], limit
    )
    return ranked.select("rule_id", "name", "rank", "count", "rules", "score")


def domain_top_annotations(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top named entities per topic domain, ranked by the number of posts mentioning them."""
    # Use explode_outer: explode adds a filter on each array, which makes Spark evaluate it two more times.
    counts = (
        posts.select(
            terms.domains().alias("domains"),
            F.array_distinct(terms.annotations()).alias("named"),
        )
        .select(F.explode_outer("domains").alias("domain"), "named")
        .select("domain", F.explode_outer("named").alias("annotation"))
        .filter(F.col("domain").isNotNull() & F.col("annotation").isNotNull())
        .groupBy("domain", "annotation")
        .agg(F.count("*").alias("posts"))
    )
    ranked = ranked_rows(counts, ["domain"], [F.desc("posts"), "annotation"], limit)
    return ranked.select("domain", "annotation", "rank", "posts")


def stop_word_candidates(
    posts: DataFrame,
    stop_words: DataFrame,
    min_posts: int = 5,
    min_post_percent: int = 2,
    min_rule_percent: int = 25,
) -> DataFrame:
    """Find words not yet in ``stop_words`` that are frequent in a language and occur across many of its rules."""
    text_posts = posts.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    count_aggs = [
        F.count("*").alias("posts"),
        F.count_distinct("rule_id").alias("rules"),
    ]
    lang_totals = materialize(
        text_posts.groupBy("lang")
        .agg(*count_aggs)
        .toDF("lang", "lang_posts", "lang_rules")
    )
    word_counts = (
        term_occurrences(text_posts, ["word"], ["lang", "rule_id"], stop_words)
        .groupBy("lang", F.col("name").alias("word"))
        .agg(*count_aggs)
        .filter(F.col("posts") >= min_posts)
    )
    return (
        skew_join(word_counts, lang_totals, ["lang"])
        .filter(F.col("posts") * 100 >= F.col("lang_posts") * min_post_percent)
        .filter(F.col("rules") * 100 >= F.col("lang_rules") * min_rule_percent)
        .select(
            "lang",
            "word",
            "posts",
            "rules",
            (F.col("posts") / F.col("lang_posts")).alias("share"),
        )
    )
