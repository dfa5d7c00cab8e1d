"""Predefined reports that run the corpus operators with production settings on the tables in a data directory.

Each report reduces an operator's texts and spans to counts and hashes, so two runs can be compared row by row.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm.decontamination import find_leaks
from feedtally.llm.language_models import score_documents
from feedtally.llm.license_templates import MENTIONS
from feedtally.llm.licenses import scan_licenses
from feedtally.llm.line_dedup import find_repeated_lines
from feedtally.llm.near_duplicates import group_near_duplicates
from feedtally.llm.packing import plan_sequences
from feedtally.llm.personal_data import IDENTIFIERS, TERM, sanitize
from feedtally.llm.quality import assess_quality
from feedtally.llm.token_counts import Vocabulary, count_tokens
from feedtally.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls
from feedtally.plans.spread import is_underpartitioned, repartition_to_cores
from feedtally.sources.tables import table_path

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``pages`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents, repartitioning even one small file across all cores because Python text processing is costly."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repartition_to_cores(docs, "doc_id") if is_underpartitioned(docs) else docs


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and best segmentation score under a unigram vocabulary."""
    vocabulary = Vocabulary.from_sentencepiece(
        tokenizer_file(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id", "n_tokens", "log_probability"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the assignment of document chunks to 2,048-token sequences."""
    return plan_sequences(
        _read_documents(spark, data_dir),
        tokenizer_file(PACKING_TOKENIZER, tokenizer_dir),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under PPM and word-frequency models trained on 90% of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = score_documents(
        _read_documents(spark, data_dir),
        ~held_out,
        ["doc_id", held_out.alias("held_out")],
    )
    baseline_cols = ("n_tokens", "n_known", "train_tokens", "base_score")
    return scores.select("doc_id", "held_out", *baseline_cols, "score", "n_symbols")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses. The baseline metrics count name-only mentions of three common licenses."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    notices = F.col("licenses")
    mentions = F.filter(
        notices,
        lambda notice: notice.template.isin([template.name for template in MENTIONS]),
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["first_word"]).alias("first_word"),
        F.array_max(mentions["first_word"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(notices).alias("labels"),
        F.zeroifnull(F.array_max(notices["score"])).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is retained after deduplication."""
    return group_near_duplicates(_read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages and a hash of the matched item ids."""
    return find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts and the spans of its identifiers and sensitive terms."""

    def format_spans(kind: str) -> Column:
        matching_spans = F.filter("personal_data", lambda span: span.kind == kind)
        return F.transform(
            matching_spans,
            lambda span: F.concat_ws(":", span.kind, span.start, span.end),
        )

    def concat_spans(*kinds: str) -> Column:
        return F.array_join(F.concat(*map(format_spans, kinds)), ",")

    return sanitize(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(format_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIERS
        ),
        F.sha2(concat_spans(*IDENTIFIERS), 256).alias("base_sha256"),
        concat_spans(*IDENTIFIERS, TERM).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality filter, with its metrics and the line rules it failed."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join(
        F.sort_array(F.array_distinct("removed_lines.rule")), ","
    ).alias("failed_rules")
    assessed = assess_quality(_read_documents(spark, data_dir))
    return assessed.select(
        "doc_id", *metric_cols, "base_failed", "kept", "n_lost_words", failed_rules
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block decision, the matching rule and the host's reputation scores."""
    classified = judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped for appearing in ten or more documents, and hash the remaining text."""
    return find_repeated_lines(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("clean_text", 256).alias("kept_sha256"),
    )


REPEATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
judged AS (SELECT line_key, line_key <> '' AND count(DISTINCT doc_id) >= 10 AS dropped FROM keyed GROUP BY line_key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM keyed JOIN judged USING (line_key) GROUP BY doc_id"""
