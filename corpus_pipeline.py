"""Pipeline that turns raw documents into a packing plan for training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

Quality filtering runs first because it needs no shuffle. Line deduplication precedes near-duplicate detection so
that boilerplate does not make different documents look alike. Decontamination runs last, on the final text.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from feedtally.llm.decontamination import remove_leaks
from feedtally.llm.line_dedup import remove_repeated_lines
from feedtally.llm.near_duplicates import drop_near_duplicates
from feedtally.llm.packing import plan_sequences
from feedtally.llm.quality import keep_good_documents
from feedtally.llm.queries import PACKING_TOKENIZER, read_table, tokenizer_file
from feedtally.plans.scratch import materialize_to_parquet
from feedtally.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are null, short, repetitive or mostly low quality."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more rows. Rows are kept even if their text is null or becomes empty."""
    return remove_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in the ``benchmark`` table, dropping only documents that are mostly contaminated."""
    return remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null or empty text becomes a single EOS token."""
    return plan_sequences(docs, tokenizer_file(PACKING_TOKENIZER))


# Every stage but the last preserves its input columns, whatever their names. Empty input yields empty output.
STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new Parquet folder for the place of every piece"
    )
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
