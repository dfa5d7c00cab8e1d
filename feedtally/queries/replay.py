"""Helpers for running a streaming job once over the topic records stored in a data directory."""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedtally.plans.scratch import new_scratch_path
from feedtally.sources.tables import table_path
from feedtally.streaming.runner import StreamConfig


def replay_config(spark: SparkSession, data_dir: str) -> StreamConfig:
    """Reads the stored topic and writes to a new folder under ``spark.checkpoint.dir``."""
    run_dir = new_scratch_path(spark)
    return StreamConfig(
        table_path(data_dir, "topic_records"),
        f"{run_dir}/output",
        f"{run_dir}/checkpoint",
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    **options: object,
) -> str:
    """Stream the whole topic through ``job``, and return the job's output path."""
    config = replay_config(spark, data_dir)
    job(spark, config, **options).awaitTermination()
    return config.output
