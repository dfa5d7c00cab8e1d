"""SparkSession builder with defaults tuned for these jobs. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this type has column statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Above this many groups, a task falls back to sort-based aggregation instead of an in-memory sketch per group.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Apply top-k limits up to this size before the shuffle, so that skewed groups add no shuffle cost.
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    # Capturing the Python call site of each column slows down the planning of every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch of the main job uses more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # These pools add a thread for every stage until they reach their limit, by default 1,024 threads each.
    "spark.sql.shuffleExchange.maxThreadThreshold": "64",
    "spark.sql.resultQueryStage.maxThreadThreshold": "64",
    # Clean up this application's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "feedtally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster size come from ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
