"""Data quality audits for the feed: dropped records, missing fields, offset gaps and outages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions.geo import has_point
from feedtally.functions.posts import first_rule_id, has_metrics
from feedtally.functions.times import (
    BATCH_SECONDS,
    DAY,
    MICROS_PER_SECOND,
    batch_start,
    micros_between,
    period_start,
    utc_day,
    micros_to_millis,
)
from feedtally.plans.joins import skew_join
from feedtally.plans.scratch import materialize
from feedtally.schemas import TOPIC_ORDER
from feedtally.sources.messages import OUTCOMES, defect

# Offsets are packed into 64-bit words, and words are grouped into blocks of about a million.
_WORD_BITS = 6
_BLOCK_BITS = 26


def ingest_audit(parsed: DataFrame) -> DataFrame:
    """Count the records in each batch, in total and by outcome."""
    return parsed.groupBy(batch_start().alias("batch_start")).agg(
        F.count("*").alias("records"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_count")
            for outcome in OUTCOMES
        ),
    )


def quarantine_reasons(quarantine: DataFrame) -> DataFrame:
    """Summarize each ``defect``: record count, first and last arrival, and the first record's partition and offset."""
    return (
        quarantine.groupBy(defect().alias("defect"))
        .agg(
            F.count("*").alias("records"),
            F.min(F.struct("arrived_at", "partition_id", "record_offset")).alias(
                "first"
            ),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .select(
            "defect",
            "records",
            F.col("first.arrived_at").alias("first_arrived_at"),
            "last_arrived_at",
            "first.partition_id",
            "first.record_offset",
        )
    )


def field_completeness(deliveries: DataFrame) -> DataFrame:
    """Count the deliveries per UTC day that populate each field the result tables depend on."""
    presence_checks = {
        "rule": first_rule_id().isNotNull(),
        "id": F.isnotnull("tweet_id"),
        "text": F.isnotnull("text"),
        "lang": F.isnotnull("lang"),
        "source": F.isnotnull("source"),
        "metrics": has_metrics(),
        "point": has_point(),
        "domain": F.exists("context_annotations.domain.name", F.isnotnull),
        "hashtag": F.exists("entities.hashtags.tag", F.isnotnull),
        "annotation": F.exists("entities.annotations.normalized_text", F.isnotnull),
    }
    flags = deliveries.select(
        utc_day().alias("day"),
        *(flag.alias(f"with_{field}") for field, flag in presence_checks.items()),
    )
    return flags.groupBy("day").agg(
        F.count("*").alias("deliveries"),
        *(F.count_if(name).alias(name) for name in flags.columns[1:]),
    )


def offset_audit(records: DataFrame) -> DataFrame:
    """Report the next offset, offset gaps and lag for each topic partition.

    To avoid sorting entire partitions, offsets are aggregated into bitmaps before the shuffle. Gaps within a
    bitmap are detected from runs of zero bits, and gaps between bitmaps are found block by block.
    """
    offset = F.col("record_offset")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(offset, 2**_WORD_BITS).cast("int")
    )
    zero_runs = F.regexp_extract_all(F.bin(F.bit_or(bit)), F.lit("(?<=1)0+(?=1)"), 0)
    bitmap_stats = records.groupBy(
        "partition_id", F.shiftright(offset, _WORD_BITS).alias("word")
    ).agg(
        F.count("*").alias("records"),
        F.min(offset).alias("first_offset"),
        (F.max(offset) + 1).alias("next_offset"),
        F.size(zero_runs).alias("gaps"),
        F.coalesce(F.length(F.array_max(zero_runs)), F.lit(0)).alias("longest_gap"),
        F.max("arrived_at").alias("latest"),
    )
    blocks = _merge_offset_ranges(
        bitmap_stats.withColumn("block", F.shiftright("first_offset", _BLOCK_BITS)),
        "block",
    )
    latest_arrival = records.agg(F.max("arrived_at")).scalar()
    return _merge_offset_ranges(blocks).select(
        "partition_id",
        "records",
        "first_offset",
        "next_offset",
        "gaps",
        (F.col("next_offset") - F.col("first_offset") - F.col("records")).alias(
            "missing_offsets"
        ),
        "longest_gap",
        micros_to_millis(micros_between("latest", latest_arrival)).alias("lag_ms"),
    )


def _merge_offset_ranges(ranges: DataFrame, *by: str) -> DataFrame:
    """Merge each partition's disjoint offset ranges, counting gaps both within and between ranges."""
    offset_window = Window.partitionBy("partition_id", *by).orderBy("first_offset")
    return (
        ranges.withColumn(
            "gap_before",
            F.col("first_offset") - F.lag("next_offset").over(offset_window),
        )
        .groupBy("partition_id", *by)
        .agg(
            F.sum("records").alias("records"),
            F.min("first_offset").alias("first_offset"),
            F.max("next_offset").alias("next_offset"),
            (F.sum("gaps") + F.count_if(F.col("gap_before") > 0)).alias("gaps"),
            F.max(F.greatest("longest_gap", "gap_before")).alias("longest_gap"),
            F.max("latest").alias("latest"),
        )
    )


def feed_outages(
    records: DataFrame,
    max_gap_seconds: int = 3 * BATCH_SECONDS,
    backlog_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Find arrival gaps longer than ``max_gap_seconds`` and count the records in the ``backlog_seconds`` after each."""
    outages = materialize(_find_arrival_gaps(records, max_gap_seconds))
    # A backlog window spans at most two adjacent time buckets, which turns the range join into an equi-join.
    first_bucket = period_start(backlog_seconds, "resumed_at")
    outage_buckets = outages.withColumn(
        "slot", F.explode(F.array(first_bucket, first_bucket + backlog_seconds))
    )
    arrivals = records.select(
        *TOPIC_ORDER, "arrived_at", period_start(backlog_seconds).alias("slot")
    )
    return (
        skew_join(arrivals, outage_buckets, ["slot"])
        .filter(
            micros_between("resumed_at", "arrived_at").between(
                0, backlog_seconds * MICROS_PER_SECOND - 1
            )
        )
        .withColumn(
            "silent_ms", micros_to_millis(micros_between("silent_from", "resumed_at"))
        )
        .groupBy("silent_from", "resumed_at", "silent_ms")
        .agg(F.count("*").alias("backlog_records"))
    )


def _find_arrival_gaps(records: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` between consecutive arrivals.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last arrival matter.
    Buckets are compared within each day, so the only unpartitioned window has a single row per day.
    """

    def aggregate_bounds(first_col: str, last_col: str) -> list[Column]:
        return [F.min(first_col).alias("first"), F.max(last_col).alias("last")]

    def find_gaps(ranges: DataFrame, *by: str) -> DataFrame:
        previous_end = F.lag("last").over(Window.partitionBy(*by).orderBy("first"))
        return ranges.select(
            previous_end.alias("silent_from"), F.col("first").alias("resumed_at")
        )

    bucket_ranges = (
        records.groupBy(period_start(max_gap_seconds).alias("slot"))
        .agg(*aggregate_bounds("arrived_at", "arrived_at"))
        .withColumn("day", period_start(DAY, "first"))
    )
    day_ranges = bucket_ranges.groupBy("day").agg(*aggregate_bounds("first", "last"))
    gaps = find_gaps(bucket_ranges, "day").union(find_gaps(day_ranges))
    return gaps.filter(
        micros_between("silent_from", "resumed_at")
        > max_gap_seconds * MICROS_PER_SECOND
    )
