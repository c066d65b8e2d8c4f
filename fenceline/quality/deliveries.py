"""Delivery checks for log feeds: duplicate records, late arrivals and gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    struct,
    xxhash64,
)

from fenceline.functions.times import (
    HOUR,
    floor_to_epoch_seconds,
    format_epoch_seconds,
    format_iso_timestamp,
)
from fenceline.operators.frames import union_all
from fenceline.operators.joins import prefilter_by_group_size, join_summary
from fenceline.operators.normalize import normalize_records
from fenceline.operators.ranking import value_bucket, exact_median
from fenceline.operators.timeline import (
    compute_span_gaps,
    aggregate_slot_spans,
    with_epoch_seconds,
)
from fenceline.runtime.scratch import materialize
from fenceline.schemas import ORIGIN_TYPES, SourceFrames

# Each day's file is due the following day.
LATE_THRESHOLD_DAYS = 1


def file_manifest(events: DataFrame) -> DataFrame:
    """Return record counts, issue counts and the range of valid event times for each delivered file."""
    return events.groupBy("source", "file_key").agg(
        count("*").alias("record_count"),
        F.sum("issue_count").alias("issues_count"),
        count_if("has_issues").alias("flagged_records"),
        format_iso_timestamp(F.min("event_time")).alias("first_time"),
        format_iso_timestamp(F.max("event_time")).alias("last_time"),
    )


def duplicate_records(records: SourceFrames) -> DataFrame:
    """Return each duplicate record with its first occurrence and the total number of `copies`.

    Records are duplicates if all their fields are equal after normalization. Prefiltering on a hash
    of three selective fields removes nearly all unique records. The first occurrence is then found by
    aggregation, so even a skewed group with billions of duplicates is never sorted in a single task.
    """
    normalized = union_all(
        normalize_records(df, source).select(
            col("_source").alias("source"),
            *ORIGIN_TYPES,
            xxhash64("event_time", "src_ip", source.byte_fields[-1]).alias("outline"),
            array(*source.fields).alias("fields"),
        )
        for source, df in records.items()
    )
    dedup_keys = ("source", "fields")
    candidates = materialize(
        prefilter_by_group_size(normalized, ["outline"], min_size=2)
    )
    order_key = struct("uploaded_at", "file_key", "row_num")
    originals = candidates.groupBy(*dedup_keys).agg(
        F.min(order_key).alias("original"), count("*").alias("count")
    )
    return (
        join_summary(candidates, originals.filter("count > 1"), dedup_keys)
        .filter(order_key > col("original"))
        .selectExpr(
            "source",
            "file_key",
            "row_num",
            "original.file_key AS first_file_key",
            "original.row_num AS first_row_num",
            "count AS copies",
        )
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Return late and future-dated record counts and arrival delay statistics per source and date."""
    keys = ["source", "event_date"]
    delays = with_epoch_seconds(events).withColumn(
        "delay", floor_to_epoch_seconds(col("uploaded_at")) - col("second")
    )
    buckets = materialize(
        delays.groupBy(*keys, "file_key", value_bucket("delay")).agg(
            count("*").alias("count"),
            count_if(datediff("uploaded_at", "event_date") > LATE_THRESHOLD_DAYS).alias(
                "late_records"
            ),
            count_if(col("delay") < 0).alias("future_records"),
            F.max("delay").alias("max_delay_sec"),
        )
    )
    totals = buckets.groupBy(*keys).agg(
        F.sum("count").alias("records"),
        *(F.sum(name).alias(name) for name in ("late_records", "future_records")),
        count_distinct("file_key").alias("files"),
        F.max("max_delay_sec").alias("max_delay_sec"),
    )
    medians = exact_median(delays, keys, "delay", buckets)
    return totals.join(medians.withColumnRenamed("median", "median_delay_sec"), keys)


def device_silences(events: DataFrame, threshold_sec: int = HOUR) -> DataFrame:
    """Find gaps longer than `threshold_sec` between consecutive records from the same device.

    Such a gap cannot fit within a time slot of that length, so only each slot's first and last
    timestamps are compared.
    """
    device_keys = ("source", "sensor")
    return (
        compute_span_gaps(
            aggregate_slot_spans(
                with_epoch_seconds(events, "sensor"), device_keys, threshold_sec
            ),
            device_keys,
        )
        .filter(col("gap") > threshold_sec)
        .select(
            "source",
            col("sensor").alias("device_id"),
            format_epoch_seconds(col("first_second") - col("gap")).alias("last_seen"),
            format_epoch_seconds(col("first_second")).alias("next_seen"),
            col("gap").alias("silent_sec"),
        )
    )
