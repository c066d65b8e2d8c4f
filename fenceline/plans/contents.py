"""Control totals of stored tables, used to reconcile a job's output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_sum,
    when,
)

from fenceline.functions.numbers import record_bytes
from fenceline.functions.times import extract_date_string, format_iso_timestamp
from fenceline.operators.frames import union_all
from fenceline.schemas import FIREWALL
from fenceline.storage.dated import Dates, date_filter


def summarize_ingested_files(entries: DataFrame) -> DataFrame:
    """Return the upload ID and counts of each processed file in the manifest entries."""
    count_columns = ("record_count", "flagged_records", "issues_count", "refused")
    return entries.filter("status = 'processed'").select(
        "object_key", "source", "upload_id", *count_columns
    )


def summarize_by_day_and_outcome(events: DataFrame) -> DataFrame:
    """Count records and distinct files per source, date string and outcome."""
    return events.groupBy(
        "source", extract_date_string("timestamp").alias("day"), "outcome"
    ).agg(*_record_counts(), count_distinct("file_key").alias("files"))


def summarize_by_date_and_outcome(events: DataFrame) -> DataFrame:
    """Count records and issues per source, date partition and outcome."""
    return events.groupBy("source", "event_date", "outcome").agg(
        *_record_counts(), F.sum("issue_count").alias("issues_count")
    )


def summarize_by_date(events: DataFrame) -> DataFrame:
    """Compute record counts, total bytes and time range per source and date partition."""
    return events.groupBy("source", "event_date").agg(
        *_record_counts(),
        try_sum("total_bytes").alias("total_bytes"),
        format_iso_timestamp(F.min("event_time")).alias("first_time"),
        format_iso_timestamp(F.max("event_time")).alias("last_time"),
    )


def diff_by_file(
    before: DataFrame, reuploads: DataFrame, after: DataFrame
) -> DataFrame:
    """Compare each firewall log file before and after re-uploads, labeling it 'kept', 'added' or 'replaced'."""
    stage = col("stage")
    change_type = (
        when(count_if(stage == "reuploaded") == 0, "kept")
        .when(count_if(stage == "before") == 0, "added")
        .otherwise("replaced")
    )
    return (
        _union_stages(
            before=before.select("file_key"),
            reuploaded=reuploads.select("file_key"),
            after=after,
        )
        .groupBy("file_key")
        .agg(
            change_type.alias("change"),
            *_before_after_counts(),
            count_if("_has_issues").alias("flagged_records"),
            count_if(col("action") == "DENY").alias("blocked"),
            try_sum(record_bytes(FIREWALL)).alias("total_bytes"),
        )
    )


def diff_by_date(
    before: DataFrame, after: DataFrame, rewritten_dates: Dates
) -> DataFrame:
    """Compare each date partition of the firewall log before and after a refresh."""
    return (
        _union_stages(before=before.select("event_date"), after=after)
        .groupBy("event_date")
        .agg(
            date_filter(rewritten_dates).alias("rewritten"),
            *_before_after_counts(),
            count_if(col("action") == "DENY").alias("blocked_after"),
        )
    )


def _record_counts() -> list[Column]:
    return [
        count("*").alias("records"),
        count_if("has_issues").alias("flagged_records"),
    ]


def _union_stages(**dfs_by_stage: DataFrame) -> DataFrame:
    return union_all(
        df.withColumn("stage", lit(stage)) for stage, df in dfs_by_stage.items()
    )


def _before_after_counts() -> list[Column]:
    return [
        count_if(col("stage") == stage).alias(f"records_{stage}")
        for stage in ("before", "after")
    ]
