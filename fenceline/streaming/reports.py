"""Standard reports updated incrementally from the firewall log stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_sum
from pyspark.sql.streaming import StreamingQuery

from fenceline.functions.times import (
    extract_date_string,
    format_iso_timestamp,
    parse_date,
)
from fenceline.operators.ranking import top_n
from fenceline.operators.versions import mark_latest_version
from fenceline.reports import standard
from fenceline.runtime.scratch import materialize
from fenceline.storage.dated import collect_dates, date_filter
from fenceline.storage.keyed import KeyedTable
from fenceline.storage.lake import Lake
from fenceline.storage.parquet import SingleFileTable
from fenceline.streaming.runner import for_each_batch

# Hourly state scales with the time range, not with traffic volume.
_HOURLY_STATE_STORES = 4


def hourly_traffic_table(lake: Lake) -> KeyedTable:
    """Return the output table of `start_hourly_traffic_stream`."""
    return lake.keyed_table(
        "live/traffic_by_hour", standard.TRAFFIC_BY_HOUR.column_types, "hour", "action"
    )


def leaderboard_table(lake: Lake) -> SingleFileTable:
    """Return the output table of `start_leaderboard_stream`."""
    column_types = {**standard.TOP_BLOCKED_IPS.column_types, "last_blocked": "string"}
    return SingleFileTable(lake.spark, lake.path("live/top_blocked_ips"), column_types)


def daily_summary_table(lake: Lake) -> SingleFileTable:
    """Return the output table of `start_daily_summary_stream`."""
    return SingleFileTable(
        lake.spark, lake.path("live/daily_summary"), standard.DAILY_SUMMARY.column_types
    )


def start_hourly_traffic_stream(
    lake: Lake, firewall: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the total for each hour and action updated by a micro-batch."""
    totals = standard.hourly_counts(firewall, "action").withColumn(
        "event_date", parse_date(extract_date_string("hour"))
    )
    writer = totals.writeStream.outputMode("update")
    table = hourly_traffic_table(lake)
    return for_each_batch(
        writer,
        lake,
        "traffic_by_hour",
        trigger_interval,
        table.upsert,
        _HOURLY_STATE_STORES,
    )


def start_leaderboard_stream(
    lake: Lake,
    firewall: DataFrame,
    trigger_interval: str | None = None,
    n: int = standard.DEFAULT_TOP_N,
) -> StreamingQuery:
    """Start a stream that writes the `n` most blocked IPs after each micro-batch.

    The state holds the cumulative count for every IP. Counts never decrease, so the new top `n` can be
    computed from the previous top `n` and the IPs updated by the batch, without reading other counts.
    """
    table = leaderboard_table(lake)

    def write_batch(updated_counts: DataFrame, _batch_id: int) -> None:
        max_aggs = (
            F.max(measure).alias(measure)
            for measure in ("blocked_count", "last_blocked")
        )
        candidates = top_n(updated_counts, "blocked_count", "src_ip", n).unionByName(
            table.read()
        )
        table.overwrite(
            top_n(
                candidates.groupBy("src_ip").agg(*max_aggs),
                "blocked_count",
                "src_ip",
                n,
            )
        )

    counts = (
        firewall.filter("action = 'DENY'")
        .groupBy("src_ip")
        .agg(
            count("*").alias("blocked_count"),
            format_iso_timestamp(F.max("event_time")).alias("last_blocked"),
        )
    )
    return for_each_batch(
        counts.writeStream.outputMode("update"),
        lake,
        "top_blocked_ips",
        trigger_interval,
        write_batch,
    )


def start_daily_summary_stream(
    lake: Lake,
    firewall: DataFrame,
    reuploads: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that writes the daily summary after each micro-batch, using each file's latest version.

    The state holds partial aggregates per file version and day, so a superseded version can be retracted
    without rereading records. Any re-upload supersedes the original upload. Each batch writes only
    the partial aggregates that changed and recomputes only the affected dates.
    """
    table = daily_summary_table(lake)
    report = standard.DAILY_SUMMARY
    column_types = {
        "file_key": "string",
        "uploaded_at": "timestamp_ntz",
        **report.column_types,
    }
    contributions = lake.keyed_table(
        "live/daily_contributions", column_types, "file_key", "day"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumn("event_date", parse_date(col("day")))
        existing = contributions.read(
            lambda df: df.join(updates, "file_key", "left_semi"), before=batch_id
        )
        combined = updates.withColumn("is_new", lit(True)).unionByName(
            existing.withColumn("is_new", lit(False))
        )
        changes = materialize(
            mark_latest_version(combined).filter("is_new = is_latest")
        )
        contributions.upsert(
            changes.filter("is_latest"),
            batch_id,
            withdrawn=changes.filter("NOT is_latest"),
        )

        is_affected_date = date_filter(collect_dates(changes))
        sum_aggs = (try_sum(measure).alias(measure) for measure in report.measures)
        recomputed = (
            contributions.read(lambda df: df.filter(is_affected_date))
            .groupBy("day")
            .agg(*sum_aggs)
        )
        unchanged = (
            table.read()
            .withColumn("event_date", parse_date(col("day")))
            .filter(~is_affected_date)
            .drop("event_date")
        )
        table.overwrite(materialize(recomputed).unionByName(unchanged))

    min_upload_time = expr("TIMESTAMP_NTZ '0000-01-01 00:00:00'")
    versions = firewall.withColumn("uploaded_at", min_upload_time).unionByName(
        reuploads
    )
    by_version = versions.groupBy(
        "file_key", "uploaded_at", extract_date_string("timestamp").alias("day")
    )
    writer = by_version.agg(*standard.traffic_totals()).writeStream.outputMode("update")
    return for_each_batch(writer, lake, "daily_summary", trigger_interval, write_batch)
