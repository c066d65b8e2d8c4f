"""Data exfiltration detection: unusually large outbound transfers to destinations new to the source host."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    min_by,
    sort_array,
    try_sum,
)

from fenceline.functions.addresses import is_internal
from fenceline.operators.joins import join_summary
from fenceline.operators.timeline import with_epoch_seconds
from fenceline.runtime.scratch import materialize


def detect_large_first_transfers(
    firewall: DataFrame, factor: int = 10, min_history_days: int = 3
) -> DataFrame:
    """Find (host, external IP) pairs whose first-day bytes sent exceed `factor` times the host's `usual_bytes`.

    Only allowed records with a valid timestamp and non-negative size are counted. `usual_bytes` is the lower
    median of the host's daily outbound bytes over its `history_days` prior active dates, so records from later
    dates never change a finding. The window processes one row per host and date, regardless of traffic volume.
    """
    is_outbound = is_internal(col("src_ip")) & ~is_internal(col("dst_ip"))
    transfers = materialize(
        with_epoch_seconds(
            firewall.filter("action = 'ALLOW' AND bytes_sent >= 0").filter(is_outbound)
        )
        .groupBy("src_ip", "dst_ip", "event_date")
        .agg(count("*").alias("records"), try_sum("bytes_sent").alias("sent_bytes"))
    )
    first_day_aggs = (
        min_by(name, "event_date").alias(name)
        for name in ("event_date", "records", "sent_bytes")
    )
    first_contacts = transfers.groupBy("src_ip", "dst_ip").agg(*first_day_aggs)
    # Compute the threshold as a decimal to avoid overflow.
    exceeds_threshold = col("sent_bytes") > factor * col("usual_bytes").cast(
        "decimal(19, 0)"
    )
    high_volume_days = (
        _compute_daily_host_stats(transfers)
        .filter(exceeds_threshold & (col("history_days") >= min_history_days))
        .drop("sent_bytes")
    )
    return (
        join_summary(
            first_contacts,
            high_volume_days,
            ["src_ip", "event_date"],
            spread_by=["dst_ip"],
        )
        .filter(exceeds_threshold)
        .select(*first_contacts.columns, "history_days", "usual_bytes")
    )


def _compute_daily_host_stats(transfers: DataFrame) -> DataFrame:
    history_window = (
        Window.partitionBy("src_ip")
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sorted_history = sort_array(collect_list("sent_bytes").over(history_window))
    return (
        transfers.groupBy("src_ip", "event_date")
        .agg(count("*").alias("count"), try_sum("sent_bytes").alias("sent_bytes"))
        .withColumns(
            {"history_days": count("*").over(history_window), "history": sorted_history}
        )
        .withColumn("usual_bytes", expr("get(history, int((size(history) - 1) div 2))"))
        .drop("history")
    )
