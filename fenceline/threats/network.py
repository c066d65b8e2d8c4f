"""Detectors for suspicious patterns in firewall and flow traffic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    try_divide,
    try_sum,
    when,
)

from fenceline.functions.addresses import is_internal, is_ipv4
from fenceline.functions.times import (
    HOUR,
    MINUTE,
    format_epoch_hours,
    format_epoch_seconds,
    to_time_bucket,
)
from fenceline.operators.frames import filter_not_null
from fenceline.operators.joins import prefilter_by_group_size, prefilter_by_shared_keys
from fenceline.operators.timeline import (
    join_preceding_events,
    aggregate_slot_spans,
    span_bounds,
    span_times,
    with_epoch_seconds,
    with_adjacent_events,
)

CONNECTION_KEYS = ("src_ip", "dst_ip", "dst_port")
BYPASS_WINDOW = 5 * MINUTE
BASELINE_HOURS = 24


def summarize_flow_directions(flows: DataFrame) -> DataFrame:
    """Aggregate flows, rejections and volume by account, protocol and direction relative to private IP ranges."""
    src, dst = col("src_ip"), col("dst_ip")
    is_internal_src, is_internal_dst = (
        when(is_internal(ip), True).when(is_ipv4(ip), False) for ip in (src, dst)
    )
    direction = expr(
        """CASE WHEN src_inside IS NULL OR dst_inside IS NULL THEN 'unknown'
                WHEN src_inside AND dst_inside THEN 'internal'
                WHEN src_inside THEN 'outbound'
                WHEN dst_inside THEN 'inbound'
                ELSE 'external' END"""
    )
    return (
        flows.withColumns(
            {"src_inside": is_internal_src, "dst_inside": is_internal_dst}
        )
        .groupBy("account_id", direction.alias("direction"), "protocol")
        .agg(
            count("*").alias("flows"),
            count_if(col("action") == "DENY").alias("rejected"),
            try_sum("packets").alias("total_packets"),
            try_sum("bytes").alias("total_bytes"),
        )
    )


def detect_port_scans(events: DataFrame, min_targets: int = 10) -> DataFrame:
    """Find IPs denied on many ports of one host (port scan) or one port of many hosts (host sweep) in a clock hour."""
    denied = with_epoch_seconds(events.filter("outcome = 'DENY'"), *CONNECTION_KEYS)
    scan_types = expr(
        "stack(2, 'port_scan', dst_ip, 'host_sweep', string(dst_port)) AS (kind, target)"
    )
    return (
        aggregate_slot_spans(
            denied, CONNECTION_KEYS, HOUR, count("*").alias("attempts")
        )
        .select("*", scan_types)
        .groupBy("kind", "src_ip", "slot", "target")
        .agg(
            count("*").alias("spread"),
            F.sum("attempts").alias("attempts"),
            *span_bounds(),
        )
        .filter(col("spread") >= min_targets)
        .select(
            "kind",
            "src_ip",
            format_epoch_hours(col("slot")).alias("hour"),
            "target",
            "spread",
            "attempts",
            *span_times(),
        )
    )


def detect_beaconing(
    firewall: DataFrame,
    min_contacts: int = 10,
    jitter_percent: int = 10,
    min_regular_percent: int = 80,
) -> DataFrame:
    """Find connections where at least `min_regular_percent` of event gaps are within `jitter_percent` of the median.

    The median is computed from a histogram of gaps. A connection's gaps sum to its duration, so even a year
    of events has fewer than 8,000 distinct gap values.
    """
    candidates = prefilter_by_group_size(
        filter_not_null(firewall, *CONNECTION_KEYS), CONNECTION_KEYS, min_contacts
    )
    histogram = (
        with_adjacent_events(with_epoch_seconds(candidates), CONNECTION_KEYS)
        .filter("before IS NOT NULL")
        .groupBy(*CONNECTION_KEYS, expr("second - before.second AS gap"))
        .agg(
            count("*").alias("gaps"),
            F.min("before.second").alias("first_second"),
            F.max("second").alias("last_second"),
        )
    )
    connection_window = Window.partitionBy(*CONNECTION_KEYS)
    gap = col("gap")
    median = col("median_gap_sec")
    gap_count = F.sum("gaps")
    is_regular = 100 * F.abs(gap - median) <= jitter_percent * median
    return (
        histogram.withColumn(
            "upper_half",
            2 * gap_count.over(connection_window.orderBy(gap))
            >= gap_count.over(connection_window),
        )
        .withColumn(
            "median_gap_sec",
            F.min(when(col("upper_half"), gap)).over(connection_window),
        )
        .groupBy(*CONNECTION_KEYS, median)
        .agg(
            (gap_count + 1).alias("contacts"),
            F.sum(when(is_regular, col("gaps"))).alias("regular_gaps"),
            *span_bounds(),
        )
        .filter(col("contacts") >= min_contacts)
        .filter(
            100 * col("regular_gaps") >= min_regular_percent * (col("contacts") - 1)
        )
        .withColumn(
            "mean_gap_sec", expr("(last_second - first_second) / (contacts - 1)")
        )
        .select(
            *CONNECTION_KEYS,
            "contacts",
            median,
            "mean_gap_sec",
            "regular_gaps",
            *span_times(),
        )
    )


def detect_denial_spikes(
    firewall: DataFrame, min_denied: int = 5, factor: int = 4
) -> DataFrame:
    """Find hours in which a device's denials exceed `factor` times its hourly mean over the preceding 24 hours."""
    baseline_window = (
        Window.partitionBy("device_id")
        .orderBy("hour")
        .rangeBetween(-BASELINE_HOURS, -1)
    )
    denied = col("denied")
    baseline = col("baseline")
    return (
        with_epoch_seconds(firewall.filter("action = 'DENY'"), "device_id")
        .groupBy("device_id", to_time_bucket(col("second"), HOUR).alias("hour"))
        .agg(count("*").alias("denied"))
        .withColumn(
            "baseline",
            coalesce(F.sum(denied).over(baseline_window), lit(0)) / BASELINE_HOURS,
        )
        .filter((denied >= min_denied) & (denied > factor * baseline))
        .withColumns(
            {
                "hour": format_epoch_hours(col("hour")),
                "ratio": try_divide(denied, baseline),
            }
        )
    )


def filter_connections(log: DataFrame, action: str) -> DataFrame:
    """Return firewall or flow records with the given action and no nulls in `CONNECTION_KEYS`."""
    return filter_not_null(log.filter(col("action") == action), *CONNECTION_KEYS)


def detect_bypass_flows(
    flows: DataFrame, firewall: DataFrame, lookback_seconds: int = BYPASS_WINDOW
) -> DataFrame:
    """Find accepted flows whose connection the firewall denied in the preceding `lookback_seconds`.

    Few connections are both accepted and denied, so both sides are prefiltered by join key before sorting by time.
    """
    accepted, denied = prefilter_by_shared_keys(
        filter_connections(flows, "ALLOW"),
        filter_connections(firewall, "DENY"),
        CONNECTION_KEYS,
    )
    denial_columns = ("file_key", "row_num", "policy_name")
    return join_preceding_events(
        with_epoch_seconds(accepted),
        with_epoch_seconds(denied),
        CONNECTION_KEYS,
        within=lookback_seconds,
        latest_by=denial_columns,
    ).select(
        "file_key",
        "row_num",
        *CONNECTION_KEYS,
        format_epoch_seconds(col("second")).alias("flow_time"),
        col("matches").alias("denials"),
        format_epoch_seconds(col("latest.second")).alias("last_denial"),
        "latest.policy_name",
    )
