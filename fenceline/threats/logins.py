"""Detectors for attacks on VPN accounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from fenceline.functions.times import (
    HOUR,
    MINUTE,
    format_epoch_hours,
    format_epoch_seconds,
    to_time_bucket,
)
from fenceline.operators.timeline import (
    sessionize_spans,
    join_preceding_events,
    aggregate_slot_spans,
    span_bounds,
    span_times,
    with_epoch_seconds,
)
from fenceline.runtime.scratch import materialize


def detect_brute_force_bursts(
    vpn: DataFrame, max_gap: int = 5 * MINUTE, min_failures: int = 5
) -> DataFrame:
    """Find bursts of at least `min_failures` failed logins per user, with gaps of at most `max_gap` seconds."""
    failures = with_epoch_seconds(vpn.filter("status = 'FAIL'"), "user")
    failures_by_ip = materialize(
        aggregate_slot_spans(
            failures, ("user", "src_ip"), max_gap, count("*").alias("failures")
        )
    )
    total_failures = F.sum("failures")
    buckets = failures_by_ip.groupBy("user", "slot").agg(
        *span_bounds(), total_failures.alias("failures")
    )
    burst_buckets = (
        sessionize_spans(buckets, ["user"], max_gap)
        .withColumn(
            "failures", total_failures.over(Window.partitionBy("user", "run_start"))
        )
        .filter(col("failures") >= min_failures)
        .select("user", "slot", "run_start")
    )
    return (
        failures_by_ip.join(burst_buckets, ["user", "slot"])
        .groupBy("user", "run_start")
        .agg(
            *span_bounds(),
            total_failures.alias("failures"),
            count_distinct("src_ip").alias("addresses"),
        )
        .select("user", *span_times(), "failures", "addresses")
    )


def detect_successes_after_failures(
    vpn: DataFrame, lookback_seconds: int = 10 * MINUTE, min_failures: int = 5
) -> DataFrame:
    """Find successful logins by users with at least `min_failures` failures in the preceding `lookback_seconds`."""
    failures = with_epoch_seconds(vpn.filter("status = 'FAIL'"), "user")
    return (
        join_preceding_events(
            _filter_successful_logins(vpn, "user"),
            failures,
            ["user"],
            within=lookback_seconds,
            at_least=1,
        )
        .filter(col("matches") >= min_failures)
        .select(
            *_login_columns(),
            col("matches").alias("failures"),
            format_epoch_seconds(col("latest.second")).alias("last_failure"),
        )
    )


def detect_logins_from_blocked_ips(
    vpn: DataFrame, firewall: DataFrame, lookback_seconds: int = HOUR
) -> DataFrame:
    """Find successful logins from IPs that the firewall denied in the preceding `lookback_seconds`."""
    denials = with_epoch_seconds(firewall.filter("action = 'DENY'"), "src_ip")
    return join_preceding_events(
        _filter_successful_logins(vpn, "src_ip"),
        denials,
        ["src_ip"],
        within=lookback_seconds,
    ).select(
        *_login_columns(),
        col("matches").alias("denials"),
        expr("second - latest.second AS seconds_since_denial"),
    )


def detect_password_spraying(vpn: DataFrame, min_users: int = 10) -> DataFrame:
    """Find IPs with failed logins on at least `min_users` accounts within a clock hour.

    `succeeded_users` counts how many of those accounts the IP also logged in to during that hour.
    """
    return (
        with_epoch_seconds(
            vpn.filter("status IN ('FAIL', 'SUCCESS')"), "src_ip", "user"
        )
        .groupBy("src_ip", to_time_bucket(col("second"), HOUR).alias("hour"), "user")
        .agg(
            count_if(col("status") == "FAIL").alias("failures"),
            count("*").alias("attempts"),
        )
        .filter("failures > 0")
        .groupBy("src_ip", "hour")
        .agg(
            count("*").alias("failed_users"),
            F.sum("failures").alias("failures"),
            count_if(expr("attempts > failures")).alias("succeeded_users"),
        )
        .filter(col("failed_users") >= min_users)
        .withColumn("hour", format_epoch_hours(col("hour")))
    )


def _filter_successful_logins(vpn: DataFrame, key: str) -> DataFrame:
    return with_epoch_seconds(
        vpn.filter("event_type = 'AUTH_SUCCESS' AND status = 'SUCCESS'"), key
    )


def _login_columns() -> list[Column | str]:
    return [
        "file_key",
        "row_num",
        "user",
        "src_ip",
        format_epoch_seconds(col("second")).alias("login_time"),
    ]
