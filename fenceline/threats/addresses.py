"""Source IP activity across all logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lag,
    try_sum,
    when,
)

from fenceline.functions.numbers import total
from fenceline.functions.outcomes import ALLOWED_OUTCOMES, DENIED_OUTCOMES
from fenceline.functions.times import format_iso_timestamp
from fenceline.operators.frames import filter_not_null, union_all
from fenceline.operators.timeline import with_epoch_seconds
from fenceline.schemas import FIREWALL, VPC_FLOW, VPN

_EVENT_COUNTS = {
    "firewall_events": FIREWALL,
    "vpn_events": VPN,
    "flow_events": VPC_FLOW,
}
_DENIAL_COUNTS = {
    "firewall_blocked": (FIREWALL, "DENY"),
    "vpn_failed": (VPN, "FAIL"),
    "flow_rejected": (VPC_FLOW, "DENY"),
}
_DISTINCT_COUNTS = {"users": "user", "destinations": "dst_ip", "ports": "dst_port"}


def get_hostile_addresses(verdicts: DataFrame) -> DataFrame:
    """Return the distinct `ip` values that any analyst has ever labeled hostile."""
    return verdicts.filter("hostile AND ip != ''").select("ip").distinct()


def with_verdict(df: DataFrame, ip_column: str, verdicts: DataFrame) -> DataFrame:
    """Add a `verdict` for `ip_column`: 'hostile' if any analyst flagged the IP, else 'benign' or 'unreviewed'."""
    ip_labels = verdicts.groupBy(col("ip").alias(ip_column)).agg(
        bool_or("hostile").alias("hostile")
    )
    verdict = (
        when(col("hostile"), "hostile")
        .when(~col("hostile"), "benign")
        .otherwise("unreviewed")
    )
    return (
        df.join(ip_labels, ip_column, "left")
        .withColumn("verdict", verdict)
        .drop("hostile")
    )


def build_source_profiles(events: DataFrame) -> DataFrame:
    """Return one row per source IP with per-log activity, distinct counts and first and last seen times.

    Totals are aggregated per IP, and each distinct count uses only its own two columns. Tasks therefore hold
    pairs instead of every (user, host, port) combination, and a skewed IP is distributed across all tasks.
    """
    source = col("source")
    outcome = col("outcome")
    ip_events = filter_not_null(events, "src_ip")
    activity = ip_events.groupBy("src_ip").agg(
        *(
            count_if(source == log.name).alias(name)
            for name, log in _EVENT_COUNTS.items()
        ),
        *(
            count_if((source == log.name) & (outcome == denied_outcome)).alias(name)
            for name, (log, denied_outcome) in _DENIAL_COUNTS.items()
        ),
        # Sum as decimal to avoid intermediate overflow when the final total fits in a bigint.
        F.sum(col("total_bytes").cast("decimal(20, 0)"))
        .try_cast("bigint")
        .alias("total_bytes"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    distinct_counts = (
        filter_not_null(ip_events, column)
        .groupBy("src_ip")
        .agg(count_distinct(column).alias(name))
        for name, column in _DISTINCT_COUNTS.items()
    )
    by_ip = union_all([activity, *distinct_counts]).groupBy("src_ip")
    return by_ip.agg(
        *(
            total(name).alias(name)
            for name in (*_EVENT_COUNTS, *_DENIAL_COUNTS, *_DISTINCT_COUNTS)
        ),
        F.max("total_bytes").alias("total_bytes"),
        format_iso_timestamp(F.min("first_time")).alias("first_seen"),
        format_iso_timestamp(F.max("last_time")).alias("last_seen"),
    )


def summarize_traffic_by_verdict(events: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Summarize denied and allowed traffic by log source, date and source IP verdict.

    Verdicts are joined to daily totals to avoid skew: even the busiest IP has only one row per log and day.
    """
    is_allowed = col("outcome").isin(*ALLOWED_OUTCOMES)
    daily_totals = events.groupBy("source", "event_date", "src_ip").agg(
        count("*").alias("events"),
        count_if(col("outcome").isin(*DENIED_OUTCOMES)).alias("refused"),
        count_if(is_allowed).alias("passed"),
        try_sum(when(is_allowed, col("total_bytes"))).alias("passed_bytes"),
    )
    return (
        with_verdict(daily_totals, "src_ip", verdicts)
        .groupBy("source", "event_date", "verdict")
        .agg(
            F.sum("events").alias("events"),
            count("src_ip").alias("addresses"),
            F.sum("refused").alias("refused"),
            F.sum("passed").alias("passed"),
            try_sum("passed_bytes").alias("passed_bytes"),
        )
    )


def compute_address_turnover(events: DataFrame) -> DataFrame:
    """Count active, new and returning source IPs per date, with a running total of distinct IPs seen."""
    days_since_last_seen = datediff(
        "event_date",
        lag("event_date").over(Window.partitionBy("src_ip").orderBy("event_date")),
    )
    daily_counts = (
        with_epoch_seconds(events, "src_ip")
        .select("src_ip", "event_date")
        .distinct()
        .withColumn("days_away", days_since_last_seen)
        .groupBy("event_date")
        .agg(
            count("*").alias("active_ips"),
            count_if(isnull("days_away")).alias("new_ips"),
            count_if(col("days_away") == 1).alias("returning_ips"),
        )
    )
    # An unpartitioned window is safe here because the input has only one row per date.
    return daily_counts.withColumn(
        "known_ips", F.sum("new_ips").over(Window.orderBy("event_date"))
    )
