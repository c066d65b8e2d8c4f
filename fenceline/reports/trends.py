"""Trend and drill-down reports for the firewall log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    date_sub,
    grouping,
    hour,
    row_number,
    try_sum,
    unix_date,
    weekday,
    when,
)

from fenceline.functions.numbers import record_bytes, total
from fenceline.functions.times import extract_date_string
from fenceline.operators.frames import union_all
from fenceline.operators.ranking import descending_order
from fenceline.operators.timeline import with_epoch_seconds
from fenceline.reports.standard import DEFAULT_TOP_N
from fenceline.runtime.scratch import materialize
from fenceline.schemas import FIREWALL, SEVERITIES

CUBE_DIMENSIONS = ("day", "action", "severity", "country_src")
ROLLING_DAYS = 7


def severity_heatmap(firewall: DataFrame) -> DataFrame:
    """Count events per severity for each of the week's 168 hours; `weekday` 1 is Monday."""
    counts = (
        with_epoch_seconds(firewall)
        .groupBy(
            (weekday("event_date") + 1).alias("weekday"),
            hour("event_time").alias("hour_of_day"),
            "severity",
        )
        .count()
    )
    hour_grid = firewall.sparkSession.range(0, 7 * 24, numPartitions=1).selectExpr(
        "int(id div 24) + 1 AS weekday", "int(id % 24) AS hour_of_day"
    )
    severity = when(col("severity").isin(*SEVERITIES), col("severity")).otherwise(
        "other"
    )
    return (
        union_all([counts, hour_grid])
        .groupBy("weekday", "hour_of_day")
        .agg(
            *(
                total(when(severity == name, col("count"))).alias(name)
                for name in (*SEVERITIES, "other")
            )
        )
    )


def traffic_cube(firewall: DataFrame) -> DataFrame:
    """Aggregate events and bytes for every grouping set of `CUBE_DIMENSIONS`, labeled in `dimensions`.

    The log is pre-aggregated at the finest grain, so the cube's 16-fold expansion applies only to those rows.
    """
    pre_aggregated = (
        firewall.withColumn("day", extract_date_string("timestamp"))
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            count("*").alias("events"),
            try_sum(record_bytes(FIREWALL)).alias("total_bytes"),
        )
    )
    grouping_label = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in CUBE_DIMENSIONS)
    )
    return (
        pre_aggregated.cube(*CUBE_DIMENSIONS)
        .agg(
            when(grouping_label == "", "all")
            .otherwise(grouping_label)
            .alias("dimensions"),
            F.sum("events").alias("events"),
            try_sum("total_bytes").alias("total_bytes"),
        )
        .select("dimensions", *CUBE_DIMENSIONS, "events", "total_bytes")
    )


def block_rate_trend(firewall: DataFrame) -> DataFrame:
    """Compute each device's daily block rate, rolling rate over seven calendar days and day-over-day change."""
    window = Window.partitionBy("device_id").orderBy(unix_date("event_date"))
    rolling_window = window.rangeBetween(1 - ROLLING_DAYS, 0)
    previous_day_window = window.rangeBetween(-1, -1)
    return (
        with_epoch_seconds(firewall)
        .groupBy("device_id", "event_date")
        .agg(
            count("*").alias("events"),
            count_if(col("action") == "DENY").alias("blocked"),
        )
        .withColumn("block_rate", col("blocked") / col("events"))
        .withColumns(
            {
                "block_rate_7d": F.sum("blocked").over(rolling_window)
                / F.sum("events").over(rolling_window),
                "change": col("block_rate")
                - F.max("block_rate").over(previous_day_window),
            }
        )
    )


def daily_top_blocked_ips(firewall: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the `n` most blocked IPs per date, with their share of that date's denials and previous-day rank.

    This avoids ranking every IP for a date. Each task shuffles only its top `n` rows per date,
    and a top IP's previous rank is computed by counting the IPs that ranked above it.
    """
    counts = materialize(
        with_epoch_seconds(firewall.filter("action = 'DENY'"), "src_ip")
        .groupBy("event_date", "src_ip")
        .agg(count("*").alias("blocked_count"))
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        *descending_order("blocked_count", "src_ip")
    )
    top_ips = counts.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= n
    )
    denials = counts.groupBy("event_date").agg(F.sum("blocked_count").alias("denials"))
    return (
        top_ips.join(denials, "event_date")
        .join(_previous_day_ranks(top_ips, counts), ["event_date", "src_ip"], "left")
        .select(
            "event_date",
            "src_ip",
            col("rank").cast("bigint"),
            "blocked_count",
            "previous_rank",
            (col("blocked_count") / col("denials")).alias("share"),
        )
    )


def _previous_day_ranks(top_ips: DataFrame, counts: DataFrame) -> DataFrame:
    previous_counts = (
        top_ips.select(date_sub("event_date", 1).alias("event_date"), "src_ip")
        .join(counts, ["event_date", "src_ip"])
        .toDF("event_date", "leader", "leader_count")
    )
    # There are only a few top IPs per date, so the broadcast size is bounded by the number of dates.
    return (
        counts.join(broadcast(previous_counts), "event_date")
        .filter(
            "blocked_count > leader_count OR (blocked_count = leader_count AND src_ip <= leader)"
        )
        .groupBy(
            date_add("event_date", 1).alias("event_date"), col("leader").alias("src_ip")
        )
        .agg(count("*").alias("previous_rank"))
    )
