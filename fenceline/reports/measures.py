"""Dashboard measures, derived from report results (computed or loaded from files) rather than from the logs.

Rates and deviations are fractions, not percentages.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    grouping,
    isnotnull,
    lit,
    try_sum,
    when,
)

from fenceline.functions.numbers import safe_divide, total
from fenceline.functions.times import HOUR, parse_date
from fenceline.operators.frames import with_pushdown_barrier, union_all
from fenceline.operators.ranking import top_n
from fenceline.operators.selections import (
    audience_key,
    join_date_selections,
    explode_audiences,
)
from fenceline.reports import standard
from fenceline.reports.standard import ReportFrames, Report
from fenceline.schemas import MAIN_GATEWAYS

BYTES_PER_GB = 1_000_000_000

# Bar colors for users at or above, and below, the average number of failed logins.
ABOVE_AVERAGE_COLOR = "#FF4D4F"
BELOW_AVERAGE_COLOR = "#7DD3FC"

# Headline figures taken from the top row of a ranking report.
_HEADLINE_RANKINGS = {
    "top_blocked_ip": standard.TOP_BLOCKED_IPS,
    "top_talker": standard.TOP_TALKERS,
    "top_denied_country": standard.DENIED_BY_COUNTRY,
    "top_rejected_port": standard.VPC_REJECTED_PORTS,
}


def filter_date_range(
    daily: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Filter the daily summary to an inclusive date range. Setting either bound excludes malformed dates."""
    dated = with_pushdown_barrier(daily, "date", parse_date(col("day")))
    if first_day is not None:
        dated = dated.filter(col("date") >= first_day.isoformat())
    if last_day is not None:
        dated = dated.filter(col("date") <= last_day.isoformat())
    return dated.drop("date")


def block_rate(daily: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute the block rate per saved date selection as a ratio of sums, not a mean of daily rates."""
    by_date = daily.groupBy(parse_date(col("day")).alias("event_date")).agg(
        count("*").alias("days"),
        F.sum("total_events").alias("total_events"),
        F.sum("blocked").alias("blocked"),
    )
    return (
        join_date_selections(by_date, selections)
        .groupBy("filter_id")
        .agg(total("days").alias("days"), *_block_totals())
    )


def gateway_imbalance(sessions: DataFrame) -> DataFrame:
    """Return each user's bytes on the two main gateways and their absolute difference relative to their mean."""
    return (
        sessions.groupBy("user")
        .agg(*_gateway_bytes())
        .withColumn("imbalance", _imbalance_ratio())
    )


def vpn_usage(sessions: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute active users, gigabytes, session hours and gateway imbalance per saved user selection."""
    by_user = sessions.groupBy("user").agg(
        isnotnull("user").cast("bigint").alias("users"),
        *_sums("total_bytes", "total_session_sec"),
        *_gateway_bytes(),
    )
    by_audience = (
        by_user.rollup("user")
        .agg((grouping("user") == 1).alias("everyone"), *_sums(*by_user.columns[1:]))
        .withColumn("audience", audience_key(col("everyone"), col("user")))
    )
    return (
        explode_audiences(selections)
        .join(by_audience, "audience", "left")
        .groupBy("filter_id")
        .agg(
            total("users").alias("active_users"),
            sum_gigabytes("total_bytes").alias("data_gb"),
            sum_hours("total_session_sec").alias("session_hours"),
            *_sums("gw01_bytes", "gw02_bytes"),
        )
        .withColumn("gateway_imbalance", _imbalance_ratio())
        .drop("gw01_bytes", "gw02_bytes")
    )


def failed_auth_deviation(failed_auth: DataFrame) -> DataFrame:
    """Add `average_attempts` (over users with at least one failure), each user's `deviation` and its `color`."""
    return _with_deviation_from_average(failed_auth, failed_auth)


def selected_deviations(failed_auth: DataFrame, selections: DataFrame) -> DataFrame:
    """Return `failed_auth_deviation` for the users in each selection. The average ignores the selection."""
    deviations = _explode_by_audience(failed_auth_deviation(failed_auth))
    return explode_audiences(selections).join(deviations, "audience").drop("audience")


def overview_kpis(traffic: DataFrame, failures_by_user: DataFrame) -> DataFrame:
    """Return the overview KPIs as a single row.

    `traffic` is the daily summary or any other grouping of `traffic_totals`. `failures_by_user` is
    the failed-login report without its top-N limit.
    """
    top_users = top_n(
        failures_by_user, "failed_attempts", "user", standard.DEFAULT_TOP_N
    )
    dfs = [
        traffic,
        failures_by_user,
        top_users.select(col("failed_attempts").alias("leader_attempts")),
    ]
    return union_all(dfs).agg(
        *_block_totals(),
        *_sums("total_bytes"),
        total("failed_attempts").alias("failed_logins"),
        total("leader_attempts").alias("failed_logins_top10"),
    )


def selected_measures(reports: ReportFrames, selections: DataFrame) -> DataFrame:
    """Return the dashboard KPIs per selection: `block_rate` for its dates and `vpn_usage` for its users."""
    block_rates = block_rate(reports[standard.DAILY_SUMMARY], selections)
    return block_rates.join(
        vpn_usage(reports[standard.VPN_SESSIONS], selections), "filter_id"
    )


def dashboard_measures(reports: ReportFrames, selections: DataFrame) -> DataFrame:
    """Return all eight measures per selection: its KPIs and its users' failed logins versus the top-N average."""
    failed_auth = reports[standard.VPN_FAILED_AUTH]
    failures = (
        explode_audiences(selections)
        .join(_explode_by_audience(failed_auth), "audience", "left")
        .groupBy("filter_id")
        .agg(total("failed_attempts").alias("failed_attempts"))
    )
    kpis = selected_measures(reports, selections).drop("days")
    return kpis.join(_with_deviation_from_average(failures, failed_auth), "filter_id")


def headline_figures(reports: ReportFrames) -> DataFrame:
    """Return the dashboard's headline figures as a single row, using only the standard reports."""
    dfs = [
        reports[standard.DAILY_SUMMARY].select("total_events", "blocked"),
        reports[standard.VPN_FAILED_AUTH].select("failed_attempts"),
        reports[standard.VPN_SESSIONS],
        *(
            _get_top_key(reports, report).toDF(name)
            for name, report in _HEADLINE_RANKINGS.items()
        ),
    ]
    return union_all(dfs).agg(
        *_block_totals(),
        total("failed_attempts").alias("failed_logins_top10"),
        count_distinct("user").alias("active_vpn_users"),
        sum_gigabytes("total_bytes").alias("vpn_data_gb"),
        sum_hours("total_session_sec").alias("vpn_session_hours"),
        *(F.max(name).alias(name) for name in _HEADLINE_RANKINGS),
    )


def sum_gigabytes(byte_counts: Column | str) -> Column:
    """Sum bytes and convert to decimal gigabytes. Returns null if there are no non-null values."""
    return try_sum(byte_counts) / BYTES_PER_GB


def sum_hours(seconds: Column | str) -> Column:
    """Sum seconds and convert to hours. Returns null if there are no non-null values."""
    return try_sum(seconds) / HOUR


def _with_deviation_from_average(
    failures: DataFrame, failed_auth: DataFrame
) -> DataFrame:
    average = (
        failed_auth.filter("failed_attempts > 0").agg(avg("failed_attempts")).scalar()
    )
    difference = col("failed_attempts") - col("average_attempts")
    return (
        failures.withColumn("average_attempts", average)
        .withColumn("deviation", safe_divide(difference, col("average_attempts")))
        .withColumn(
            "color",
            when(col("deviation") >= 0, ABOVE_AVERAGE_COLOR).otherwise(
                BELOW_AVERAGE_COLOR
            ),
        )
    )


def _explode_by_audience(by_user: DataFrame) -> DataFrame:
    audiences = array(
        *(audience_key(lit(all_users), col("user")) for all_users in (True, False))
    )
    return by_user.withColumn("audience", explode(audiences))


def _sums(*columns: str) -> list[Column]:
    return [try_sum(name).alias(name) for name in columns]


def _block_totals() -> list[Column]:
    events = total("total_events")
    blocked = total("blocked")
    return [
        events.alias("total_events"),
        blocked.alias("blocked"),
        safe_divide(blocked, events).alias("block_rate"),
    ]


def _gateway_bytes() -> list[Column]:
    return [
        coalesce(
            try_sum(when(col("vpn_gateway") == gateway, col("total_bytes"))), lit(0)
        ).alias(name)
        for name, gateway in zip(
            ("gw01_bytes", "gw02_bytes"), MAIN_GATEWAYS, strict=True
        )
    ]


def _imbalance_ratio() -> Column:
    gw01_bytes = col("gw01_bytes").cast("double")
    gw02_bytes = col("gw02_bytes").cast("double")
    return safe_divide(F.abs(gw01_bytes - gw02_bytes), (gw01_bytes + gw02_bytes) / 2)


def _get_top_key(reports: ReportFrames, report: Report) -> DataFrame:
    key, measure = report.column_types
    return top_n(reports[report], measure, key, 1).select(key)
