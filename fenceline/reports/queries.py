"""Entry points that run reports and measures on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fenceline.reports import estimates, findings, measures, standard, trends, vpn_usage
from fenceline.schemas import FIREWALL, VPC_FLOW, VPN
from fenceline.sources.tables import read_events, read_log, read_logs, read_table
from fenceline.storage.lake import Lake


def top_blocked_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten source IPs most often denied by the firewall."""
    return standard.top_blocked_ips(read_log(spark, data_dir, FIREWALL))


def traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count firewall events per hour and action."""
    return standard.traffic_by_hour(read_log(spark, data_dir, FIREWALL))


def top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten source IPs that sent and received the most bytes."""
    return standard.top_talkers(read_log(spark, data_dir, FIREWALL))


def vpn_failed_auth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most failed logins."""
    return standard.vpn_failed_auth(read_log(spark, data_dir, VPN))


def vpn_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum session seconds and bytes per VPN user and gateway."""
    return standard.vpn_sessions(read_log(spark, data_dir, VPN))


def vpc_rejected_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten destination ports with the most rejected flows."""
    return standard.vpc_rejected_ports(read_log(spark, data_dir, VPC_FLOW))


def severity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count firewall events per hour and severity."""
    return standard.severity_by_hour(read_log(spark, data_dir, FIREWALL))


def denied_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten source countries with the most denied events."""
    return standard.denied_by_country(read_log(spark, data_dir, FIREWALL))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize firewall events, outcomes and bytes per day."""
    return standard.daily_summary(read_log(spark, data_dir, FIREWALL))


def daily_summary_slice(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 1),
    last_day: date = date(2025, 3, 7),
) -> DataFrame:
    """Return the daily summary filtered to a dashboard date range."""
    return measures.filter_date_range(
        daily_summary(spark, data_dir), first_day, last_day
    )


def block_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of firewall events blocked in each saved date selection."""
    return measures.block_rate(
        daily_summary(spark, data_dir), _selections(spark, data_dir)
    )


def vpn_usage_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active VPN users, data volume, session hours and gateway imbalance per saved user selection."""
    return measures.vpn_usage(
        vpn_sessions(spark, data_dir), _selections(spark, data_dir)
    )


def failed_auth_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top users' failed logins with their average, for each saved user selection."""
    return measures.selected_deviations(
        vpn_failed_auth(spark, data_dir), _selections(spark, data_dir)
    )


def gateway_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's traffic imbalance between the two main gateways."""
    return measures.gateway_imbalance(vpn_sessions(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall firewall and login totals as a single row."""
    traffic = read_log(spark, data_dir, FIREWALL).agg(*standard.traffic_totals())
    return measures.overview_kpis(
        traffic, standard.vpn_failed_auth(read_log(spark, data_dir, VPN), n=None)
    )


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall totals and the top entry of each ranking."""
    return findings.key_findings(read_logs(spark, data_dir))


def vpn_user_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed logins, the most common failure reason and usage per VPN user."""
    return vpn_usage.user_scorecard(read_log(spark, data_dir, VPN))


def vpn_paired_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct individual VPN sessions, including those missing a start or end event."""
    return vpn_usage.paired_sessions(read_log(spark, data_dir, VPN))


def gateway_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per gateway and date."""
    return vpn_usage.peak_concurrency(read_log(spark, data_dir, VPN))


def severity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count firewall events per severity for every hour of the week."""
    return trends.severity_heatmap(read_log(spark, data_dir, FIREWALL))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of firewall totals over day, action, severity and country."""
    return trends.traffic_cube(read_log(spark, data_dir, FIREWALL))


def daily_top_blocked_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most blocked IPs per date, with their previous-day rank."""
    return trends.daily_top_blocked_ips(read_log(spark, data_dir, FIREWALL))


def block_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each firewall's daily and rolling seven-day block rate."""
    return trends.block_rate_trend(read_log(spark, data_dir, FIREWALL))


def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct IPs and IP pairs per date in firewall and flow traffic."""
    return estimates.estimate_distinct_sources(
        read_events(spark, data_dir, (FIREWALL, VPC_FLOW))
    )


def approx_active_vpn_users(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store daily sketches of VPN users and use them to estimate active users per saved date selection."""
    sketches = Lake(spark, root).dated_table(
        "summaries/daily_vpn_users", estimates.DAILY_USER_TYPES
    )
    sketches.overwrite(
        estimates.build_daily_user_sketches(read_log(spark, data_dir, VPN))
    )
    return estimates.active_users(sketches.read(), _selections(spark, data_dir))


def approx_flow_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of accepted flow sizes per port."""
    return estimates.estimate_flow_size_quantiles(read_log(spark, data_dir, VPC_FLOW))


def approx_heavy_blocked_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IPs among denied events across all logs, without counting every IP."""
    return estimates.find_blocked_heavy_hitters(read_events(spark, data_dir))


def _selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_filters")
