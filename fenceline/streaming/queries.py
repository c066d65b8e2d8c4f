"""Streaming job entry points for the tables in a data directory.

Each job processes the available data, stops, and returns its output table from the lake. If `root`
is set, later calls resume from the checkpoint there and process only newly added files.
"""

from pyspark.sql import DataFrame, SparkSession

from fenceline.operators.events import unify_logs
from fenceline.operators.normalize import to_typed_log
from fenceline.operators.ranking import ascending_order, descending_order
from fenceline.plans.contents import (
    summarize_by_date_and_outcome,
    summarize_ingested_files,
)
from fenceline.schemas import FIREWALL, SOURCES, VPC_FLOW, VPN
from fenceline.sources.tables import read_table, read_uploads, stream_log, stream_table
from fenceline.storage.lake import Lake
from fenceline.streaming import alerts, episodes, ingest, reports
from fenceline.streaming.runner import await_all


def ingest_on_arrival(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest uploads as they arrive and return a per-file summary of the processed zone."""
    lake = Lake(spark, root)
    await_all(ingest.ingest_uploads(lake, stream_table(spark, data_dir, "log_uploads")))
    return summarize_ingested_files(lake.manifest.current())


def ingest_on_notice(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the files referenced by a stream of arrival notices and return per-file counts."""
    lake = Lake(spark, root)
    notices = stream_table(spark, data_dir, "arrival_notices")
    await_all(
        ingest.ingest_from_notices(lake, lambda: read_uploads(spark, data_dir), notices)
    )
    return summarize_ingested_files(lake.manifest.current())


def stream_curated_logs(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream all three log sources into the curated tables and return record and issue counts."""
    lake = Lake(spark, root)
    await_all(
        *(
            ingest.curate_log(lake, source, stream_log(spark, data_dir, source))
            for source in SOURCES
        )
    )
    return summarize_by_date_and_outcome(unify_logs(lake.curated_logs()))


def stream_traffic_by_hour(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally count firewall events per hour and action."""
    lake = Lake(spark, root)
    await_all(
        reports.start_hourly_traffic_stream(lake, stream_log(spark, data_dir, FIREWALL))
    )
    return (
        reports.hourly_traffic_table(lake)
        .read()
        .drop("event_date")
        .orderBy(*ascending_order("hour", "action"))
    )


def stream_top_blocked_ips(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update and return the leaderboard of the most blocked IPs."""
    lake = Lake(spark, root)
    await_all(
        reports.start_leaderboard_stream(lake, stream_log(spark, data_dir, FIREWALL))
    )
    return (
        reports.leaderboard_table(lake)
        .read()
        .orderBy(*descending_order("blocked_count", "src_ip"))
    )


def stream_daily_summary_reuploads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update and return the daily summary, applying corrections from re-uploaded files."""
    lake = Lake(spark, root)
    reuploads = to_typed_log(
        stream_table(spark, data_dir, "firewall_reuploads"), FIREWALL
    )
    await_all(
        reports.start_daily_summary_stream(
            lake, stream_log(spark, data_dir, FIREWALL), reuploads
        )
    )
    return reports.daily_summary_table(lake).read().orderBy(*ascending_order("day"))


def stream_failed_auth_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Generate alerts for users with five failed logins within ten minutes."""
    lake = Lake(spark, root)
    await_all(alerts.alert_on_failed_auth(lake, stream_log(spark, data_dir, VPN)))
    return alerts.failed_auth_table(lake).read().drop("event_date")


def stream_hostile_ip_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Generate daily alerts for allowed traffic to or from a hostile IP."""
    lake = Lake(spark, root)
    verdicts = read_table(spark, data_dir, "ip_verdicts")
    await_all(
        alerts.alert_on_hostile_contact(
            lake, stream_log(spark, data_dir, FIREWALL), verdicts
        )
    )
    stored_alerts = alerts.hostile_contact_table(lake).read()
    return stored_alerts.select(
        "event_date", "hostile_ip", "peer_ip", "direction", "hits", "first_time"
    )


def stream_bypass_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Generate alerts for flows accepted shortly after the firewall denied the same connection."""
    lake = Lake(spark, root)
    firewall = stream_log(spark, data_dir, FIREWALL)
    flows = stream_log(spark, data_dir, VPC_FLOW)
    await_all(alerts.alert_on_bypass(lake, firewall, flows))
    return alerts.bypass_table(lake).read().drop("event_date")


def stream_attack_episodes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionize denials per IP with a five-minute maximum gap and return episodes of at least ten denials."""
    lake = Lake(spark, root)
    await_all(
        episodes.start_episode_stream(lake, stream_log(spark, data_dir, FIREWALL))
    )
    return episodes.read_episodes(lake)
