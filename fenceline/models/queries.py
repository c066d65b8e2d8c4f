"""Run the models on the tables in a data directory. Held-out metrics are logged and written to the lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fenceline.models.accounts import rank_anomalous_days
from fenceline.models.clusters import cluster_addresses
from fenceline.models.evaluation import report_metrics
from fenceline.models.forecast import forecast_week
from fenceline.models.hostility import score_addresses
from fenceline.schemas import FIREWALL, VPN
from fenceline.sources.tables import read_log, read_table
from fenceline.storage.lake import Lake


def hostile_ip_classifier(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    test_from: date = date(2025, 3, 9),
) -> DataFrame:
    """Predict how likely each source address is to be hostile, training on verdicts before `test_from`."""
    result = score_addresses(
        read_log(spark, data_dir, FIREWALL),
        read_table(spark, data_dir, "ip_verdicts"),
        test_from,
    )
    report_metrics(Lake(spark, root), "hostile_ip_classifier", result)
    return result.rows


def source_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group source addresses into five clusters by firewall behavior."""
    return cluster_addresses(read_log(spark, data_dir, FIREWALL))


def hourly_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    start: date = date(2025, 3, 10),
) -> DataFrame:
    """Return each firewall's forecast and actual hourly event counts for the week from `start`."""
    result = forecast_week(read_log(spark, data_dir, FIREWALL), start)
    report_metrics(Lake(spark, root), "hourly_traffic_forecast", result)
    return result.rows


def vpn_user_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank VPN user-days by anomaly score, with the strongest signs of account compromise first."""
    return rank_anomalous_days(read_log(spark, data_dir, VPN))
