"""Normalization and data quality queries on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fenceline.operators.normalize import normalize_records
from fenceline.quality import deliveries, issues, uploads, values
from fenceline.runtime.scratch import materialize
from fenceline.schemas import AUDIT_TYPES, FIREWALL, VPC_FLOW, VPN, LogSource
from fenceline.sources.tables import (
    read_events,
    read_logs,
    read_records,
    read_table,
    read_uploads,
)


def normalize_firewall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all firewall records and flag incomplete ones."""
    return _read_normalized(spark, data_dir, FIREWALL)


def normalize_vpn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all VPN records and flag incomplete ones."""
    return _read_normalized(spark, data_dir, VPN)


def normalize_vpc_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all VPC flow records and flag incomplete ones."""
    return _read_normalized(spark, data_dir, VPC_FLOW)


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw timestamp in the logs with its normalized value."""
    return values.profile_timestamps(read_records(spark, data_dir))


def normalize_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct action and status in the logs with its normalized outcome."""
    return values.profile_outcomes(read_records(spark, data_dir))


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, malformed and out-of-range values per field."""
    return values.profile_fields(read_records(spark, data_dir))


def vocabulary_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values of enumerated fields that are outside the allowed set."""
    return values.vocabulary_violations(read_logs(spark, data_dir))


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an issue message for each missing field in each record."""
    return issues.list_issues(issues.flagged_records(read_records(spark, data_dir)))


def issue_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten issues of each file with the file's total issue count."""
    return issues.issue_sample(
        materialize(issues.flagged_records(read_records(spark, data_dir)))
    )


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and the event time range for each delivered file."""
    return deliveries.file_manifest(read_events(spark, data_dir))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate record with its first occurrence."""
    return deliveries.duplicate_records(read_records(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays per source and event date."""
    return deliveries.late_arrivals(read_events(spark, data_dir))


def device_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour in the log of a firewall or VPN device."""
    return deliveries.device_silences(read_events(spark, data_dir, (FIREWALL, VPN)))


def route_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing status and log source for each uploaded object key."""
    return uploads.build_routing_table(read_table(spark, data_dir, "log_uploads"))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw files with missing, extra or reordered columns."""
    return uploads.detect_header_drift(read_uploads(spark, data_dir))


def ragged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw records whose field count differs from their file's header."""
    return uploads.ragged_records(read_uploads(spark, data_dir))


def reconcile_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between raw files and arrival notices."""
    return uploads.reconcile_notices(
        read_uploads(spark, data_dir), read_table(spark, data_dir, "arrival_notices")
    )


def _read_normalized(
    spark: SparkSession, data_dir: str, source: LogSource
) -> DataFrame:
    processed = normalize_records(
        read_table(spark, data_dir, source.record_table), source
    )
    return processed.select("file_key", "row_num", *source.fields, *AUDIT_TYPES)
