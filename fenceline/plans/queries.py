"""Batch jobs that run on the tables in a data directory.

Each job writes to the lake at `root`, or to a temporary lake, and returns a result read back from it.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from fenceline.operators.events import unify_logs
from fenceline.plans import contents, ingest, landing, publish, zones
from fenceline.reports import exports, measures
from fenceline.reports.selected import reports_by_selection
from fenceline.runtime.scratch import materialize
from fenceline.schemas import AUDIT_TYPES, FIREWALL, VPC_FLOW, VPN, LogSource
from fenceline.sources.tables import (
    read_log,
    read_logs,
    read_records,
    read_table,
    read_uploads,
)
from fenceline.sources.uploads import UploadTable
from fenceline.storage import catalog
from fenceline.storage.lake import Lake


def ingest_raw_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest all raw files and return each file's status and counts."""
    entries = ingest.ingest_raw_zone(Lake(spark, root), read_uploads(spark, data_dir))
    return entries.select(
        "object_key",
        "source",
        "status",
        "processed_key",
        "record_count",
        "issues_count",
    )


def ingest_firewall_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the raw firewall files and return the rows of the processed table."""
    return _ingest_source(Lake(spark, root), data_dir, FIREWALL)


def ingest_vpn_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the raw VPN files and return the rows of the processed table."""
    return _ingest_source(Lake(spark, root), data_dir, VPN)


def ingest_vpc_flow_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the raw VPC flow files and return the rows of the processed table."""
    return _ingest_source(Lake(spark, root), data_dir, VPC_FLOW)


def ingest_notified_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the files referenced by arrival notices and return the result for each object key."""
    notices = read_table(spark, data_dir, "arrival_notices")
    return ingest.ingest_notified(
        Lake(spark, root), read_uploads(spark, data_dir), notices
    )


def resume_ingest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    stopped_at: datetime = datetime(2025, 3, 4),
) -> DataFrame:
    """Ingest the uploads made before `stopped_at`, resume incrementally, and return each file's state and counts."""
    lake = Lake(spark, root)
    uploads = read_table(spark, data_dir, "log_uploads")
    ingest.ingest_incremental(
        lake, UploadTable(uploads.filter(_is_uploaded_before(stopped_at)))
    )
    states = ingest.ingest_incremental(lake, UploadTable(uploads)).select(
        "object_key", "state"
    )
    entries = lake.manifest.current().filter("status = 'processed'")
    return entries.join(states, "object_key").select(
        "object_key", "source", "state", "record_count", "issues_count"
    )


def rebuild_processed_zone(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the processed zone from the raw files and summarize it by day and outcome."""
    lake = Lake(spark, root)
    ingest.rebuild(lake, read_uploads(spark, data_dir))
    return contents.summarize_by_day_and_outcome(unify_logs(lake.processed_logs()))


def stage_landing_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Copy landing files to their source's raw folder, ingest them and return the result for each file."""
    return landing.stage_and_ingest(Lake(spark, root), read_uploads(spark, data_dir))


def raw_files_to_dashboard(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the full pipeline from raw files to exported reports and return the dashboard's KPIs."""
    return publish.refresh_dashboard(Lake(spark, root), read_uploads(spark, data_dir))


def refresh_published_reports(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first_run_at: datetime = datetime(2025, 3, 4),
) -> DataFrame:
    """Publish reports from uploads made before `first_run_at`, refresh with all uploads, and diff the values."""
    lake = Lake(spark, root)
    uploads = read_table(spark, data_dir, "log_uploads")
    initial_reports = publish.refresh_reports(
        lake, UploadTable(uploads.filter(_is_uploaded_before(first_run_at)))
    )
    before = materialize(exports.unpivot_reports(initial_reports))
    return exports.compare_cells(
        before,
        exports.unpivot_reports(publish.refresh_reports(lake, UploadTable(uploads))),
    )


def export_reports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the nine standard reports as CSV files and return their values in long format."""
    return exports.unpivot_exports(
        publish.publish_reports(Lake(spark, root), read_logs(spark, data_dir))
    )


def exported_report_measures(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the standard reports, then compute measures for each saved selection using only the exports."""
    reports = publish.publish_reports(Lake(spark, root), read_logs(spark, data_dir))
    return measures.selected_measures(
        reports, read_table(spark, data_dir, "dashboard_filters")
    )


def dashboard_from_exports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the standard reports, then compute all eight measures for each saved selection from the exports."""
    reports = publish.publish_reports(Lake(spark, root), read_logs(spark, data_dir))
    return measures.dashboard_measures(
        reports, read_table(spark, data_dir, "dashboard_filters")
    )


def register_log_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the logs as processed CSV, register them as SQL tables and describe those tables."""
    lake = Lake(spark, root)
    zones.write_processed(lake, read_records(spark, data_dir))
    return catalog.describe_tables(catalog.register_tables(lake))


def reprocess_reuploads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the firewall log, replace its re-uploaded files and compare each file before and after."""
    lake = Lake(spark, root)
    records = read_table(spark, data_dir, "firewall_raw")
    reuploads = read_table(spark, data_dir, "firewall_reuploads")
    zones.write_processed(lake, {FIREWALL: records})
    zones.reprocess_files(lake, FIREWALL, reuploads)
    return contents.diff_by_file(records, reuploads, lake.processed(FIREWALL).read())


def write_curated_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the logs as Parquet partitioned by date, and summarize each partition."""
    lake = Lake(spark, root)
    zones.write_curated(lake, read_logs(spark, data_dir))
    return contents.summarize_by_date(unify_logs(lake.curated_logs()))


def refresh_curated_days(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Curate the firewall log, merge its re-uploaded files and compare each date before and after."""
    lake = Lake(spark, root)
    log = read_log(spark, data_dir, FIREWALL)
    zones.write_curated(lake, {FIREWALL: log})
    rewritten_dates = zones.refresh_curated(
        lake, FIREWALL, read_table(spark, data_dir, "firewall_reuploads")
    )
    return contents.diff_by_date(log, lake.curated(FIREWALL).read(), rewritten_dates)


def curated_date_slice(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first_day: date = date(2025, 3, 1),
    last_day: date = date(2025, 3, 7),
) -> DataFrame:
    """Curate the firewall log and summarize a date range using partition pruning."""
    lake = Lake(spark, root)
    zones.write_curated(lake, read_logs(spark, data_dir, [FIREWALL]))
    return zones.summarize_dates(lake, first_day, last_day)


def curated_sql_reports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Register the curated logs as SQL tables and run the nine reports on them for each saved date selection."""
    lake = Lake(spark, root)
    zones.write_curated(lake, read_logs(spark, data_dir))
    selections = read_table(spark, data_dir, "dashboard_filters")
    return exports.unpivot_reports(
        reports_by_selection(catalog.register_curated_logs(lake), selections),
        "filter_id",
    )


def unified_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the three logs to a unified events table and return its rows."""
    events = zones.write_events(Lake(spark, root), read_logs(spark, data_dir)).read()
    return events.select(
        "source",
        "file_key",
        "row_num",
        when(isnotnull("event_date"), col("timestamp")).alias("event_time"),
        "sensor",
        "user",
        "src_ip",
        "dst_ip",
        "dst_port",
        "protocol",
        "outcome",
        "total_bytes",
        "has_issues",
    )


def _is_uploaded_before(cutoff: datetime) -> Column:
    return col("uploaded_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")


def _ingest_source(lake: Lake, data_dir: str, source: LogSource) -> DataFrame:
    ingest.ingest_raw_zone(lake, read_uploads(lake.spark, data_dir), sources=[source])
    processed = lake.processed(source).read()
    return processed.select(
        col("file_key").alias("object_key"), "row_num", *source.fields, *AUDIT_TYPES
    )
