"""Publish the standard reports and run the end-to-end pipeline from raw files to the dashboard."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from fenceline.plans.ingest import ingest_incremental, rebuild
from fenceline.plans.zones import curate_stale_sources
from fenceline.reports.exports import export_reports, load_reports
from fenceline.reports.measures import headline_figures
from fenceline.reports.standard import REPORTED_FIELDS, REPORTS, ReportFrames
from fenceline.runtime.scratch import scratch_scope
from fenceline.schemas import SourceFrames
from fenceline.sources.uploads import UploadStore
from fenceline.storage.catalog import register_tables
from fenceline.storage.lake import Lake


def publish_reports(lake: Lake, logs: SourceFrames) -> ReportFrames:
    """Export the nine standard reports to the lake's report folder, then read them back and return them."""
    export_reports(
        lake.spark,
        {report: report.compute(logs[report.source]) for report in REPORTS},
        lake.reports_folder,
    )
    return load_reports(lake.spark, lake.reports_folder)


def publish_curated(lake: Lake) -> ReportFrames:
    """Refresh any stale curated tables, then publish reports from the curated zone."""
    curate_stale_sources(lake)
    return publish_reports(lake, lake.curated_logs())


def refresh_reports(lake: Lake, store: UploadStore | None = None) -> ReportFrames:
    """Ingest new and replaced raw files, rewrite the affected date partitions, and publish the reports.

    This is the recurring incremental job. Each step tracks its own progress, so the next run resumes
    after a failure. The previous reports remain available until then.
    """
    with scratch_scope(lake.spark):
        ingest_incremental(lake, store or lake.uploads)
        return publish_curated(lake)


def publish_processed(lake: Lake) -> ReportFrames:
    """Register the processed tables and publish their reports.

    CSV is not a columnar format, so each table is parsed once and the reported fields are cached.
    """
    logs = {
        source: log.select(*REPORTED_FIELDS[source]).persist(StorageLevel.DISK_ONLY)
        for source, log in register_tables(lake).items()
    }
    try:
        return publish_reports(lake, logs)
    finally:
        for log in logs.values():
            log.unpersist()


def refresh_dashboard(lake: Lake, store: UploadStore | None = None) -> DataFrame:
    """Run a full refresh from the raw files in `store` (default: `lake.uploads`) and return the headline metrics."""
    rebuild(lake, store or lake.uploads)
    return headline_figures(publish_processed(lake))
