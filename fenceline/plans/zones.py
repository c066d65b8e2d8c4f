"""Load logs into the processed and curated zones, and apply re-uploaded files to both."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fenceline.operators.events import EVENT_TYPES, unify_logs
from fenceline.operators.normalize import to_typed_log
from fenceline.operators.versions import get_latest_versions
from fenceline.reports.standard import traffic_totals
from fenceline.runtime.concurrency import run_concurrently
from fenceline.runtime.scratch import Scratch
from fenceline.schemas import FIREWALL, SOURCES, SourceFrames, LogSource
from fenceline.storage.catalog import register_curated
from fenceline.storage.dated import DatePartitionedTable, Dates
from fenceline.storage.lake import Lake


def write_processed(lake: Lake, records: SourceFrames) -> None:
    """Normalize each source's records and overwrite its processed table."""
    logs = {source: to_typed_log(df, source) for source, df in records.items()}
    run_concurrently(
        lake.spark,
        (
            partial(lake.processed(source).overwrite, log)
            for source, log in logs.items()
        ),
    )


def write_curated(lake: Lake, logs: SourceFrames) -> None:
    """Overwrite each source's curated table with its log, partitioned by event date."""
    run_concurrently(
        lake.spark,
        (partial(lake.curated(source).overwrite, log) for source, log in logs.items()),
    )


def append_curated(lake: Lake, logs: SourceFrames) -> None:
    """Append a batch of each log to its curated table as new files."""
    run_concurrently(
        lake.spark,
        (partial(lake.curated(source).append, log) for source, log in logs.items()),
    )


def write_events(lake: Lake, logs: SourceFrames) -> DatePartitionedTable:
    """Overwrite the curated events table with the union of all logs."""
    table = lake.dated_table("curated/events", EVENT_TYPES)
    table.overwrite(unify_logs(logs))
    return table


def reprocess_files(lake: Lake, source: LogSource, reuploads: DataFrame) -> None:
    """Replace each re-uploaded file's rows in the processed table with its latest version."""
    lake.processed(source).replace_files(
        to_typed_log(get_latest_versions(reuploads), source)
    )


def refresh_curated(lake: Lake, source: LogSource, reuploads: DataFrame) -> Dates:
    """Replace each re-uploaded file's rows in the curated table with its latest version.

    Rewrites only the partitions for the files' old and new dates, and returns those dates.
    """
    with Scratch(lake.spark) as scratch:
        replacements = scratch.store(
            to_typed_log(get_latest_versions(reuploads), source)
        )
        return lake.curated(source).replace_files(
            replacements.select("file_key").distinct(), replacements
        )


def curate_ingested(lake: Lake, source: LogSource) -> None:
    """Update a curated table with the files ingested since its last refresh."""
    processed = lake.processed(source)
    curated = lake.curated(source)
    entries = lake.manifest.read().filter(col("source") == source.name)
    latest_run_id = _get_latest_run_ids(lake).get(source.name)
    curated_run_id = curated.finish_pending()
    if (
        curated_run_id is None
        or entries.filter(col("run_id") == curated_run_id).isEmpty()
    ):
        # Full refresh: either this is the initial load, or a rebuild has since dropped files
        # without recording their removal in the manifest.
        curated.overwrite(processed.read(), change_id=latest_run_id)
    elif latest_run_id > curated_run_id:
        files = entries.filter(col("run_id") > curated_run_id).selectExpr(
            "object_key AS file_key"
        )
        with Scratch(lake.spark) as scratch:
            curated.replace_files(
                files,
                scratch.store(processed.read_files(files)),
                change_id=latest_run_id,
            )


def curate_stale_sources(lake: Lake) -> None:
    """Run `curate_ingested` concurrently for all stale sources."""
    run_concurrently(
        lake.spark,
        (partial(curate_ingested, lake, source) for source in find_stale_sources(lake)),
    )


def find_stale_sources(lake: Lake) -> list[LogSource]:
    """Return the sources whose curated table lags behind the manifest. Streaming sinks are never stale."""
    latest_runs = _get_latest_run_ids(lake)
    return [
        source
        for source in SOURCES
        if not lake.curated(source).is_streamed()
        and lake.curated(source).last_change() != latest_runs.get(source.name)
    ]


def summarize_dates(lake: Lake, first_day: date, last_day: date) -> DataFrame:
    """Return daily firewall totals and block rate for a date range, reading only the matching partitions."""
    return (
        register_curated(lake, FIREWALL)
        .filter(col("event_date").between(first_day.isoformat(), last_day.isoformat()))
        .groupBy("event_date")
        .agg(*traffic_totals())
        .drop("dropped")
        .withColumn("block_rate", col("blocked") / col("total_events"))
    )


def _get_latest_run_ids(lake: Lake) -> dict[str | None, int]:
    return dict(lake.manifest.read().groupBy("source").agg(F.max("run_id")).collect())
