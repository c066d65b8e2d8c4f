"""Ingest raw CSV files into processed tables and record them in the manifest.

The jobs differ only in which files they select; all of them delegate to `ingest_files`.
Each is idempotent and can be restarted at any point, because a file's output is fully overwritten
and its manifest entry is written last.
"""

import logging
import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, isnotnull, isnull, lit, when

from fenceline.functions.object_keys import (
    PROCESSED,
    RAW,
    is_plain_path,
    is_raw_file,
    route,
)
from fenceline.operators.frames import empty_dataframe
from fenceline.operators.normalize import utc_now
from fenceline.plans.lines import build_processed_lines
from fenceline.plans.statistics import build_manifest_entries
from fenceline.quality.issues import SAMPLE_SIZE
from fenceline.runtime.concurrency import run_concurrently
from fenceline.runtime.scratch import Scratch, materialize
from fenceline.runtime.session import small_arrow_batches
from fenceline.schemas import SOURCES, LogSource
from fenceline.sources.notices import (
    NOTICE_TYPES,
    extract_object_keys,
    find_malformed_notices,
)
from fenceline.sources.uploads import UploadStore, parse_records, raw_files, read_pieces
from fenceline.storage.lake import Lake
from fenceline.storage.manifest import MANIFEST_TYPES
from fenceline.storage.parquet import ParquetTable
from fenceline.storage.processed import file_id, write_pieces

logger = logging.getLogger(__name__)

REJECTED_NOTICES_PATH = "rejected/notices"
REJECTED_KEYS_PATH = "rejected/keys"
KEY_TYPES = {"object_key": "string"}


def ingest_raw_zone(
    lake: Lake,
    store: UploadStore,
    keys: Sequence[str] | None = None,
    sources: Sequence[LogSource] = SOURCES,
) -> DataFrame:
    """Ingest every raw file, or only those with the given `keys`, and return their manifest entries."""
    files = raw_files(store.listing(RAW))
    if keys is not None:
        files = files.filter(col("object_key").isin(list(keys)))
    return ingest_files(lake, store, files, sources)


def rebuild(lake: Lake, store: UploadStore) -> DataFrame:
    """Rebuild the processed zone and the manifest from the current raw files."""
    return ingest_files(lake, store, raw_files(store.listing(RAW)), from_scratch=True)


def ingest_incremental(lake: Lake, store: UploadStore) -> DataFrame:
    """Ingest only new or re-uploaded files, and return every raw file with its `state`."""
    files = materialize(lake.manifest.with_state(raw_files(store.listing(RAW))))
    ingest_files(lake, store, files.filter("state != 'kept'"))
    return files


def ingest_notified(lake: Lake, store: UploadStore, notices: DataFrame) -> DataFrame:
    """Ingest the files referenced by arrival notices, and return the status of each object key.

    `status` is 'processed', 'missing' if the file does not exist, or 'skipped' if the key is not
    a raw file of a known source. Duplicate notices do not trigger reprocessing.
    """
    notice_counts = (
        extract_object_keys(notices)
        .groupBy("object_key")
        .agg(count_distinct("notice_id").alias("notices"))
    )
    process_notices(lake, store, notices)
    status = (
        when(isnull("source"), "skipped")
        .when(isnull("record_count"), "missing")
        .otherwise("processed")
    )
    return (
        notice_counts.join(lake.manifest.current(), "object_key", "left")
        .withColumn("source", route(col("object_key")))
        .select(
            "object_key",
            "notices",
            "source",
            status.alias("status"),
            "record_count",
            "issues_count",
        )
    )


def process_notices(lake: Lake, store: UploadStore, notices: DataFrame) -> None:
    """Ingest changed files referenced by `notices`, plus late-arriving files from earlier notices.

    Notices without an object key are quarantined, as are keys that were not found and are not valid paths.
    """
    key = col("object_key")
    notified_table = _notified_keys_table(lake)
    notified_keys = (
        extract_object_keys(notices).filter(is_raw_file(key)).select(key).distinct()
    )
    pending_keys = (
        notified_table.read()
        .filter("NOT found")
        .join(lake.manifest.read(), "object_key", "left_anti")
        .select(key)
    )
    with Scratch(lake.spark) as scratch:
        files = scratch.store(
            raw_files(store.lookup(notified_keys.union(pending_keys).distinct()))
        )
        lookup_results = notified_keys.join(files, "object_key", "left").withColumn(
            "found", isnotnull("upload_id")
        )
        rejected_keys = lookup_results.filter(~col("found") & ~is_plain_path(key))
        steps = [
            partial(notified_table.append, lookup_results),
            partial(ingest_changed, lake, store, files),
            partial(
                _quarantine_rows,
                lake.table(REJECTED_NOTICES_PATH, NOTICE_TYPES),
                find_malformed_notices(notices),
            ),
            partial(
                _quarantine_rows,
                lake.table(REJECTED_KEYS_PATH, KEY_TYPES),
                rejected_keys,
            ),
        ]
        run_concurrently(lake.spark, steps)


def recheck_notified_files(lake: Lake, store: UploadStore) -> None:
    """Ingest every previously notified file that has arrived or changed since its last notice."""
    notified_table = _notified_keys_table(lake)
    if notified_table.exists():
        ingest_changed(
            lake,
            store,
            raw_files(
                store.lookup(notified_table.read().select("object_key").distinct())
            ),
        )


def ingest_changed(lake: Lake, store: UploadStore, files: DataFrame) -> DataFrame:
    """Run `ingest_files` on the `files` that are new or supersede a previously ingested version."""
    with Scratch(lake.spark) as scratch:
        changed_files = (
            lake.manifest.changed(scratch.store(files))
            if lake.manifest.exists()
            else files
        )
        return ingest_files(lake, store, changed_files)


def ingest_files(
    lake: Lake,
    store: UploadStore,
    files: DataFrame,
    sources: Sequence[LogSource] = SOURCES,
    from_scratch: bool = False,
) -> DataFrame:
    """Ingest the files in a `raw_files` listing that belong to `sources`, and return their manifest entries.

    Files of unknown source are recorded as skipped. Reading, parsing and writing run in the same
    task, so only the counts are shuffled. The file list is never collected to the driver.
    """
    processed_at, run_id = utc_now(), time.time_ns()
    is_selected_source = col("source").isin([source.name for source in sources])
    with Scratch(lake.spark) as scratch:
        files = scratch.store(files.filter(is_selected_source | isnull("source")))
        if from_scratch:
            _clear_processed_zone(lake, sources)
        if not _count_and_report(files):
            return empty_dataframe(lake.spark, MANIFEST_TYPES)
        splits = read_pieces(store, files, sources).withColumn(
            "file_id", file_id("object_key")
        )
        lines = build_processed_lines(parse_records(splits), processed_at)
        with small_arrow_batches(lines.sparkSession):
            write_stats = scratch.store(
                write_pieces(lines, lake.path(PROCESSED), SAMPLE_SIZE)
            )
        run_metadata = {"processed_at": lit(processed_at), "run_id": lit(run_id)}
        lake.manifest.append(
            build_manifest_entries(files, write_stats).withColumns(run_metadata)
        )
    for source in sources:
        lake.processed(source).refresh()
    return lake.manifest.read().filter(col("run_id") == run_id)


def _clear_processed_zone(lake: Lake, sources: Sequence[LogSource]) -> None:
    if lake.manifest.exists():
        # Truncate the manifest first, so `ingest_incremental` reprocesses every file after an interrupted rebuild.
        lake.manifest.overwrite(empty_dataframe(lake.spark, MANIFEST_TYPES))
    run_concurrently(lake.spark, (lake.processed(source).clear for source in sources))


def _notified_keys_table(lake: Lake) -> ParquetTable:
    return lake.table("live/announced_keys", {**KEY_TYPES, "found": "boolean"})


def _count_and_report(files: DataFrame) -> dict[str | None, int]:
    counts = dict(files.groupBy("source").count().collect())
    for source, count in counts.items():
        if source is None:
            logger.warning(
                "Skipping %d files of unknown source; the manifest lists them.", count
            )
        else:
            logger.info("Ingesting %d %s files.", count, source)
    return counts


def _quarantine_rows(rejected: ParquetTable, rows: DataFrame) -> None:
    rejected.append(rows.select(*rejected.column_types).subtract(rejected.read()))
