"""Streaming ingestion from uploads, arrival notices, directories and log streams."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from fenceline.functions.object_keys import RAW, is_raw_file
from fenceline.plans.ingest import (
    process_notices,
    ingest_incremental,
    ingest_changed,
    recheck_notified_files,
)
from fenceline.schemas import LogSource
from fenceline.sources.uploads import UploadStore, UploadTable, raw_files
from fenceline.storage.lake import Lake
from fenceline.streaming.runner import for_each_batch, with_trigger_and_checkpoint

QUALITY_METRICS = "quality"
_CORES_PER_FILE = 4


def ingest_uploads(
    lake: Lake, uploads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of uploads, skipping any whose key already has a newer version in the lake."""

    def ingest_batch(batch: DataFrame, _batch_id: int) -> None:
        store = UploadTable(batch)
        ingest_changed(lake, store, raw_files(store.listing(RAW)))

    raw_uploads = uploads.filter(is_raw_file(col("object_key")))
    return for_each_batch(
        raw_uploads.writeStream,
        lake,
        "ingest_uploads",
        every,
        ingest_batch,
        store_batch=False,
    )


def ingest_from_notices(
    lake: Lake,
    open_store: Callable[[], UploadStore],
    notices: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest the files referenced by a stream of arrival notices. Each batch reopens the store.

    A notice may arrive before its file, so each batch retries the files that are still pending.
    On startup, all previously notified files are rechecked, even if there are no new notices.
    """
    recheck_notified_files(lake, open_store())

    def ingest_batch(batch: DataFrame, _batch_id: int) -> None:
        process_notices(lake, open_store(), batch)

    return for_each_batch(
        notices.writeStream, lake, "ingest_announced", every, ingest_batch
    )


def watch_raw_folder(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Poll the lake's raw directory and ingest new or modified files, without relying on notices.

    Spark's file source would miss empty, underscore-prefixed and overwritten files. Instead, a rate
    source triggers each poll, in which tasks list the directory and compare it with the manifest. Any
    difference in size or modification time counts as a change. Without `every`, it polls once.
    """

    def poll_folder(_tick: DataFrame, _batch_id: int) -> None:
        ingest_incremental(lake, lake.uploads)

    ticks = lake.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return for_each_batch(
        ticks.writeStream,
        lake,
        "watch_raw_folder",
        every,
        poll_folder,
        store_batch=False,
    )


def curate_log(
    lake: Lake, source: LogSource, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each record of a log stream exactly once to the source's curated table.

    Each batch's data quality metrics are reported in the query progress under `QUALITY_METRICS`.
    """
    table = lake.curated(source)
    if table.exists() and not table.is_streamed():
        raise ValueError(
            f"{table.path} was written by a batch job, whose rows a stream would hide."
        )
    observed = log.observe(
        QUALITY_METRICS,
        count("*").alias("records"),
        count_if("_has_issues").alias("flagged_records"),
        F.sum("_issue_count").alias("issues_count"),
    )
    # Repartition by date and a salt to limit small files per batch while still writing each date in parallel.
    files_per_date = max(
        1, lake.spark.sparkContext.defaultParallelism // _CORES_PER_FILE
    )
    repartitioned = observed.repartition(
        "event_date", pmod(F.hash("file_key", "row_num"), lit(files_per_date))
    )
    writer = repartitioned.writeStream.format("parquet").partitionBy("event_date")
    return with_trigger_and_checkpoint(
        writer, lake, f"curate_{source.name}", every
    ).start(table.path)
