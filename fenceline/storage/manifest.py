"""The persistent manifest of ingested files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from fenceline.operators.versions import get_latest_per_key, upload_order
from fenceline.storage.parquet import ParquetTable

MANIFEST_TYPES = {
    "object_key": "string",
    "upload_id": "bigint",
    "uploaded_at": "timestamp_ntz",
    "size_bytes": "bigint",
    "source": "string",
    "status": "string",
    "processed_key": "string",
    "file_id": "string",
    "record_count": "bigint",
    "flagged_records": "bigint",
    "issues_count": "bigint",
    "refused": "bigint",
    "first_issues": "array<string>",
    "processed_at": "string",
    "run_id": "bigint",
}


class Manifest(ParquetTable):
    """An ingestion log with one entry per file and run, appended only after the file's output is complete.

    `status` is 'processed', or 'skipped' for a file from an unknown source, which has no counts.
    `run_id` is the run's start time in nanoseconds since the Unix epoch.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, MANIFEST_TYPES)

    def current(self) -> DataFrame:
        """Return the latest entry per key, which reflects the current contents of the processed zone."""
        return get_latest_per_key(self.read(), col("run_id"))

    def with_state(self, files: DataFrame) -> DataFrame:
        """Add a `state` column to `files`: 'new', 'replaced' (by this upload) or 'kept' (unchanged).

        Versioned uploads replace only earlier versions. A file in storage has just one version, and a
        restore may roll back its modification time, so any change in time or size counts as a
        replacement. A file keeps the source assigned when it was first ingested.
        """
        return _with_ingest_state(files, self.read())

    def changed(self, files: DataFrame) -> DataFrame:
        """Return the new or replaced files. A small, materialized `files` avoids shuffling the manifest."""
        return _with_ingest_state(
            files, self.read().join(files, "object_key", "left_semi")
        ).filter("state != 'kept'")


def _with_ingest_state(files: DataFrame, entries: DataFrame) -> DataFrame:
    latest_entry = max_by(
        struct(upload_order().alias("upload"), "size_bytes", "source"), "run_id"
    )
    version = upload_order()
    size = col("size_bytes")
    ingested = col("ingested")
    is_modified = (version != ingested["upload"]) | (size != ingested["size_bytes"])
    is_replacement = when(size.isNull(), version > ingested["upload"]).otherwise(
        is_modified
    )
    state = (
        when(ingested.isNull(), "new")
        .when(is_replacement, "replaced")
        .otherwise("kept")
    )
    return (
        files.join(
            entries.groupBy("object_key").agg(latest_entry.alias("ingested")),
            "object_key",
            "left",
        )
        .withColumns({"state": state, "source": coalesce(ingested["source"], "source")})
        .drop("ingested")
    )
