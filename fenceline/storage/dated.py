"""A Parquet table partitioned by `event_date`, where each change rewrites only the affected partitions."""

import json
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, lit, regexp_extract

from fenceline.operators.frames import deal_out, empty_dataframe
from fenceline.operators.joins import anti_join
from fenceline.runtime.concurrency import run_concurrently
from fenceline.runtime.files import HadoopPath, escape_glob, build_writer
from fenceline.runtime.scratch import scratch_scope
from fenceline.runtime.session import scaled_listing_parallelism
from fenceline.sources.folders import UploadFolder
from fenceline.storage.parquet import ParquetTable

# Partition dates as YYYY-MM-DD, or None for the null partition. One per day, so they are safe to collect.
Dates = Collection[str | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_FILE_SIZE_TYPES = {"event_date": "date", "files": "bigint", "stored_bytes": "bigint"}


def collect_dates(rows: DataFrame) -> list[str | None]:
    """Collect the distinct `event_date` values to the driver."""
    return [
        date
        for (date,) in rows.select("event_date")
        .distinct()
        .selectExpr("string(event_date)")
        .collect()
    ]


def date_key() -> Column:
    """Return `event_date` as a string, with null mapped to the empty string."""
    return expr("coalesce(string(event_date), '')")


def date_filter(dates: Dates) -> Column:
    """Return a partition-pruning predicate that checks whether `event_date` is in `dates`."""
    return date_key().isin([date or "" for date in dates])


class DatePartitionedTable(ParquetTable):
    """A table partitioned by `event_date`, which must be its last column. Rows with a null date are kept.

    Files are sorted by the `clustered_by` columns, so filters on those columns skip most of a partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column_types: Mapping[str, str],
        clustered_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, column_types)
        self._clustered_by = clustered_by

    def read_dates(self, dates: Dates) -> DataFrame:
        """Read only the partitions for `dates`."""
        return self.read().filter(date_filter(dates))

    def file_sizes(self) -> DataFrame:
        """Return the current `files` count and `stored_bytes` per partition, without opening any files."""
        if not self.exists():
            return empty_dataframe(self.spark, _FILE_SIZE_TYPES)
        files_by_date = self._data_files().groupBy("event_date")
        return files_by_date.agg(
            F.count("*").alias("files"), F.sum("length").alias("stored_bytes")
        )

    def is_streamed(self) -> bool:
        """Return whether Spark's streaming file sink writes the table. If so, readers see only the sink's files."""
        return HadoopPath(self.spark, f"{self.path}/_spark_metadata").exists()

    def overwrite(self, rows: DataFrame, change_id: int | None = None) -> None:
        """Overwrite the table with `rows` and record `change_id`, if given, in the journal."""
        super().overwrite(rows)
        if change_id is not None:
            self._note(change_id=change_id)

    def replace(
        self,
        delete_keys: DataFrame,
        rows: DataFrame,
        change_id: int | None = None,
        **marks: int,
    ) -> Dates:
        """Delete rows matching `delete_keys` (must include `event_date`), insert `rows` and return affected dates."""
        self.finish_pending()
        dates = collect_dates(
            delete_keys.select("event_date").union(rows.select("event_date"))
        )
        retained_rows = anti_join(self.read_dates(dates), delete_keys)
        self.rewrite(
            dates,
            retained_rows.unionByName(rows.select(*self.column_types)),
            change_id,
            **marks,
        )
        return dates

    def rewrite(
        self, dates: Dates, rows: DataFrame, change_id: int | None = None, **marks: int
    ) -> None:
        """Overwrite the partitions for `dates` with `rows`, which may be derived from this table.

        The rows are first staged next to the table and recorded in a journal. If the job fails while
        swapping partitions, `finish_pending` completes the change from the staged copy, so unchanged
        rows in the affected partitions are never lost. `marks` are saved in the same journal entry.
        """
        self._refuse_if_streamed()
        if dates:
            staging_path = self._new_staging_path()
            build_writer(rows.hint("rebalance", "event_date")).parquet(staging_path)
            self._commit(staging_path, marks, change_id=change_id, dates=dates)
        else:
            self._note(marks, change_id=change_id)

    def merge_files(self, target_bytes: int) -> Dates:
        """Compact partitions that have more files than needed at `target_bytes` per file, and return their dates.

        The data and the last `change_id` are unchanged. Files are replaced as in `rewrite`, and only
        if the staged copy's row counts match the table's for every partition. Tasks stage the files
        byte for byte, so each row is decoded and written only once.
        """
        if target_bytes <= 0:
            raise ValueError(f"The target file size must be positive: {target_bytes}")
        self._refuse_if_streamed()
        change_id = self.finish_pending()
        target_count = ceil(col("stored_bytes") / target_bytes)
        file_counts = dict(
            self.file_sizes()
            .filter(col("files") > target_count)
            .select(date_key(), target_count)
            .collect()
        )
        dates = [date or None for date in file_counts]
        if dates:
            self._commit(
                self._verified_copy(dates),
                {},
                change_id=change_id,
                dates=dates,
                files=file_counts,
            )
        return dates

    def marks(self) -> dict[str, int]:
        """Return the named integer markers committed with changes. They persist until the table is overwritten."""
        return self._read_journal().get("marks", {})

    def last_change(self) -> int | None:
        """Return the last `change_id`, or None if that change is still pending. This is read-only."""
        change = self._read_journal()
        return None if "staged" in change else change["change_id"]

    def finish_pending(self) -> int | None:
        """Complete any interrupted `rewrite` and return the last `change_id`.

        Writers must call this before reading the table to compute their own change.
        """
        change = self._read_journal()
        if "staged" in change:
            staged_rows = self._scan(change["staged"])
            if "files" in change:
                self._swap_in(staged_rows, change["dates"], change["files"])
            else:
                self._swap_in(staged_rows, change["dates"])
            self._note(change_id=change["change_id"])
        return change["change_id"]

    def _refuse_if_streamed(self) -> None:
        if self.is_streamed():
            raise ValueError(
                f"{self.path} is written by a stream, so a batch job cannot change it."
            )

    def _data_files(self) -> DataFrame:
        with scaled_listing_parallelism(self.spark):
            files = self.spark.read.load(
                escape_glob(self.path), "binaryFile", recursiveFileLookup=True
            )
        key, date = (
            regexp_extract("path", r"/(event_date=([^/]*)/[^/]*)$", group)
            for group in (1, 2)
        )
        return files.select(
            key.alias("object_key"), date.try_cast("date").alias("event_date"), "length"
        )

    def _new_staging_path(self) -> str:
        return f"{self.path}.staged-{uuid4().hex}"

    def _verified_copy(self, dates: Dates) -> str:
        staging_path = self._new_staging_path()
        key = col("object_key")
        files = (
            self._data_files()
            .filter(date_filter(dates) & (key != ""))
            .withColumn("copy_key", key)
        )
        with scratch_scope(self.spark):
            UploadFolder(self.spark, self.path).copy_to(
                UploadFolder(self.spark, staging_path), files
            )
        if _count_rows_by_date(self._scan(staging_path)) != _count_rows_by_date(
            self.read_dates(dates)
        ):
            raise RuntimeError(
                f"The copy in {staging_path} does not match {self.path}, which is left as it was."
            )
        return staging_path

    def _commit(
        self, staging_path: str, marks: Mapping[str, int], **change: object
    ) -> None:
        self._note(marks, staged=staging_path, **change)
        self.finish_pending()
        staging_dir = HadoopPath(self.spark, staging_path)
        staging_dir.file_system.delete(staging_dir.path, True)

    def _swap_in(
        self,
        staged_rows: DataFrame,
        dates: Dates,
        file_counts: Mapping[str, int] | None = None,
    ) -> None:
        if file_counts is None:
            self._overwrite_dates(staged_rows)
        else:
            compactions = (
                partial(self._merge_date, staged_rows, date, count)
                for date, count in file_counts.items()
            )
            run_concurrently(
                self.spark,
                compactions,
                at_once=self.spark.sparkContext.defaultParallelism,
            )
        # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
        empty_df = empty_dataframe(self.spark, self.column_types)
        empty_dates = set(dates).difference(collect_dates(staged_rows))
        run_concurrently(
            self.spark,
            (
                partial(self._leave_without_files, empty_df, date)
                for date in empty_dates
            ),
        )

    def _merge_date(self, staged_rows: DataFrame, date: str, num_files: int) -> None:
        """Compact one partition: coalesce if it fits in one file, otherwise shuffle it into evenly sized files."""
        rows = staged_rows.filter(date_filter([date]))
        compacted = (
            rows.coalesce(1)
            if num_files == 1
            else deal_out(rows, lit(date), {date: num_files})
        )
        if self._clustered_by:
            self._overwrite_dates(
                compacted.sortWithinPartitions("event_date", *self._clustered_by)
            )
        else:
            # A literal partition value lets the writer skip its sort.
            self._overwrite_dates(
                compacted.withColumn("event_date", lit(date or None).cast("date"))
            )

    def _overwrite_dates(self, rows: DataFrame) -> None:
        writer = build_writer(rows, partitionOverwriteMode="dynamic").partitionBy(
            "event_date"
        )
        writer.parquet(self.path, mode="overwrite")

    def _leave_without_files(self, empty_df: DataFrame, date: str | None) -> None:
        # Unlike an unpartitioned write, a partitioned write of an empty DataFrame creates no file.
        writer = build_writer(
            empty_df, partitionOverwriteMode="static", **_NO_SUCCESS_MARKER
        ).partitionBy("event_date")
        writer.parquet(
            f"{self.path}/event_date={date or _NULL_PARTITION}", mode="overwrite"
        )

    def _journal(self) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_journal.json")

    def _read_journal(self) -> dict:
        journal = self._journal()
        return (
            json.loads(journal.first_line())
            if journal.exists()
            else {"change_id": None}
        )

    def _note(self, marks: Mapping[str, int] | None = None, **change: object) -> None:
        self._journal().write_line(
            json.dumps({**change, "marks": {**self.marks(), **(marks or {})}})
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        self._refuse_if_streamed()
        # Rebalancing avoids small files while still splitting a skewed date across many tasks.
        rebalanced = rows.select(*self.column_types).hint("rebalance", "event_date")
        return build_writer(
            rebalanced.sortWithinPartitions("event_date", *self._clustered_by)
        ).partitionBy("event_date")


def _count_rows_by_date(rows: DataFrame) -> dict[str, int]:
    return dict(rows.groupBy(date_key()).count().collect())
