"""Curated logs: date-partitioned tables with a file-to-date index and aggregated totals of expired records."""

from pyspark.sql import DataFrame

from fenceline.operators.frames import empty_dataframe
from fenceline.runtime.files import HadoopPath
from fenceline.runtime.scratch import Scratch
from fenceline.storage.dated import DatePartitionedTable, Dates, collect_dates
from fenceline.storage.parquet import ParquetTable

_INDEX_TYPES = {"event_date": "date", "file_key": "string"}
TOTAL_TYPES = {
    "file_key": "string",
    "hour": "string",
    "outcome": "string",
    "records": "bigint",
    "total_bytes": "bigint",
}


class CuratedTable(DatePartitionedTable):
    """A log table with a file-to-date index. The index is extended first, so it may list extra dates but misses none.

    Totals of expired records are double-buffered in two folders. A change writes to the inactive one, and
    the journal entry that commits its rows also switches folders, so each record is counted exactly once.
    """

    def overwrite(self, df: DataFrame, change_id: int | None = None) -> None:
        super().overwrite(df, change_id)
        self._complete_index()

    def append(self, df: DataFrame) -> None:
        self._refuse_if_streamed()
        self.finish_pending()
        self._complete_index().append(df.select(*_INDEX_TYPES).distinct())
        super().append(df)

    def replace_files(
        self, files: DataFrame, log: DataFrame, change_id: int | None = None
    ) -> Dates:
        """Replace the rows and totals of `files` (`file_key` values) with `log`, reading only affected partitions."""
        self._refuse_if_streamed()
        self.finish_pending()
        index = self._complete_index()
        candidates = self.read_dates(
            collect_dates(index.read().join(files, "file_key", "left_semi"))
        )
        index.append(log.select(*_INDEX_TYPES).distinct())
        totals = self.expired_totals()
        commit_metadata = {}
        if not totals.join(files, "file_key", "left_semi").isEmpty():
            commit_metadata = self._prepare_totals(
                totals.join(files, "file_key", "left_anti")
            )
        with Scratch(self.spark) as scratch:
            obsolete = scratch.store(
                candidates.select(*_INDEX_TYPES)
                .distinct()
                .join(files, "file_key", "left_semi")
            )
            return self.replace(obsolete, log, change_id, **commit_metadata)

    def expired_totals(self) -> DataFrame:
        """Return the aggregated totals of expired records, with the `TOTAL_TYPES` schema."""
        version = self.marks().get("totals")
        return (
            empty_dataframe(self.spark, TOTAL_TYPES)
            if version is None
            else self._totals(version).read()
        )

    def retire(self, dates: Dates, retained_rows: DataFrame, totals: DataFrame) -> None:
        """Rewrite `dates` with only `retained_rows` and add the `totals` of the expired rows, in a single commit."""
        commit_metadata = self._prepare_totals(
            self.expired_totals().unionByName(totals)
        )
        self.rewrite(dates, retained_rows, self.last_change(), **commit_metadata)

    def _prepare_totals(self, totals: DataFrame) -> dict[str, int]:
        version = self.marks().get("totals", 0) + 1
        self._totals(version).overwrite(totals.hint("rebalance"))
        return {"totals": version}

    def _totals(self, version: int) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.path}/_expired/{version % 2}", TOTAL_TYPES
        )

    def _complete_index(self) -> ParquetTable:
        """Return the index, rebuilding it from the table if an overwrite cleared it or failed before completing it."""
        index = ParquetTable(self.spark, f"{self.path}/_index/files", _INDEX_TYPES)
        marker = HadoopPath(self.spark, f"{self.path}/_index/complete")
        if not marker.exists():
            index.overwrite(self.read().select(*_INDEX_TYPES).distinct())
            marker.write_line("The index covers every file of the table.")
        return index
