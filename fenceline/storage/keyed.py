"""A date-partitioned, merge-on-read table for streaming upserts. Each batch appends only its own changes."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from fenceline.operators.frames import union_all
from fenceline.storage.dated import DatePartitionedTable, collect_dates

BATCHES_PER_COMPACTION = 64


class KeyedTable:
    """A changelog versioned by `batch_id`. Reads return the latest version per `event_date` and `keys`.

    Replaying a batch is idempotent, since it appends identical changes. Recently changed partitions
    are periodically compacted to drop superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column_types: Mapping[str, str],
        keys: Sequence[str],
    ):
        self.changes = DatePartitionedTable(
            spark, path, {"batch_id": "bigint", "present": "boolean", **column_types}
        )
        self._columns = list(column_types)
        self._keys = ["event_date", *keys]

    def read(
        self,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Return the current rows, or the snapshot preceding batch ID `before`.

        `prefilter` filters the changelog. If it keeps a change, it must keep all later changes for that key.
        """
        if before is not None:
            self.changes.finish_pending()
        changes = self.changes.read().filter(
            "true" if before is None else f"batch_id < {before}"
        )
        return self._latest(prefilter(changes) if prefilter else changes).select(
            *self._columns
        )

    def upsert(
        self, rows: DataFrame, batch_id: int, withdrawn: DataFrame | None = None
    ) -> None:
        """Upsert `rows` by key and delete the `withdrawn` rows. If a key is in both, the upsert takes precedence."""
        self.changes.finish_pending()
        changes = [rows.withColumn("present", lit(True))]
        if withdrawn is not None:
            changes.append(withdrawn.withColumn("present", lit(False)))
        self.changes.append(
            union_all(changes).withColumn("batch_id", lit(batch_id).cast("bigint"))
        )
        if batch_id and batch_id % BATCHES_PER_COMPACTION == 0:
            self._compact(batch_id)

    def _compact(self, batch_id: int) -> None:
        """Compact recently changed partitions. The current batch is left unmerged because it may be replayed."""
        dates = collect_dates(
            self.changes.read().filter(
                f"batch_id >= {batch_id - BATCHES_PER_COMPACTION}"
            )
        )
        changes = self.changes.read_dates(dates)
        compacted = self._latest(changes.filter(f"batch_id < {batch_id}"))
        self.changes.rewrite(
            dates, compacted.unionByName(changes.filter(f"batch_id = {batch_id}"))
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        latest_change = max_by(
            struct(*changes.columns), struct("batch_id", "present")
        ).alias("last")
        return (
            changes.groupBy(*self._keys)
            .agg(latest_change)
            .select("last.*")
            .filter("present")
        )
