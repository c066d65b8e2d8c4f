"""Helpers for starting, awaiting and stopping streaming queries.

Each job takes a trigger interval: a value such as '1 minute' to keep running, or None to process
the available data and stop. In both modes, the job resumes from its checkpoint in the lake.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fenceline.runtime.scratch import scratch_scope
from fenceline.runtime.session import SHUFFLE_PARTITIONS, is_local, unless_set
from fenceline.storage.lake import Lake

# Streams accept arbitrarily late data, so their state is unbounded and must be kept off-heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()


def with_trigger_and_checkpoint(
    writer: DataStreamWriter, lake: Lake, name: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Configure the writer's trigger and checkpoint location."""
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return writer.trigger(**trigger).option(
        "checkpointLocation", lake.path(f"checkpoints/{name}")
    )


def for_each_batch(
    writer: DataStreamWriter,
    lake: Lake,
    name: str,
    trigger_interval: str | None,
    batch_handler: Callable[[DataFrame, int], None],
    max_state_stores: int | None = None,
    store_batch: bool = True,
) -> StreamingQuery:
    """Start a stream that passes each micro-batch and its ID to `batch_handler`, which must be idempotent.

    With `store_batch`, the batch is materialized in a scratch table, so the handler can reuse it without
    recomputation and benefits from adaptive query execution, which Spark disables in stateful streams.
    State is stored in RocksDB unless the session already configures a state store provider.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(lake.spark) as scratch:
            batch_handler(scratch.store(batch) if store_batch else batch, batch_id)

    with unless_set(lake.spark, _ROCKSDB_STATE_CONFIG), _limit_state_stores(
        lake.spark, max_state_stores
    ):
        return (
            with_trigger_and_checkpoint(writer, lake, name, trigger_interval)
            .foreachBatch(process_batch)
            .start()
        )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. Stop them all if one fails or the wait is interrupted."""
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def await_next_batch(query: StreamingQuery) -> None:
    """Wait until the query terminates or completes a micro-batch that started after this call."""
    called_at = datetime.now(UTC)
    while not query.awaitTermination(timeout=0.1):
        if (progress := query.lastProgress) and datetime.fromisoformat(
            progress.timestamp
        ) >= called_at:
            return


@contextmanager
def _limit_state_stores(spark: SparkSession, limit: int | None) -> Iterator[None]:
    """Temporarily cap shuffle partitions to limit the number of state stores in a new stream.

    A stream commits one state store per shuffle partition in every batch, and that count is fixed at first start.
    Small state should therefore use few stores. In local mode, using more stores than cores has no benefit.
    """
    if limit is None and is_local(spark):
        limit = spark.sparkContext.defaultParallelism
    with _STREAM_START_LOCK:
        original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
        spark.conf.set(
            SHUFFLE_PARTITIONS,
            (
                original_partitions
                if limit is None
                else str(min(limit, int(original_partitions)))
            ),
        )
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)
