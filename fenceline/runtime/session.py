"""Spark session setup. The library supports any classic session, regardless of time zone or ANSI mode."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One ingestion generates more classes than the default cache size of 100, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Disable the relation cache so each query lists the table's folder and sees files added by other writers.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_override_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("fenceline").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the `settings` that are not already set on the session.

    Overrides are reference-counted across threads, and each is unset when the last context using it exits.
    """
    with _override_lock:
        overrides = [
            name
            for name in settings
            if _override_ref_counts[spark, name] or spark.conf.get(name, None) is None
        ]
        for name in overrides:
            _override_ref_counts[spark, name] += 1
            spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        with _override_lock:
            for name in overrides:
                _override_ref_counts[spark, name] -= 1
                if not _override_ref_counts[spark, name]:
                    del _override_ref_counts[spark, name]
                    spark.conf.unset(name)


def scaled_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily set file listing parallelism to two tasks per core, unless already configured.

    Spark's default is one task per folder, which for a table of many small partitions takes ten
    times longer than the listing itself.
    """
    return unless_set(
        spark, {_LISTING_PARALLELISM: str(2 * spark.sparkContext.defaultParallelism)}
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches sent to Python workers to about 1 MB, unless already configured.

    Spark's default lets one batch hold thousands of whole files, and workers retain their peak memory.
    """
    return unless_set(spark, {_ARROW_BATCH_BYTES: "1m"})
