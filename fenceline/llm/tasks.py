"""Run NumPy and Arrow code in Spark tasks and store intermediate tables in shared scratch storage."""

import os
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from fenceline.runtime.scratch import Scratch
from fenceline.runtime.session import is_local, unless_set

Batches = Iterable[pa.RecordBatch]

_WORKSPACE_SETTINGS = {
    # Each job materializes its result, so its shuffle files can be deleted as soon as it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size because several copies of each text batch are held in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
}


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH in local mode. On a cluster, it is shipped with `--py-files`."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local(spark) and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply `func` to each partition as a stream of Arrow record batches."""
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
    num_groups: int | None = None,
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. The caller must choose `keys` that bound the group size.

    If the only key is a zero-based group index, pass `num_groups` to give each group its own partition.
    Otherwise, hash partitioning would co-locate some groups and AQE would coalesce small but slow partitions.
    """
    add_package_to_worker_path(df.sparkSession)
    return _group_by_keys(df, keys, num_groups).applyInArrow(
        lambda group: func(group), from_arrow_schema(schema)
    )


def map_paired_groups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
    num_groups: int | None = None,
) -> DataFrame:
    """Cogroup two DataFrames by `keys` and apply `func` as in `map_groups`. Either side of a group may be empty."""
    add_package_to_worker_path(left_df.sparkSession)
    cogrouped = _group_by_keys(left_df, keys, num_groups).cogroup(
        _group_by_keys(right_df.toDF(*right_df.columns), keys, num_groups)
    )
    return cogrouped.applyInArrow(
        lambda left, right: func(left, right), from_arrow_schema(schema)
    )


def _group_by_keys(
    df: DataFrame, keys: Sequence[str], num_groups: int | None
) -> GroupedData:
    if num_groups is None:
        return df.groupBy(*keys)
    (key,) = keys
    return (
        df.withColumn(key, df[key].cast("int"))
        .repartitionById(num_groups, key)
        .groupBy(key)
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Provide scratch storage for a sequence of jobs and delete it on exit."""
    with unless_set(spark, _WORKSPACE_SETTINGS), Scratch(spark) as scratch:
        yield scratch


def compute_num_partitions(total_size: int, max_partition_size: int) -> int:
    """Return how many partitions of at most `max_partition_size` are needed for `total_size`, with a minimum of 1."""
    return max(1, -(-total_size // max_partition_size))


class BoundedCache(dict):
    """A memoization cache that holds at most `capacity` entries.

    When full, it evicts the newer half. Frequent words tend to appear early, so they stay cached.
    """

    LONGEST_KEY = 64

    def __init__(self, compute: Callable, capacity: int):
        super().__init__()
        self._compute = compute
        self._capacity = capacity

    def __missing__(self, key: Hashable) -> object:
        value = self._compute(key)
        if len(self) >= self._capacity:
            while len(self) > self._capacity // 2:
                self.popitem()
        if len(key) <= self.LONGEST_KEY:
            self[key] = value
        return value
