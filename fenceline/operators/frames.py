"""General DataFrame helpers."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, from_json, lit, pmod

SMALL_SCAN_BYTES = 128 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_dataframe(spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = (
        f"CAST(NULL AS {sql_type}) AS `{name}`"
        for name, sql_type in column_types.items()
    )
    return spark.range(1).selectExpr(*columns).limit(0)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all of `columns` are non-null."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def with_pushdown_barrier(
    df: DataFrame, name: str, value: Column | None = None
) -> DataFrame:
    """Set or keep the column `name`, blocking predicate pushdown so later filters do not recompute it.

    The optimizer pushes a filter below a projection by inlining the projected expression.
    It cannot push one below a generator, so the value is exploded from a single-element array.
    """
    return df.withColumn(name, explode(array(name if value is None else value)))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan whose input splits would leave cores idle. Larger scans are never shuffled."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if size_bytes <= SMALL_SCAN_BYTES
        else df
    )


def deal_out(
    df: DataFrame, group_key: Column, partition_counts: Mapping[str, int]
) -> DataFrame:
    """Hash-partition rows evenly, giving each string `group_key` its own partitions per `partition_counts`."""
    partition_ranges = zip(
        accumulate(partition_counts.values(), initial=0),
        partition_counts.values(),
        strict=False,
    )
    group_range = from_json(
        lit(json.dumps(dict(zip(partition_counts, partition_ranges, strict=True)))),
        "map<string, array<int>>",
    )[group_key]
    return df.repartitionById(
        max(1, sum(partition_counts.values())),
        group_range[0] + pmod(F.hash(*df.columns), group_range[1]),
    )
