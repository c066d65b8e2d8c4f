"""Sort orders and order statistics that are deterministic regardless of partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, ceil, col, desc_nulls_last, floor

_BUCKET_WIDTH = 4096


def ascending_order(*keys: str) -> list[Column]:
    """Return sort expressions for `keys` ascending, nulls last."""
    return [asc_nulls_last(key) for key in keys]


def descending_order(measure: str, *keys: str) -> list[Column]:
    """Return sort expressions for `measure` descending, with ties broken by `keys` and all nulls last."""
    return [desc_nulls_last(measure), *ascending_order(*keys)]


def top_n(df: DataFrame, measure: str, key: str, n: int | None) -> DataFrame:
    """Return the top `n` rows by `measure`, or all rows if `n` is None. Each task keeps only its local top `n`."""
    ranked = df.orderBy(*descending_order(measure, key))
    return ranked if n is None else ranked.limit(n)


def value_bucket(value_col: str) -> Column:
    """Return the fixed-width bucket index of an integer column, aliased as `band`."""
    return floor(col(value_col) / _BUCKET_WIDTH).alias("band")


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bucket_counts: DataFrame | None = None,
) -> DataFrame:
    """Compute the lower `median` of an integer column for each group of non-null `keys`.

    No task sorts a whole group. Values are counted per bucket, the totals locate the bucket that
    contains the median, and only that bucket's values are ranked. A caller that already has a row
    `count` grouped by `keys` and `value_bucket` can pass it as `bucket_counts`.
    """
    value_counts = (
        df.groupBy(*keys, value_col).count().select("*", value_bucket(value_col))
    )
    group_window = Window.partitionBy(*keys)
    preceding_count = F.sum("size").over(group_window.orderBy("band")) - col("size")
    median_bucket = (
        (value_counts if bucket_counts is None else bucket_counts)
        .groupBy(*keys, "band")
        .agg(F.sum("count").alias("size"))
        .withColumn(
            "place", ceil(F.sum("size").over(group_window) / 2) - preceding_count
        )
        .filter("place BETWEEN 1 AND size")
    )
    return (
        value_counts.join(median_bucket, [*keys, "band"])
        .withColumn("rows_up_to", F.sum("count").over(group_window.orderBy(value_col)))
        .filter("rows_up_to >= place")
        .groupBy(*keys)
        .agg(F.min(value_col).alias("median"))
    )
