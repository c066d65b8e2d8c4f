"""Distributed prefix sums over groups that may be far too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from fenceline.llm.lookups import broadcast_if_small
from fenceline.runtime.scratch import Scratch


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    value_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Add `sum_before`, the sum of `value_col` over preceding rows with the same non-null `group_col`.

    Rows are evenly range-partitioned, regardless of group boundaries. Window functions then run only
    within one partition, or over a group's partition totals. `order_cols` must not have ties within a group.
    """
    partitioned_df = scratch.store(
        df.repartitionByRange(group_col, *order_cols).withColumn(
            "range", spark_partition_id()
        )
    )
    totals_df = partitioned_df.groupBy(group_col, "range").agg(
        F.sum(value_col).alias("total")
    )
    partition_offset = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("range")
    ) - col("total")
    offsets_df = scratch.store(
        totals_df.select(group_col, "range", partition_offset.alias("sum_before"))
    )
    local_prefix_sum = F.sum(value_col).over(
        Window.partitionBy(group_col, "range").orderBy(*order_cols)
    ) - col(value_col)
    joined_df = partitioned_df.join(
        broadcast_if_small(offsets_df), [group_col, "range"]
    )
    return joined_df.select(
        *df.columns, (col("sum_before") + local_prefix_sum).alias("sum_before")
    )
