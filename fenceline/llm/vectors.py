"""Shared vector search utilities: input validation, partitioning, tiled search and top-k merging."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    flatten,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from fenceline.llm.tasks import map_paired_groups, compute_num_partitions
from fenceline.runtime.scratch import materialize

BLOCK_COMPONENTS = 2**22
MERGE_FAN_IN = 16


class PartitionedVectors(NamedTuple):
    """Vectors assigned to `parts` partitions, with the zero-based partition ID in the `part` column."""

    rows: DataFrame
    parts: int


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the `vec_id` and double-precision `embedding` of the rows that are valid for search.

    Rows with a null ID, a null vector, or a null or non-finite component are dropped. The rest are
    deduplicated by ID, keeping the vector that sorts first.
    """
    vectors_df = df.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    )
    valid_df = vectors_df.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def partition_vectors(vectors_df: DataFrame, max_rows: int) -> PartitionedVectors:
    """Materialize the vectors and hash them by ID into bounded-size partitions, so duplicate vectors cause no skew."""
    materialized_df = materialize(vectors_df)
    num_rows, dimensions = materialized_df.agg(
        F.count("*"), F.max(size("embedding"))
    ).first()
    num_partitions = max(
        compute_num_partitions(num_rows, max_rows),
        compute_num_partitions(num_rows * (dimensions or 0), BLOCK_COMPONENTS),
    )
    return PartitionedVectors(
        materialized_df.withColumn(
            "part", pmod(xxhash64("vec_id"), lit(num_partitions))
        ),
        num_partitions,
    )


def search_tiles(
    queries: PartitionedVectors,
    shards: PartitionedVectors,
    search_func: Callable[[pa.Table, pa.Table], pa.Table],
    cost_type: pa.DataType,
    k: int,
) -> DataFrame:
    """Search all shards and return `query_id`, `rank`, `vec_id` and `cost` for each query's top `k` hits.

    `search_func` returns the output of `build_top_k_lists` for one tile, a (query block, shard) pair.
    The lists are merged by tree aggregation, so no step holds more than `MERGE_FAN_IN` lists per
    query. Hits are ranked by ascending cost, with ties broken by ascending ID.
    """
    schema = _top_k_schema(cost_type)
    queries_df = queries.rows.withColumnRenamed("part", "block").withColumn(
        "shard", _explode_range(shards.parts)
    )
    shards_df = shards.rows.withColumnRenamed("part", "shard").withColumn(
        "block", _explode_range(queries.parts)
    )

    def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return (
            search_func(query_block, shard)
            if len(query_block) and len(shard)
            else schema.empty_table()
        )

    top_k_df = map_paired_groups(
        queries_df, shards_df, ["block", "shard"], search_tile, schema
    )
    lists_per_query = shards.parts
    merged_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    while lists_per_query > 1:
        top_k_df = top_k_df.groupBy(
            "query_id", expr(f"shard div {MERGE_FAN_IN} AS shard")
        ).agg(merged_hits)
        lists_per_query = compute_num_partitions(lists_per_query, MERGE_FAN_IN)
    hits_df = top_k_df.select("query_id", posexplode("hits").alias("place", "hit"))
    return hits_df.selectExpr("query_id", "place + 1 AS rank", "hit.vec_id", "hit.cost")


def to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table to a matrix with one embedding per row, zero-padded to the longest across all tables."""
    lengths_by_table = [
        pc.list_value_length(table["embedding"]).to_numpy() for table in tables
    ]
    column_indices = np.arange(max(lengths.max() for lengths in lengths_by_table))
    matrices = []
    for table, lengths in zip(tables, lengths_by_table, strict=True):
        components = pc.list_flatten(table["embedding"]).to_numpy()
        matrices.append(np.zeros((len(table), len(column_indices)), components.dtype))
        matrices[-1][column_indices < lengths[:, None]] = components
    return matrices


def build_top_k_lists(
    block: pa.Table,
    query_indices: np.ndarray,
    ids: np.ndarray,
    costs: np.ndarray,
    k: int,
) -> pa.Table:
    """Return the top `k` hits for each query in `block`, excluding self-matches.

    `query_indices` maps each hit to its query's row in `block`.
    """
    order = np.lexsort((ids, costs, query_indices))
    order = order[ids[order] != block["vec_id"].to_numpy()[query_indices[order]]]
    order = order[
        np.arange(len(order))
        - np.searchsorted(query_indices[order], query_indices[order])
        < k
    ]
    offsets = np.searchsorted(query_indices[order], np.arange(len(block) + 1)).astype(
        np.int32
    )
    hits = pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays([costs[order], ids[order]], ["cost", "vec_id"]),
    )
    return pa.table(
        [block["vec_id"], block["shard"], hits],
        schema=_top_k_schema(pa.from_numpy_dtype(costs.dtype)),
    )


def _top_k_schema(cost_type: pa.DataType) -> pa.Schema:
    hit_type = pa.struct({"cost": cost_type, "vec_id": pa.int64()})
    return pa.schema(
        {"query_id": pa.int64(), "shard": pa.int64(), "hits": pa.list_(hit_type)}
    )


def _explode_range(count: int) -> Column:
    return expr(f"explode(sequence(0L, {count - 1}L))")
