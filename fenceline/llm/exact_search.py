"""Exact top-k search by integer inner product.

Each (query block, vector shard) pair is processed in a separate task. The task runs a tiled matrix
multiplication and selects the top k per query without a full sort. The per-shard results are then
merged with a tree reduction.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, transform

from fenceline.llm.vectors import (
    partition_vectors,
    to_padded_matrices,
    search_tiles,
    build_top_k_lists,
    filter_valid_vectors,
)

SHARD_ROWS = 32_768
BLOCK_QUERIES = 32_768

_SCORES_PER_TILE = 2**21
_MAX_EXACT_DOUBLE_INT = 2**53
_MAX_SCORE = 2**63 - 1


def find_top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, scale: int = 64
) -> DataFrame:
    """Return the top `k` matches per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs must have `vec_id` and `embedding`; other columns are ignored. Each component x is quantized
    to floor(`scale` * x), and the score is the exact inner product of those integers, saturating at 64 bits.
    Ties are broken by the smaller id. A query never matches the row with its own id, and matches all
    other rows if there are fewer than `k`. See `filter_valid_vectors` for null and duplicate handling.
    Shorter vectors are zero-padded. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    quantized = transform("embedding", lambda component: floor(component * scale))
    blocks = partition_vectors(
        filter_valid_vectors(queries).withColumn("embedding", quantized), BLOCK_QUERIES
    )
    shards = partition_vectors(
        filter_valid_vectors(vectors).withColumn("embedding", quantized), SHARD_ROWS
    )
    hits = search_tiles(blocks, shards, partial(_search_shard, k), pa.int64(), k)
    return hits.selectExpr("query_id", "rank", "vec_id", "-cost AS score")


def _search_shard(k: int, block: pa.Table, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("vec_id")
    queries, vectors = _cast_to_exact_dtype(*to_padded_matrices(block, shard))
    ids = shard["vec_id"].to_numpy()
    tile_size = max(1, _SCORES_PER_TILE // len(shard))
    results = []
    for start in range(0, len(block), tile_size):
        scores = np.clip(
            queries[start : start + tile_size] @ vectors.T, -_MAX_SCORE, _MAX_SCORE
        ).astype(np.int64)
        # Select k + 1 candidates, since one may be a self-match.
        rows, cols = _top_k_indices(scores, min(k + 1, len(shard)))
        results.append(
            build_top_k_lists(
                block[start : start + tile_size],
                rows,
                ids[cols],
                -scores[rows, cols],
                k,
            )
        )
    return pa.concat_tables(results)


def _cast_to_exact_dtype(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast to float64 for speed if inner products stay exact; otherwise use arbitrary-precision integers."""
    float_queries = queries.astype(np.float64)
    float_vectors = vectors.astype(np.float64)
    if (
        np.abs(float_queries).sum(axis=1).max() * np.abs(float_vectors).max(initial=0)
        < _MAX_EXACT_DOUBLE_INT
    ):
        return float_queries, float_vectors
    return queries.astype(object), vectors.astype(object)


def _top_k_indices(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the top `count` scores per row, breaking ties by lowest column index."""
    cutoff = np.partition(scores, -count, axis=1)[:, -count, None]
    mask = scores >= cutoff
    for row in np.flatnonzero((excess := mask.sum(axis=1) - count) > 0):
        mask[row, np.flatnonzero(scores[row] == cutoff[row])[-excess[row] :]] = False
    return np.nonzero(mask)
