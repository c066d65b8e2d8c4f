"""Approximate nearest neighbour search by Euclidean distance, with one pruned graph per shard.

Every vector is indexed. Vectors are partitioned by id, so shards are balanced regardless of the data
distribution, and each shard is built by one task. Every query searches all shards.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fenceline.llm.pruned_graph import BATCH_SIZE, NO_NODE, beam_search, build_graph
from fenceline.llm.tasks import map_groups
from fenceline.llm.vectors import (
    PartitionedVectors,
    partition_vectors,
    to_padded_matrices,
    search_tiles,
    build_top_k_lists,
    filter_valid_vectors,
)
from fenceline.runtime.scratch import materialize

BLOCK_QUERIES = 16_384

_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "node": pa.int32(),
        "vec_ids": pa.list_(pa.int64()),
        "embedding": pa.list_(pa.float64()),
        "neighbours": pa.list_(pa.int32()),
    }
)


def build_index(
    vectors: DataFrame,
    shard_rows: int = 8192,
    degree: int = 32,
    beam_width: int = 48,
    relaxation: float = 1.2,
) -> DataFrame:
    """Build an index with one row per graph node: `shard`, `node`, `vec_ids`, `embedding` and `neighbours`.

    The index can be saved like any DataFrame. `vectors` must have `vec_id` and `embedding`; other columns
    are ignored. Zero vectors are excluded; see `filter_valid_vectors` for null and duplicate handling.
    Identical vectors in a shard share a node, so duplicates do not fill each other's neighbour lists.
    """
    shards = partition_vectors(_filter_searchable_vectors(vectors), shard_rows)
    build_fn = partial(_index_shard, degree, beam_width, relaxation)
    return materialize(
        map_groups(shards.rows, ["part"], build_fn, _INDEX_SCHEMA, shards.parts)
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int, beam_width: int = 96
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours: `query_id`, 1-based `rank`, `vec_id` and `distance`.

    Distances are exact, in double precision, and ties are broken by smallest id. A query never matches
    its own id, and returns all other vectors if there are fewer than `k`. Queries are filtered like
    the indexed vectors. Shorter vectors are zero-padded. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    shards = PartitionedVectors(
        index.withColumnRenamed("shard", "part"),
        1 + (index.agg(F.max("shard")).first()[0] or 0),
    )
    search_fn = partial(_search_shard, k, max(beam_width, k + 1))
    hits = search_tiles(
        partition_vectors(_filter_searchable_vectors(queries), BLOCK_QUERIES),
        shards,
        search_fn,
        pa.float64(),
        k,
    )
    return hits.withColumnRenamed("cost", "distance")


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int
) -> float:
    """Return the recall@k of `results` against exact search, or 1 if there are no true neighbours.

    This is a brute-force comparison, so pass a small sample of queries when tuning the beam width for a corpus.
    """
    blocks, shards = (
        partition_vectors(_filter_searchable_vectors(df), BLOCK_QUERIES)
        for df in (queries, vectors)
    )
    exact = search_tiles(
        blocks, shards, partial(_scan_shard, k), pa.float64(), k
    ).select("query_id", "vec_id")
    (recall,) = (
        exact.join(results, exact.columns, "left")
        .agg(expr("nvl(avg(int(rank IS NOT NULL)), 1)"))
        .first()
    )
    return recall


def _filter_searchable_vectors(vectors: DataFrame) -> DataFrame:
    return filter_valid_vectors(vectors.filter("exists(embedding, x -> x != 0)"))


def _index_shard(
    degree: int, beam_width: int, relaxation: float, shard: pa.Table
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    points, inverse_indices = np.unique(
        to_padded_matrices(shard)[0], axis=0, return_inverse=True
    )
    order = np.random.default_rng(0).permutation(len(points))
    points = points[order]
    nodes = np.argsort(order)[inverse_indices]
    edges = build_graph(
        points - np.median(points, axis=0), degree, beam_width, relaxation
    )
    offsets = np.append(0, np.cumsum(np.bincount(nodes))).astype(np.int32)
    ids = pa.ListArray.from_arrays(
        offsets, shard["vec_id"].to_numpy()[np.argsort(nodes, kind="stable")]
    )
    columns = [
        shard["part"][: len(points)],
        np.arange(len(points)),
        ids,
        list(points),
        list(edges),
    ]
    return pa.table(columns, schema=_INDEX_SCHEMA)


def _search_shard(
    k: int, beam_width: int, block: pa.Table, shard: pa.Table
) -> pa.Table:
    shard = shard.sort_by("node")
    queries, points = to_padded_matrices(block, shard)
    centre = np.median(points, axis=0)
    centred = points - centre
    edges = pc.list_flatten(shard["neighbours"]).to_numpy().reshape(len(shard), -1)
    # A node's ids are equidistant and sorted, so only the first k can rank. Keep one extra for a self-match.
    first_ids = pc.list_slice(shard["vec_ids"].combine_chunks(), 0, k + 1)
    top_k_lists = []
    for start in range(0, len(block), BATCH_SIZE):
        query_batch = queries[start : start + BATCH_SIZE]
        beam, _ = beam_search(centred, edges, query_batch - centre, beam_width)
        query_indices = np.nonzero(beam != NO_NODE)[0]
        nodes = beam[beam != NO_NODE]
        distances = np.sqrt(
            np.square(points[nodes] - query_batch[query_indices]).sum(axis=1)
        )
        ids = first_ids.take(nodes)
        parent_indices = pc.list_parent_indices(ids).to_numpy()
        hits = (
            query_indices[parent_indices],
            ids.flatten().to_numpy(),
            distances[parent_indices],
        )
        top_k_lists.append(
            build_top_k_lists(block[start : start + BATCH_SIZE], *hits, k)
        )
    return pa.concat_tables(top_k_lists)


def _scan_shard(k: int, block: pa.Table, shard: pa.Table) -> pa.Table:
    (queries, points), ids, hits = (
        to_padded_matrices(block, shard),
        shard["vec_id"].to_numpy(),
        [],
    )
    for query_index, query in enumerate(queries):
        distances = np.sqrt(np.square(points - query).sum(axis=1))
        nearest = np.lexsort((ids, distances))[: k + 1]
        hits.append(
            (np.full(len(nearest), query_index), ids[nearest], distances[nearest])
        )
    return build_top_k_lists(block, *map(np.concatenate, zip(*hits, strict=True)), k)
