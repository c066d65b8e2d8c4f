"""Exact similarity verification within candidate clusters (`family`), the connected components of candidate pairs.

A cluster too large for one task is first split by prefix filtering, which never separates similar documents.
If it is still too large, it is partitioned into blocks and its most representative member, the *anchor*, is
replicated to each. Members connected to the anchor within their block are resolved, so a large set of near
duplicates takes linear work. The others are flagged `is_straggler`. Most of those have too many unique shingles
to match any document and are pruned; only the rest are compared, in batches (`party`), with every block of the cluster.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fenceline.llm.components import find_local_components, find_connected_components
from fenceline.llm.lookups import join_skewed_lookup, broadcast_if_small
from fenceline.llm.prefix_filter import find_shared_prefix_edges
from fenceline.llm.shingles import shingle_set, find_similar_pairs
from fenceline.llm.tasks import map_groups
from fenceline.llm.words import iter_values
from fenceline.operators.frames import union_all
from fenceline.runtime.scratch import Scratch

BLOCK_BYTES = 3 * 2**20
BLOCK_DOCUMENTS = 512

_VERIFIED_EDGES_SCHEMA = pa.schema(
    {"src": pa.int64(), "dst": pa.int64(), "is_straggler": pa.bool_()}
)
_POSTINGS_SCHEMA = pa.schema(
    dict.fromkeys(("family", "shingle", "member", "size"), pa.int64())
)


def split_large_clusters(
    members: DataFrame, shingle_words: int, min_percent: int, scratch: Scratch
) -> DataFrame:
    """Split oversized clusters in `members`, keeping similar documents together and dropping resulting singletons."""
    large = _find_large_clusters(members, scratch)
    if large.isEmpty():
        return members
    partitioned = _assign_blocks(members, large)
    multi_block = partitioned.filter("blocks > 1")
    subclusters = find_connected_components(
        find_shared_prefix_edges(multi_block, shingle_words, min_percent, scratch),
        scratch,
    )
    reassigned = multi_block.drop("family").join(
        broadcast_if_small(subclusters.toDF("doc_id", "family")), "doc_id"
    )
    return scratch.store(
        union_all(
            df.select(members.columns)
            for df in (partitioned.filter("blocks = 1"), reassigned)
        )
    )


def find_verified_edges(
    members: DataFrame, shingle_words: int, min_percent: int, scratch: Scratch
) -> DataFrame:
    """Return edges (`src`, `dst`) with the same connected components as each cluster's exact similarity graph.

    `members` is a materialized table of distinct `doc_id` and `text`, with `family` and `votes` (used to pick anchors).
    """
    verify = partial(_verify_block, shingle_words, min_percent)
    partitioned = _assign_blocks(
        members, _find_large_clusters(members, scratch)
    ).withColumn("is_anchor", lit(False))
    multi_block = partitioned.filter("blocks > 1")
    anchors = (
        multi_block.groupBy("family", "blocks")
        .agg(F.max(struct("votes", "doc_id", "text")).alias("anchor"))
        .select(
            "family",
            "anchor.*",
            lit(True).alias("is_anchor"),
            _explode_partition_ids("blocks").alias("block"),
        )
    )
    local_edges = scratch.store(
        map_groups(
            union_all([partitioned, anchors]),
            ["family", "block"],
            verify,
            _VERIFIED_EDGES_SCHEMA,
        )
    )
    unresolved_ids = local_edges.filter("is_straggler").selectExpr("src AS doc_id")
    if unresolved_ids.isEmpty():
        return local_edges.select("src", "dst")

    candidates = multi_block.join(
        broadcast_if_small(
            _prune_by_unique_shingles(multi_block, shingle_words, min_percent, scratch)
        ),
        "member",
        "left_semi",
    )
    unresolved = candidates.join(
        broadcast_if_small(unresolved_ids), "doc_id", "left_semi"
    )
    batch_counts = scratch.store(_compute_partition_counts(unresolved, "parties"))
    probes = join_skewed_lookup(
        unresolved, batch_counts, "family", ["member"]
    ).withColumn("block", _explode_partition_ids("blocks"))
    targets = join_skewed_lookup(
        candidates, batch_counts, "family", ["member"]
    ).withColumn("party", _explode_partition_ids("parties"))
    cross_block_docs = targets.unionByName(
        probes.withColumn("party", pmod("member", "parties"))
    )
    cross_block_edges = map_groups(
        cross_block_docs, ["family", "party", "block"], verify, _VERIFIED_EDGES_SCHEMA
    )
    return local_edges.union(cross_block_edges).select("src", "dst")


def _find_large_clusters(members: DataFrame, scratch: Scratch) -> DataFrame:
    return scratch.store(
        _compute_partition_counts(members, "blocks").filter("blocks > 1")
    )


def _assign_blocks(members: DataFrame, large: DataFrame) -> DataFrame:
    """Hash each document to a `member` id and assign it a `block` out of its cluster's `blocks`."""
    return (
        join_skewed_lookup(members, large, "family", ["doc_id"], "left")
        .fillna({"blocks": 1})
        .withColumn("member", xxhash64("doc_id", "text"))
        .withColumn("block", pmod("member", "blocks"))
    )


def _compute_partition_counts(members: DataFrame, name: str) -> DataFrame:
    block_fraction = greatest(
        least(length("text") / BLOCK_BYTES, lit(0.5)), lit(1 / BLOCK_DOCUMENTS)
    )
    return members.groupBy("family").agg(
        ceil(F.sum(block_fraction)).alias(name), count("*").alias("count")
    )


def _explode_partition_ids(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _prune_by_unique_shingles(
    members: DataFrame, shingle_words: int, min_percent: int, scratch: Scratch
) -> DataFrame:
    """Return each `member` whose upper bound on Jaccard similarity reaches `min_percent`.

    `private` counts the shingles unique to a member, which cannot be in its intersection with another member.
    The union contains those shingles plus the other member's set, which is at least as large as the cluster's
    smallest set and has unique shingles of its own.
    """
    postings = map_groups(
        members,
        ["family", "block"],
        partial(_build_postings, shingle_words),
        _POSTINGS_SCHEMA,
    )
    sizes = scratch.store(
        postings.groupBy("family", "shingle")
        .agg(
            count("*").alias("blocks"),
            F.max("member").alias("member"),
            F.max("size").alias("size"),
        )
        .filter("blocks = 1 AND member IS NOT NULL")
        .groupBy("family", "member", "size")
        .agg((count("*") - 1).alias("private"))
    )
    aggs = (
        F.min("size").alias("least_size"),
        F.min("private").alias("least_private"),
        count("*").alias("count"),
    )
    with_bounds = join_skewed_lookup(
        sizes, scratch.store(sizes.groupBy("family").agg(*aggs)), "family", ["member"]
    )
    max_intersection = col("size") - col("private")
    min_union = col("private") + greatest(
        "least_size", max_intersection + col("least_private")
    )
    return scratch.store(
        with_bounds.filter(100 * max_intersection >= min_percent * min_union).select(
            "member"
        )
    )


def _build_postings(shingle_words: int, block: pa.Table) -> pa.Table:
    """Return one row per distinct shingle in a block, with its `member` (null if shared) and that member's set size.

    Each member id is added as an extra unique shingle so that every member appears in the output.
    """
    members = block["member"].to_numpy()
    sets = [
        shingle_set(text, shingle_words).view(np.int64)
        for text in iter_values(block["text"])
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    row_idx = np.arange(len(sets))
    shingles, first_idx, counts = np.unique(
        np.concatenate([*sets, members]), return_index=True, return_counts=True
    )
    member_idx = np.append(np.repeat(row_idx, sizes), row_idx)[first_idx]
    cluster_ids = np.full(len(shingles), block["family"][0].as_py())
    return pa.table(
        [
            cluster_ids,
            shingles,
            pa.array(members[member_idx], mask=counts > 1),
            sizes[member_idx],
        ],
        schema=_POSTINGS_SCHEMA,
    )


def _verify_block(shingle_words: int, min_percent: int, block: pa.Table) -> pa.Table:
    """Link each document to the smallest id in its connected component within the block."""
    ids = block["doc_id"].to_numpy()
    sets = [shingle_set(text, shingle_words) for text in iter_values(block["text"])]
    left_idx, right_idx = find_similar_pairs(sets, min_percent)
    nodes, roots = find_local_components(
        np.append(ids, ids[left_idx]), np.append(ids, ids[right_idx])
    )
    anchor_roots = roots[np.searchsorted(nodes, ids[block["is_anchor"].to_numpy()])]
    is_unresolved = (
        roots != anchor_roots[0] if len(anchor_roots) else np.zeros(len(nodes), bool)
    )
    return pa.table([nodes, roots, is_unresolved], schema=_VERIFIED_EDGES_SCHEMA)
