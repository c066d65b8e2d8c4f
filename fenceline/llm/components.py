"""Connected components, each labelled with its smallest node id."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, lit, pmod, xxhash64

from fenceline.llm.lookups import join_skewed_lookup
from fenceline.llm.tasks import map_groups, compute_num_partitions
from fenceline.operators.graph import connected_components
from fenceline.runtime.scratch import Scratch

LINKS_PER_BLOCK = 500_000

_LOCAL_COMPONENTS_SCHEMA = pa.schema({"node": pa.int64(), "leader": pa.int64()})


def find_local_components(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find within one task. Return the distinct nodes and the smallest id in each node's component."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def find_connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Return a materialized mapping of each `node` in `links` (`src`, `dst`) to its component's smallest id (`leader`).

    Edges are hash-partitioned evenly into bounded-size blocks, regardless of node degree, and each block is
    contracted to star graphs. Only local roots that share a node across blocks are passed to the iterative
    algorithm, so the first step resolves even a very large cluster of duplicates.
    """
    links = scratch.store(links.select("src", "dst").filter("src != dst").distinct())
    num_blocks = compute_num_partitions(links.count(), LINKS_PER_BLOCK)
    partitioned_edges = links.withColumn(
        "block", pmod(xxhash64("src", "dst"), lit(num_blocks))
    )
    local_roots = scratch.store(
        map_groups(
            partitioned_edges, ["block"], _contract_block, _LOCAL_COMPONENTS_SCHEMA
        )
    )
    return (
        local_roots
        if num_blocks == 1
        else scratch.store(_merge_local_components(local_roots, scratch))
    )


def _contract_block(links: pa.Table) -> pa.Table:
    return pa.table(
        list(find_local_components(links["src"].to_numpy(), links["dst"].to_numpy())),
        schema=_LOCAL_COMPONENTS_SCHEMA,
    )


def _merge_local_components(local_roots: DataFrame, scratch: Scratch) -> DataFrame:
    nodes = scratch.store(
        local_roots.groupBy("node").agg(
            F.min("leader").alias("leader"),
            collect_set("leader").alias("one_per_block"),
        )
    )
    cross_block_edges = nodes.selectExpr(
        "leader AS src", "explode(one_per_block) AS dst"
    ).filter("src != dst")
    root_components = scratch.store(connected_components(cross_block_edges))
    components = root_components.groupBy("component").agg(
        F.min("node").alias("first"), count("*").alias("count")
    )
    global_roots = join_skewed_lookup(
        root_components, scratch.store(components), "component", ["node"]
    )
    node_counts = nodes.groupBy("leader").count()
    root_mapping = scratch.store(
        global_roots.selectExpr("node AS leader", "first").join(node_counts, "leader")
    )
    return join_skewed_lookup(
        nodes, root_mapping, "leader", ["node"], "left"
    ).selectExpr("node", "nvl(first, leader) AS leader")
