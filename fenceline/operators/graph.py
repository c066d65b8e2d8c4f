"""Graph algorithms over an edge table (`src`, `dst`).

Each iteration sends node values along the edges and aggregates the incoming messages, which takes
one shuffle. Partial aggregation handles nodes with a high in-degree, and nodes with a high
out-degree are salted. Every node has a self-loop that carries its value into the next iteration.
Several iterations run as one job, whose result is checkpointed to shared storage, so losing an
executor costs at most those iterations. There is no iteration limit; each algorithm runs to
convergence.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, min_by, struct

from fenceline.operators.frames import union_all
from fenceline.operators.joins import find_hot_keys, salted_join
from fenceline.runtime.scratch import Scratch

_MERGE_RADIUS = 6
_HOPS_PER_JOB = 6
_RANK_TERMS_PER_JOB = 19
_MIN_EPOCH_SECOND = -(2**63)


class _MaterializedEdges:
    """An edge table materialized for repeated joins to node values on `src`."""

    def __init__(self, edges: DataFrame, scratch: Scratch):
        self.rows = scratch.store(edges)
        self._hubs = find_hot_keys(self.rows.groupBy("src").count(), ["src"])

    def leaving(self, nodes: DataFrame) -> DataFrame:
        """Join each edge to the row of its source `node`."""
        return salted_join(
            self.rows,
            nodes.withColumnRenamed("node", "src"),
            ["src"],
            self._hubs,
            self.rows.columns,
        )

    def propagate(
        self,
        nodes: DataFrame,
        agg_exprs: Sequence[str],
        iterations: int,
        edge_filter: str = "true",
    ) -> DataFrame:
        """On each iteration, replace the node columns with the SQL `agg_exprs` over incoming edges."""
        node = F.expr("dst AS node")
        aggregates = [F.expr(expr) for expr in agg_exprs]
        for _ in range(iterations):
            nodes = (
                self.leaving(nodes).filter(edge_filter).groupBy(node).agg(*aggregates)
            )
        return nodes


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each bigint `node` in `edges` with its `component`, ignoring edge direction.

    A component is identified by one of its nodes. Each round merges every node into the node with
    the lowest random priority within a few hops, and the next round runs on the contracted graph.
    This shrinks even a path by a constant factor, so the number of rounds is logarithmic
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    scratch, merges = Scratch(edges.sparkSession), []
    graph = _MaterializedEdges(_to_undirected(edges), scratch)
    while not (merges and graph.rows.isEmpty()):
        singletons = graph.rows.filter("src = dst").toDF("node", "leader")
        leader_expr = f"min_by(leader, xxhash64({len(merges)}, leader)) AS leader"
        merges.append(
            scratch.store(graph.propagate(singletons, [leader_expr], _MERGE_RADIUS))
        )
        graph = _MaterializedEdges(
            _to_undirected(_contract_edges(graph, merges[-1])), scratch
        )
    return reduce(_compose_merges, reversed(merges)).withColumnRenamed(
        "leader", "component"
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(4, src, dst, dst, src, src, src, dst, dst) AS (src, dst)"
    ).distinct()


def _contract_edges(edges: _MaterializedEdges, leaders: DataFrame) -> DataFrame:
    leader_edges = (
        edges.leaving(leaders)
        .filter("src < dst")
        .selectExpr("leader AS src", "dst AS node")
        .distinct()
    )
    return (
        leader_edges.join(leaders, "node")
        .selectExpr("src", "leader AS dst")
        .filter("src != dst")
    )


def _compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(earlier.groupBy("leader").count(), ["leader"])
    joined = salted_join(
        earlier,
        later.toDF("leader", "next_leader"),
        ["leader"],
        hot_keys,
        ["node"],
        "left",
    )
    return joined.select("node", coalesce("next_leader", "leader").alias("leader"))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute each `node`'s `in_links`, `out_links` and PageRank `score`, scaled to a mean of 1.

    Duplicate edges count once. A dangling node distributes its score over all nodes, as a random
    jump does, so the scores are proportional to the solution of `y = 1 + damping * inflow(y)` and
    no iteration needs a global sum.

    Each iteration adds one term of the series for `y`, and each job adds the same number of terms.
    If a job increases no score by more than r times its value after the first job, then every
    score had a relative error of at most r before that job. These bounds multiply, so the product
    of the first and latest r guarantees that the final scores are within the relative `tolerance`.
    """
    scratch = Scratch(edges.sparkSession)
    graph = _MaterializedEdges(
        edges.selectExpr(
            "stack(3, src, dst, src, src, dst, dst) AS (src, dst)"
        ).distinct(),
        scratch,
    )
    agg_exprs = (
        "count_if(src != dst) AS in_links",
        "max(out_links) FILTER (WHERE src = dst) AS out_links",
        f"1 + {damping}D * sum(if(src = dst, 0, score / out_links)) AS score",
    )
    initial_ranks = (
        graph.rows.groupBy("src")
        .count()
        .selectExpr("src AS node", "count - 1 AS out_links", "1D AS score")
    )
    baseline = ranks = scratch.store(
        graph.propagate(initial_ranks, agg_exprs, _RANK_TERMS_PER_JOB - 1)
    )
    increases = []
    while not increases or min(increases[0], 1) * increases[-1] > tolerance / (
        1 + tolerance
    ):
        previous = ranks
        ranks = scratch.store(graph.propagate(ranks, agg_exprs, _RANK_TERMS_PER_JOB))
        increases.append(_max_rank_increase(baseline, previous, ranks))
    mean = ranks.agg(avg("score")).scalar()
    return ranks.withColumn("score", col("score") / mean)


def _max_rank_increase(
    baseline: DataFrame, before: DataFrame, after: DataFrame
) -> float:
    stages = {"base": baseline, "before": before, "after": after}
    scores = union_all(
        ranks.selectExpr("node", f"score AS {stage}") for stage, ranks in stages.items()
    )
    increases = scores.groupBy("node").agg(
        F.expr("(max(after) - max(before)) / max(base) AS rise")
    )
    return increases.agg(F.max("rise")).first()[0] or 0.0


def earliest_arrivals(temporal_edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute each `node`'s earliest arrival time (`reached`) and predecessor (`via`) from any origin.

    `origins` is a table of `node`. Each of the `temporal_edges` exists at a single `second`, and
    times along a path must be non-decreasing. Origins are excluded from the result, and ties are
    broken by the smallest `src`.
    """
    scratch = Scratch(temporal_edges.sparkSession)
    # The added self-loops are identified by a null `second`.
    edges = temporal_edges.selectExpr(
        "stack(3, src, dst, second, src, src, NULL, dst, dst, NULL) AS (src, dst, second)"
    )
    graph = _MaterializedEdges(edges.distinct(), scratch)
    prev_arrival = "min(reached) FILTER (WHERE second IS NULL)"
    agg_exprs = (
        f"least(min(second), {prev_arrival}) AS reached",
        f"nvl(min(second) < {prev_arrival}, {prev_arrival} IS NULL) AS improved",
    )
    edge_filter = "second IS NULL OR (improved AND second >= reached)"

    nodes = origins.selectExpr(
        "node", f"{_MIN_EPOCH_SECOND} AS reached", "true AS improved"
    )
    while not nodes.filter("improved").isEmpty():
        nodes = scratch.store(
            graph.propagate(nodes, agg_exprs, _HOPS_PER_JOB, edge_filter)
        )
    return (
        graph.leaving(nodes)
        .filter("second >= reached")
        .groupBy(F.expr("dst AS node"))
        .agg(
            F.min("second").alias("reached"),
            min_by("src", struct("second", "src")).alias("via"),
        )
        .join(origins, "node", "left_anti")
    )
