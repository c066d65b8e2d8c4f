"""Test graph algorithms against brute-force references on graphs with long chains, cycles and hubs."""

import random
from itertools import pairwise

import numpy as np
import pytest

from fenceline.operators import graph, joins
from fenceline.threats.queries import internal_host_rank
from tests.support import make_df, collect_rows, collect_sorted_rows


def make_mixed_graph_edges():
    rng = random.Random(0)
    chain = list(pairwise(range(1000, 1400)))
    hub = [(spoke, 2000) for spoke in range(2001, 2300)] + [(2000, 2001)]
    cycle = [(3000, 3001), (3001, 3002), (3002, 3000)]
    return sorted(
        {*chain, *hub, *cycle, *(tuple(rng.sample(range(200), 2)) for _ in range(120))}
    )


def reference_page_rank(edges):
    nodes = {
        node: index
        for index, node in enumerate({node for edge in edges for node in edge})
    }
    adjacency = np.zeros((len(nodes), len(nodes)))
    for src, dst in edges:
        adjacency[nodes[dst], nodes[src]] = 1
    in_degree = adjacency.sum(axis=1)
    out_degree = adjacency.sum(axis=0)
    adjacency[:, out_degree == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(nodes), 0.15),
    )
    return sorted(
        (node, in_degree[n], out_degree[n], pytest.approx(scores[n], rel=0.01))
        for node, n in nodes.items()
    )


def test_connected_components_match_set_union_reference(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 100)
    edges, expected = make_mixed_graph_edges(), {}
    for src, dst in edges:
        merged = expected.get(src, frozenset([src])) | expected.get(
            dst, frozenset([dst])
        )
        expected.update(dict.fromkeys(merged, merged))
    actual = {}
    for node, component in collect_rows(
        graph.connected_components(make_df(spark, edges, src="bigint", dst="bigint"))
    ):
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )


def test_page_rank_matches_linear_system_solution(spark):
    edges = make_mixed_graph_edges()
    assert collect_sorted_rows(
        graph.page_rank(make_df(spark, edges, src="bigint", dst="bigint"))
    ) == reference_page_rank(edges)


def test_page_rank_converges_on_hub_with_long_chain(spark):
    edges = [(spoke, 0) for spoke in range(100, 1100)] + list(pairwise(range(50)))
    assert collect_sorted_rows(
        graph.page_rank(make_df(spark, edges, src="bigint", dst="bigint"))
    ) == reference_page_rank(edges)


def test_host_rank_is_empty_without_flows(spark, empty_dir):
    assert internal_host_rank(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("min_hot_rows", [joins.MIN_HOT_ROWS, 3])
def test_earliest_arrivals_respect_time_order_without_hop_limit(
    spark, monkeypatch, min_hot_rows
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", min_hot_rows)
    long_path = [(node, node + 1, node // 2) for node in range(13)]
    late_shortcut = (0, 13, 50)
    too_early = (5, 20, 1)
    only_via_long_path = (13, 21, 7)
    back_edge = (3, 0, 9)
    edges = [
        *long_path,
        late_shortcut,
        too_early,
        only_via_long_path,
        back_edge,
        (9, 22, 30),
        (4, 22, 30),
    ]
    arrivals_df = graph.earliest_arrivals(
        make_df(spark, edges, src="int", dst="int", second="bigint"),
        make_df(spark, [(0,), (99,)], node="int"),
    )
    assert collect_sorted_rows(arrivals_df) == [
        (dst, second, src) for src, dst, second in long_path
    ] + [(21, 7, 13), (22, 30, 4)]
