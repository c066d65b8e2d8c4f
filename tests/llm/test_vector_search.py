"""Tests for exact and approximate vector search against a brute-force baseline."""

import math

import numpy as np
import pytest

from fenceline.llm import exact_search, queries
from fenceline.llm.exact_search import find_top_inner_products
from fenceline.llm.nearest_neighbours import build_index, measure_recall, search_index
from fenceline.llm.pruned_graph import NO_NODE, beam_search, build_graph, robust_prune
from tests.llm.corpus import read_stored_rows
from tests.support import assert_same_rows, collect_rows, collect_sorted_rows

INVALID_VECTOR_ROWS = [
    (900, None),
    (901, [None, 1.0]),
    (902, [math.nan, 1.0]),
    (903, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]


def make_vectors_df(spark, rows):
    """Build a vectors DataFrame with an extra `shard` column whose name collides with one the searches use."""
    return spark.createDataFrame(
        [(*row, "x") for row in rows],
        "vec_id bigint, embedding array<double>, shard string",
    )


def brute_force_top_k(cost_fn, query_rows, rows, k):
    ranked = (
        (
            query_id,
            sorted(
                (cost_fn(query, vector), vec_id)
                for vec_id, vector in rows
                if vec_id != query_id
            ),
        )
        for query_id, query in query_rows
    )
    return [
        (query_id, rank, vec_id, cost)
        for query_id, hits in ranked
        for rank, (cost, vec_id) in enumerate(hits[:k], start=1)
    ]


def top_k_by_inner_product(query_rows, rows, k):
    def negative_quantized_dot(query, vector):
        return -sum(
            math.floor(64 * x) * math.floor(64 * y)
            for x, y in zip(query, vector, strict=False)
        )

    return [
        (*hit, -cost)
        for *hit, cost in brute_force_top_k(negative_quantized_dot, query_rows, rows, k)
    ]


def assert_high_recall(actual, query_rows, rows, k):
    expected = brute_force_top_k(math.dist, query_rows, rows, k)
    vectors_by_id = dict(rows)
    assert [hit[:2] for hit in actual] == [hit[:2] for hit in expected]
    assert actual == sorted(actual, key=lambda hit: (hit[0], hit[3], hit[2]))
    assert [hit[3] for hit in actual] == pytest.approx(
        [math.dist(vectors_by_id[hit[0]], vectors_by_id[hit[2]]) for hit in actual]
    )
    assert len(
        {hit[::2] for hit in actual} & {hit[::2] for hit in expected}
    ) >= 0.95 * len(expected)


def test_exact_search_matches_brute_force_on_sample(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding")
    expected = top_k_by_inner_product(
        [row for row in rows if row[0] % 20 == 0], rows, 20
    )
    assert_same_rows(
        collect_rows(queries.exact_top_matches(spark, sample_dir)), expected
    )


def test_two_level_merge_tree_handles_ties_and_edge_case_vectors(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "SHARD_ROWS", 10)
    monkeypatch.setattr(exact_search, "BLOCK_QUERIES", 15)
    rows = list(
        enumerate(
            np.random.default_rng(0).choice([-0.51, 0.0, 0.3], (200, 2)).tolist(),
            start=-5,
        )
    )
    rows += [
        (300, [2e7 + 0.02, 3e7]),
        (301, [2e7 + 0.05, 1e7]),
        (302, [0.9]),
        (303, []),
        (304, [0.1, 0.2, 5.0]),
    ]
    query_rows = rows[::10] + rows[-4:]
    hits_df = find_top_inner_products(
        make_vectors_df(spark, query_rows + INVALID_VECTOR_ROWS),
        make_vectors_df(spark, rows + rows[:9] + INVALID_VECTOR_ROWS),
        k=4,
    )
    assert_same_rows(collect_rows(hits_df), top_k_by_inner_product(query_rows, rows, 4))


def test_saturates_scores_on_overflow_and_returns_all_candidates_for_large_k(spark):
    vectors_df = make_vectors_df(spark, [(1, [1e30]), (2, [1e30]), (3, [-1e30])])
    hits_df = find_top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df, k=20)
    assert collect_sorted_rows(hits_df) == [(1, 1, 2, 2**63 - 1), (1, 2, 3, 1 - 2**63)]


def test_approximate_search_has_high_recall_on_sample(spark, large_sample_dir):
    rows = read_stored_rows(large_sample_dir, "embeddings", "vec_id", "embedding")
    actual = collect_sorted_rows(
        queries.approximate_neighbours(spark, large_sample_dir)
    )
    assert_high_recall(actual, [row for row in rows if row[0] % 100 == 0], rows, 10)


def test_recall_stays_high_with_duplicate_vectors_and_dense_cluster(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4500, 24))
    points[::3], points[1::3] = points[0], points[1] + rng.normal(
        scale=0.01, size=(1500, 24)
    )
    rows = list(enumerate(points.tolist()))
    index_df = build_index(make_vectors_df(spark, rows), shard_rows=2000)
    assert sorted(
        vec_id for (ids,) in collect_rows(index_df, "vec_ids") for vec_id in ids
    ) == list(range(4500))
    assert_high_recall(
        collect_sorted_rows(
            search_index(index_df, make_vectors_df(spark, rows[::100]), k=10)
        ),
        rows[::100],
        rows,
        10,
    )


def test_ignores_invalid_vectors_and_returns_all_neighbours_for_large_k(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (4, [1.0]),
        (5, [0.0, -0.0]),
        *INVALID_VECTOR_ROWS,
    ]
    vectors_df = make_vectors_df(spark, rows)
    hits_df = search_index(
        build_index(vectors_df), vectors_df.filter("vec_id = 1 OR vec_id > 4"), k=10
    )
    assert collect_sorted_rows(hits_df) == [
        (1, 1, 4, 0.0),
        (1, 2, 2, 2.0),
        (1, 3, 3, 2.0),
    ]
    assert (
        measure_recall(
            hits_df.filter("rank != 2"),
            vectors_df,
            vectors_df.filter("vec_id = 1"),
            k=2,
        )
        == 0.5
    )


def test_empty_and_single_vector_inputs_return_no_hits(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(1, [1.0])])
    assert (
        find_top_inner_products(single_df, empty_df, k=3).isEmpty()
        and find_top_inner_products(empty_df, single_df, k=3).isEmpty()
    )
    assert (
        search_index(build_index(empty_df), single_df, k=3).isEmpty()
        and search_index(build_index(single_df), single_df, k=3).isEmpty()
    )


@pytest.mark.parametrize(
    ("relaxation", "kept"), [(1.0, [1, 3, NO_NODE]), (1.2, [1, 3, 4])]
)
def test_pruning_drops_occluded_edges_and_relaxation_keeps_long_range_edge(
    relaxation, kept
):
    collinear_points = np.array([[0.0], [1.0], [2.0], [-3.0], [10.0]])
    assert robust_prune(
        collinear_points,
        np.array([0]),
        np.array([[4, 3, 2, 1, NO_NODE]]),
        3,
        relaxation,
    ).tolist() == [kept]


def test_beam_search_expands_small_fraction_of_nodes():
    points = np.random.default_rng(0).normal(size=(2000, 8))
    beam, expanded = beam_search(
        points, build_graph(points, 16, 24, 1.2), points[:100], 16
    )
    assert beam[:, 0].tolist() == list(range(100))
    assert expanded.shape[1] < 50
