"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fenceline.llm import components, families, lookups, lsh_forest, queries
from fenceline.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from fenceline.llm.shingles import find_similar_pairs
from fenceline.operators import joins
from fenceline.runtime.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import assert_same_rows, make_df, collect_rows


def reference_connected_components(edges):
    groups = {}
    for src, dst in edges:
        merged = groups.get(src, {src}) | groups.get(dst, {dst})
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_duplicate_groups(rows, width):
    def build_shingles(words):
        return {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
            if words
        }

    shingle_sets = [
        (doc_id, build_shingles(split_words(text))) for doc_id, text in rows
    ]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if shingles and doc_id is not None
        ],
        2,
    )
    similar_size_pairs = (
        (a, b)
        for a, b in pairs
        if 5 * min(len(a[1]), len(b[1])) >= 4 * max(len(a[1]), len(b[1]))
    )
    component_ids = reference_connected_components(
        (a, b)
        for (a, left), (b, right) in similar_size_pairs
        if 5 * len(left & right) >= 4 * len(left | right)
    )
    return [
        (
            doc_id,
            len(shingles),
            component_id := component_ids.get(doc_id, doc_id),
            component_id == doc_id,
        )
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = brute_force_duplicate_groups(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), width=4
    )
    assert_same_rows(collect_rows(queries.near_duplicates(spark, sample_dir)), expected)


def test_large_clusters_chains_and_edge_cases_match_brute_force_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(families, "BLOCK_DOCUMENTS", 64)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 50)
    rng = random.Random(0)
    original = generate_text(rng, 200)
    boilerplate = generate_text(rng, 60)
    chain_words = generate_text(rng, 700).split()
    long_text = generate_text(rng, 90_000)
    threshold_words = generate_text(rng, 104).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[generate_text(rng, 30)] * 100,
        original,
        *(apply_random_edits(rng, original, rng.randint(3, 6)) for _ in range(400)),
        *(
            f"{boilerplate} {generate_text(rng, rng.randint(1, 40))}"
            for _ in range(200)
        ),
        *(" ".join(chain_words[start : start + 104]) for start in range(0, 590, 10)),
        *(
            " ".join(part)
            for part in (threshold_words, threshold_words[:84], threshold_words[21:])
        ),
        long_text,
        apply_random_edits(rng, long_text, 500),
    ]
    doc_ids = rng.sample(range(-(10**15), 10**15), len(texts))
    rows = [
        *zip(doc_ids, texts, strict=True),
        (None, original),
        (None, original),
        (7, "twice"),
        (7, "twice"),
        (7, "one"),
    ]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, [(*row, "x") for row in rows], family="string")
    )
    assert_same_rows(
        collect_rows(groups_df), brute_force_duplicate_groups(rows, width=5)
    )


def test_pages_sharing_only_boilerplate_are_not_compared_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(families, "BLOCK_DOCUMENTS", 20)
    rng = random.Random(0)
    boilerplate = generate_text(rng, 100)
    texts = [
        f"{boilerplate} {generate_text(rng, 20, vocabulary=10**9)}" for _ in range(400)
    ]
    rows = enumerate([*texts, *(f"{text} more" for text in texts[:3])])
    members_df = make_documents_df(spark, rows).selectExpr(
        "doc_id", "binary(text) AS text", "0L AS family", "doc_id % 100 AS votes"
    )
    with Scratch(spark) as scratch:
        edges = collect_rows(
            families.find_verified_edges(scratch.store(members_df), 5, 80, scratch)
        )
    assert {(src, dst) for src, dst in edges if src != dst} == {
        (400, 0),
        (401, 1),
        (402, 2),
    }
    assert len(edges) < 2 * len(texts)


@pytest.fixture
def many_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.mark.usefixtures("many_partitions")
def test_finds_short_near_duplicates_among_longer_documents_with_same_passage(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 50)
    rng = random.Random(0)
    passages = [generate_text(rng, 200, vocabulary=10**9) for _ in range(4)]
    texts = [
        f"{passage} {generate_text(rng, suffix_length, vocabulary=10**9)}"
        for passage in passages
        for suffix_length in [15, 15, *[100] * 798]
    ]
    duplicates_df = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts))
    ).filter("NOT kept")
    assert_same_rows(
        collect_rows(duplicates_df, "doc_id", "component_id"),
        [(1, 0), (801, 800), (1601, 1600), (2401, 2400)],
    )


def test_distant_leaves_in_dense_lsh_region_are_candidates(spark):
    # Synthetic signatures, as if every hash came from a shared passage. Only doc 100 is close to doc 200 in size.
    shingle_counts = dict.fromkeys(range(300), 326) | {0: 196, 100: 201, 200: 249}
    signatures_df = make_df(
        spark, list(shingle_counts.items()), doc_id="bigint", n_shingles="bigint"
    )
    signatures_df = signatures_df.selectExpr(
        "*", f"binary(repeat('ab', {lsh_forest.NUM_HASHES})) AS signature"
    )
    component_ids = reference_connected_components(
        set(
            collect_rows(
                lsh_forest.find_candidate_edges(signatures_df, 0.8), "src", "dst"
            )
        )
    )
    assert component_ids.get(200) == component_ids[100]


def test_lsh_root_spanning_multiple_batches_stays_connected(monkeypatch):
    monkeypatch.setattr(lsh_forest, "LEAVES_PER_STEP", 40)
    signature = bytes(2 * lsh_forest.NUM_HASHES)
    signature_batch = pa.record_batch(
        {"doc_id": range(41), "n_shingles": [100] * 41, "signature": [signature] * 41}
    )
    leaves = next(lsh_forest._build_leaves([signature_batch]))
    edges = pa.Table.from_batches(
        lsh_forest._link_neighbours(0.8, [leaves[:40], leaves[40:]])
    ).to_pydict()
    assert reference_connected_components(
        zip(edges["src"], edges["dst"], strict=True)
    ) == dict.fromkeys(range(41), 0)


def test_cluster_splitting_keeps_pairs_at_threshold_and_drops_partial_overlaps(
    spark, monkeypatch
):
    monkeypatch.setattr(families, "BLOCK_DOCUMENTS", 20)
    rng = random.Random(0)
    passage = generate_text(rng, 84, vocabulary=10**9)
    texts = [
        f"{passage} {generate_text(rng, suffix_length, vocabulary=10**9)}"
        for suffix_length in [0, 20, 21, *[60] * 97]
    ]
    rows = enumerate([*texts, f"{texts[50]} more", f"{texts[51]} more"])
    members_df = make_documents_df(spark, rows).selectExpr(
        "doc_id", "binary(text) AS text", "0L AS family", "0L AS votes"
    )
    with Scratch(spark) as scratch:
        cluster_assignments = collect_rows(
            families.split_large_clusters(scratch.store(members_df), 5, 80, scratch),
            "doc_id",
            "family",
        )
    assert_same_rows(
        cluster_assignments, [(0, 0), (1, 0), (50, 50), (100, 50), (51, 51), (101, 51)]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(random.Random(1), 100)
    expected = [
        (1, text, "a", None),
        (3, "other", "c", "r"),
        (4, None, None, "r"),
        (5, "", "e", "r"),
        (None, "x", "f", "r"),
    ]
    duplicates = [(2, f"{text.upper()} more", "b", "r"), expected[1], expected[4]]
    assert_same_rows(
        collect_rows(
            drop_near_duplicates(
                make_documents_df(
                    spark, expected + duplicates, kept="string", row="string"
                )
            )
        ),
        expected,
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("count", [1, 5, 150])
def test_similar_pairs_counts_common_and_rare_shingles(count):
    rng = random.Random(count)
    rare_shingles_per_doc = (
        [100 * (1 + index // 3) + n for n in range(rng.randrange(9))]
        for index in range(count)
    )
    shingle_sets = [
        {*rng.sample(range(12), 10), *rare_shingles}
        for rare_shingles in rare_shingles_per_doc
    ]
    pairs = combinations(range(count), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert (
        list(
            zip(
                *find_similar_pairs(
                    [
                        np.array(sorted(shingles), np.uint64)
                        for shingles in shingle_sets
                    ],
                    80,
                ),
                strict=True,
            )
        )
        == expected
    )


def test_merges_connected_components_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_BLOCK", 20)
    edges = [
        *((n, n + 1) for n in range(12)),
        *((n, 130) for n in range(100, 160)),
        (-5, 500),
    ]
    with Scratch(spark) as scratch:
        components_df = components.find_connected_components(
            make_df(spark, edges, src="bigint", dst="bigint"), scratch
        )
        assert dict(collect_rows(components_df)) == reference_connected_components(
            edges
        )
