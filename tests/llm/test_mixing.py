"""Test that source mixing meets size targets with whole documents, favors higher quality and is deterministic."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import col

from fenceline.llm import queries
from fenceline.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_rows, session_settings


def reference_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([1, 2, 3]),
        )
    )
    targets, remaining_budget = {}, sum(source_sizes.values())
    while capped_sources := [
        source
        for source in weights
        if remaining_budget * weights[source]
        > 3 * source_sizes[source] * sum(weights.values())
    ]:
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets | {
        source: Fraction(remaining_budget * weight, sum(weights.values()))
        for source, weight in weights.items()
    }


def assert_meets_targets(plan, rows):
    expected_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.source, row.size) for row in plan], expected_sizes
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(source_sizes).items():
        source_rows, epochs = rows_by_source[source], target // max(
            1, source_sizes[source]
        )
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert all(
            epochs <= row.copies <= min(3, epochs + 1)
            and row.taken == row.copies * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_sample_sources_meet_targets(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect(), rows)


def test_mix_with_edge_cases_and_skew_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "Z", "", None, "～", "😀", "é"], [60, 2, 10, 15, 1, 5, 7], k=600
    )
    rows = [
        (doc_id, generate_text(rng, rng.randrange(30)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        *((None, text, "Z") for text in EDGE_CASE_TEXTS),
        *[(5, "the same row", "hot")] * 300,
        (700, None, "wordless"),
    ]
    rows.append((701, generate_text(rng, 20_000), "long"))
    docs_df = make_documents_df(
        spark, [(*row, "x") for row in rows], source="string", size="string"
    )
    plan = plan_mix(docs_df, queries.MIX_CONFIG).collect()
    assert_meets_targets(plan, rows)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            collect_rows(plan_mix(docs_df.repartition(5), queries.MIX_CONFIG)), plan
        )


def test_repeats_documents_per_epoch_and_weights_sampling_by_quality(spark):
    qualities = [9.0, 1.0, 9.0, 1.0, None, float("nan")]
    large_source_rows = [
        (doc_id, "word", "large", qualities[doc_id % 6]) for doc_id in range(6000)
    ]
    small_source_rows = [(doc_id, "word", None, 1.0) for doc_id in range(-100, 0)]
    docs_df = make_documents_df(
        spark,
        [*large_source_rows, *small_source_rows, (9000, "word", "unlisted", 1.0)],
        source="string",
        key="double",
    )
    config = MixConfig(
        {"large": 3, None: 1}, budget=1000 / 6101, quality=lambda: col("key")
    )
    mixed_df = mix_documents(docs_df, config)
    assert mixed_df.dtypes == docs_df.dtypes
    sampled_rows = collect_rows(mixed_df, "source", "doc_id", "key")
    assert Counter(source for source, *_ in sampled_rows) == {"large": 750, None: 250}
    assert Counter(Counter(doc_id for _, doc_id, _ in sampled_rows).values()) == {
        1: 750,
        2: 50,
        3: 50,
    }
    quality_counts = Counter(
        quality for source, _, quality in sampled_rows if source == "large"
    )
    assert set(quality_counts) == {9.0, 1.0} and 60 < quality_counts[1.0] < 120


def test_empty_input_returns_empty_mix(spark):
    assert mix_documents(
        make_documents_df(spark, [], source="string"), queries.MIX_CONFIG
    ).isEmpty()
