"""Test the language model's counts, probability normalization, sampler and held-out gain over the baseline."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fenceline.llm import parcels, pitman_yor, queries, seating, tasks
from fenceline.llm.parcels import unpack_columns, pack, unpack
from fenceline.llm.perplexity import score_documents
from fenceline.llm.pitman_yor import fit_language_model
from fenceline.llm.token_blocks import END, pair_keys
from fenceline.llm.words import hash_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def tokenize(text):
    return [*split_words(text), None]


def reference_unigram_scores(rows, train_rows):
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), math.fsum(
            math.log10((count + 0.5) / total) for count in token_counts
        )


def build_reference_predictor(model):
    """Return a function computing the textbook Pitman-Yor P(word | context) from the model's stored counts.

    None represents the end-of-document token.
    """
    summary = model.summary

    def collect_by_key(df, *columns):
        keys, *values = unpack_columns(df.toArrow(), "keys", *columns)
        return dict(
            zip(
                keys.tolist(),
                zip(*(array.T for array in values), strict=True),
                strict=True,
            )
        )

    bigram_stats = collect_by_key(model.pairs, "counts", "tables")
    word_stats = collect_by_key(
        model.words, "counts", "context_tables", "dish_tables", "parent_tables"
    )
    strengths, total_customers, total_tables = np.array(summary.samples).T

    def predict_probability(context, word):
        context_hash, word_hash = (
            END if token is None else hash_words(token.encode())
            for token in (context, word)
        )
        customers, tables = bigram_stats.get(
            pair_keys(context_hash, word_hash).item(), (0, 0)
        )
        context_customers, context_tables, *_ = word_stats.get(
            context_hash.item(), (0, 0)
        )
        *_, parent_customers, parent_tables = word_stats.get(word_hash.item(), (0, 0))
        base_mass = (1 + summary.parent_discount * total_tables) / (summary.words + 1)
        parent_prob = (
            parent_customers - summary.parent_discount * parent_tables + base_mass
        ) / (1 + total_customers)
        discounted_count = customers - summary.discount * tables / len(strengths)
        return np.mean(
            discounted_count
            + (strengths.mean() + summary.discount * context_tables) * parent_prob
        ) / (strengths.mean() + context_customers)

    return predict_probability


def exact_table_count_distribution(customers, rate, discount):
    """Compute the Chinese restaurant process table-count distribution by adding one customer at a time."""
    log_weights = np.zeros(1)
    for num_seated in range(1, customers):
        existing_table_log_weights = log_weights + np.log(
            num_seated - discount * np.arange(1, num_seated + 1)
        )
        log_weights = np.logaddexp(
            np.append(existing_table_log_weights, -np.inf),
            np.append(-np.inf, log_weights + np.log(rate)),
        )
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


def test_sample_counts_are_exact_and_held_out_score_beats_baseline(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 5 != 1]
    scores_df = queries.language_model_scores(spark, sample_dir)
    assert_same_rows(
        collect_rows(scores_df, "doc_id", "n_tokens", "n_known", "base_score"),
        list(reference_unigram_scores(rows, train_rows)),
    )
    assert set(collect_rows(scores_df, "train_tokens")) == {
        (sum(len(tokenize(text)) for _, text in train_rows),)
    }
    held_out = scores_df.where("held_out").toPandas()
    assert len(held_out) == len(rows) - len(train_rows)
    assert (
        held_out.score.sum() - held_out.base_score.sum()
    ) / held_out.n_tokens.sum() > 0.2


def test_sharded_model_scores_edge_cases_with_normalized_probabilities(
    spark, monkeypatch
):
    monkeypatch.setattr(pitman_yor, "BLOCK_TOKENS", 500)
    monkeypatch.setattr(pitman_yor, "TEXT_BYTES_PER_PAIR_SHARD", 40_000)
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        "very common " * 30_000,
        *(generate_text(rng, 30, vocabulary=60) for _ in range(100)),
    ]
    train_rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    model = fit_language_model(
        make_documents_df(spark, train_rows), burn_in=1, samples=2
    )
    assert (model.summary.pair_shards, model.summary.word_shards) == (10, 3)

    predict_probability = build_reference_predictor(model)
    vocabulary = {token for _, text in train_rows for token in tokenize(text)}
    for context in (None, "very", "b", "nul", "unheard"):
        assert sum(
            predict_probability(context, word) for word in [*vocabulary, "unheard"]
        ) == pytest.approx(1)

    def log_probability(text):
        bigram_counts = Counter(
            zip([None, *split_words(text)], tokenize(text), strict=True)
        )
        return math.fsum(
            count * math.log10(predict_probability(*bigram))
            for bigram, count in bigram_counts.items()
        )

    rows = [*train_rows, (-1, "very unheard words common")]
    expected = [
        (*baseline, log_probability(text))
        for baseline, (_, text) in zip(
            reference_unigram_scores(rows, train_rows), rows, strict=True
        )
    ]
    scores_df = score_documents(
        make_documents_df(spark, [(*row, "x") for row in rows], score="string"), model
    )
    assert_same_rows(collect_rows(scores_df.drop("perplexity")), expected)


def test_sweeps_aggregate_table_counts_per_word_without_shuffling_hashes(
    spark, monkeypatch
):
    monkeypatch.setattr(pitman_yor, "TEXT_BYTES_PER_PAIR_SHARD", 1000)
    shuffle_inputs = []

    def spy_map_paired_groups(left_df, right_df, *args):
        shuffle_inputs.append([df.toArrow().to_pylist() for df in (left_df, right_df)])
        return tasks.map_paired_groups(left_df, right_df, *args)

    monkeypatch.setattr(pitman_yor, "map_paired_groups", spy_map_paired_groups)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:6],
        generate_text(random.Random(0), 1500, vocabulary=40),
    ]
    model = fit_language_model(
        make_documents_df(
            spark, [(n % 3 or None, text) for n, text in enumerate(texts)]
        ),
        1,
        1,
    )
    assert model.summary.word_shards > 1

    # The first four calls cover two sweeps of two phases each.
    shuffled_values = [
        value
        for sides in shuffle_inputs[:4]
        for rows in sides
        for row in rows
        for value in row.values()
    ]
    assert not any(
        unpack(value).dtype == np.uint64
        for value in shuffled_values
        if isinstance(value, bytes)
    )

    table_counts = dict(
        zip(
            *(
                array.tolist()
                for array in unpack_columns(model.pairs.toArrow(), "keys", "tables")
            ),
            strict=True,
        )
    )
    token_hashes = np.concatenate(
        [part for text in texts for part in (hash_words((text or "").encode()), END)]
    )
    context_hashes = np.roll(token_hashes, 1)
    for column, word_hashes in (
        ("context_tables", context_hashes),
        ("dish_tables", token_hashes),
    ):
        expected = Counter()
        for bigram_key, word_hash in set(
            zip(
                pair_keys(context_hashes, token_hashes).tolist(),
                word_hashes.tolist(),
                strict=True,
            )
        ):
            expected[word_hash] += table_counts[bigram_key]
        keys, (actual,) = unpack_columns(model.words.toArrow(), "keys", column)
        assert dict(zip(keys.tolist(), actual.tolist(), strict=True)) == expected


def test_respond_by_index_returns_values_for_each_sender():
    requests = pa.table({"sender": [2, 5], "shard": [0, 0], "size": [2, 1]})
    responses = parcels.respond_by_index(
        requests, np.uint32([0, 2, 1]), rates=np.array([10, 11, 12])
    )
    assert [(row["sender"], row["rates"].tolist()) for row in responses] == [
        (2, [10, 12]),
        (5, [11]),
    ]


def test_fit_and_score_handle_empty_input(spark):
    model = fit_language_model(make_documents_df(spark, []), burn_in=1, samples=1)
    assert collect_rows(
        score_documents(make_documents_df(spark, [(1, "all new")]), model)
    ) == [(1, 3, 0, 0.0, 0.0, 1.0)]
    assert score_documents(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("customers", "rate"), [(2, 0.3), (7, 2.0), (200, 0.01), (256, 40.0)]
)
def test_sampled_table_counts_match_exact_distribution(customers, rate):
    samples = seating.sample_table_counts(
        np.full(20_000, customers),
        np.full(20_000, rate),
        0.75,
        np.random.default_rng(0),
    )
    frequencies = np.bincount(samples, minlength=customers + 1)[1:] / len(samples)
    assert frequencies == pytest.approx(
        exact_table_count_distribution(customers, rate, 0.75), abs=0.012
    )


@pytest.mark.parametrize("discount", [0.2, 0.85])
@pytest.mark.parametrize("rate", [1e-9, 0.5, 20.0, 400.0, 1e5])
def test_sampler_approximates_exact_mean_and_std_for_large_counts(rate, discount):
    samples = seating.sample_table_counts(
        np.full(5000, 1000), np.full(5000, rate), discount, np.random.default_rng(0)
    )
    probabilities = exact_table_count_distribution(1000, rate, discount)
    table_counts = np.arange(1, 1001)
    mean = probabilities @ table_counts
    assert samples.mean() == pytest.approx(mean, rel=0.06)
    assert samples.std() == pytest.approx(
        np.sqrt(probabilities @ (table_counts - mean) ** 2), rel=0.15, abs=0.1
    )


def test_recovers_strength_parameter_from_simulated_data():
    rng = np.random.default_rng(0)
    table_counts = np.zeros(3000, np.int64)
    for num_seated in range(100):
        table_counts += rng.random(len(table_counts)) < (10 + 0.5 * table_counts) / (
            10 + num_seated
        )
    log_likelihoods = seating.compute_strength_log_likelihoods(
        np.full(len(table_counts), 100), table_counts, 0.5
    )
    assert seating.STRENGTH_GRID[np.argmax(log_likelihoods)] == pytest.approx(10)


@pytest.mark.parametrize(
    "values",
    [
        np.uint64([]),
        np.uint64([2**63, 1, 2**63]),
        np.arange(-6, 6).reshape(4, 3).T,
        np.float32([0.1, 1e30]),
    ],
)
def test_pack_unpack_round_trip(values):
    np.testing.assert_array_equal(unpack(pack(values)), values, strict=True)
