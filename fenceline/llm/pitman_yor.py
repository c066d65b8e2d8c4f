"""Fit a hierarchical Pitman-Yor bigram model to a full corpus (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose dishes are the words
that follow it. Each table adds a customer to a parent restaurant shared by all contexts, whose base
distribution is uniform over the vocabulary plus one unknown word. The model is not pruned.

Word pairs and words are sharded by hash, so a frequent context is spread over all pair shards.
A Gibbs sweep has two phases (see `seating`): the pair shards resample their table counts and send
them to the word shards, which resample the parent and respond with new rates and dish probabilities.
A singleton pair always has one table, so only repeated pairs are resampled. Their words never change,
so each word shard computes their indices once and sweeps do not shuffle any hashes.
Only a few aggregates per sweep are collected to the driver.
"""

from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, lit

from fenceline.functions.numbers import total
from fenceline.llm import seating
from fenceline.llm.parcels import (
    respond_by_index,
    unpack_columns,
    build_message_schema,
    get_shard_ids,
    scatter_by_key,
    scatter_to_shards,
    sum_by_index,
    to_table,
)
from fenceline.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    map_paired_groups,
    compute_num_partitions,
    workspace,
)
from fenceline.llm.token_blocks import unique_with_indices, pair_keys, iter_token_blocks
from fenceline.llm.words import select_id_and_bytes
from fenceline.operators.frames import filter_not_null, union_all
from fenceline.runtime.scratch import Scratch, materialize

BLOCK_TOKENS = 2**20
TEXT_BYTES_PER_PAIR_SHARD = 12 * 2**20
PAIR_SHARDS_PER_WORD_SHARD = 4
PARENT_STRENGTH = 1.0

_RARE_COUNT_FIELDS = {"seen_once": pa.int64(), "seen_twice": pa.int64()}
# For a pair shard's repeated pairs: each word's shard id, and each pair's two word indices and count.
_REPEATED_PAIR_COLUMNS = ("word_owners", "contexts", "dishes", "customers")
# Per word: its count, and the numbers of singleton pairs that start and that end with it.
_WORD_COUNT_COLUMNS = ("counts", "lone_context_tables", "lone_dish_tables")
# Table counts per word: as a context, as a dish across all contexts, and in the parent restaurant.
SEATING_COLUMNS = ("context_tables", "dish_tables", "parent_tables")

_PAIR_MESSAGES_SCHEMA = build_message_schema("contexts", "dishes", "counts")
_PAIR_SHARDS_SCHEMA = build_message_schema(
    "pair_keys",
    "pair_counts",
    *_REPEATED_PAIR_COLUMNS,
    "keys",
    "is_busy",
    *_WORD_COUNT_COLUMNS,
    **_RARE_COUNT_FIELDS,
)
_WORD_SHARDS_SCHEMA = build_message_schema(
    "keys",
    *_WORD_COUNT_COLUMNS,
    "reported",
    tokens=pa.int64(),
    words=pa.int64(),
    **_RARE_COUNT_FIELDS,
)
_RESAMPLED_PAIRS_SCHEMA = build_message_schema(
    "tables", "context_tables", "dish_tables", size=pa.int64()
)
_RESAMPLED_WORDS_SCHEMA = build_message_schema(
    *SEATING_COLUMNS,
    "rates",
    "weights",
    all_dish_tables=pa.int64(),
    all_parent_tables=pa.int64(),
    all_weights=pa.float64(),
    evidence=pa.list_(pa.float64()),
)
PAIR_TABLE_SCHEMA = build_message_schema("keys", "counts", "tables")
WORD_TABLE_SCHEMA = build_message_schema("keys", "counts", *SEATING_COLUMNS)


class GibbsSample(NamedTuple):
    """Global statistics of one Gibbs sample: the context strength and the parent's customer and table counts."""

    strength: float
    parent_customers: int
    parent_tables: int


@dataclass(frozen=True)
class ModelSummary:
    """Model statistics and hyperparameters whose size does not depend on the corpus."""

    tokens: int
    words: int
    pair_shards: int
    word_shards: int
    discount: float
    parent_discount: float
    samples: tuple[GibbsSample, ...] = ()

    def unseen_mass(self, parent_tables: int | np.ndarray) -> float | np.ndarray:
        """Return the weight that the parent assigns to each word through its uniform base distribution."""
        return (PARENT_STRENGTH + self.parent_discount * parent_tables) / (
            self.words + 1
        )


@dataclass(frozen=True)
class PitmanYorModel:
    """Fitted model with one row per shard in `pairs` (counts, tables summed over samples) and `words` (tables per sample)."""

    pairs: DataFrame
    words: DataFrame
    summary: ModelSummary


@dataclass(frozen=True)
class _SweepState:
    """State shared by all tasks in a sweep. `sample` and `all_weights` come from the previous sweep."""

    summary: ModelSummary
    seed: int
    number: int
    sample: GibbsSample
    all_weights: float

    def random(self, step: int, shard: int = 0) -> np.random.Generator:
        """Return a deterministically seeded generator, so that a retried task draws the same numbers."""
        return np.random.default_rng([self.seed, self.number, step, shard])


def fit_language_model(
    docs: DataFrame, burn_in: int = 5, samples: int = 3, seed: int = 0
) -> PitmanYorModel:
    """Fit the model on each full `text`, retaining `samples` Gibbs samples after `burn_in` sweeps.

    Null or empty text produces only the end token, and duplicate rows are all counted. Empty input gives
    a model with an empty vocabulary. The discounts are estimated from the counts, and the context
    strength is sampled. The model does not depend on the order or partitioning of the rows.
    """
    if burn_in < 1 or samples < 1:
        raise ValueError("burn_in and samples must be positive")
    texts_df = select_id_and_bytes(docs)
    pair_shards = compute_num_partitions(
        texts_df.agg(total(length("text") + 1)).first()[0], TEXT_BYTES_PER_PAIR_SHARD
    )
    word_shards = compute_num_partitions(pair_shards, PAIR_SHARDS_PER_WORD_SHARD)
    with workspace(docs.sparkSession) as scratch:
        pair_messages_df = map_batches(
            texts_df,
            partial(_count_pairs, BLOCK_TOKENS, pair_shards),
            _PAIR_MESSAGES_SCHEMA,
        )
        aggregate_pairs = partial(_aggregate_pair_shard, word_shards)
        pairs_df = scratch.store(
            map_groups(
                pair_messages_df,
                ["shard"],
                aggregate_pairs,
                _PAIR_SHARDS_SCHEMA,
                pair_shards,
            )
        )
        word_messages_df = _select_row_kind(
            pairs_df, "sender", "shard", "keys", "is_busy", *_WORD_COUNT_COLUMNS
        )
        words_df = scratch.store(
            map_groups(
                word_messages_df,
                ["shard"],
                _aggregate_word_shard,
                _WORD_SHARDS_SCHEMA,
                word_shards,
            )
        )
        num_tokens, vocab_size, *rare_word_counts = _totals(
            words_df, "tokens", "words", *_RARE_COUNT_FIELDS
        )
        discounts = seating.estimate_discount(
            *_totals(pairs_df, *_RARE_COUNT_FIELDS)
        ), seating.estimate_discount(*rare_word_counts)
        summary = ModelSummary(
            num_tokens, vocab_size, pair_shards, word_shards, *discounts
        )

        sweep, responses_df = _SweepState(
            summary, seed, 0, GibbsSample(1.0, num_tokens, vocab_size), 1.0
        ), pairs_df.select("sender").limit(0)
        retained_samples = []
        pair_sample_dfs = []
        word_sample_dfs = []
        for sweep_index in range(burn_in + samples):
            resampled_pairs_df, resampled_words_df = _run_sweep(
                sweep, pairs_df, words_df, responses_df, scratch
            )
            sweep = _prepare_next_sweep(sweep, resampled_words_df)
            responses_df = _select_row_kind(
                resampled_words_df, "sender", "shard", "rates", "weights"
            )
            if sweep_index >= burn_in:
                retained_samples.append(sweep.sample)
                pair_sample_dfs.append(
                    _select_row_kind(resampled_pairs_df, "sender", "tables")
                )
                word_sample_dfs.append(
                    _select_row_kind(
                        resampled_words_df, "shard", *SEATING_COLUMNS
                    ).withColumn("sweep", lit(sweep_index))
                )

        pair_counts_df = _select_row_kind(
            pairs_df, "sender", "pair_keys", "pair_counts"
        )
        word_counts_df = words_df.select("shard", "keys", "counts")
        pair_samples_df = union_all(pair_sample_dfs)
        word_samples_df = union_all(word_sample_dfs)
        return PitmanYorModel(
            materialize(
                map_paired_groups(
                    pair_counts_df,
                    pair_samples_df,
                    ["sender"],
                    _finalize_pair_shard,
                    PAIR_TABLE_SCHEMA,
                    pair_shards,
                )
            ),
            materialize(
                map_paired_groups(
                    word_counts_df,
                    word_samples_df,
                    ["shard"],
                    _finalize_word_shard,
                    WORD_TABLE_SCHEMA,
                    word_shards,
                )
            ),
            replace(summary, samples=tuple(retained_samples)),
        )


def _select_row_kind(df: DataFrame, *columns: str) -> DataFrame:
    """Select one row type from a table that mixes task state and messages, by requiring a non-null last column."""
    return filter_not_null(df, columns[-1]).select(*columns)


def _totals(shards: DataFrame, *columns: str) -> tuple:
    return tuple(shards.agg(*(total(col(name)) for name in columns)).first())


def _run_sweep(
    sweep: _SweepState,
    pairs: DataFrame,
    words: DataFrame,
    offers: DataFrame,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    pair_shards = sweep.summary.pair_shards
    word_shards = sweep.summary.word_shards
    repeated_pairs_df = _select_row_kind(pairs, "sender", *_REPEATED_PAIR_COLUMNS)
    resample_pairs = partial(_resample_pairs, sweep)
    resampled_pairs_df = scratch.store(
        map_paired_groups(
            repeated_pairs_df,
            offers,
            ["sender"],
            resample_pairs,
            _RESAMPLED_PAIRS_SCHEMA,
            pair_shards,
        )
    )
    table_counts_df = _select_row_kind(
        resampled_pairs_df, "sender", "shard", "size", "context_tables", "dish_tables"
    )
    word_counts_df = words.select("shard", *_WORD_COUNT_COLUMNS, "reported")
    resampled_words_df = map_paired_groups(
        word_counts_df,
        table_counts_df,
        ["shard"],
        partial(_resample_words, sweep),
        _RESAMPLED_WORDS_SCHEMA,
        word_shards,
    )
    return resampled_pairs_df, scratch.store(resampled_words_df)


def _prepare_next_sweep(
    sweep: _SweepState, resampled_words_df: DataFrame
) -> _SweepState:
    """Aggregate the word shards' statistics and sample the global parameters for the next sweep."""
    stats_expr = (
        "concat(array(all_dish_tables, all_parent_tables, all_weights), evidence)"
    )
    # Sum as decimals so that the result does not depend on row order.
    totals_df = (
        resampled_words_df.selectExpr(f"posexplode({stats_expr})")
        .groupBy("pos")
        .agg(expr("sum(col::decimal(28, 6))"))
    )
    totals = np.zeros(3 + len(seating.STRENGTH_GRID))
    for index, value in totals_df.collect():
        totals[index] = value
    (customers, tables, total_weight), log_likelihoods, rng = (
        totals[:3],
        totals[None, 3:],
        sweep.random(step=2),
    )
    sample = GibbsSample(
        float(
            seating.STRENGTH_GRID[seating.sample_categorical(log_likelihoods, rng)[0]]
        ),
        int(customers),
        int(tables),
    )
    unknown_word_weight = rng.gamma(sweep.summary.unseen_mass(tables))
    return replace(
        sweep,
        number=sweep.number + 1,
        sample=sample,
        all_weights=total_weight + unknown_word_weight,
    )


def _count_pairs(block_tokens: int, shards: int, batches: Batches) -> Batches:
    for block in iter_token_blocks(batches, block_tokens):
        keys, unique_indices, inverse_indices = unique_with_indices(block.pair_keys())
        contexts = block.words[block.contexts()[unique_indices]]
        dishes = block.words[block.tokens[unique_indices]]
        messages = scatter_by_key(
            None,
            shards,
            keys,
            contexts=contexts,
            dishes=dishes,
            counts=np.bincount(inverse_indices),
        )
        yield from to_table(messages, _PAIR_MESSAGES_SCHEMA).to_batches()


def _aggregate_pair_shard(word_shards: int, parcels: pa.Table) -> pa.Table:
    """Compute a pair shard's counts and repeated pairs, and emit its static word statistics to the word shards."""
    contexts, dishes, counts = unpack_columns(parcels, "contexts", "dishes", "counts")
    keys, unique_indices, inverse_indices = unique_with_indices(
        pair_keys(contexts, dishes)
    )
    contexts = contexts[unique_indices]
    dishes = dishes[unique_indices]
    counts = sum_by_index(inverse_indices, counts, len(keys))
    words, contexts, dishes = _index_words(contexts, dishes)
    shard = parcels["shard"][0].as_py()
    is_singleton = counts == 1
    active_indices, active_contexts, active_dishes = _index_words(
        contexts[~is_singleton], dishes[~is_singleton]
    )
    word_shard_ids = get_shard_ids(words[active_indices], word_shards)
    repeated_pairs = dict(
        zip(
            _REPEATED_PAIR_COLUMNS,
            (word_shard_ids, active_contexts, active_dishes, counts[~is_singleton]),
            strict=True,
        )
    )
    state = {
        "sender": shard,
        "pair_keys": keys,
        "pair_counts": counts,
        **repeated_pairs,
        **_count_rare(counts),
    }
    word_counts = {
        "counts": sum_by_index(dishes, counts, len(words)),
        "lone_context_tables": np.bincount(
            contexts[is_singleton], minlength=len(words)
        ),
        "lone_dish_tables": np.bincount(dishes[is_singleton], minlength=len(words)),
    }
    is_active = np.zeros(len(words), bool)
    is_active[active_indices] = True
    return to_table(
        [
            state,
            *scatter_by_key(
                shard, word_shards, words, is_busy=is_active, **word_counts
            ),
        ],
        _PAIR_SHARDS_SCHEMA,
    )


def _index_words(
    contexts: np.ndarray, dishes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, inverse_indices = np.unique(
        np.concatenate([contexts, dishes]), return_inverse=True
    )
    return words, *inverse_indices.astype(np.uint32).reshape(2, -1)


def _count_rare(counts: np.ndarray) -> dict[str, int]:
    return {
        "seen_once": int((counts == 1).sum()),
        "seen_twice": int((counts == 2).sum()),
    }


def _aggregate_word_shard(parcels: pa.Table) -> pa.Table:
    """Compute a word shard's counts and the indices of the words `reported` in each sweep, ordered by sender."""
    keys, inverse_indices = np.unique(
        *unpack_columns(parcels, "keys"), return_inverse=True
    )
    sums = {
        name: sum_by_index(inverse_indices, *unpack_columns(parcels, name), len(keys))
        for name in _WORD_COUNT_COLUMNS
    }
    stats = {
        "tokens": int(sums["counts"].sum()),
        "words": len(keys),
        **_count_rare(sums["counts"]),
    }
    received_keys, is_active = unpack_columns(
        parcels.sort_by("sender"), "keys", "is_busy"
    )
    reported_indices = np.searchsorted(keys, received_keys[is_active]).astype(np.uint32)
    state = {
        "shard": parcels["shard"][0].as_py(),
        "keys": keys,
        "reported": reported_indices,
        **sums,
        **stats,
    }
    return to_table([state], _WORD_SHARDS_SCHEMA)


def _resample_pairs(
    sweep: _SweepState, repeated: pa.Table, offers: pa.Table
) -> pa.Table:
    word_shard_ids, contexts, dishes, customers = unpack_columns(
        repeated, *_REPEATED_PAIR_COLUMNS
    )
    shard = repeated["sender"][0].as_py()
    discount = sweep.summary.discount
    if len(offers):
        rates, weights = (
            values.astype(np.float64)
            for values in unpack_columns(offers.sort_by("shard"), "rates", "weights")
        )
        dish_rates = rates[contexts] * weights[dishes] / sweep.all_weights
        tables = seating.sample_table_counts(
            customers, dish_rates, discount, sweep.random(step=0, shard=shard)
        )
    else:
        # Initialize the Markov chain from the power law implied by the discount.
        tables = np.rint(customers**discount).astype(np.int64)
    sums = {
        "context_tables": sum_by_index(contexts, tables, len(word_shard_ids)),
        "dish_tables": sum_by_index(dishes, tables, len(word_shard_ids)),
    }
    messages = scatter_to_shards(shard, word_shard_ids, **sums)
    return to_table(
        [{"sender": shard, "tables": tables}, *messages], _RESAMPLED_PAIRS_SCHEMA
    )


def _resample_words(sweep: _SweepState, words: pa.Table, reports: pa.Table) -> pa.Table:
    counts, context_tables, dish_tables, reported_indices = unpack_columns(
        words, *_WORD_COUNT_COLUMNS, "reported"
    )
    if len(reports):
        reports = reports.sort_by("sender")
        context_tables += sum_by_index(
            reported_indices, *unpack_columns(reports, "context_tables"), len(counts)
        )
        dish_tables += sum_by_index(
            reported_indices, *unpack_columns(reports, "dish_tables"), len(counts)
        )
    shard = words["shard"][0].as_py()
    summary = sweep.summary
    previous_sample = sweep.sample
    rng = sweep.random(step=1, shard=shard)
    discount = summary.parent_discount

    # The parent restaurant is shared, so every shard samples its rate with the same seed.
    parent_rate = seating.sample_rates(
        previous_sample.parent_tables, discount, PARENT_STRENGTH, sweep.random(step=3)
    )
    word_rates = np.full(len(counts), parent_rate / (summary.words + 1))
    parent_tables = seating.sample_table_counts(dish_tables, word_rates, discount, rng)
    # The parent's dish probabilities are Dirichlet-distributed, with the new-table mass allocated by its mean.
    weights = rng.gamma(
        dish_tables
        - discount * parent_tables
        + summary.unseen_mass(previous_sample.parent_tables)
    )
    rates = seating.sample_rates(
        context_tables, summary.discount, previous_sample.strength, rng
    )
    state = {
        "shard": shard,
        **dict(
            zip(
                SEATING_COLUMNS,
                (context_tables, dish_tables, parent_tables),
                strict=True,
            )
        ),
        "all_dish_tables": int(dish_tables.sum()),
        "all_parent_tables": int(parent_tables.sum()),
        "all_weights": float(weights.sum()),
        "evidence": seating.compute_strength_log_likelihoods(
            counts, context_tables, summary.discount
        ),
    }
    responses = respond_by_index(
        reports,
        reported_indices,
        rates=rates.astype(np.float32),
        weights=weights.astype(np.float32),
    )
    return to_table([state, *responses], _RESAMPLED_WORDS_SCHEMA)


def _finalize_pair_shard(pairs: pa.Table, samples: pa.Table) -> pa.Table:
    keys, counts = unpack_columns(pairs, "pair_keys", "pair_counts")
    tables = np.full(len(keys), len(samples))
    tables[counts > 1] = (
        unpack_columns(samples, "tables")[0].reshape(len(samples), -1).sum(axis=0)
    )
    shard = pairs["sender"][0].as_py()
    return to_table(
        [{"shard": shard, "keys": keys, "counts": counts, "tables": tables}],
        PAIR_TABLE_SCHEMA,
    )


def _finalize_word_shard(words: pa.Table, samples: pa.Table) -> pa.Table:
    keys, counts = unpack_columns(words, "keys", "counts")
    by_sample = (
        values.reshape(len(samples), -1)
        for values in unpack_columns(samples.sort_by("sweep"), *SEATING_COLUMNS)
    )
    table_counts = dict(zip(SEATING_COLUMNS, by_sample, strict=True))
    return to_table(
        [
            {
                "shard": words["shard"][0].as_py(),
                "keys": keys,
                "counts": counts,
                **table_counts,
            }
        ],
        WORD_TABLE_SCHEMA,
    )
