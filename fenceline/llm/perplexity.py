"""Score documents with a `pitman_yor` model that is too large to broadcast.

Documents are batched into blocks. Each block requests its distinct words and word pairs from the
model's shards, once each, and is scored using the responses.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fenceline.llm import pitman_yor
from fenceline.llm.parcels import (
    respond_by_key,
    unpack_columns,
    build_message_schema,
    scatter_by_key,
    to_table,
    unpack,
)
from fenceline.llm.pitman_yor import (
    PARENT_STRENGTH,
    SEATING_COLUMNS,
    PitmanYorModel,
    ModelSummary,
)
from fenceline.llm.tasks import Batches, map_batches, map_paired_groups, workspace
from fenceline.llm.token_blocks import (
    TokenBlock,
    unique_with_indices,
    iter_token_blocks,
)
from fenceline.llm.words import iter_values, select_id_and_bytes, sorted_distinct
from fenceline.runtime.scratch import materialize

# Additive smoothing for the unigram baseline, applied to every word including the unknown word.
BASE_SMOOTHING = 0.5

_BLOCKS_SCHEMA = build_message_schema(
    "lengths", "words", "tokens", doc_ids=pa.list_(pa.int64())
)
_REQUESTS_SCHEMA = build_message_schema("keys")
_RESPONSES_SCHEMA = build_message_schema("counts", "tables", *SEATING_COLUMNS)
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)


def score_documents(docs: DataFrame, model: PitmanYorModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row of `docs`.

    The tokens are the words of the full `text` plus one end token; `n_known` counts those seen in training.
    `score` is the log10 probability of the text, with each token's probability averaged over the
    model's Gibbs samples. `base_score` is the log10 probability under a smoothed unigram model.

    Null or empty text produces only the end token. Duplicate rows and null ids are scored normally.
    Other columns are ignored, and empty input gives empty output. If the model's vocabulary is empty,
    every token maps to the unknown word and scores are 0.
    """
    summary = model.summary
    with workspace(docs.sparkSession) as scratch:
        blocks_df = scratch.store(
            map_batches(
                select_id_and_bytes(docs),
                partial(_build_block_rows, pitman_yor.BLOCK_TOKENS),
                _BLOCKS_SCHEMA,
            )
        )
        pair_requests_df = map_batches(
            blocks_df,
            partial(_build_pair_requests, summary.pair_shards),
            _REQUESTS_SCHEMA,
        )
        vocabularies_df = blocks_df.select("sender", "words")
        word_requests_df = map_batches(
            vocabularies_df,
            partial(_build_word_requests, summary.word_shards),
            _REQUESTS_SCHEMA,
        )
        pair_responses_df = map_paired_groups(
            model.pairs,
            pair_requests_df,
            ["shard"],
            _look_up_pairs,
            _RESPONSES_SCHEMA,
            summary.pair_shards,
        )
        look_up_words = partial(_look_up_words, summary)
        word_responses_df = map_paired_groups(
            model.words,
            word_requests_df,
            ["shard"],
            look_up_words,
            _RESPONSES_SCHEMA,
            summary.word_shards,
        )
        responses_df = scratch.store(pair_responses_df).union(
            scratch.store(word_responses_df)
        )
        scores_df = materialize(
            map_paired_groups(
                blocks_df,
                responses_df,
                ["sender"],
                partial(_score_block, summary),
                _SCORES_SCHEMA,
            )
        )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )


def _build_block_rows(block_tokens: int, batches: Batches) -> Batches:
    for sender, block in enumerate(
        iter_token_blocks(batches, block_tokens),
        start=TaskContext.get().partitionId() << 32,
    ):
        yield from to_table(
            [{"sender": sender, **block._asdict()}], _BLOCKS_SCHEMA
        ).to_batches()


def _read_block(row: pa.Table | pa.RecordBatch) -> TokenBlock:
    return TokenBlock(
        row["doc_ids"][0].as_py(), *unpack_columns(row, "lengths", "words", "tokens")
    )


def _build_pair_requests(shards: int, batches: Batches) -> Batches:
    for batch in batches:
        for row_index, sender in enumerate(batch["sender"].to_pylist()):
            keys = sorted_distinct(
                _read_block(batch[row_index : row_index + 1]).pair_keys()
            )
            yield from to_table(
                scatter_by_key(sender, shards, keys), _REQUESTS_SCHEMA
            ).to_batches()


def _build_word_requests(shards: int, batches: Batches) -> Batches:
    for batch in batches:
        for sender, words in zip(
            batch["sender"].to_pylist(), iter_values(batch["words"]), strict=True
        ):
            yield from to_table(
                scatter_by_key(sender, shards, unpack(words)), _REQUESTS_SCHEMA
            ).to_batches()


def _look_up_pairs(shard: pa.Table, questions: pa.Table) -> pa.Table:
    return _look_up(shard, questions, counts=(0,), tables=(0,))


def _look_up_words(
    summary: ModelSummary, shard: pa.Table, questions: pa.Table
) -> pa.Table:
    return _look_up(
        shard,
        questions,
        counts=(0,),
        **dict.fromkeys(SEATING_COLUMNS, (len(summary.samples), 0))
    )


def _look_up(
    shard: pa.Table, questions: pa.Table, **empty_shapes: tuple[int, ...]
) -> pa.Table:
    if len(shard):
        keys, *values = unpack_columns(shard, "keys", *empty_shapes)
    else:
        keys = np.zeros(0, np.uint64)
        values = [np.zeros(shape, np.int64) for shape in empty_shapes.values()]
    return to_table(
        respond_by_key(questions, keys, **dict(zip(empty_shapes, values, strict=True))),
        _RESPONSES_SCHEMA,
    )


def _score_block(summary: ModelSummary, row: pa.Table, answers: pa.Table) -> pa.Table:
    block = _read_block(row)
    answers = answers.sort_by("shard")
    pair_responses = answers.filter(answers["tables"].is_valid())
    word_responses = answers.filter(answers["tables"].is_null())
    _, unique_indices, inverse_indices = unique_with_indices(block.pair_keys())
    bigram_probs = _predict(
        summary,
        block.contexts()[unique_indices],
        block.tokens[unique_indices],
        pair_responses,
        word_responses,
    )
    (counts,) = unpack_columns(word_responses, "counts")
    unigram_probs = (counts + BASE_SMOOTHING) / (
        summary.tokens + BASE_SMOOTHING * (summary.words + 1)
    )
    sum_per_document = partial(
        np.add.reduceat, indices=np.cumsum(block.lengths) - block.lengths
    )
    columns = [
        block.doc_ids,
        block.lengths,
        sum_per_document(np.sign(counts)[block.tokens]),
        sum_per_document(np.log10(unigram_probs)[block.tokens]),
        sum_per_document(np.log10(bigram_probs)[inverse_indices]),
    ]
    return pa.table(columns, schema=_SCORES_SCHEMA)


def _predict(
    summary: ModelSummary,
    contexts: np.ndarray,
    next_words: np.ndarray,
    pair_responses: pa.Table,
    word_responses: pa.Table,
) -> np.ndarray:
    """Return each word's probability given its context, averaged over the Gibbs samples at their mean strength."""
    pair_counts, summed_tables = unpack_columns(pair_responses, "counts", "tables")
    word_counts, *table_counts = unpack_columns(
        word_responses, "counts", *SEATING_COLUMNS
    )
    strength = np.mean([sample.strength for sample in summary.samples])
    weights = len(summary.samples) * pair_counts - summary.discount * summed_tables
    for sample, context_tables, dish_tables, parent_tables in zip(
        summary.samples, *table_counts, strict=True
    ):
        parent_probs = (
            dish_tables
            - summary.parent_discount * parent_tables
            + summary.unseen_mass(sample.parent_tables)
        )
        parent_probs /= PARENT_STRENGTH + sample.parent_customers
        weights += (strength + summary.discount * context_tables)[
            contexts
        ] * parent_probs[next_words]
    return weights / (len(summary.samples) * (strength + word_counts))[contexts]
