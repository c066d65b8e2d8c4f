"""Test that packed sequences contain every token exactly once, with little padding."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from fenceline.llm import packing, queries
from fenceline.llm.encoding import Encoder
from fenceline.llm.packing import (
    assemble_sequences,
    best_fit,
    tokenize_and_chunk,
    pack_chunks,
)
from fenceline.llm.tables import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, collect_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def encoder():
    return Encoder.from_file(tokenizer_path(queries.PACKING_TOKENIZER), end_id=2)


def reference_chunks(rows, window):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(token_ids), window):
            yield doc_id, start, len(
                chunk := token_ids[start : start + window]
            ), chunk.tobytes(), len(token_ids)


def filled_lengths(packed_df, window):
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= window - length
        sequence_lengths[sequence_id] += length
    return sequence_lengths


def test_sample_packing_preserves_all_tokens_with_little_padding(spark, sample_dir):
    packed_df = queries.packed_pieces(spark, sample_dir)
    chunks = reference_chunks(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 4096
    )
    expected = [
        (*span, zlib.crc32(token_bytes), doc_tokens)
        for *span, token_bytes, doc_tokens in chunks
    ]
    assert_same_rows(
        collect_rows(packed_df, "doc_id", "start", "length", "ids_crc32", "doc_tokens"),
        expected,
    )
    sequence_lengths = filled_lengths(packed_df, 4096)
    assert sequence_lengths.total() > 0.99 * 4096 * len(sequence_lengths)


def test_edge_cases_round_trip_across_multiple_packing_groups(
    spark, encoder, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 500)
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000),
        "the " * 47,
        *(generate_text(rng, rng.randrange(40)) for _ in range(200)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, [(*row, "x") for row in rows], length="string"),
        encoder,
        48,
    )
    packed_df = pack_chunks(
        chunks_df.withColumns({"offset": lit("stale"), "piece": lit("kept")}), 48
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 48, pad_id=7).collect()
    }

    def get_token_bytes(chunk):
        return bytes(
            sequences[chunk.sequence_id].token_ids[
                4 * chunk.offset : 4 * (chunk.offset + chunk.length)
            ]
        )

    actual = [
        (
            row.doc_id,
            row.start,
            row.length,
            get_token_bytes(row),
            row.doc_tokens,
            row.piece,
        )
        for row in packed_df.collect()
    ]
    assert_same_rows(actual, [(*chunk, "kept") for chunk in reference_chunks(rows, 48)])
    for sequence_id, length in filled_lengths(packed_df, 48).items():
        padding = np.frombuffer(sequences[sequence_id].token_ids, "<u4")[
            length:
        ].tolist()
        assert padding == ([] if length.bit_count() == 1 else [7] * (48 - length))


def test_empty_input_returns_no_sequences(spark, encoder):
    assert assemble_sequences(
        pack_chunks(tokenize_and_chunk(make_documents_df(spark, []), encoder, 8), 8),
        8,
        pad_id=0,
    ).isEmpty()


@pytest.mark.parametrize(
    "name", [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def test_encoder_matches_tokenizers_library(name):
    custom_encoder = Encoder.from_file(tokenizer_path(name), end_id=2)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    rng = random.Random(0)
    fragments = [*"  \n\x1c ́aΣ1'.İ각ᅡ", "'s", "<|endoftext|>"]
    char_texts = (f"{char}x{char}, {char}" for char in map(chr, range(0x180)))
    for text in [
        *char_texts,
        *("".join(rng.choices(fragments, k=10)) for _ in range(2000)),
    ]:
        assert np.frombuffer(custom_encoder.encode(text.encode()), "<u4").tolist() == [
            *reference_tokenizer.encode(text).ids,
            2,
        ]


@pytest.mark.parametrize("window", [1, 16, 100])
def test_best_fit_assigns_each_chunk_to_tightest_bin(window):
    lengths = sorted(
        random.Random(window).choices(range(1, window + 1), k=300), reverse=True
    )
    remaining_capacity = {}
    for length, (bin_id, offset) in zip(
        lengths, best_fit(lengths, window), strict=True
    ):
        best_capacity = min(
            (
                capacity
                for capacity in remaining_capacity.values()
                if capacity >= length
            ),
            default=window,
        )
        assert (
            remaining_capacity.get(bin_id, window) == best_capacity == window - offset
        )
        remaining_capacity[bin_id] = best_capacity - length
