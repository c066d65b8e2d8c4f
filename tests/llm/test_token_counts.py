"""Tests that token counts match the tokenizers library."""

import json
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from fenceline.llm import queries, words
from fenceline.llm.tables import tokenizer_path
from fenceline.llm.tasks import BoundedCache
from fenceline.llm.token_counts import count_tokens, load_verified_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def vocabulary():
    return load_verified_vocabulary(tokenizer_path(queries.COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def true_count():
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.COUNTING_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_sample_token_counts_match_tokenizer(spark, sample_dir, true_count):
    docs = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), count := true_count(text), count > 512)
        for doc_id, text in docs
    ]
    counts_df = queries.token_counts(spark, sample_dir)
    assert_same_rows(
        collect_rows(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit"), expected
    )
    assert get_executed_plan(counts_df).count("count_batch(") == 1
    assert "Exchange" not in get_executed_plan(counts_df)


def test_counts_edge_case_rows_and_preserves_other_columns(
    spark, vocabulary, true_count
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        generate_text(random.Random(0), 80_000),
        "a" * 100_000,
    ]
    docs_df = make_documents_df(
        spark,
        ((None, text, "stale", "kept") for text in texts),
        n_tokens="string",
        counts="string",
    )
    expected = [
        (None, text, "kept", len((text or "").encode()), true_count(text))
        for text in texts
    ]
    assert (
        collect_rows(
            count_tokens(docs_df, vocabulary),
            "doc_id",
            "text",
            "counts",
            "n_bytes",
            "n_tokens",
        )
        == expected
    )
    assert count_tokens(docs_df.limit(0), vocabulary).isEmpty()


def test_random_unicode_counts_are_exact_across_slice_boundaries(
    vocabulary, true_count, monkeypatch
):
    monkeypatch.setattr(words, "SLICE_BYTES", 3)
    rng = random.Random(0)
    common_fragments = [*"  \n\t\x1f\x85 ab1'.", "'s", "'ll", "<|endoftext|>", " the"]
    for _ in range(5000):
        rare_chars = [chr(rng.randrange(0xD800)), chr(rng.randrange(0xE000, 0x20000))]
        text = "".join(rng.choices(common_fragments + 3 * rare_chars, k=12))
        assert vocabulary.count(text.encode())[0] == true_count(text), text


def test_whole_tokens_exclude_entries_unreachable_by_bpe_merges(tmp_path):
    token_ids = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(token_ids, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    (tmp_path / "tiny.json").write_text(json.dumps(json.loads(tokenizer.to_str())))
    verified_vocab = load_verified_vocabulary(str(tmp_path / "tiny.json"))
    assert verified_vocab.whole_tokens == set(token_ids) - {"abc"}
    assert (verified_vocab.count(b"abc"), verified_vocab.count(b"bc")) == (
        (2, 0),
        (1, 1),
    )


def test_rejects_tokenizer_that_modifies_input():
    with pytest.raises(ValueError, match="byte-level"):
        load_verified_vocabulary(tokenizer_path(queries.PACKING_TOKENIZER))


def test_bounded_cache_respects_capacity_and_retains_earliest_entries():
    cache = BoundedCache(len, capacity=10)
    assert [cache[str(number)] for number in range(200)] == [
        len(str(number)) for number in range(200)
    ]
    assert len(cache) <= 10 and "0" in cache
