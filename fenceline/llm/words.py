"""Word tokenization shared by the operators: split on ASCII whitespace and lowercase A-Z."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2**18

_WORD_END = re.compile(rb"[!-~](?=\s)")


def word_count(text: Column) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def to_utf8_bytes(text: Column) -> Column:
    """Encode `text` as UTF-8, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and binary `text`, the input schema for document tasks."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        to_utf8_bytes(col("text")).alias("text"),
    )


def iter_values(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Iterate lazily over an Arrow column's values to avoid copying the whole column."""
    return (value.as_py() for value in column)


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield chunks split at word boundaries, so a long text's words are never all held in one list."""
    start = 0
    while word_end := _WORD_END.search(text, start + SLICE_BYTES):
        yield text[start : word_end.end()]
        start = word_end.end()
    yield text[start:]


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word, in order. On bytes, `lower` and `split` are ASCII-only."""
    chunk_hashes = [
        np.fromiter(map(xxh3_64_intdigest, chunk.lower().split()), np.uint64)
        for chunk in iter_text_chunks(text)
    ]
    return np.concatenate(chunk_hashes)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate `values`. For hashes, this is several times faster than `np.unique`."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
