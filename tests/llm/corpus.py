"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow.parquet as pq

from fenceline.llm.tables import TABLE_TYPES
from tests.support import make_arrow_table, make_df

# Texts that tokenizers and splitters tend to get wrong.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Élan élan İstanbul ΣΟΦΟΣ straße é",
    "no break em\x1cfile\x85next​zero \0 nul",
    "it's  they'll   'tis\n\n\n 12345 3.14 \t x ",
    "日本語のテキスト 😀👩‍👩‍👧 𝒜𝟗 \U00010d50\U0001e5f1",
    "before<|endoftext|>after <|endoftext|> <|endoftext <|startoftext|>",
]

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))


def generate_text(rng: random.Random, num_words, vocabulary=5000):
    """Generate a space-separated string of random alphabetic words."""
    return " ".join(
        "".join(chr(97 + int(digit)) for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )


def make_documents_df(spark, rows, **extra_types):
    """Create a DataFrame from (doc_id, text, ...) tuples."""
    return make_df(spark, list(rows), doc_id="bigint", text="string", **extra_types)


def write_corpus(data_dir, **rows_by_table):
    """Write every corpus table as Parquet and return the directory path. Omitted tables are written empty."""
    for table, column_types in TABLE_TYPES.items():
        pq.write_table(
            make_arrow_table(column_types, rows_by_table.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def read_stored_rows(data_dir, table, *columns):
    arrow_table = pq.read_table(
        Path(data_dir) / f"{table}.parquet", columns=list(columns)
    )
    return list(zip(*(arrow_table[name].to_pylist() for name in columns), strict=True))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
