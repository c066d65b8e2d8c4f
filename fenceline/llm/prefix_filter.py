"""Prefix filtering, which prunes candidate document pairs with no false negatives (Xiao et al., 2008).

All shingle sets use the same global order, rarest first. Two sets have no overlap before their first
common shingle, so if they are similar, it lies in a short *prefix* of both. Its position also gives an
upper bound on the other set's size, stored in the `room` column. Boilerplate shared by many documents
sorts last in each of them, so it links only documents with little other text.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from fenceline.llm.lookups import join_skewed_lookup
from fenceline.llm.shingles import shingle_set
from fenceline.llm.tasks import map_groups, map_paired_groups
from fenceline.llm.words import iter_values
from fenceline.runtime.scratch import Scratch

_BLOCK_KEY = ("family", "block")
_COUNTS_SCHEMA = pa.schema(dict.fromkeys((*_BLOCK_KEY, "shingle", "count"), pa.int64()))
_PREFIXES_SCHEMA = pa.schema(
    dict.fromkeys(("shingle", "doc_id", "size", "room"), pa.int64())
)


def find_shared_prefix_edges(
    docs: DataFrame, shingle_words: int, min_percent: int, scratch: Scratch
) -> DataFrame:
    """Return edges (`src`, `dst`) that connect all similar documents, possibly with false positives.

    `docs` must have `doc_id` and `text`, plus `family` and `block`, which identify a group small enough
    for one task. Documents that share a shingle link to one representative, so pairs are never enumerated.
    """
    blocks_df = docs.select(*_BLOCK_KEY, "doc_id", "text")
    # Each block emits a shingle once, and needs global counts only for shingles that also occur in other blocks.
    totals_df = (
        map_groups(
            blocks_df,
            _BLOCK_KEY,
            partial(_count_shingles, shingle_words),
            _COUNTS_SCHEMA,
        )
        .withColumn("total", F.sum("count").over(Window.partitionBy("shingle")))
        .filter("total > count")
        .drop("count")
    )
    list_prefixes = partial(_list_prefixes, shingle_words, min_percent)
    prefixes_df = scratch.store(
        map_paired_groups(
            blocks_df,
            scratch.store(totals_df),
            _BLOCK_KEY,
            list_prefixes,
            _PREFIXES_SCHEMA,
        )
    )

    # In a similar pair, the smaller set's size bound covers the larger set, and therefore its own size too.
    can_be_smaller = col("size") <= col("room")
    representatives_df = prefixes_df.groupBy("shingle").agg(
        F.min(when(can_be_smaller, col("doc_id"))).alias("dst"),
        F.min(when(can_be_smaller, col("size"))).alias("least_size"),
        F.max(when(can_be_smaller, col("room"))).alias("most_room"),
        count("*").alias("count"),
    )
    candidates_df = join_skewed_lookup(
        prefixes_df,
        scratch.store(representatives_df.filter("count > 1 AND dst IS NOT NULL")),
        "shingle",
        ["doc_id"],
    )
    return candidates_df.filter("least_size <= room AND size <= most_room").selectExpr(
        "doc_id AS src", "dst"
    )


def _build_shingle_sets(shingle_words: int, block: pa.Table) -> Sequence[np.ndarray]:
    return [
        shingle_set(text, shingle_words).view(np.int64)
        for text in iter_values(block["text"])
    ]


def _count_shingles(shingle_words: int, block: pa.Table) -> pa.Table:
    shingles, counts = np.unique(
        np.concatenate(_build_shingle_sets(shingle_words, block)), return_counts=True
    )
    key_columns = [
        np.full(len(shingles), block[name][0].as_py()) for name in _BLOCK_KEY
    ]
    return pa.table([*key_columns, shingles, counts], schema=_COUNTS_SCHEMA)


def _list_prefixes(
    shingle_words: int, min_percent: int, block: pa.Table, totals: pa.Table
) -> pa.Table:
    """Return each document's prefix shingles that also occur in another document."""
    shingle_sets = _build_shingle_sets(shingle_words, block)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles, shingle_indices, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    counts[np.searchsorted(shingles, totals["shingle"].to_numpy())] = totals[
        "total"
    ].to_numpy()
    doc_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
    shingle_indices = shingle_indices[
        np.lexsort((shingle_indices, counts[shingle_indices], doc_indices))
    ]
    set_size = sizes[doc_indices]
    suffix_length = np.cumsum(sizes)[doc_indices] - np.arange(len(doc_indices))
    max_match_size = suffix_length * (100 + min_percent) // min_percent - set_size
    is_shared_prefix = (100 * suffix_length >= min_percent * set_size) & (
        counts[shingle_indices] > 1
    )
    doc_ids = block["doc_id"].to_numpy()
    return pa.table(
        [
            shingles[shingle_indices[is_shared_prefix]],
            doc_ids[doc_indices[is_shared_prefix]],
            set_size[is_shared_prefix],
            max_match_size[is_shared_prefix],
        ],
        schema=_PREFIXES_SCHEMA,
    )
