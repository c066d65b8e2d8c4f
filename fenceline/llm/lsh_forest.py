"""Candidate generation with an LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree stores a set as a leaf under a root: a band of four MinHash values that no other tree uses.
Two sets with similarity 0.8 share a root in some tree with probability 1 - (1 - 0.8^4)^24, so about
three pairs in a million are missed. Leaves with the same root form a bucket.

Buckets of up to `REGION_SIZE` leaves are compared pairwise. Each leaf carries a sketch with two bits
per MinHash value, so clearly dissimilar pairs are filtered out within the task. Oversized buckets are
passed unfiltered to `families` for exact search. Tasks emit only enough edges to connect the candidates.
"""

from collections.abc import Iterator
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when, xxhash64
from xxhash import xxh32_intdigest

from fenceline.llm.components import find_local_components
from fenceline.llm.tasks import Batches, map_batches
from fenceline.operators.joins import find_hot_keys

NUM_HASHES = 128
NUM_TREES = 24
REGION_SIZE = 16
LEAVES_PER_STEP = 100_000

_HASHES_PER_ROOT = 4
_MARGIN_STDDEVS = 5
_SHINGLES_PER_CHUNK = 1024
_HOT_ROOT_SAMPLE_SIZE = 32

_HASH_MULTIPLIERS = np.array(
    [xxh32_intdigest(b"label", seed) | 1 for seed in range(NUM_HASHES)], np.uint32
)
_MIX_MULTIPLIER = np.uint32(0x9E3779B1)
_LEAVES_SCHEMA = pa.schema(
    {
        "root": pa.int64(),
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "sketch": pa.binary(),
    }
)
_CANDIDATES_SCHEMA = pa.schema(
    {"src": pa.int64(), "dst": pa.int64(), "votes": pa.int64()}
)


def signature(shingles: np.ndarray) -> bytes:
    """Compute a MinHash signature: a 16-bit hash of the minimum shingle under each of `NUM_HASHES` permutations."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(NUM_HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_CHUNK):
        minima = np.minimum(
            minima,
            (values[start : start + _SHINGLES_PER_CHUNK, None] * _HASH_MULTIPLIERS).min(
                axis=0
            ),
        )
    return (minima * _MIX_MULTIPLIER >> np.uint32(16)).astype("<u2").tobytes()


def find_candidate_edges(signatures: DataFrame, min_similarity: float) -> DataFrame:
    """Return edges (`src`, `dst`) connecting the candidates in `signatures` (`doc_id`, `n_shingles`, `signature`).

    `votes` is the number of leaves in oversized buckets for which `src` is the representative. Hot
    roots are salted across all partitions, so their leaves cannot all be compared. Instead, they are
    all treated as candidates and linked to the same document.
    """
    sample = map_batches(
        signatures.filter(f"pmod(xxhash64(doc_id), {_HOT_ROOT_SAMPLE_SIZE}) = 0"),
        _build_leaves,
        _LEAVES_SCHEMA,
    )
    roots = sample.groupBy("root").agg(
        (F.count("*") * _HOT_ROOT_SAMPLE_SIZE).alias("count"),
        F.min("doc_id").alias("dst"),
    )
    hot_keys = find_hot_keys(roots, ["root"])
    is_hot = xxhash64("root").isin(hot_keys)
    leaves = map_batches(signatures, _build_leaves, _LEAVES_SCHEMA)
    salt = when(is_hot, col("doc_id"))
    sorted_leaves = leaves.repartition("root", salt).sortWithinPartitions(
        "root", "doc_id"
    )
    edges = map_batches(
        sorted_leaves, partial(_link_neighbours, min_similarity), _CANDIDATES_SCHEMA
    )
    if not hot_keys:
        return edges
    hot_leaves = leaves.join(broadcast(roots.filter(is_hot)), "root")
    return edges.union(hot_leaves.selectExpr("doc_id AS src", "dst", "0L AS votes"))


def _build_leaves(batches: Batches) -> Batches:
    """Yield one leaf per set and tree, with a band of four full MinHash values as its `root`."""
    for batch in batches:
        hashes = np.frombuffer(b"".join(batch["signature"].to_pylist()), "<u2").reshape(
            -1, NUM_HASHES
        )
        bits = np.packbits(np.hstack([hashes >> 8 & 1, hashes >> 9 & 1]), axis=1)
        sketches = pa.array(list(map(bytes, bits)), pa.binary())
        for tree in range(NUM_TREES):
            roots = (
                hashes[:, tree * _HASHES_PER_ROOT : (tree + 1) * _HASHES_PER_ROOT]
                .copy()
                .view("<i8")
                .ravel()
                ^ tree
            )
            yield pa.record_batch(
                [roots, batch["doc_id"], batch["n_shingles"], sketches],
                schema=_LEAVES_SCHEMA,
            )


def _link_neighbours(min_similarity: float, batches: Batches) -> Batches:
    # MinHash values differ with probability 1 - similarity, and a 2-bit sketch detects 3/4 of those mismatches.
    p_mismatch = 0.75 * (1 - min_similarity)
    max_distance = NUM_HASHES * p_mismatch + _MARGIN_STDDEVS * sqrt(
        NUM_HASHES * p_mismatch * (1 - p_mismatch)
    )
    for leaves in _batch_by_root(batches):
        ids = leaves["doc_id"].to_numpy()
        sizes = leaves["n_shingles"].to_numpy()
        sketches = np.frombuffer(
            b"".join(leaves["sketch"].to_pylist()), np.uint64
        ).reshape(len(ids), 2, -1)
        roots = leaves["root"].to_numpy()
        indices = np.arange(len(ids))
        _, starts, counts = np.unique(roots, return_index=True, return_counts=True)
        is_oversized = counts > REGION_SIZE
        leaders = indices.copy()
        votes = np.zeros(len(ids), np.int64)
        for start, count in zip(
            starts[is_oversized], counts[is_oversized], strict=True
        ):
            leaders[start : start + count] = start
            votes[
                start + _find_representative_sketch(sketches[start : start + count])
            ] = count
        for first, second in _iter_same_root_pairs(
            roots, indices[np.repeat(~is_oversized, counts)]
        ):
            smaller = np.minimum(sizes[first], sizes[second])
            larger = np.maximum(sizes[first], sizes[second])
            is_close = (
                _hamming_distances(sketches[first], sketches[second]) <= max_distance
            )
            is_new = (
                is_close
                & (smaller + 1 > min_similarity * larger)
                & (leaders[first] != leaders[second])
            )
            if is_new.any():
                _, leaders = find_local_components(
                    np.append(indices, first[is_new]),
                    np.append(leaders, second[is_new]),
                )
        emit_mask = (leaders != indices) | (votes > 0)
        yield pa.record_batch(
            [ids[emit_mask], ids[leaders[emit_mask]], votes[emit_mask]],
            schema=_CANDIDATES_SCHEMA,
        )


def _batch_by_root(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch sorted leaves into bounded chunks at root boundaries, dropping singleton buckets.

    A bucket is split only if it exceeds the chunk size. Its chunks overlap, so they all stay oversized and connected.
    """
    pending = _LEAVES_SCHEMA.empty_table()
    for batch in batches:
        pending = pa.concat_tables(
            [pending, pa.table(batch.columns, schema=_LEAVES_SCHEMA)]
        )
        if len(pending) >= LEAVES_PER_STEP:
            roots = pending["root"].to_numpy()
            split_index = int(np.searchsorted(roots, roots[-1]))
            yield from _drop_singleton_leaves(
                pending[:split_index] if split_index else pending
            )
            pending = pending[split_index:] if split_index else pending[-REGION_SIZE:]
    yield from _drop_singleton_leaves(pending)


def _drop_singleton_leaves(leaves: pa.Table) -> Iterator[pa.Table]:
    same_as_next = np.diff(leaves["root"].to_numpy()) == 0
    if same_as_next.any():
        yield leaves.filter(
            np.append(same_as_next, False) | np.append(False, same_as_next)
        )


def _iter_same_root_pairs(
    roots: np.ndarray, indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of `indices` that share a root. Assumes buckets of at most `REGION_SIZE` leaves."""
    roots = roots[indices]
    for offset in range(1, REGION_SIZE):
        matches = np.flatnonzero(roots[offset:] == roots[:-offset])
        yield indices[matches], indices[matches + offset]


def _find_representative_sketch(sketches: np.ndarray) -> int:
    majority = np.packbits(
        np.unpackbits(sketches.view(np.uint8), axis=2).mean(axis=0) > 0.5, axis=1
    )
    return int(_hamming_distances(sketches, majority.view(np.uint64)).argmin())


def _hamming_distances(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    diff_bits = first ^ second
    return np.bitwise_count(diff_bits[:, 0] | diff_bits[:, 1]).sum(axis=1)
