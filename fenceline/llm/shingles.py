"""Build word shingle sets and compute exact Jaccard similarity between sets within a single task."""

from collections.abc import Sequence

import numpy as np

from fenceline.llm.words import sorted_distinct, hash_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# For shingles found in more than 1 / divisor of the sets, a matrix product is faster than pairwise counting.
_COMMON_SHINGLE_DIVISOR = 32
_COLUMNS_PER_PRODUCT = 1024


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's shingles of `shingle_size` words.

    A text with fewer words produces one shingle. A text with no words produces none.
    """
    word_hashes = hash_words(text)
    num_shingles = max(1, len(word_hashes) - shingle_size + 1)
    shingles = word_hashes[:num_shingles]
    for offset in range(1, min(shingle_size, len(word_hashes))):
        shingles = (
            shingles * _HASH_MULTIPLIER + word_hashes[offset : offset + num_shingles]
        )
    return sorted_distinct(shingles)


def find_similar_pairs(
    sets: Sequence[np.ndarray], min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices i < j of set pairs whose Jaccard similarity is at least `min_percent` percent."""
    sizes = np.array([len(shingles) for shingles in sets])
    overlap_matrix = _intersection_sizes(
        np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets)
    )
    left, right = np.nonzero(
        np.triu(overlap_matrix >= np.maximum(1, min_percent * sizes // 100), 1)
    )
    overlaps = overlap_matrix[left, right].astype(np.int64)
    is_similar = 100 * overlaps >= min_percent * (sizes[left] + sizes[right] - overlaps)
    return left[is_similar], right[is_similar]


def _intersection_sizes(
    shingles: np.ndarray, set_ids: np.ndarray, num_sets: int
) -> np.ndarray:
    """Return a matrix with the pairwise set intersection sizes in its upper triangle."""
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_ids = set_ids[order]
    shingle_ids = _assign_run_ids(shingles)
    is_common = np.bincount(shingle_ids)[shingle_ids] > max(
        1, num_sets // _COMMON_SHINGLE_DIVISOR
    )
    overlap_matrix = np.zeros((num_sets, num_sets), np.int32)

    rows = set_ids[is_common]
    columns = _assign_run_ids(shingles[is_common])
    for first_column in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_PRODUCT):
        start, stop = np.searchsorted(
            columns, [first_column, first_column + _COLUMNS_PER_PRODUCT]
        )
        incidence_matrix = np.zeros((num_sets, _COLUMNS_PER_PRODUCT), np.float32)
        incidence_matrix[rows[start:stop], columns[start:stop] - first_column] = 1
        overlap_matrix += (incidence_matrix @ incidence_matrix.T).astype(np.int32)

    indices = np.flatnonzero(~is_common)
    shingle_ids = np.append(shingle_ids, -1)
    offset = 1
    while len(
        indices := indices[shingle_ids[indices] == shingle_ids[indices + offset]]
    ):
        np.add.at(
            overlap_matrix.reshape(-1),
            set_ids[indices] * num_sets + set_ids[indices + offset],
            np.int32(1),
        )
        offset += 1
    return overlap_matrix


def _assign_run_ids(values: np.ndarray) -> np.ndarray:
    return np.cumsum(np.diff(values, prepend=values[:1]) != 0)
