"""Batch documents into blocks of word tokens for language model counting and scoring."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fenceline.llm.tasks import Batches
from fenceline.llm.words import iter_values, hash_words

# Sentinel hash that marks the end of a document. Also used as the context of a document's first word.
END = np.zeros(1, np.uint64)

_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
# Per-document memory overhead, measured in tokens.
_TOKENS_PER_DOCUMENT = 8


class TokenBlock(NamedTuple):
    """A batch of complete documents. `tokens` are indices into `words`, the block's sorted, distinct word hashes."""

    doc_ids: list[int | None]
    lengths: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    def contexts(self) -> np.ndarray:
        """Return each token's preceding token. The first token wraps around to the block's final end token."""
        return np.roll(self.tokens, 1)

    def pair_keys(self) -> np.ndarray:
        """Return the hash key of each (context, token) bigram."""
        return pair_keys(self.words[self.contexts()], self.words[self.tokens])


def pair_keys(context_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine each pair of context and word hashes into a 64-bit bigram key."""
    return context_hashes * _HASH_MULTIPLIER + word_hashes


def unique_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique keys, the index of one occurrence of each in `keys`, and the inverse indices."""
    unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
    occurrence_indices = np.empty(len(unique_keys), np.int64)
    occurrence_indices[inverse_indices] = np.arange(len(keys))
    return unique_keys, occurrence_indices, inverse_indices


def iter_token_blocks(batches: Batches, block_tokens: int) -> Iterator[TokenBlock]:
    """Tokenize (`doc_id`, `text`) rows and yield blocks of about `block_tokens` tokens."""
    doc_ids, hashed_docs, buffer_size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), iter_values(batch["text"]), strict=True
        ):
            doc_ids.append(doc_id)
            hashed_docs.append(np.concatenate([hash_words(text), END]))
            if (
                buffer_size := buffer_size + len(hashed_docs[-1]) + _TOKENS_PER_DOCUMENT
            ) >= block_tokens:
                block = _build_block(doc_ids, hashed_docs)
                doc_ids = []
                hashed_docs = []
                buffer_size = 0
                yield block
    if doc_ids:
        yield _build_block(doc_ids, hashed_docs)


def _build_block(
    doc_ids: list[int | None], hashed_docs: list[np.ndarray]
) -> TokenBlock:
    words, tokens = np.unique(np.concatenate(hashed_docs), return_inverse=True)
    return TokenBlock(
        doc_ids,
        np.array([len(doc) for doc in hashed_docs]),
        words,
        tokens.astype(np.uint32),
    )
