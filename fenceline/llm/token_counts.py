"""Count tokens for a byte-level BPE tokenizer, with a fast path for pre-tokens that encode to one token.

BPE never merges across pre-tokens, so a text's token count is the sum over its pre-tokens. A
pre-token in the vocabulary does not always encode to one token, since the merge order may never
produce it. `load_verified_vocabulary` therefore runs the merges on every vocabulary entry once,
before any document is read. Tasks count the verified entries with a set lookup and run merges only
on the remaining pre-tokens.
"""

import json
import re
import sys
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import chain, filterfalse, groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length
from pyspark.sql.pandas.types import from_arrow_type
from tokenizers import Regex, Tokenizer, normalizers

from fenceline.llm.byte_level import to_symbols, to_text
from fenceline.llm.tasks import BoundedCache, add_package_to_worker_path
from fenceline.llm.words import iter_values, iter_text_chunks, to_utf8_bytes

PRE_TOKEN_CACHE_SIZE = 600_000

_COUNTS_TYPE = pa.struct({"n_tokens": pa.int64(), "n_whole_tokens": pa.int64()})
_MAX_BMP_CODE_POINT = 0xFFFF
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


@dataclass(frozen=True)
class VerifiedVocabulary:
    """A serialized tokenizer with its verified single-token strings and pre-tokenization patterns."""

    tokenizer_json: str
    whole_tokens: frozenset[str]
    added_tokens: re.Pattern
    basic_pre_tokens: re.Pattern
    all_pre_tokens: re.Pattern

    def count(self, text: bytes) -> tuple[int, int]:
        """Return the total token count of a UTF-8 text and the number of tokens counted without running merges."""
        whole_count = merged_count = 0
        for chunk in iter_text_chunks(text):
            segments = self.added_tokens.split(chunk.decode(errors="replace"))
            whole_count += len(segments) - 1
            for segment in segments:
                # Character classes within the Basic Multilingual Plane (BMP) compile to bitmaps and are much faster.
                is_bmp_only = segment.isascii() or not _NON_BMP_PATTERN.search(segment)
                pre_tokens = (
                    self.basic_pre_tokens if is_bmp_only else self.all_pre_tokens
                ).findall(segment)
                unmatched = list(
                    filterfalse(self.whole_tokens.__contains__, pre_tokens)
                )
                whole_count += len(pre_tokens) - len(unmatched)
                merged_count += sum(map(self._merged_lengths.__getitem__, unmatched))
        return whole_count + merged_count, whole_count

    @cached_property
    def _merged_lengths(self) -> BoundedCache:
        tokenize = Tokenizer.from_str(self.tokenizer_json).model.tokenize
        return BoundedCache(
            lambda pre_token: len(tokenize(to_symbols(pre_token.encode()))),
            PRE_TOKEN_CACHE_SIZE,
        )


def load_verified_vocabulary(tokenizer_path: str) -> VerifiedVocabulary:
    """Load a `tokenizers` JSON file and find the vocabulary entries that encode to a single token.

    Raises ValueError unless the tokenizer is plain byte-level BPE.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    if not _is_plain_byte_level(config):
        raise ValueError(
            f"{tokenizer_path} is not a byte-level BPE tokenizer that leaves its input unchanged"
        )
    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
    verified_tokens = (
        to_text(symbols)
        for symbols in config["model"]["vocab"]
        if len(tokenize(symbols)) == 1
    )
    sorted_added_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    return VerifiedVocabulary(
        tokenizer_json,
        whole_tokens=frozenset(filter(None, verified_tokens)),
        added_tokens=re.compile(
            "|".join(map(re.escape, sorted_added_tokens)) or "(?!)"
        ),
        basic_pre_tokens=_pre_token_pattern(_MAX_BMP_CODE_POINT),
        all_pre_tokens=_pre_token_pattern(sys.maxunicode),
    )


def count_tokens(docs_df: DataFrame, vocabulary: VerifiedVocabulary) -> DataFrame:
    """Add the columns `n_bytes`, `n_tokens` and `n_whole_tokens` (tokens counted by the fast path).

    Counts cover the full `text` without adding BOS or EOS tokens; a special token within the text
    counts as one. Null text is treated as empty. Each input row produces one output row, including
    duplicates. Other columns pass through unchanged, including nulls, unless they share a name with
    an added column. No shuffle is needed, and only the vocabulary is broadcast.
    """
    add_package_to_worker_path(docs_df.sparkSession)
    broadcast_vocabulary = docs_df.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf(from_arrow_type(_COUNTS_TYPE))
    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_vocabulary.value.count(text) for text in iter_values(texts)],
            _COUNTS_TYPE,
        )

    text_bytes = to_utf8_bytes(col("text"))
    counts = count_batch(text_bytes)
    return docs_df.withColumns(
        {
            "n_bytes": length(text_bytes).cast("bigint"),
            **{name: counts[name] for name in _COUNTS_TYPE.names},
        }
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    has_whitespace_sensitive_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"\s", token["content"])
        for token in config["added_tokens"]
    )
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or model["dropout"]
            or config["normalizer"]
        )
        and not has_whitespace_sensitive_tokens
    )


def _pre_token_pattern(max_code_point: int) -> re.Pattern:
    letter, digit, space = (
        "".join(
            f"\\U{first:08x}-\\U{min(last, max_code_point):08x}"
            for first, last in _code_point_ranges(character_class)
            if first <= max_code_point
        )
        for character_class in (r"\p{L}", r"\p{N}", r"\s")
    )
    return re.compile(
        f"'(?:s|t|re|ve|m|ll|d)| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


@cache
def _code_point_ranges(character_class: str) -> list[tuple[int, int]]:
    """Return the class's code point ranges according to `tokenizers`, whose Unicode version may not match Python's."""
    remove_nonmatching = normalizers.Replace(
        Regex(f"[^{character_class}]+"), ""
    ).normalize_str
    blocks = (
        range(start, start + 0x800)
        for start in range(0, sys.maxunicode, 0x800)
        if start != 0xD800
    )
    code_points = map(
        ord,
        chain.from_iterable(
            remove_nonmatching("".join(map(chr, block))) for block in blocks
        ),
    )
    runs = (
        [point for _, point in run]
        for _, run in groupby(enumerate(code_points), lambda pair: pair[1] - pair[0])
    )
    return [(run[0], run[-1]) for run in runs]
