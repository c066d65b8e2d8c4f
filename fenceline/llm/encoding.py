"""Encode text as token ids, serialized as little-endian uint32 and readable with `numpy.frombuffer(ids, "<u4")`."""

import json
import re
import struct
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

from tokenizers import Tokenizer

from fenceline.llm.byte_level import to_symbols
from fenceline.llm.tasks import BoundedCache
from fenceline.llm.words import iter_text_chunks

ID_BYTES = 4
WORD_CACHE_SIZE = 500_000

# Preprocessing applied by a word-level BPE tokenizer before merging: lowercase, drop whitespace and split into words.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin-1 letters with optional trailing punctuation. Preprocessing only lowercases them and splits off the punctuation.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


def serialize_token_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)


@dataclass(frozen=True)
class Encoder:
    """Encodes text as token ids with a `tokenizers` tokenizer and appends `end_id`."""

    tokenizer_json: str
    end_id: int

    @classmethod
    def from_file(cls, tokenizer_path: str, end_id: int) -> "Encoder":
        """Load a tokenizer JSON file. Executors receive its contents, so they do not need access to the file."""
        return cls(Path(tokenizer_path).read_text(encoding="utf-8"), end_id)

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as serialized token ids. Results are cached per word for word-level tokenizers."""
        if self._is_word_level:
            parts = [
                b"".join(map(self._ids_of_word.__getitem__, chunk.split()))
                for chunk in iter_text_chunks(text)
            ]
        else:
            parts = [self._library_ids(text.decode(errors="replace"))]
        return b"".join([*parts, serialize_token_ids([self.end_id])])

    def _library_ids(self, text: str) -> bytes:
        return serialize_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_word_level(self) -> bool:
        config = json.loads(self.tokenizer_json)
        return (
            (config["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_LEVEL_PRE_TOKENIZERS
            and all(
                re.fullmatch(r"<\S+>", token["content"])
                for token in config["added_tokens"]
            )
            and not config["model"].get("dropout")
        )

    @cached_property
    def _ids_of_word(self) -> BoundedCache:
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: bytes) -> bytes:
            text = word.decode(errors="replace")
            if not (match := _PLAIN_WORD.fullmatch(text)):
                return self._library_ids(text)
            if (letters := match[1].lower().encode()) != word:
                return word_cache[letters] + word_cache[match[2].encode()]
            return serialize_token_ids(
                [token.id for token in tokenize(to_symbols(word))]
            )

        word_cache = BoundedCache(encode_word, WORD_CACHE_SIZE)
        return word_cache
