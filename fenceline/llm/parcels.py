"""Array-valued message rows, for shuffles with too many keys to send one row per key.

Keys are 64-bit hashes, range-partitioned into shards. A `sender` splits its sorted keys into one
message per `shard`. Responses omit the keys: when sorted by shard, they align with the keys that
were sent. A sender includes each key only once, so even the most frequent word adds only one entry
per sender to its shard.
"""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

from fenceline.llm.words import iter_values

# Serialized array header: dtype, number of rows (0 for a 1-D array) and number of byte planes.
_HEADER = struct.Struct("<3sHB")


def build_message_schema(
    *array_columns: str, **extra_columns: pa.DataType
) -> pa.Schema:
    """Build a schema with `sender`, `shard`, binary `array_columns` and regular typed `extra_columns`."""
    return pa.schema(
        {
            "sender": pa.int64(),
            "shard": pa.int64(),
            **dict.fromkeys(array_columns, pa.binary()),
            **extra_columns,
        }
    )


def to_table(rows: Iterable[dict], schema: pa.Schema) -> pa.Table:
    """Convert rows to an Arrow table, serializing NumPy arrays. Missing columns are null."""
    packed_rows = [
        {
            name: pack(value) if isinstance(value, np.ndarray) else value
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(packed_rows, schema)


def pack(values: np.ndarray) -> bytes:
    """Serialize and compress an array, byte-shuffling it so that small counts take only a few bits.

    Unsorted hashes skip the byte shuffle, since repeated values are their only redundancy.
    """
    flat = np.ascontiguousarray(values).reshape(-1)
    num_planes = (
        1 if flat.dtype == np.uint64 and (flat[1:] < flat[:-1]).any() else flat.itemsize
    )
    header = _HEADER.pack(
        flat.dtype.str.encode(), len(values) if values.ndim == 2 else 0, num_planes
    )
    return header + zstandard.compress(
        flat.view(np.uint8).reshape(-1, num_planes).T.ravel(), 1
    )


def unpack(payload: bytes) -> np.ndarray:
    """Deserialize an array produced by `pack`."""
    type_code, num_rows, num_planes = _HEADER.unpack_from(payload)
    byte_planes = np.frombuffer(
        zstandard.decompress(payload[_HEADER.size :]), np.uint8
    ).reshape(num_planes, -1)
    values = np.stack(list(byte_planes), axis=1).reshape(-1).view(type_code.decode())
    return values.reshape(num_rows, -1) if num_rows else values


def unpack_columns(messages: pa.Table, *columns: str) -> list[np.ndarray]:
    """Deserialize each of the given columns and concatenate its arrays across rows."""
    return [
        np.concatenate(
            [unpack(payload) for payload in iter_values(messages[name])], axis=-1
        )
        for name in columns
    ]


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each key."""
    return ((keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).view(
        np.int64
    )


def scatter_by_key(
    sender: int | None, num_shards: int, keys: np.ndarray, **values: np.ndarray
) -> Iterator[dict]:
    """Partition sorted `keys` and their aligned values into one message per non-empty shard."""
    return scatter_to_shards(
        sender, get_shard_ids(keys, num_shards), keys=keys, **values
    )


def scatter_to_shards(
    sender: int | None, shard_ids: np.ndarray, **values: np.ndarray
) -> Iterator[dict]:
    """Partition values by their sorted `shard_ids` into one message per shard, with its entry count in `size`."""
    bounds = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1)).tolist()
    for start, stop in zip(bounds, bounds[1:], strict=False):
        shard_values = {name: array[start:stop] for name, array in values.items()}
        yield {
            "sender": sender,
            "shard": int(shard_ids[start]),
            "size": stop - start,
            **shard_values,
        }


def respond_by_key(
    requests: pa.Table, keys: np.ndarray, **values: np.ndarray
) -> Iterator[dict]:
    """Look up each request's keys in the sorted `keys` and yield their values, using zero for missing keys."""
    padded_values = {
        name: np.insert(array, len(keys), 0, axis=-1) for name, array in values.items()
    }
    padded_keys = np.append(keys, np.uint64(0))
    for sender, shard, payload in zip(
        *(iter_values(requests[name]) for name in ("sender", "shard", "keys")),
        strict=True
    ):
        requested_keys = unpack(payload)
        indices = np.searchsorted(keys, requested_keys)
        indices[padded_keys[indices] != requested_keys] = len(keys)
        yield {
            "sender": sender,
            "shard": shard,
            **{name: array[..., indices] for name, array in padded_values.items()},
        }


def respond_by_index(
    requests: pa.Table, indices: np.ndarray, **values: np.ndarray
) -> Iterator[dict]:
    """Like `respond_by_key` for requests without keys, given the concatenated `indices` of all their entries."""
    stop = 0
    for sender, shard, size in zip(
        *(iter_values(requests[name]) for name in ("sender", "shard", "size")),
        strict=True
    ):
        start, stop = stop, stop + size
        yield {
            "sender": sender,
            "shard": shard,
            **{name: array[indices[start:stop]] for name, array in values.items()},
        }


def sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum `values` by index into an integer array of length `size`."""
    totals = np.zeros(size, np.int64)
    np.add.at(totals, indices, values.astype(np.int64, copy=False))
    return totals
