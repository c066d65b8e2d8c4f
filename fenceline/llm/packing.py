"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than the context window are split, into full windows and a remainder. The chunks
are hash-partitioned into groups, and each group is packed by one task that sees only their lengths.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fenceline.llm.encoding import ID_BYTES, Encoder, serialize_token_ids
from fenceline.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    compute_num_partitions,
    workspace,
)
from fenceline.llm.words import iter_values, select_id_and_bytes
from fenceline.runtime.scratch import materialize

PIECES_PER_GROUP = 50_000

_TOKENS_PER_BATCH = 2**20
_CHUNKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)
_PLACEMENTS_SCHEMA = pa.schema(
    {"piece": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
)


class WindowCapacityTree:
    """Segment tree of partially filled windows, with leaves indexed by remaining capacity.

    Each node stores the largest remaining capacity of any window in its subtree, so one root-to-leaf
    traversal finds the best fit, regardless of how many windows are open.
    """

    def __init__(self, window: int):
        self._first_leaf = 1 << window.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._with_room: defaultdict[int, list[int]] = defaultdict(list)

    def add(self, number: int, capacity: int) -> None:
        """Add a window with the given remaining capacity. Full windows are ignored."""
        if capacity:
            self._with_room[capacity].append(number)
            self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fit window for `length` and return its number and capacity, or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._first_leaf
        number = self._with_room[capacity].pop()
        self._update(capacity)
        return number, capacity

    def _update(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        self._largest[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit(lengths: Iterable[int], window: int) -> Iterator[tuple[int, int]]:
    """Assign each length to the best-fit open window or a new one, yielding the window number and offset."""
    open_windows = WindowCapacityTree(window)
    num_windows = 0
    for length in lengths:
        if not 0 < length <= window:
            raise ValueError(
                f"a piece of {length} tokens cannot be packed into windows of {window}"
            )
        number, capacity = open_windows.take_tightest(length) or (num_windows, window)
        num_windows = max(num_windows, number + 1)
        open_windows.add(number, capacity - length)
        yield number, window - capacity


def tokenize_and_chunk(docs: DataFrame, encoder: Encoder, window: int) -> DataFrame:
    """Tokenize each full `text` into chunks with `doc_id`, `start`, `length`, `doc_tokens` and `token_ids`.

    Null or empty text produces only the end token. Every row is treated as a separate document, including
    duplicates and rows with a null id. Other columns are ignored, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    return map_batches(
        select_id_and_bytes(docs),
        partial(_chunk_batches, broadcast_encoder, window),
        _CHUNKS_SCHEMA,
    )


def pack_chunks(pieces: DataFrame, window: int) -> DataFrame:
    """Add each chunk's `sequence_id` and its `offset` in that sequence. Chunks are contiguous from offset 0.

    `pieces` must have `doc_id`, `start` and `length`. Other columns pass through, except that existing
    `sequence_id` and `offset` columns are overwritten. Chunks of equal length are packed in order of
    `doc_id` and `start`. Sequence ids are unique but not necessarily consecutive.
    """
    # Materialize the generated chunk ids so that they stay stable across task retries.
    indexed_df = pieces.select(
        monotonically_increasing_id().alias("piece"), struct("*").alias("row")
    )
    with workspace(pieces.sparkSession):
        indexed_df = materialize(indexed_df)
    groups = compute_num_partitions(indexed_df.count(), PIECES_PER_GROUP)
    group_id = pmod(xxhash64("piece"), lit(groups)).alias("group")
    lengths_df = indexed_df.select(
        group_id, "piece", "row.doc_id", "row.start", "row.length"
    )
    placements_df = map_groups(
        lengths_df, ["group"], partial(_pack_group, window, groups), _PLACEMENTS_SCHEMA
    )
    packed_row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        indexed_df.join(placements_df, "piece")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Concatenate packed chunks into rows of `sequence_id`, `n_tokens`, chunk `offsets` and `token_ids`.

    Token ids are padded to the window size unless the token count is a power of two, since such a
    sequence can be batched with others of the same length.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "token_ids"))).alias(
        "pieces"
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    ids = aggregate("pieces.token_ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded_ids = rpad(ids, ID_BYTES * window, lit(serialize_token_ids([pad_id])))
    token_ids = (
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("token_ids")
    )
    return sequences_df.select(
        "sequence_id", "n_tokens", col("pieces.offset").alias("offsets"), token_ids
    )


def _chunk_batches(encoder: Broadcast, window: int, batches: Batches) -> Batches:
    chunks, buffered_tokens = [], 0
    for batch in batches:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), iter_values(batch["text"]), strict=True
        ):
            ids = encoder.value.encode(text)
            num_tokens = len(ids) // ID_BYTES
            for start in range(0, num_tokens, window):
                length = min(window, num_tokens - start)
                chunks.append(
                    (
                        doc_id,
                        start,
                        length,
                        num_tokens,
                        ids[ID_BYTES * start : ID_BYTES * (start + length)],
                    )
                )
                if (buffered_tokens := buffered_tokens + length) >= _TOKENS_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(chunks, pa.struct(_CHUNKS_SCHEMA))
                    )
                    chunks, buffered_tokens = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(chunks, pa.struct(_CHUNKS_SCHEMA)))


def _pack_group(window: int, groups: int, pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by(
        [
            ("length", "descending"),
            *((name, "ascending") for name in ("doc_id", "start", "piece")),
        ]
    )
    window_numbers, offsets = zip(
        *best_fit(pieces["length"].to_pylist(), window), strict=True
    )
    group_id = pieces["group"][0].as_py()
    return pa.table(
        [
            pieces["piece"],
            [number * groups + group_id for number in window_numbers],
            list(offsets),
        ],
        schema=_PLACEMENTS_SCHEMA,
    )
