"""Executor-side file I/O for `folders.UploadFolder`, operating on Arrow batches of object keys."""

import codecs
import errno
import io
import re
import shutil
from collections.abc import Iterable, Iterator
from itertools import chain, islice, pairwise
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

Batches = Iterable[pa.RecordBatch]

FILES_PER_BATCH = 256
_MIN_READ_BYTES = 2**16

ENTRY_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "is_folder": pa.bool_(),
        "modified_ns": pa.int64(),
        "size_bytes": pa.int64(),
    }
)
CHUNK_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "object_key": pa.string(),
        "uploaded_at": pa.timestamp("us"),
        "content": pa.string(),
        "rows_before": pa.int64(),
        "piece": pa.int32(),
        "is_last": pa.bool_(),
    }
)

# Matches a CSV record as in `functions.csv_text`, but allows the input to end inside a quoted value.
_CSV_RECORD_PATTERN = re.compile(
    rb'(?:[^"\r\n]++|(?<![^,\r\n])"(?:[^"]++|"")*+(?:"|\Z)|")++'
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_root(uri: str) -> fs.FileSystem:
    """Return a file system rooted at a Hadoop URI, so that its paths are object keys."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.SubTreeFileSystem(rest, fs.LocalFileSystem())
    authority, _, path = rest.removeprefix("//").partition("/")
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}"
    )
    return fs.SubTreeFileSystem(f"{base_path}/{path}", filesystem)


def to_record_batches(files: Iterable[dict], schema: pa.Schema) -> Batches:
    """Lazily convert rows to Arrow batches, so that task memory does not grow with the number of files."""
    remaining = iter(files)
    while batch_rows := list(islice(remaining, FILES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
    # The worker outlives the task and would otherwise hold on to the freed buffers while idle.
    pa.default_memory_pool().release_unused()


def expand_folders(uri: str, recursive: bool, batches: Batches) -> Batches:
    """Replace each folder entry with a listing of its contents."""
    root = open_root(uri)
    return to_record_batches(
        (
            child
            for entry in _iter_rows(batches)
            for child in _list_folder(root, entry, recursive)
        ),
        ENTRY_SCHEMA,
    )


def find_files(uri: str, batches: Batches) -> Batches:
    """Return a listing entry for each object key that exists."""
    root = open_root(uri)
    return to_record_batches(
        _to_entries(
            _get_file_info(root, file["object_key"]) for file in _iter_rows(batches)
        ),
        ENTRY_SCHEMA,
    )


def read_files(uri: str, piece_bytes: int, batches: Batches) -> Batches:
    """Read each file in chunks, replacing invalid UTF-8 bytes with U+FFFD."""
    root = open_root(uri)
    for file in _iter_rows(batches):
        with root.open_input_file(file["object_key"]) as stream:
            # A read allocates the full requested size, so a whole chunk per small file would fragment the heap.
            read_bytes = min(piece_bytes, max(stream.size(), _MIN_READ_BYTES))
            chunk_pairs = pairwise(
                chain(split_on_record_boundaries(stream, read_bytes), [None])
            )
            for chunk_index, ((rows_before, content), next_chunk) in enumerate(
                chunk_pairs
            ):
                chunk_metadata = {
                    "rows_before": rows_before,
                    "piece": chunk_index,
                    "is_last": next_chunk is None,
                }
                chunk = {
                    **file,
                    **chunk_metadata,
                    "content": content.decode(errors="replace"),
                }
                yield pa.RecordBatch.from_pylist([chunk], CHUNK_SCHEMA)


def split_on_record_boundaries(
    stream: BinaryIO, piece_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield (row offset, chunk) pairs. Each chunk is about `piece_bytes` long and starts with the CSV header."""
    buffer = stream.read(piece_bytes).removeprefix(codecs.BOM_UTF8)
    rows_before = 0
    while next_block := stream.read(piece_bytes):
        records = list(_CSV_RECORD_PATTERN.finditer(buffer))
        if len(records) > 2:
            header, partial_record = records[0], records[-1]
            yield rows_before, buffer[: partial_record.start()]
            rows_before += len(records) - 2
            buffer = header.group() + b"\n" + buffer[partial_record.start() :]
        buffer += next_block
    yield rows_before, buffer


def put_files(uri: str, batches: Batches) -> Batches:
    """Write each `object_key` from its `content` if present, otherwise copy it from `original_key`.

    Files are written to a temporary path and renamed when complete, so task failures and retries are safe.
    """
    root = open_root(uri)
    for batch in batches:
        for file in _iter_rows([batch]):
            folder = file["object_key"].rpartition("/")[0]
            temp_path = f"{folder}/.{uuid4().hex}.draft"
            root.create_dir(folder)
            with _open_original(file) as src, root.open_output_stream(
                temp_path, compression=None
            ) as dst:
                shutil.copyfileobj(src, dst)
            root.move(temp_path, file["object_key"])
        yield from to_record_batches(
            _to_entries(root.get_file_info(key.as_py()) for key in batch["object_key"]),
            ENTRY_SCHEMA,
        )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because a row may hold a whole file."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield from batch.slice(row_index, 1).to_pylist()


def _list_folder(root: fs.FileSystem, entry: dict, recursive: bool) -> Iterable[dict]:
    if not entry["is_folder"]:
        return [entry]
    return _to_entries(
        root.get_file_info(
            fs.FileSelector(
                entry["object_key"], allow_not_found=True, recursive=recursive
            )
        )
    )


def _get_file_info(root: fs.FileSystem, key: str) -> fs.FileInfo:
    try:
        return root.get_file_info(key)
    except OSError as error:
        if error.errno != errno.ENAMETOOLONG:
            raise
        return fs.FileInfo(key, fs.FileType.NotFound)


def _open_original(file: dict[str, str]) -> BinaryIO:
    if "content" in file:
        return io.BytesIO(file["content"].encode())
    return open_root(file["original_root"]).open_input_stream(
        file["original_key"], compression=None
    )


def _to_entries(found: Iterable[fs.FileInfo]) -> Iterator[dict]:
    return (
        {
            "object_key": file_info.path,
            "is_folder": file_info.type == fs.FileType.Directory,
            "modified_ns": file_info.mtime_ns,
            "size_bytes": file_info.size,
        }
        for file_info in found
        if file_info.type != fs.FileType.NotFound
    )
