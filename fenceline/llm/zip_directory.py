"""Locate the members of a ZIP file with a few range reads, following the ZIP specification (APPNOTE)."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# ZIP record layouts. Fields the reader does not need are skipped as padding.
_EOCD = struct.Struct("<4sH4xHLLH")
_ZIP64_LOCATOR = struct.Struct("<4s4xQ4x")
_ZIP64_EOCD = struct.Struct("<4s12xL12xQQQ")
_DIRECTORY_ENTRY = struct.Struct("<4s4xHH8xLLHHH8xL")
_LOCAL_HEADER = struct.Struct("<4s22xHH")
_EXTRA_FIELD = struct.Struct("<HH")
_SIGNATURES = {
    _EOCD: b"PK\x05\x06",
    _ZIP64_LOCATOR: b"PK\x06\x07",
    _ZIP64_EOCD: b"PK\x06\x06",
    _DIRECTORY_ENTRY: b"PK\x01\x02",
    _LOCAL_HEADER: b"PK\x03\x04",
}
_ZIP64_EXTRA_FIELD_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800
_CHUNK_BYTES = 2**20


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match the expected format or its own index."""


class ZipMember(NamedTuple):
    """A central directory entry. `size` is the compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    """Read exactly `size` bytes starting at `offset`."""
    if offset < 0 or offset + size > file.size():
        raise CorruptArchiveError(
            f"bytes {offset} to {offset + size} lie outside the file"
        )
    return file.read_at(size, offset)


def read_directory(file: pa.NativeFile) -> list[ZipMember]:
    """List all members. Values that exceed 32 bits are read from ZIP64 records and extra fields."""
    entry_count, size, offset = _find_directory(file)
    directory = read_range(file, offset, size)
    pos = 0
    members = []
    for _ in range(entry_count):
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _unpack_record(_DIRECTORY_ENTRY, directory, pos)
        if flags & _ENCRYPTED_FLAG:
            raise CorruptArchiveError("encrypted members cannot be read")
        name_end = pos + _DIRECTORY_ENTRY.size + name_size
        name = directory[name_end - name_size : name_end].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        _, compressed_size, header_offset = _resolve_zip64_values(
            directory[name_end : name_end + extra_size],
            uncompressed_size,
            compressed_size,
            header_offset,
        )
        members.append(ZipMember(name, method, compressed_size, header_offset))
        pos = name_end + extra_size + comment_size
    return members


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the offset of the member's data. Its local header may differ in length from its directory entry."""
    name_size, extra_size = _unpack_record(
        _LOCAL_HEADER, read_range(file, member.header_offset, _LOCAL_HEADER.size)
    )
    return member.header_offset + _LOCAL_HEADER.size + name_size + extra_size


def iter_member_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the lines of a stored or deflated member, which may itself be a `.gz` file."""
    start = read_data_offset(file, member)
    chunk_offsets = range(0, member.size, _CHUNK_BYTES)
    chunks = (
        read_range(file, start + offset, min(_CHUNK_BYTES, member.size - offset))
        for offset in chunk_offsets
    )
    if member.method == DEFLATED:
        chunks = _inflate(chunks, -zlib.MAX_WBITS)
    elif member.method != STORED:
        raise CorruptArchiveError(
            f"{member.name} uses the unsupported compression method {member.method}"
        )
    partial_line = b""
    for chunk in (
        _inflate(chunks, 16 + zlib.MAX_WBITS) if member.name.endswith(".gz") else chunks
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _find_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The archive comment may contain the signature, so accept only the EOCD record whose comment ends at EOF.
    pos = max(0, tail_size - _EOCD.size + 1)
    while (pos := tail.rfind(_SIGNATURES[_EOCD], 0, pos + 3)) >= 0:
        disk_number, *directory_info, comment_size = _unpack_record(_EOCD, tail, pos)
        if pos + _EOCD.size + comment_size == tail_size:
            break
    else:
        raise CorruptArchiveError("the end of the central directory is missing")
    locator_pos = pos - _ZIP64_LOCATOR.size
    if locator_pos >= 0 and tail.startswith(_SIGNATURES[_ZIP64_LOCATOR], locator_pos):
        (offset,) = _unpack_record(_ZIP64_LOCATOR, tail, locator_pos)
        disk_number, *directory_info = _unpack_record(
            _ZIP64_EOCD, read_range(file, offset, _ZIP64_EOCD.size)
        )
    if disk_number:
        raise CorruptArchiveError("archives that span several files cannot be read")
    return tuple(directory_info)


def _resolve_zip64_values(extra: bytes, *values: int) -> list[int]:
    """Replace sentinel values from the ZIP64 extra field, which stores only the overflowed values, in order."""
    sentinel_count, pos, zip64_values = values.count(_ZIP64_SENTINEL), 0, []
    while sentinel_count and pos + _EXTRA_FIELD.size <= len(extra):
        field_id, size = _EXTRA_FIELD.unpack_from(extra, pos)
        pos += _EXTRA_FIELD.size
        if field_id == _ZIP64_EXTRA_FIELD_ID and 8 * sentinel_count <= min(
            size, len(extra) - pos
        ):
            zip64_values = list(struct.unpack_from(f"<{sentinel_count}Q", extra, pos))
        pos += size
    if len(zip64_values) < sentinel_count:
        raise CorruptArchiveError("a ZIP64 extra field is missing")
    return [
        zip64_values.pop(0) if value == _ZIP64_SENTINEL else value for value in values
    ]


def _unpack_record(layout: struct.Struct, data: bytes, pos: int = 0) -> tuple:
    if not data.startswith(_SIGNATURES[layout], pos) or pos + layout.size > len(data):
        raise CorruptArchiveError(
            f"expected a ZIP record that starts with {_SIGNATURES[layout]!r}"
        )
    return layout.unpack_from(data, pos)[1:]


def _inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor is not None and not decompressor.eof:
        raise CorruptArchiveError("a compressed member is cut off")
