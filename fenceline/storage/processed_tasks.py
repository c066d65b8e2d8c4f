"""Executor-side code for `processed.write_pieces`: write serialized CSV lines to part files and compute stats."""

from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

from fenceline.sources.folder_tasks import Batches, to_record_batches, open_root

WRITE_STATS_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        **dict.fromkeys(
            ("record_count", "flagged_records", "issues_count", "refused"), pa.int64()
        ),
        "first_flagged": pa.list_(
            pa.struct({"row_num": pa.int64(), "missing": pa.list_(pa.int32())})
        ),
    }
)


def write_pieces(
    uri: str, headers: Mapping[str, str], sample_size: int, batches: Batches
) -> Batches:
    """Write each piece of an input file as a part file in that file's partition, and return its write stats."""
    return to_record_batches(
        _write_part_files(open_root(uri), headers, sample_size, batches),
        WRITE_STATS_SCHEMA,
    )


def _write_part_files(
    root: fs.FileSystem, headers: Mapping[str, str], sample_size: int, batches: Batches
) -> Iterator[dict]:
    for (folder, piece), slices in groupby(
        _split_batches_by_piece(batches),
        lambda batch: (_first_value(batch, "folder"), _first_value(batch, "piece")),
    ):
        rows = pa.Table.from_batches(slices)
        header = headers[folder.partition("/")[0]]
        lines = rows["line"].to_numpy()
        root.create_dir(folder)
        _write_atomically(
            root, f"{folder}/{_part_name(piece)}", [header.encode(), b"".join(lines)]
        )
        if all_pieces := _first_value(rows, "all_pieces"):
            _truncate_stale_parts(root, folder, set(map(_part_name, all_pieces)))
        yield {
            "object_key": _first_value(rows, "object_key"),
            **_compute_piece_stats(rows, sample_size),
        }


def _split_batches_by_piece(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Slice record batches at piece boundaries."""
    for batch in batches:
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends.to_pylist()
            for name in ("folder", "piece")
        )
        for start, stop in pairwise(sorted({0}.union(*run_ends))):
            yield batch[start:stop]


def _first_value(rows: pa.Table | pa.RecordBatch, column: str) -> object:
    return rows[column][0].as_py()


def _part_name(piece: int) -> str:
    return f"part-{piece:05d}.csv"


def _write_atomically(root: fs.FileSystem, path: str, chunks: Iterable[bytes]) -> None:
    """Write to a temporary file and rename it, so failed or retried tasks never expose partial output."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}.draft"
    with root.open_output_stream(temp_path, compression=None) as file:
        for chunk in chunks:
            file.write(chunk)
    root.move(temp_path, path)


def _truncate_stale_parts(
    root: fs.FileSystem, folder: str, current_parts: set[str]
) -> None:
    """Truncate part files left over from an earlier version of the input file, so their rows are no longer read."""
    for entry in root.get_file_info(fs.FileSelector(folder)):
        if (
            entry.size
            and entry.base_name not in current_parts
            and not entry.base_name.startswith(".")
        ):
            _write_atomically(root, entry.path, [])


def _compute_piece_stats(rows: pa.Table, sample_size: int) -> dict:
    issue_counts = rows["missing"].combine_chunks().value_lengths().to_numpy()
    (flagged_indices,) = issue_counts.nonzero()
    return {
        "record_count": (rows["row_num"].to_numpy() > 0).sum(),
        "flagged_records": len(flagged_indices),
        "issues_count": issue_counts.sum(),
        "refused": rows["refused"].to_numpy().sum(),
        "first_flagged": rows.select(["row_num", "missing"])
        .take(flagged_indices[:sample_size])
        .to_pylist(),
    }
