"""List the latest CSV uploads, route them to their log sources and parse their records."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    octet_length,
    posexplode_outer,
    transform,
)

from fenceline.functions.csv_text import (
    parse_header,
    find_last_index,
    split_records,
    split_values,
)
from fenceline.functions.numbers import total
from fenceline.functions.object_keys import matches_source, is_raw_file, route
from fenceline.functions.per_source import expected_fields
from fenceline.operators.frames import repartition_small_scan
from fenceline.operators.joins import BYTES_PER_ENTRY, MAX_BROADCAST_BYTES
from fenceline.operators.versions import get_latest_uploads
from fenceline.schemas import SOURCES, LogSource
from fenceline.sources.folders import UploadFolder

MAX_BROADCAST_IDS = 4_000_000


class UploadStore(Protocol):
    """Storage interface for uploads. Files are selected from the listing alone, without reading their content."""

    def listing(self, zone: str) -> DataFrame:
        """List `object_key`, `upload_id`, `uploaded_at` and `size_bytes` for the latest upload per key in `zone`.

        The size is null when the ID alone identifies an upload.
        """

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the listing for `keys` (distinct `object_key` values), omitting keys that do not exist."""

    def read(self, files: DataFrame, key_filter: Column) -> DataFrame:
        """Read the listed `raw_files` as CSV chunks with `source`, `object_key`, `uploaded_at` and `content`.

        Each chunk starts with its file's header. `piece` is the zero-based chunk index, `is_last` flags
        the final chunk and `rows_before` counts the records in earlier chunks. `key_filter` is a predicate
        that all listed keys satisfy, which a store may use to prune its scan.
        """

    def copy_to(self, folder: UploadFolder, files: DataFrame) -> DataFrame:
        """Copy the listed files to their `copy_key` in `folder` and return a listing of the copies."""


class UploadTable:
    """An `UploadStore` backed by a table with one row per upload and the whole file in `content`.

    The scan is filtered by a broadcast join on either the selected or the excluded upload IDs.
    File contents are shuffled only if both sets of IDs exceed the broadcast limit.
    """

    def __init__(self, uploads: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS):
        self._uploads = uploads
        self._versions = uploads.selectExpr(
            "object_key", "upload_id", "uploaded_at", "bigint(NULL) AS size_bytes"
        )
        self._max_broadcast_ids = max_broadcast_ids

    def listing(self, zone: str) -> DataFrame:
        return get_latest_uploads(
            self._versions.filter(col("object_key").startswith(zone))
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        return get_latest_uploads(self._versions).join(keys, "object_key")

    def read(self, files: DataFrame, key_filter: Column) -> DataFrame:
        selected_uploads = self._choose(files, key_filter).withColumn(
            "source", route(col("object_key"))
        )
        chunk_metadata = "0L AS rows_before", "0 AS piece", "true AS is_last"
        return selected_uploads.selectExpr(
            "source", "object_key", "uploaded_at", "content", *chunk_metadata
        )

    def copy_to(self, folder: UploadFolder, files: DataFrame) -> DataFrame:
        copy_keys = files.select("upload_id", "copy_key")
        (size,) = copy_keys.agg(
            total(octet_length("copy_key") + BYTES_PER_ENTRY)
        ).first()
        contents = self._uploads.join(
            broadcast(copy_keys) if size <= MAX_BROADCAST_BYTES else copy_keys,
            "upload_id",
        )
        return folder.put(contents.selectExpr("copy_key AS object_key", "content"))

    def _choose(self, files: DataFrame, key_filter: Column) -> DataFrame:
        scan = repartition_small_scan(self._uploads.filter(key_filter))
        selected_ids = files.select("upload_id")
        if selected_ids.count() <= self._max_broadcast_ids:
            return scan.join(broadcast(selected_ids), "upload_id", "left_semi")
        excluded_ids = (
            self._versions.filter(key_filter)
            .select("upload_id")
            .join(selected_ids, "upload_id", "left_anti")
        )
        if excluded_ids.count() <= self._max_broadcast_ids:
            return scan.join(broadcast(excluded_ids), "upload_id", "left_anti")
        return scan.join(selected_ids, "upload_id", "left_semi")


def raw_files(listing: DataFrame) -> DataFrame:
    """Filter a listing to CSV files in the raw zone and add their `source` (null if unknown)."""
    key = col("object_key")
    return listing.filter(is_raw_file(key)).withColumn("source", route(key))


def read_pieces(
    store: UploadStore, files: DataFrame, sources: Sequence[LogSource] = SOURCES
) -> DataFrame:
    """Read the listed `raw_files` that belong to `sources` as chunks of CSV text."""
    key = col("object_key")
    key_filter = is_raw_file(key) & reduce(
        or_, (matches_source(key, source) for source in sources)
    )
    return store.read(
        files.filter(col("source").isin([source.name for source in sources])),
        key_filter,
    )


def csv_rows(chunks: DataFrame) -> DataFrame:
    """Explode CSV chunks into one row per data record, with the chunk's metadata and the file's `header`.

    `values` holds the record's values, `row_num` starts at 1, and `positions` holds the header index
    of each source field. The first row of a file's last chunk lists all chunk indexes in `all_pieces`.
    A chunk with no records still produces one row, with no values and `row_num` 0.
    """
    content = col("content")
    header = col("header")
    records = col("records")
    return (
        chunks.withColumns(
            {"header": parse_header(content), "records": split_records(content)}
        )
        .withColumn(
            "positions",
            transform(expected_fields(), lambda field: find_last_index(header, field)),
        )
        .select(
            "*",
            posexplode_outer(F.slice(records, 2, F.size(records))).alias(
                "place", "record"
            ),
        )
        .withColumn("row_num", expr("nvl(rows_before + place + 1, 0)"))
        .withColumn(
            "all_pieces",
            expr("if(is_last AND nvl(place, 0) = 0, sequence(0, piece), NULL)"),
        )
        .withColumn("values", split_values(col("record")))
        .drop("content", "records", "place", "record")
    )


def parse_records(chunks: DataFrame) -> DataFrame:
    """Return `csv_rows` with `fields`, the source's field values in schema order (null where missing).

    Fields are matched by header name, using the last occurrence of a duplicate column. Absent columns
    and the trailing fields of a short record are null; unknown columns and extra values are dropped.
    """
    fields = expr("transform(positions, position -> nullif(get(values, position), ''))")
    return (
        csv_rows(chunks)
        .withColumn("fields", fields)
        .drop("header", "positions", "values")
    )
