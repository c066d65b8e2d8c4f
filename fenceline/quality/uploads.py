"""Upload checks for diagnosing why a file was skipped or ingested incorrectly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_position,
    col,
    count,
    isnotnull,
    when,
)

from fenceline.functions.csv_text import parse_header
from fenceline.functions.object_keys import RAW, is_raw_file, route
from fenceline.functions.per_source import expected_fields
from fenceline.operators.frames import with_pushdown_barrier, union_all
from fenceline.operators.versions import get_latest_uploads
from fenceline.sources.notices import extract_object_keys
from fenceline.sources.uploads import UploadStore, csv_rows, raw_files, read_pieces


def build_routing_table(uploads: DataFrame) -> DataFrame:
    """Return the latest upload per object key with its status: `routed`, `unknown_source` or `ignored`."""
    sizes = uploads.selectExpr(
        "object_key",
        "upload_id",
        "uploaded_at",
        "bigint(octet_length(content)) AS size_bytes",
    )
    key = col("object_key")
    status = (
        when(isnotnull("source"), "routed")
        .when(is_raw_file(key), "unknown_source")
        .otherwise("ignored")
    )
    return (
        get_latest_uploads(sizes, count("*").alias("uploads"))
        .withColumn("source", route(key))
        .select(
            key, "uploads", "upload_id", "size_bytes", status.alias("status"), "source"
        )
    )


def detect_header_drift(store: UploadStore) -> DataFrame:
    """Return raw files whose header does not match the source schema, along with the differences."""
    header = col("header")
    expected = col("expected")
    extra_columns = F.filter(
        header,
        lambda name, index: ~array_contains(expected, name)
        | (array_position(header, name) <= index),
    )
    return (
        with_pushdown_barrier(
            _read_routed_chunks(store).filter("rows_before = 0"),
            "header",
            parse_header(col("content")),
        )
        .withColumn("expected", expected_fields())
        .filter(header != expected)
        .select(
            "object_key",
            "source",
            array_join(array_except(expected, header), ",").alias("absent_fields"),
            array_join(extra_columns, ",").alias("extra_columns"),
            (
                array_intersect(header, expected) != array_intersect(expected, header)
            ).alias("reordered"),
        )
    )


def ragged_records(store: UploadStore) -> DataFrame:
    """Find raw records whose field count differs from their file's header."""
    return (
        csv_rows(_read_routed_chunks(store))
        .filter("row_num > 0")
        .selectExpr(
            "object_key",
            "source",
            "row_num",
            "size(header) AS header_values",
            "size(values) AS record_values",
        )
        .filter("header_values != record_values")
    )


def reconcile_notices(store: UploadStore, notices: DataFrame) -> DataFrame:
    """Find raw files with a missing or stale arrival notice, and notices with no matching file."""
    last_upload = col("last_upload")
    last_notice = col("last_notice")
    problem = (
        when(last_notice.isNull(), "no_notice")
        .when(last_upload.isNull(), "no_file")
        .when(last_notice < last_upload, "stale_notice")
    )
    return (
        union_all([store.listing(RAW), extract_object_keys(notices)])
        .filter(is_raw_file(col("object_key")))
        .groupBy("object_key")
        .agg(
            F.max("uploaded_at").alias("last_upload"),
            F.max("received_at").alias("last_notice"),
        )
        .select("object_key", problem.alias("problem"), last_upload, last_notice)
        .filter("problem IS NOT NULL")
    )


def _read_routed_chunks(store: UploadStore) -> DataFrame:
    return read_pieces(store, raw_files(store.listing(RAW)))
