"""Per-file ingestion statistics for the manifest: counts and a sample of the first issues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    format_string,
    get,
    isnotnull,
    sort_array,
    transform,
    when,
)

from fenceline.functions.numbers import total
from fenceline.functions.object_keys import processed_key
from fenceline.functions.per_source import expected_fields
from fenceline.operators.frames import union_all
from fenceline.quality.issues import MISSING_FIELD_MESSAGE, SAMPLE_SIZE
from fenceline.storage.processed import file_id

_LISTING_COLUMNS = ("upload_id", "uploaded_at", "size_bytes", "source")
_COUNT_COLUMNS = ("record_count", "flagged_records", "issues_count", "refused")


def build_manifest_entries(files: DataFrame, chunk_stats: DataFrame) -> DataFrame:
    """Aggregate `chunk_stats` into one manifest entry per listed file. Counts are null for skipped files."""
    first_flagged = F.slice(
        sort_array(flatten(collect_list("first_flagged"))), 1, SAMPLE_SIZE
    )
    by_file = union_all([files, chunk_stats]).groupBy("object_key")
    totals = by_file.agg(
        *(F.max(name).alias(name) for name in _LISTING_COLUMNS),
        *(total(name).alias(name) for name in _COUNT_COLUMNS),
        first_flagged.alias("first_flagged"),
    )
    details = {
        "processed_key": processed_key(col("object_key")),
        "file_id": file_id("object_key"),
        "first_issues": F.slice(
            flatten(transform("first_flagged", _issue_messages)), 1, SAMPLE_SIZE
        ),
        **{name: col(name) for name in _COUNT_COLUMNS},
    }
    is_routed = isnotnull("source")
    status = when(is_routed, "processed").otherwise("skipped")
    return totals.withColumns(
        {
            "status": status,
            **{name: when(is_routed, expr) for name, expr in details.items()},
        }
    )


def _issue_messages(record: Column) -> Column:
    def format_message(field_index: Column) -> Column:
        return format_string(
            MISSING_FIELD_MESSAGE,
            record["row_num"],
            get(expected_fields(), field_index),
        )

    return transform(record["missing"], format_message)
