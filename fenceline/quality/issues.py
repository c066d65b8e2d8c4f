"""Validation issue reporting. An issue is one missing (null or empty) field in one record."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    format_string,
    lit,
    posexplode,
    row_number,
    when,
)

from fenceline.functions.per_source import expected_fields
from fenceline.functions.reuse import built_once
from fenceline.operators.frames import with_pushdown_barrier, union_all
from fenceline.schemas import SourceFrames

# Number of issues shown to an operator per file, and their message template.
SAMPLE_SIZE = 10
MISSING_FIELD_MESSAGE = "row %d: missing field '%s'"

_FILE_KEYS = ("source", "file_key")
_FLAGGED_COLUMNS = (*_FILE_KEYS, "row_num", "missing")


@built_once
def missing_bits(fields: tuple[str, ...]) -> Column:
    """Return a bitmask in which bit n is set if `fields[n]` is null or empty."""
    return sum(
        when(col(field) != "", 0).otherwise(1 << bit)
        for bit, field in enumerate(fields)
    )


def flagged_records(records: SourceFrames) -> DataFrame:
    """Return the `source`, `file_key`, `row_num` and `missing` bitmask of each incomplete record."""
    checked = union_all(
        df.select(
            lit(source.name), "file_key", "row_num", missing_bits(source.fields)
        ).toDF(*_FLAGGED_COLUMNS)
        for source, df in records.items()
    )
    return with_pushdown_barrier(checked, "missing").filter("missing != 0")


def list_issues(flagged: DataFrame) -> DataFrame:
    """Explode the output of `flagged_records` into one row per missing `field`.

    Each row includes the `field_position` and a `message`.
    """
    return (
        flagged.select("*", posexplode(expected_fields()).alias("bit", "field"))
        .filter("getbit(missing, bit) = 1")
        .withColumns(
            {
                "field_position": col("bit") + 1,
                "message": format_string(MISSING_FIELD_MESSAGE, "row_num", "field"),
            }
        )
        .drop("missing", "bit")
    )


def first_issues(flagged: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """Return the first `n` issues of each file, numbered by `issue_no`.

    These all occur in the file's first `n` flagged records, so each task shuffles at most `n` rows per file.
    """
    window = Window.partitionBy(*_FILE_KEYS)
    earliest = flagged.withColumn(
        "place", row_number().over(window.orderBy("row_num"))
    ).filter(col("place") <= n)
    return (
        list_issues(earliest.drop("place"))
        .withColumn(
            "issue_no", row_number().over(window.orderBy("row_num", "field_position"))
        )
        .filter(col("issue_no") <= n)
    )


def issue_sample(flagged: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """Return `first_issues` joined with each file's total issue count."""
    totals = flagged.groupBy(*_FILE_KEYS).agg(
        F.sum(bit_count("missing")).alias("issues_count")
    )
    sample = first_issues(flagged, n).join(totals, list(_FILE_KEYS))
    return sample.select(
        *_FILE_KEYS, "issue_no", "row_num", "field", "message", "issues_count"
    )
