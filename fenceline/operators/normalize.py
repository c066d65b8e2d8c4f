"""Validate, normalize, enrich and cast raw records to produce a typed log.

Every step is a projection: nothing is shuffled and no record is dropped. The expressions depend
only on the source, so they are built once and reused.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from fenceline.functions.numbers import parse_number
from fenceline.functions.outcomes import normalize_outcome
from fenceline.functions.reuse import built_once
from fenceline.functions.times import normalize_timestamp, parse_time
from fenceline.schemas import LogSource


def utc_now() -> str:
    """Return the current UTC time in the format used by `_processed_at`."""
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat(timespec="seconds")


def validate_records(records: DataFrame, required_fields: Sequence[str]) -> DataFrame:
    """Set empty or missing required fields to null, and count them in `_issue_count`.

    Values are not trimmed or type-checked: whitespace and unparseable numbers do not count as issues.
    """
    existing_columns = set(records.columns)
    missing_columns = {
        field: lit(None).cast("string")
        for field in required_fields
        if field not in existing_columns
    }
    padded = records.withColumns(missing_columns) if missing_columns else records
    return padded.withColumns(_validation_columns(tuple(required_fields)))


def normalize_records(
    records: DataFrame, source: LogSource, processed_at: str | None = None
) -> DataFrame:
    """Validate records, normalize their timestamp and outcome, and add the audit and time columns.

    Fields remain strings. An unparseable timestamp is left unchanged, with a null `event_time`.
    """
    processed_at_col = lit(processed_at or utc_now())
    return validate_records(records, source.fields).withColumns(
        {**_normalized_columns(source), "_processed_at": processed_at_col}
    )


def to_typed_log(
    records: DataFrame, source: LogSource, processed_at: str | None = None
) -> DataFrame:
    """Normalize records and cast their numeric fields; unparseable numbers become null."""
    return normalize_records(records, source, processed_at).select(
        *_typed_columns(source)
    )


def with_event_time(processed: DataFrame) -> DataFrame:
    """Add `event_time` and `event_date`, parsed from the `timestamp` string column."""
    return processed.withColumns(_time_columns())


@built_once
def _validation_columns(fields: tuple[str, ...]) -> dict[str, Column]:
    values = {field: when(col(field) != "", col(field)) for field in fields}
    return {
        **values,
        "_issue_count": sum(isnull(value).cast("int") for value in values.values()),
    }


@built_once
def _time_columns() -> dict[str, Column]:
    event_time = parse_time(col("timestamp"))
    return {"event_time": event_time, "event_date": event_time.cast("date")}


@built_once
def _normalized_columns(source: LogSource) -> dict[str, Column]:
    return {
        "timestamp": normalize_timestamp(col("timestamp")),
        source.outcome_field: normalize_outcome(col(source.outcome_field)),
        **_time_columns(),
        "_source": lit(source.name),
        "_has_issues": col("_issue_count") > 0,
    }


@built_once
def _typed_columns(source: LogSource) -> tuple[Column, ...]:
    numeric_types = source.numeric_types
    return tuple(
        (
            parse_number(col(name), numeric_types[name]).alias(name)
            if name in numeric_types
            else col(name)
        )
        for name in source.log_types
    )
