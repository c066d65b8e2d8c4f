"""Serialize parsed records from all sources to processed CSV lines, without a shuffle.

Applies the same steps as `operators.normalize`, but accesses fields by position instead of by name,
so a single scan of mixed raw files populates all three tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, expr, lit, size, when

from fenceline.functions.numbers import parse_number
from fenceline.functions.outcomes import DENIED_OUTCOMES, normalize_outcome
from fenceline.functions.per_source import lookup_by_source
from fenceline.functions.reuse import built_once
from fenceline.functions.times import normalize_timestamp
from fenceline.schemas import SOURCES, LogSource
from fenceline.storage.processed import csv_line

_MISSING_POSITIONS_EXPR = "array_compact(transform(fields, (value, place) -> if(value IS NULL AND row_num > 0, place, NULL)))"


def build_processed_lines(parsed: DataFrame, processed_at: str) -> DataFrame:
    """Add each record's CSV `line`, its `missing` field positions and a `refused` flag for denied outcomes.

    The placeholder row for a file without records gets an empty line and does not affect any count.
    """
    return parsed.withColumns(
        {**_intermediate_columns(), "_processed_at": lit(processed_at)}
    ).withColumns(_output_columns())


@built_once
def _intermediate_columns() -> dict[str, Column]:
    return {
        "missing": expr(_MISSING_POSITIONS_EXPR),
        "time_text": lookup_by_source(
            {source: _get_field(source, "timestamp") for source in SOURCES}
        ),
        "outcome": normalize_outcome(
            lookup_by_source(
                {source: _get_field(source, source.outcome_field) for source in SOURCES}
            )
        ),
    }


@built_once
def _output_columns() -> dict[str, Column]:
    timestamp = normalize_timestamp(col("time_text"))
    line = lookup_by_source(
        {source: _to_csv_line(source, timestamp) for source in SOURCES}
    )
    # The lambda excludes this projection from whole-stage codegen, which would generate a method too large to compile.
    is_denied = exists(
        lit(list(DENIED_OUTCOMES)), lambda outcome: outcome.eqNullSafe(col("outcome"))
    )
    return {"line": when(col("row_num") > 0, line).otherwise(b""), "refused": is_denied}


def _get_field(source: LogSource, name: str) -> Column:
    return expr(f"get(fields, {source.fields.index(name)})")


def _to_csv_line(source: LogSource, timestamp: Column) -> Column:
    values = {
        **{name: _get_field(source, name) for name in source.fields},
        **{
            name: parse_number(_get_field(source, name), sql_type)
            for name, sql_type in source.numeric_types.items()
        },
        "timestamp": timestamp,
        source.outcome_field: "outcome",
        "_source": "source",
        "_has_issues": size("missing") > 0,
        "_issue_count": size("missing"),
        "file_key": "object_key",
        "uploaded_at": col("uploaded_at").cast("string"),
    }
    return csv_line(values.get(name, name) for name in source.processed_types)
