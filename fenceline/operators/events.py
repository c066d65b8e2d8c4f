"""Normalize the three log sources into one **events** table with a common schema and values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from fenceline.functions.numbers import record_bytes
from fenceline.functions.outcomes import replace_values
from fenceline.functions.reuse import built_once
from fenceline.operators.frames import union_all
from fenceline.schemas import (
    ORIGIN_TYPES,
    PROTOCOL_NAMES,
    TIME_TYPES,
    VPC_FLOW,
    SourceFrames,
    LogSource,
)

EVENT_TYPES = {
    "source": "string",
    **ORIGIN_TYPES,
    "sensor": "string",
    "user": "string",
    "src_ip": "string",
    "dst_ip": "string",
    "dst_port": "int",
    "protocol": "string",
    "outcome": "string",
    "total_bytes": "bigint",
    "has_issues": "boolean",
    "issue_count": "int",
    "timestamp": "string",
    **TIME_TYPES,
}


def unify_logs(logs: SourceFrames) -> DataFrame:
    """Return one event per log record in the `EVENT_TYPES` schema. Columns missing from a source are null."""
    return union_all(
        log.select(*_event_columns(source)) for source, log in logs.items()
    )


@built_once
def _event_columns(source: LogSource) -> tuple[Column, ...]:
    columns = {name: col(name) for name in EVENT_TYPES if name in source.log_types}
    columns.update(
        source=lit(source.name),
        sensor=col(source.sensor_field),
        outcome=col(source.outcome_field),
        total_bytes=record_bytes(source),
        has_issues=col("_has_issues"),
        issue_count=col("_issue_count"),
    )
    if source is VPC_FLOW:
        columns["protocol"] = replace_values(col("protocol"), PROTOCOL_NAMES)
    return tuple(
        (columns[name] if name in columns else lit(None).cast(sql_type)).alias(name)
        for name, sql_type in EVENT_TYPES.items()
    )
