"""Profiling and quality checks for field values that validation does not reject."""

from collections.abc import Iterable
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    get,
    inline,
    length,
    lit,
    nullif,
    posexplode,
    struct,
    when,
)

from fenceline.functions.addresses import is_ipv4
from fenceline.functions.numbers import parse_number, total
from fenceline.functions.outcomes import KNOWN_OUTCOMES, normalize_outcome
from fenceline.functions.per_source import expected_fields
from fenceline.functions.reuse import built_once
from fenceline.functions.times import normalize_timestamp, parse_time
from fenceline.operators.frames import union_all
from fenceline.schemas import (
    FIREWALL,
    MAIN_GATEWAYS,
    PROTOCOL_NAMES,
    SEVERITIES,
    VPC_FLOW,
    VPN,
    SourceFrames,
    LogSource,
)

MAX_PORT = 65535

# The documented values of each enumerated field, after normalization.
ALLOWED_VALUES = {
    FIREWALL: {
        "action": ("ALLOW", "DENY", "RESET"),
        "severity": SEVERITIES,
        "protocol": tuple(PROTOCOL_NAMES.values()),
        "policy_name": ("internet-access", "internal-only", "dmz-policy", "vpn-split"),
    },
    VPN: {
        "status": ("SUCCESS", "FAIL"),
        "event_type": ("AUTH_SUCCESS", "AUTH_FAIL", "SESSION_START", "SESSION_END"),
        "auth_method": ("certificate", "password", "MFA"),
        "vpn_gateway": MAIN_GATEWAYS,
    },
    VPC_FLOW: {
        "action": ("ALLOW", "DENY"),
        "protocol": tuple(PROTOCOL_NAMES),
        "log_status": ("OK",),
    },
}


class _DefectType(Enum):
    MISSING = 1
    MALFORMED = 2
    OUT_OF_RANGE = 3


def profile_timestamps(records: SourceFrames) -> DataFrame:
    """Return each distinct raw timestamp with its validity, normalized value and record count."""
    text = col("raw_text")
    return (
        union_all(df.selectExpr("timestamp AS raw_text") for df in records.values())
        .filter("raw_text != ''")
        .groupBy("raw_text")
        .agg(count("*").alias("records"))
        .withColumns(
            {
                "valid": parse_time(text).isNotNull(),
                "normalized": normalize_timestamp(text),
            }
        )
        .select("raw_text", "valid", "normalized", "records")
    )


def profile_outcomes(records: SourceFrames) -> DataFrame:
    """Count records per source and raw action or status, with the normalized outcome and whether it is known."""
    raw_values = union_all(
        df.select(
            lit(source.name).alias("source"),
            nullif(source.outcome_field, lit("")).alias("raw_value"),
        )
        for source, df in records.items()
    )
    outcome = normalize_outcome(col("raw_value"))
    return raw_values.groupBy("source", "raw_value").agg(
        outcome.alias("outcome"),
        outcome.isin(*KNOWN_OUTCOMES).eqNullSafe(True).alias("known"),
        count("*").alias("records"),
    )


def profile_fields(records: SourceFrames) -> DataFrame:
    """Return missing, malformed and out-of-range counts and the maximum value length per field."""
    defects = (
        total(when(col("defect") == kind, col("values"))).alias(kind.name.lower())
        for kind in _DefectType
    )
    return (
        union_all(_count_defects(df, source) for source, df in records.items())
        .groupBy("source", get(expected_fields(), "place").alias("field"))
        .agg(
            total("values").alias("records"),
            *defects,
            F.max("length").alias("max_length")
        )
    )


def vocabulary_violations(logs: SourceFrames) -> DataFrame:
    """Return values outside `ALLOWED_VALUES` with their record and file counts."""
    violations = union_all(
        log.select("_source", "file_key", _disallowed_values(source))
        for source, log in logs.items()
    )
    return (
        violations.filter("value IS NOT NULL")
        .groupBy(col("_source").alias("source"), "field", "value")
        .agg(count("*").alias("records"), count_distinct("file_key").alias("files"))
    )


@built_once
def _disallowed_values(source: LogSource) -> Column:
    entries = (
        struct(
            lit(field).alias("field"),
            when(~col(field).isin(*allowed), col(field)).alias("value"),
        )
        for field, allowed in ALLOWED_VALUES[source].items()
    )
    return inline(array(*entries))


def _count_defects(df: DataFrame, source: LogSource) -> DataFrame:
    """Count values by field index (`place`) and `defect`. Every field gets a row, even for empty input."""
    counts = (
        df.select(posexplode(array(*source.fields)).alias("place", "text"))
        .groupBy("place", _classify_defect(source).alias("defect"))
        .agg(
            count("*").alias("values"),
            nullif(F.max(length("text")), lit(0)).alias("length"),
        )
    )
    field_indexes = df.sparkSession.range(
        0, len(source.fields), numPartitions=1
    ).selectExpr("int(id) AS place")
    return union_all([counts, field_indexes]).withColumn("source", lit(source.name))


@built_once
def _classify_defect(source: LogSource) -> Column:
    """Return the defect type of `text` for the source field at index `place`, or null if it is valid."""
    text = col("text")

    def is_field_in(names: Iterable[str]) -> Column:
        return col("place").isin([source.fields.index(name) for name in names])

    ip_fields = (field for field in source.fields if field.endswith("_ip"))
    defect = (
        when(text.isNull() | (text == ""), _DefectType.MISSING)
        .when(
            is_field_in(["timestamp"]),
            when(parse_time(text).isNull(), _DefectType.MALFORMED),
        )
        .when(is_field_in(ip_fields), when(~is_ipv4(text), _DefectType.MALFORMED))
    )
    for sql_type in dict.fromkeys(source.numeric_types.values()):
        number = parse_number(text, sql_type)
        # Ports are the only fields of type int.
        in_range = number.between(0, MAX_PORT) if sql_type == "int" else number >= 0
        numeric_defect = (
            when(in_range, None)
            .when(number.isNull(), _DefectType.MALFORMED)
            .otherwise(_DefectType.OUT_OF_RANGE)
        )
        defect = defect.when(
            is_field_in(
                name for name, dtype in source.field_types.items() if dtype == sql_type
            ),
            numeric_defect,
        )
    return defect
