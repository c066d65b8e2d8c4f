"""The nine standard reports, each computed from one log.

Each report is a single aggregation. Partial aggregation runs before the shuffle, so a hot IP or
user contributes one row per task. Null keys form their own group. Columns named in `by` are
additional grouping keys.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, try_sum

from fenceline.functions.numbers import record_bytes
from fenceline.functions.times import extract_date_string, extract_hour_string
from fenceline.operators.ranking import ascending_order, descending_order, top_n
from fenceline.schemas import FIREWALL, VPC_FLOW, VPN, LogSource

# Default number of rows in a ranking report.
DEFAULT_TOP_N = 10

# Daily summary columns and the outcome that each counts. Normalization maps DROP to
# DENY, so `dropped` is 0 on a normalized log; dashboards still expect the column.
OUTCOME_COLUMNS = {
    "allowed": "ALLOW",
    "blocked": "DENY",
    "dropped": "DROP",
    "reset_count": "RESET",
}


def top_blocked_ips(
    firewall: DataFrame, n: int | None = DEFAULT_TOP_N, by: Sequence[str] = ()
) -> DataFrame:
    """Return the source IPs with the most denied events."""
    return _top_n_by_count(
        firewall.filter("action = 'DENY'"), "src_ip", "blocked_count", n, by
    )


def traffic_by_hour(firewall: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count events per hour and action."""
    return hourly_counts(firewall, "action", by).orderBy(
        *ascending_order("hour", "action")
    )


def top_talkers(
    firewall: DataFrame, n: int | None = DEFAULT_TOP_N, by: Sequence[str] = ()
) -> DataFrame:
    """Return the source IPs with the most bytes transferred (sent plus received)."""
    volumes = firewall.groupBy(*by, "src_ip").agg(
        try_sum(record_bytes(FIREWALL)).alias("total_bytes")
    )
    return top_n(volumes, "total_bytes", "src_ip", n)


def vpn_failed_auth(
    vpn: DataFrame, n: int | None = DEFAULT_TOP_N, by: Sequence[str] = ()
) -> DataFrame:
    """Return the users with the most failed logins."""
    return _top_n_by_count(
        vpn.filter("status = 'FAIL'"), "user", "failed_attempts", n, by
    )


def vpn_sessions(vpn: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum session seconds and bytes of successful events per user and gateway, sorted by descending duration."""
    return (
        vpn.filter("status = 'SUCCESS'")
        .groupBy(*by, "user", "vpn_gateway")
        .agg(
            try_sum("session_duration_sec").alias("total_session_sec"),
            try_sum("bytes_transferred").alias("total_bytes"),
        )
        .orderBy(*descending_order("total_session_sec", "user", "vpn_gateway"))
    )


def vpc_rejected_ports(
    flows: DataFrame, n: int | None = DEFAULT_TOP_N, by: Sequence[str] = ()
) -> DataFrame:
    """Return the destination ports with the most rejected flows."""
    return _top_n_by_count(
        flows.filter("action = 'DENY'"), "dst_port", "rejected_count", n, by
    )


def severity_by_hour(firewall: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count events per hour and severity."""
    return hourly_counts(firewall, "severity", by).orderBy(
        *ascending_order("hour", "severity")
    )


def denied_by_country(
    firewall: DataFrame, n: int | None = DEFAULT_TOP_N, by: Sequence[str] = ()
) -> DataFrame:
    """Return the source countries with the most denied events."""
    return _top_n_by_count(
        firewall.filter("action = 'DENY'"), "country_src", "denied_count", n, by
    )


def daily_summary(firewall: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize events, outcomes and bytes per day."""
    return (
        firewall.groupBy(*by, extract_date_string("timestamp").alias("day"))
        .agg(*traffic_totals())
        .orderBy(*ascending_order("day"))
    )


def hourly_counts(
    firewall: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count events per `hour` and `column` as `total`. The result is unsorted; streaming input is supported."""
    return firewall.groupBy(
        *by, extract_hour_string("timestamp").alias("hour"), column
    ).agg(count("*").alias("total"))


def traffic_totals() -> list[Column]:
    """Return the daily summary's aggregate expressions, usable with any grouping of the firewall log."""
    action = col("action")
    return [
        count("*").alias("total_events"),
        *(
            count_if(action == outcome).alias(name)
            for name, outcome in OUTCOME_COLUMNS.items()
        ),
        try_sum(record_bytes(FIREWALL)).alias("total_bytes"),
    ]


def _top_n_by_count(
    df: DataFrame, key: str, measure: str, n: int | None, by: Sequence[str]
) -> DataFrame:
    return top_n(df.groupBy(*by, key).agg(count("*").alias(measure)), measure, key, n)


@dataclass(frozen=True, eq=False)
class Report:
    """Definition of a standard report: its output file name, source log and schema."""

    name: str
    source: LogSource
    compute: Callable[..., DataFrame]
    key_types: Mapping[str, str]
    measures: tuple[str, ...]

    @property
    def column_types(self) -> dict[str, str]:
        """Mapping of column names to types, with key columns first."""
        return {**self.key_types, **dict.fromkeys(self.measures, "bigint")}


# The dashboard import depends on these file and column names.
TOP_BLOCKED_IPS = Report(
    "q1_top_blocked_ips",
    FIREWALL,
    top_blocked_ips,
    {"src_ip": "string"},
    ("blocked_count",),
)
TRAFFIC_BY_HOUR = Report(
    "q2_traffic_by_hour",
    FIREWALL,
    traffic_by_hour,
    {"hour": "string", "action": "string"},
    ("total",),
)
TOP_TALKERS = Report(
    "q3_top_talkers", FIREWALL, top_talkers, {"src_ip": "string"}, ("total_bytes",)
)
VPN_FAILED_AUTH = Report(
    "q4_vpn_failed_auth", VPN, vpn_failed_auth, {"user": "string"}, ("failed_attempts",)
)
VPN_SESSIONS = Report(
    "q5_vpn_sessions",
    VPN,
    vpn_sessions,
    {"user": "string", "vpn_gateway": "string"},
    ("total_session_sec", "total_bytes"),
)
VPC_REJECTED_PORTS = Report(
    "q6_vpc_rejected_ports",
    VPC_FLOW,
    vpc_rejected_ports,
    {"dst_port": "int"},
    ("rejected_count",),
)
SEVERITY_BY_HOUR = Report(
    "q7_severity_by_hour",
    FIREWALL,
    severity_by_hour,
    {"hour": "string", "severity": "string"},
    ("total",),
)
DENIED_BY_COUNTRY = Report(
    "q8_denied_by_country",
    FIREWALL,
    denied_by_country,
    {"country_src": "string"},
    ("denied_count",),
)
DAILY_SUMMARY = Report(
    "q9_daily_summary",
    FIREWALL,
    daily_summary,
    {"day": "string"},
    ("total_events", *OUTCOME_COLUMNS, "total_bytes"),
)

REPORTS = (
    TOP_BLOCKED_IPS,
    TRAFFIC_BY_HOUR,
    TOP_TALKERS,
    VPN_FAILED_AUTH,
    VPN_SESSIONS,
    VPC_REJECTED_PORTS,
    SEVERITY_BY_HOUR,
    DENIED_BY_COUNTRY,
    DAILY_SUMMARY,
)
# Reports limited to their top `DEFAULT_TOP_N` rows.
RANKINGS = (
    TOP_BLOCKED_IPS,
    TOP_TALKERS,
    VPN_FAILED_AUTH,
    VPC_REJECTED_PORTS,
    DENIED_BY_COUNTRY,
)

# The only fields that the reports read.
REPORTED_FIELDS = {
    FIREWALL: (
        "timestamp",
        "action",
        "src_ip",
        "bytes_sent",
        "bytes_received",
        "severity",
        "country_src",
    ),
    VPN: ("user", "vpn_gateway", "session_duration_sec", "bytes_transferred", "status"),
    VPC_FLOW: ("dst_port", "action"),
}

ReportFrames = Mapping[Report, DataFrame]
