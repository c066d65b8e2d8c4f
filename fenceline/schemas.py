"""Schemas of the three log sources. One declaration drives validation, casting, storage and table DDL.

Two kinds of DataFrame are used throughout the library:

* **records**: a source's raw fields as strings, plus the lineage columns `file_key`, `row_num`
  and `uploaded_at`;
* a **log**: the same rows validated, normalized and typed (`LogSource.log_types`).
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

ORIGIN_TYPES = {
    "file_key": "string",
    "row_num": "bigint",
    "uploaded_at": "timestamp_ntz",
}
AUDIT_TYPES = {"_source": "string", "_processed_at": "string", "_has_issues": "boolean"}
TIME_TYPES = {"event_time": "timestamp_ntz", "event_date": "date"}

# Firewall severity levels, from least to most severe.
SEVERITIES = ("low", "medium", "high", "critical")
# The two VPN gateways that are expected to be load-balanced.
MAIN_GATEWAYS = ("vpn-gw-01", "vpn-gw-02")
# Maps the IANA protocol numbers in flow logs to the names used in firewall logs.
PROTOCOL_NAMES = {"6": "TCP", "17": "UDP", "1": "ICMP"}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in column_types.items())


@dataclass(frozen=True, eq=False)
class LogSource:
    """A log format: its fields in file order, and which hold the outcome, sensor ID and byte counts."""

    name: str
    field_types: Mapping[str, str]
    outcome_field: str
    sensor_field: str
    byte_fields: tuple[str, ...]

    @property
    def fields(self) -> tuple[str, ...]:
        """The field names, in file order."""
        return tuple(self.field_types)

    @property
    def numeric_types(self) -> dict[str, str]:
        """The numeric fields and their SQL types."""
        return {
            name: sql_type
            for name, sql_type in self.field_types.items()
            if sql_type != "string"
        }

    @property
    def record_table(self) -> str:
        """Name of the input table that holds this source's raw records."""
        return f"{self.name.replace('-', '_')}_raw"

    @property
    def log_table(self) -> str:
        """Name of the SQL table over this source's processed files."""
        return f"{self.name.replace('-', '_')}_logs"

    @property
    def record_types(self) -> dict[str, str]:
        """Schema of the raw records."""
        return {**ORIGIN_TYPES, **dict.fromkeys(self.field_types, "string")}

    @property
    def processed_types(self) -> dict[str, str]:
        """Schema of a processed CSV file."""
        return {
            **self.field_types,
            **AUDIT_TYPES,
            "_issue_count": "int",
            **ORIGIN_TYPES,
        }

    @property
    def log_types(self) -> dict[str, str]:
        """Schema of a log: the processed columns plus the parsed event time and date (null if invalid)."""
        return {**self.processed_types, **TIME_TYPES}


# The fields of each log format, in file order, with their SQL types.
FIREWALL = LogSource(
    name="firewall",
    field_types={
        "timestamp": "string",
        "device_id": "string",
        "action": "string",
        "src_ip": "string",
        "dst_ip": "string",
        "src_port": "int",
        "dst_port": "int",
        "protocol": "string",
        "bytes_sent": "bigint",
        "bytes_received": "bigint",
        "duration_sec": "double",
        "severity": "string",
        "policy_name": "string",
        "country_src": "string",
        "country_dst": "string",
    },
    outcome_field="action",
    sensor_field="device_id",
    byte_fields=("bytes_sent", "bytes_received"),
)

VPN = LogSource(
    name="vpn",
    field_types={
        "timestamp": "string",
        "device_id": "string",
        "event_type": "string",
        "user": "string",
        "src_ip": "string",
        "vpn_gateway": "string",
        "auth_method": "string",
        "session_duration_sec": "bigint",
        "bytes_transferred": "bigint",
        "status": "string",
        "failure_reason": "string",
    },
    outcome_field="status",
    sensor_field="device_id",
    byte_fields=("bytes_transferred",),
)

VPC_FLOW = LogSource(
    name="vpc-flow",
    field_types={
        "timestamp": "string",
        "account_id": "string",
        "interface_id": "string",
        "src_ip": "string",
        "dst_ip": "string",
        "src_port": "int",
        "dst_port": "int",
        "protocol": "string",
        "packets": "bigint",
        "bytes": "bigint",
        "action": "string",
        "log_status": "string",
    },
    outcome_field="action",
    sensor_field="interface_id",
    byte_fields=("bytes",),
)

# Order matters: an object key that matches several sources is routed to the first.
SOURCES = (FIREWALL, VPN, VPC_FLOW)

SourceFrames = Mapping[LogSource, DataFrame]
