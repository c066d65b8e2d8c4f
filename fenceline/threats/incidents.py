"""End-to-end detection pipeline: run six detectors and correlate their alerts into incidents per IP."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    sort_array,
    struct,
    to_json,
)

from fenceline.functions.times import (
    HOUR,
    format_epoch_seconds,
    to_time_bucket,
    to_epoch_seconds,
)
from fenceline.operators.events import unify_logs
from fenceline.operators.frames import filter_not_null, union_all
from fenceline.operators.joins import join_summary
from fenceline.operators.timeline import sessionize_spans, span_bounds, span_times
from fenceline.runtime.concurrency import run_concurrently
from fenceline.runtime.scratch import materialize, scratch_scope
from fenceline.schemas import FIREWALL, VPC_FLOW, VPN, SourceFrames
from fenceline.storage.lake import Lake
from fenceline.threats import logins, network
from fenceline.threats.addresses import with_verdict

ALERTS = "curated/alerts"
INCIDENTS = "curated/incidents"
_PERIOD_TYPES = {"ip": "string", "first_time": "string", "last_time": "string"}
# An alert's (`ip`, `incident_start`) is the join key to its incident's (`ip`, `first_time`).
# `evidence` is the detector's output row, serialized as JSON.
ALERT_TYPES = {
    **_PERIOD_TYPES,
    **dict.fromkeys(("detector", "user", "evidence", "incident_start"), "string"),
}
INCIDENT_TYPES = {
    **_PERIOD_TYPES,
    "alerts": "bigint",
    "detectors": "string",
    "users": "bigint",
    "verdict": "string",
}


@dataclass(frozen=True)
class Detector:
    """A detection function, with SQL expressions that extract each finding's IP, time range and user."""

    name: str
    find: Callable[[SourceFrames], DataFrame]
    address: str = "src_ip"
    period: tuple[str, str] = ("first_time", "last_time")
    user: str = "string(NULL)"

    def alerts(self, logs: SourceFrames) -> DataFrame:
        """Run the detector and materialize findings with a non-null IP in the common alert schema."""
        first_second, last_second = (
            to_epoch_seconds(expr(bound).cast("timestamp_ntz")) for bound in self.period
        )
        alerts = filter_not_null(self.find(logs), self.address).select(
            lit(self.name).alias("detector"),
            col(self.address).alias("ip"),
            first_second.alias("first_second"),
            last_second.alias("last_second"),
            expr(self.user).alias("user"),
            to_json(struct("*")).alias("evidence"),
        )
        return materialize(alerts)


_LOGIN_DETECTOR_ARGS = {"period": ("login_time", "login_time"), "user": "`user`"}
DETECTORS = (
    Detector(
        "port_scans",
        lambda logs: network.detect_port_scans(
            unify_logs({source: logs[source] for source in (FIREWALL, VPC_FLOW)})
        ),
    ),
    Detector(
        "beaconing_pairs",
        lambda logs: network.detect_beaconing(logs[FIREWALL]),
        address="dst_ip",
    ),
    Detector(
        "vpn_password_spraying",
        lambda logs: logins.detect_password_spraying(logs[VPN]),
        period=("hour || ':00:00'", "hour || ':59:59'"),
    ),
    Detector(
        "blocked_but_accepted_flows",
        lambda logs: network.detect_bypass_flows(logs[VPC_FLOW], logs[FIREWALL]),
        period=("flow_time", "flow_time"),
    ),
    Detector(
        "vpn_success_after_failures",
        lambda logs: logins.detect_successes_after_failures(logs[VPN]),
        **_LOGIN_DETECTOR_ARGS
    ),
    Detector(
        "vpn_logins_from_blocked_ips",
        lambda logs: logins.detect_logins_from_blocked_ips(logs[VPN], logs[FIREWALL]),
        **_LOGIN_DETECTOR_ARGS
    ),
)


def detect_incidents(
    lake: Lake, logs: SourceFrames, verdicts: DataFrame, max_gap: int = HOUR
) -> DataFrame:
    """Run all detectors, overwrite the lake's `ALERTS` and `INCIDENTS` tables, and return the incidents."""
    alerts_table = lake.table(ALERTS, ALERT_TYPES)
    incidents_table = lake.table(INCIDENTS, INCIDENT_TYPES)
    with scratch_scope(lake.spark):
        detector_alerts = run_concurrently(
            lake.spark, (partial(detector.alerts, logs) for detector in DETECTORS)
        )
        alerts_table.overwrite(assign_incidents(union_all(detector_alerts), max_gap))
    incidents_table.overwrite(summarize_incidents(alerts_table.read(), verdicts))
    return incidents_table.read()


def assign_incidents(alerts: DataFrame, max_gap: int = HOUR) -> DataFrame:
    """Assign the same `incident_start` to an IP's alerts that overlap or are at most `max_gap` seconds apart.

    Alerts that start in the same time bucket are always within `max_gap` of each other, so only the buckets
    need to be sorted, regardless of how many alerts an IP has.
    """
    bucketed_alerts = alerts.withColumn(
        "slot", to_time_bucket(col("first_second"), max_gap + 1)
    )
    buckets = bucketed_alerts.groupBy("ip", "slot").agg(
        *span_bounds(), count("*").alias("count")
    )
    sessions = sessionize_spans(buckets, ["ip"], max_gap).select(
        "ip", "slot", "count", "run_start"
    )
    sessionized_alerts = join_summary(
        bucketed_alerts, sessions, ["ip", "slot"], spread_by=["evidence"]
    )
    return sessionized_alerts.select(
        *alerts.columns,
        *span_times(),
        format_epoch_seconds(col("run_start")).alias("incident_start")
    )


def summarize_incidents(alerts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one row per incident with its time range, alert count, detectors, user count and IP verdict."""
    incidents = alerts.groupBy("ip", col("incident_start").alias("first_time")).agg(
        F.max("last_time").alias("last_time"),
        count("*").alias("alerts"),
        array_join(sort_array(collect_set("detector")), ",").alias("detectors"),
        count_distinct("user").alias("users"),
    )
    return with_verdict(incidents, "ip", verdicts)
