"""Key findings report: overall totals and the top entry of each ranking, computed in one scan per log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    grouping,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from fenceline.functions.numbers import safe_divide, total
from fenceline.operators.frames import union_all
from fenceline.reports import standard
from fenceline.schemas import FIREWALL, VPC_FLOW, VPN, SourceFrames


def key_findings(logs: SourceFrames) -> DataFrame:
    """Return `metric`, `subject` and `value` for three totals and five top entries. Empty rankings are omitted."""
    is_ip_group = col("by_address")
    has_denials = col("blocked") > 0
    traffic = (
        logs[FIREWALL]
        .groupingSets([["src_ip"], ["country_src"]], "src_ip", "country_src")
        .agg((grouping("src_ip") == 0).alias("by_address"), *standard.traffic_totals())
    )
    events, blocked = (
        total(when(is_ip_group, col(name))) for name in ("total_events", "blocked")
    )
    firewall_findings = _unpivot_findings(
        traffic,
        total_events=_overall_finding(events),
        block_rate=_overall_finding(safe_divide(blocked, events)),
        top_blocked_ip=_top_finding(
            "src_ip", "blocked", among=is_ip_group & has_denials
        ),
        top_talker=_top_finding("src_ip", "total_bytes", among=is_ip_group),
        top_denied_country=_top_finding(
            "country_src", "blocked", among=~is_ip_group & has_denials
        ),
    )
    vpn_findings = _unpivot_findings(
        standard.vpn_failed_auth(logs[VPN], n=None),
        failed_logins=_overall_finding(total("failed_attempts")),
        top_failed_user=_top_finding("user", "failed_attempts"),
    )
    rejections = standard.vpc_rejected_ports(logs[VPC_FLOW], n=None)
    flow_findings = _unpivot_findings(
        rejections, top_rejected_port=_top_finding("dst_port", "rejected_count")
    )
    return union_all([firewall_findings, vpn_findings, flow_findings])


def _overall_finding(value: Column) -> Column:
    return _finding_struct(lit(None), value)


def _top_finding(key: str, measure: str, among: Column | bool = True) -> Column:
    """Aggregate to the top-ranked row. Bitwise NOT reverses the sort order without risking overflow."""
    sort_key = struct(isnull(measure), bitwise_not(measure), isnull(key), key)
    return min_by(_finding_struct(col(key), col(measure)), when(lit(among), sort_key))


def _finding_struct(subject: Column, value: Column) -> Column:
    return struct(
        subject.cast("string").alias("subject"), value.cast("double").alias("value")
    )


def _unpivot_findings(df: DataFrame, **findings: Column) -> DataFrame:
    wide_df = df.agg(*(finding.alias(metric) for metric, finding in findings.items()))
    return (
        wide_df.unpivot([], None, "metric", "finding")
        .filter("finding IS NOT NULL")
        .select("metric", "finding.*")
    )
