"""Threat detection and investigation queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fenceline.schemas import FIREWALL, VPC_FLOW, VPN
from fenceline.sources.tables import read_events, read_log, read_logs, read_table
from fenceline.storage.lake import Lake
from fenceline.threats import (
    addresses,
    exfiltration,
    hosts,
    incidents,
    logins,
    network,
    policies,
)


def source_ip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source IP's activity across all three logs."""
    return addresses.build_source_profiles(read_events(spark, data_dir))


def hostile_ip_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize denied and allowed traffic from hostile, benign and unreviewed IPs per log and date."""
    return addresses.summarize_traffic_by_verdict(
        read_events(spark, data_dir), read_table(spark, data_dir, "ip_verdicts")
    )


def new_source_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and returning source IPs per date."""
    return addresses.compute_address_turnover(read_events(spark, data_dir))


def vpn_brute_force_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of failed logins on a single account."""
    return logins.detect_brute_force_bursts(read_log(spark, data_dir, VPN))


def vpn_success_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins shortly after repeated failures, which may indicate a guessed password."""
    return logins.detect_successes_after_failures(read_log(spark, data_dir, VPN))


def vpn_password_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs with failed logins on many accounts within a clock hour."""
    return logins.detect_password_spraying(read_log(spark, data_dir, VPN))


def vpn_logins_from_blocked_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins from IPs that the firewall denied in the preceding hour."""
    return logins.detect_logins_from_blocked_ips(
        read_log(spark, data_dir, VPN), read_log(spark, data_dir, FIREWALL)
    )


def flow_direction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize inbound, outbound, internal and external flows per account and protocol."""
    return network.summarize_flow_directions(read_log(spark, data_dir, VPC_FLOW))


def port_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find port scans and host sweeps in denied firewall events and flows."""
    return network.detect_port_scans(read_events(spark, data_dir, (FIREWALL, VPC_FLOW)))


def beaconing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connections that repeat at regular intervals, which may indicate malware beaconing."""
    return network.detect_beaconing(read_log(spark, data_dir, FIREWALL))


def denial_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a firewall's denial count is well above its baseline."""
    return network.detect_denial_spikes(read_log(spark, data_dir, FIREWALL))


def blocked_but_accepted_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flows accepted shortly after the firewall denied the same connection."""
    return network.detect_bypass_flows(
        read_log(spark, data_dir, VPC_FLOW), read_log(spark, data_dir, FIREWALL)
    )


def exfiltration_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find internal hosts that sent unusually large volumes to an external IP they had not contacted before."""
    return exfiltration.detect_large_first_transfers(
        read_log(spark, data_dir, FIREWALL)
    )


def firewall_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report policy usage per device and conflicts where one policy allows connections that another denies."""
    return policies.audit_policies(read_log(spark, data_dir, FIREWALL))


def security_incidents(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store alerts from all six detectors, correlate them per IP, and return the resulting incidents."""
    verdicts = read_table(spark, data_dir, "ip_verdicts")
    return incidents.detect_incidents(
        Lake(spark, root), read_logs(spark, data_dir), verdicts
    )


def internal_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group internal hosts into connected components based on accepted flows."""
    return hosts.find_host_components(read_log(spark, data_dir, VPC_FLOW))


def internal_host_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score internal hosts by PageRank to estimate their importance in the network."""
    return hosts.compute_host_page_rank(read_log(spark, data_dir, VPC_FLOW))


def hostile_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest time lateral movement from a hostile IP could have reached each internal host."""
    return hosts.compute_hostile_reachability(
        read_log(spark, data_dir, VPC_FLOW), read_table(spark, data_dir, "ip_verdicts")
    )
