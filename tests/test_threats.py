"""Tests for threat detection thresholds, using small inputs with hand-computed results."""

from fenceline.operators.events import unify_logs
from fenceline.schemas import FIREWALL, VPC_FLOW, VPN
from fenceline.threats import logins, network
from tests.support import timestamp_at, make_log_df, collect_rows, collect_sorted_rows

MIDNIGHT = 12 * 3600
LOGIN = {"event_type": "AUTH_SUCCESS", "status": "success"}


def make_changes_at_times(*seconds, **fields):
    return [{"timestamp": timestamp_at(second), **fields} for second in seconds]


def test_brute_force_burst_allows_gap_of_300_seconds_but_not_301(spark):
    vpn_df = make_log_df(
        spark,
        VPN,
        *make_changes_at_times(0, 300, 600, 600),
        *make_changes_at_times(900, src_ip=""),
        *make_changes_at_times(1201, 1202, 1203, 1204)
    )
    assert collect_rows(logins.detect_brute_force_bursts(vpn_df)) == [
        ("ada", timestamp_at(0), timestamp_at(900), 5, 1)
    ]


def test_failures_in_same_second_as_login_are_excluded(spark):
    start = MIDNIGHT - 300
    failures = make_changes_at_times(
        start, start, start + 1, start + 2, start + 599, start + 600
    )
    vpn_df = make_log_df(
        spark,
        VPN,
        *failures,
        *make_changes_at_times(start + 599, start + 600, start + 601, **LOGIN)
    )
    flagged_df = logins.detect_successes_after_failures(vpn_df)
    assert collect_rows(flagged_df, "login_time", "failures", "last_failure") == [
        (timestamp_at(start + 600), 5, timestamp_at(start + 599))
    ]


def test_bypass_reports_policy_of_latest_denial_even_if_null(spark):
    firewall_df = make_log_df(
        spark,
        FIREWALL,
        *make_changes_at_times(0, 100),
        *make_changes_at_times(100, policy_name=""),
        action="drop"
    )
    flows_df = make_log_df(
        spark,
        VPC_FLOW,
        *make_changes_at_times(-1, 0, 300, 401),
        *make_changes_at_times(100, dst_port="80"),
        src_ip="192.0.2.1"
    )
    bypasses_df = network.detect_bypass_flows(flows_df, firewall_df)
    assert collect_sorted_rows(bypasses_df, "flow_time", "denials", "policy_name") == [
        (timestamp_at(0), 1, "dmz-policy"),
        (timestamp_at(300), 3, None),
    ]


def test_port_scan_aggregates_across_logs_but_not_across_hours(spark):
    def make_probes_df(source, ports, second):
        overrides = ({"dst_port": str(port)} for port in ports)
        return make_log_df(
            spark,
            source,
            *overrides,
            action="reject",
            src_ip="192.0.2.1",
            timestamp=timestamp_at(second)
        )

    firewall_df = make_probes_df(FIREWALL, range(6), 0)
    same_hour_df = unify_logs(
        {FIREWALL: firewall_df, VPC_FLOW: make_probes_df(VPC_FLOW, range(5, 10), 3599)}
    )
    next_hour_df = unify_logs(
        {FIREWALL: firewall_df, VPC_FLOW: make_probes_df(VPC_FLOW, range(5, 10), 3600)}
    )
    assert collect_rows(
        network.detect_port_scans(same_hour_df), "kind", "spread", "attempts"
    ) == [("port_scan", 10, 11)]
    assert network.detect_port_scans(next_hour_df).isEmpty()


def test_beaconing_tolerates_20_percent_irregular_intervals(spark):
    regular = make_changes_at_times(
        0, 100, 210, 300, 400, 400, 500, 600, 700, 800, 1000, 1200, dst_port="1"
    )
    irregular = make_changes_at_times(
        0, 100, 211, 311, 411, 511, 611, 711, 811, 1011, 1211, dst_port="2"
    )
    beacons_df = network.detect_beaconing(
        make_log_df(spark, FIREWALL, *regular, *irregular)
    )
    assert collect_rows(beacons_df.drop("src_ip", "dst_ip")) == [
        (1, 11, 100, 120.0, 8, timestamp_at(0), timestamp_at(1200))
    ]


def test_denial_spike_must_exceed_four_times_baseline(spark):
    firewall_df = make_log_df(
        spark,
        FIREWALL,
        *make_changes_at_times(*[0] * 30, *[24 * 3600] * 5, *[25 * 3600] * 5),
        action="deny"
    )
    spikes = collect_sorted_rows(
        network.detect_denial_spikes(firewall_df), "hour", "baseline"
    )
    assert spikes == [("2025-03-04T12", 0.0), ("2025-03-05T13", 5 / 24)]
