"""Test incidents, policy conflicts and exfiltration candidates at their threshold boundaries."""

from datetime import date

from fenceline.schemas import FIREWALL, VPN
from fenceline.threats import queries
from fenceline.threats.incidents import ALERT_TYPES, ALERTS, assign_incidents
from tests.support import (
    NOON,
    timestamp_at,
    make_df,
    make_records,
    collect_sorted_rows,
    write_tables,
)

DAY = 86400
IP = "192.0.2.1"


def test_incidents_merge_overlapping_alerts_and_gaps_up_to_one_hour(spark):
    intervals = [
        (0, 20_000),
        (100, 100),
        (10_000, 10_000),
        (23_600, 23_600),
        (23_600, 23_600),
        (27_201, 27_201),
    ]
    rows = [*((IP, *interval, "") for interval in intervals), ("other", 60, 60, "")]
    alerts_df = make_df(
        spark,
        rows,
        ip="string",
        first_second="bigint",
        last_second="bigint",
        evidence="string",
    )
    assert collect_sorted_rows(
        assign_incidents(alerts_df).groupBy("ip", "incident_start").count()
    ) == [
        (IP, "1970-01-01T00:00:00", 5),
        (IP, "1970-01-01T07:33:21", 1),
        ("other", "1970-01-01T00:01:00", 1),
    ]


def test_detection_run_overwrites_stored_alerts(spark, lake, tmp_path):
    login = {
        "event_type": "AUTH_SUCCESS",
        "status": "success",
        "timestamp": timestamp_at(9),
    }
    data_dir = write_tables(
        tmp_path / "tables",
        firewall_raw=make_records(FIREWALL, {"action": "DENY"}),
        vpn_raw=make_records(VPN, *[{}] * 5, login, {**login, "src_ip": ""}),
        ip_verdicts=[(IP, False, NOON), (IP, True, NOON)],
    )
    alerts_table = lake.table(ALERTS, ALERT_TYPES)
    alerts_table.overwrite(
        make_df(spark, [{"detector": "of an earlier run"}], **ALERT_TYPES)
    )
    detectors = ["vpn_logins_from_blocked_ips", "vpn_success_after_failures"]
    incidents = collect_sorted_rows(
        queries.security_incidents(spark, data_dir, lake.root)
    )
    assert incidents == [
        (IP, timestamp_at(9), timestamp_at(9), 2, ",".join(detectors), 1, "hostile")
    ]
    assert collect_sorted_rows(alerts_table.read(), "detector", "incident_start") == [
        (name, timestamp_at(9)) for name in detectors
    ]


def test_conflicts_count_once_per_connection_and_require_another_named_policy_on_same_device(
    answer,
):
    def make_policy_events(policy, action, *ports, **overrides):
        return [
            {"policy_name": policy, "action": action, "dst_port": port, **overrides}
            for port in ports
        ]

    firewall_records = make_records(
        FIREWALL,
        *make_policy_events("open", "ALLOW", "1", "01", "2", "3", "4", "5", "none"),
        *make_policy_events("a", "DENY", "1", "1", "1"),
        *make_policy_events("c", "DENY", "1", "2"),
        *make_policy_events("b", "drop", "1", "2"),
        *make_policy_events("open", "DENY", "3"),
        *make_policy_events("", "DENY", "4"),
        *make_policy_events("", "ALLOW", "1"),
        *make_policy_events("a", "DENY", "5", device_id="fw-2"),
    )
    audit = {
        row[:2]: row[2:]
        for row in answer("firewall_policy_audit", firewall_raw=firewall_records)
    }
    assert audit["fw-1", "open"] == (8, 7, 1, timestamp_at(0), 5, 2, "b")
    assert audit["fw-1", None] == (2, 1, 1, timestamp_at(0), 1, 0, None)


def test_first_transfer_must_exceed_ten_times_lower_median_of_at_least_three_days(
    answer,
):
    baseline = [
        (0, "known", 10),
        (1, "known", 40),
        (2, "too early", 500),
        (4, "known", 9999),
    ]
    day_3 = [
        (3, "above", 400),
        (3, "above", 1),
        (3, "above", -1),
        (3, "equal", 400),
        (3, "10.0.0.9", 9999),
    ]
    day_4 = [(4, "equal", 9999), (4, "even", 401)]
    transfers = [
        {
            "timestamp": timestamp_at(day * DAY),
            "dst_ip": dst_ip,
            "bytes_sent": str(size),
        }
        for day, dst_ip, size in baseline + day_3 + day_4
    ]
    assert answer(
        "exfiltration_candidates",
        firewall_raw=make_records(FIREWALL, *transfers, src_ip="10.0.0.1"),
    ) == [
        ("10.0.0.1", "above", date(2025, 3, 7), 2, 401, 3, 40),
        ("10.0.0.1", "even", date(2025, 3, 8), 1, 401, 4, 40),
    ]
