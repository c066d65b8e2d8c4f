"""Tests for threat queries, using small hand-computed cases on both sides of each threshold."""

from datetime import date

from fenceline.schemas import FIREWALL, VPC_FLOW, VPN
from tests.support import NOON, timestamp_at, make_records

DAY = 86400
IP = "192.0.2.1"
LOGIN = {"event_type": "AUTH_SUCCESS", "status": "success"}


def test_password_spraying_requires_ten_users_within_one_clock_hour(answer):
    def make_failures(ip, seconds):
        return [
            {"src_ip": ip, "user": f"user{n}", "timestamp": timestamp_at(second)}
            for n, second in enumerate(seconds)
        ]

    successes = [
        {"src_ip": "ten", "user": user, **LOGIN}
        for user in ("user0", "user0", "never failed")
    ]
    at_threshold = make_failures("ten", [0] * 9 + [3599])
    below_threshold = make_failures("nine", [0] * 9 + [3600])
    vpn = make_records(
        VPN,
        *at_threshold,
        at_threshold[0],
        *successes,
        *below_threshold,
        {"src_ip": "nine", "user": ""},
    )
    assert answer("vpn_password_spraying", vpn_raw=vpn) == [
        ("ten", "2025-03-04T12", 10, 11, 1)
    ]


def test_login_matches_denials_in_preceding_hour(answer):
    firewall = make_records(
        FIREWALL,
        {"action": "drop"},
        {"action": "DENY"},
        {"action": "ALLOW", "timestamp": timestamp_at(5)},
    )
    vpn = make_records(
        VPN,
        *(
            {"timestamp": timestamp_at(second), **LOGIN}
            for second in (-1, 0, 3600, 3601)
        ),
        {"status": "success"},
    )
    actual = answer("vpn_logins_from_blocked_ips", firewall_raw=firewall, vpn_raw=vpn)
    assert [row[1:] for row in actual] == [
        (2, "ada", IP, timestamp_at(0), 2, 0),
        (3, "ada", IP, timestamp_at(3600), 2, 3600),
    ]


def test_source_ip_profile_aggregates_all_three_logs(answer):
    actual = answer(
        "source_ip_profile",
        firewall_raw=make_records(
            FIREWALL,
            {},
            {"action": "reject", "dst_port": "22", "bytes_sent": "x"},
            {"src_ip": ""},
        ),
        vpn_raw=make_records(
            VPN,
            {"timestamp": timestamp_at(-60)},
            {"src_ip": "other", "timestamp": "soon", "bytes_transferred": ""},
        ),
        vpc_flow_raw=make_records(
            VPC_FLOW, {"action": "REJECT", "timestamp": timestamp_at(60)}, src_ip=IP
        ),
    )
    assert actual == [
        (IP, 2, 1, 1, 1, 1, 1, 1, 1, 2, 130, timestamp_at(-60), timestamp_at(60)),
        ("other", 0, 1, 0, 0, 1, 0, 1, 0, 0, None, None, None),
    ]


def test_hostile_verdict_takes_precedence_over_benign_verdicts(answer):
    verdicts = [
        ("a", True, NOON),
        ("a", False, NOON),
        ("a", True, NOON),
        ("b", False, NOON),
        ("c", None, NOON),
    ]
    firewall = make_records(
        FIREWALL,
        {"src_ip": "a", "action": "deny"},
        *({"src_ip": ip} for ip in ("a", "b", "c", "")),
    )
    actual = answer("hostile_ip_traffic", firewall_raw=firewall, ip_verdicts=verdicts)
    assert [row[2:] for row in actual] == [
        ("benign", 1, 1, 0, 1, 30),
        ("hostile", 2, 1, 1, 1, 30),
        ("unreviewed", 2, 1, 0, 2, 60),
    ]


def test_ip_counts_as_returning_only_if_seen_on_previous_day(answer):
    ip_days = [("a", 0), ("a", 0), ("a", 1), ("b", 1), ("a", 3)]
    firewall = make_records(
        FIREWALL,
        *({"src_ip": ip, "timestamp": timestamp_at(day * DAY)} for ip, day in ip_days),
    )
    actual = answer(
        "new_source_ips",
        firewall_raw=firewall,
        vpn_raw=make_records(VPN, {"timestamp": timestamp_at(3 * DAY)}),
    )
    assert actual == [
        (date(2025, 3, 4), 1, 1, 0, 1),
        (date(2025, 3, 5), 2, 1, 1, 2),
        (date(2025, 3, 7), 2, 1, 0, 3),
    ]


def test_flow_direction_changes_at_private_ip_range_boundaries(answer):
    ip_pairs = [
        ("172.16.0.0", "172.31.255.255"),
        ("172.15.255.255", "172.32.0.0"),
        ("192.168.0.1", "192.169.0.1"),
        ("11.0.0.0", "10.255.255.255"),
        ("10.0.0.01", "10.0.0.1"),
    ]
    malformed_flow = {"src_ip": "-", "packets": "-", "action": "REJECT"}
    flows = make_records(
        VPC_FLOW,
        *({"src_ip": src_ip, "dst_ip": dst_ip} for src_ip, dst_ip in ip_pairs),
        malformed_flow,
    )
    known_direction_rows = [
        ("007", direction, "6", 1, 0, 3, 100)
        for direction in ("external", "inbound", "internal", "outbound")
    ]
    assert answer("flow_direction_summary", vpc_flow_raw=flows) == [
        *known_direction_rows,
        ("007", "unknown", "6", 2, 1, 3, 200),
    ]
