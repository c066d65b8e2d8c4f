"""Tests for reports and jobs, using small hand-computed cases on both sides of each threshold."""

from datetime import date, timedelta

import pytest

from fenceline.reports import measures
from fenceline.schemas import FIREWALL, VPC_FLOW, VPN
from tests.support import NOON, timestamp_at, make_df, make_records, make_table_df

DAY = 86400


def make_vpn_session(user, gateway_number, duration_sec, bytes_transferred):
    usage = {
        "session_duration_sec": str(duration_sec),
        "bytes_transferred": str(bytes_transferred),
    }
    return {
        "user": user,
        "vpn_gateway": f"vpn-gw-0{gateway_number}",
        "status": "success",
        **usage,
    }


def test_heatmap_wraps_from_sunday_night_to_monday(answer):
    sunday = {"timestamp": "2025-03-09 23:59:59"}
    monday = {"timestamp": "2025-03-10 00:00:00"}
    firewall = make_records(
        FIREWALL,
        sunday,
        {**monday, "severity": "critical"},
        {**monday, "severity": "HIGH"},
        {"timestamp": "x"},
    )
    cells = answer("severity_heatmap", firewall_raw=firewall)
    assert len(cells) == 168
    assert [cell for cell in cells if any(cell[2:])] == [
        (1, 0, 0, 0, 0, 1, 1),
        (7, 23, 1, 0, 0, 0, 0),
    ]


def test_cube_distinguishes_null_values_from_totals(answer):
    cube = answer(
        "traffic_cube",
        firewall_raw=make_records(FIREWALL, {}, {"country_src": "", "bytes_sent": ""}),
    )
    assert len(cube) == 8 + 2 * 8
    assert [row for row in cube if row[0] in ("all", "country_src")] == [
        ("all", None, None, None, None, 2, 30),
        ("country_src", None, None, None, "US", 1, 30),
        ("country_src", None, None, None, None, 1, None),
    ]


def test_rolling_block_rate_includes_six_preceding_days(answer):
    firewall = make_records(
        FIREWALL,
        {"action": "deny"},
        {"timestamp": timestamp_at(6 * DAY)},
        {"timestamp": timestamp_at(7 * DAY)},
    )
    trend = answer("block_rate_trend", firewall_raw=firewall)
    assert [row[2:] for row in trend] == [
        (1, 1, 1.0, 1.0, None),
        (1, 0, 0.0, 0.5, None),
        (1, 0, 0.0, 0.0, 0.0),
    ]


def test_scorecard_averages_over_users_with_failures(answer):
    failures = [{"failure_reason": reason} for reason in ("timeout", "expired", "")]
    vpn = make_records(
        VPN,
        *failures,
        {"user": "bo"},
        {"user": ""},
        make_vpn_session("cy", 1, 1800, 2 * 10**9),
    )
    assert answer("vpn_user_scorecard", vpn_raw=vpn) == [
        ("ada", 3, 0, 0.5, "expired", None, None, None),
        ("bo", 1, 0, -0.5, "timeout", None, None, None),
        ("cy", 0, 1, -1.0, None, 0.5, 2.0, timestamp_at(0)),
    ]


def test_vpn_sessions_and_measures_respect_dashboard_filters(answer):
    vpn = make_records(
        VPN,
        *[make_vpn_session("ada", 1, 1800, 15 * 10**8)] * 2,
        make_vpn_session("", 2, 7200, 10**9),
        {"user": "bo"},
    )
    filters = [
        (1, None, None, None),
        (2, date(2025, 3, 5), None, ["ada", "ada", None, "bo"]),
        (3, None, None, []),
    ]
    assert answer("vpn_sessions", vpn_raw=vpn) == [
        ("ada", "vpn-gw-01", 3600, 3 * 10**9),
        (None, "vpn-gw-02", 7200, 10**9),
    ]
    tables = {
        "vpn_raw": vpn,
        "dashboard_filters": filters,
        "firewall_raw": make_records(FIREWALL, {}, {"action": "drop"}),
    }
    assert answer("vpn_usage_kpis", **tables) == [
        (1, 1, 4.0, 3.0, 1.0),
        (2, 1, 3.0, 1.0, 2.0),
        (3, 0, None, None, 0.0),
    ]
    exported_measures = answer("exported_report_measures", **tables)
    assert exported_measures[:2] == [
        (1, 1, 2, 1, 0.5, 1, 4.0, 3.0, 1.0),
        (2, 0, 0, 0, 0.0, 1, 3.0, 1.0, 2.0),
    ]


def test_eleventh_user_counts_in_total_but_not_in_top_ten(answer):
    firewall = make_records(
        FIREWALL, {}, {"action": "Reject"}, {"action": "deny "}, {"bytes_received": ""}
    )
    vpn = make_records(
        VPN,
        *({"user": f"user{n}"} for n in range(10)),
        {"user": ""},
        {"status": "success"},
    )
    assert answer("overview_kpis", firewall_raw=firewall, vpn_raw=vpn) == [
        (4, 1, 0.25, 90, 11, 10)
    ]


def test_findings_break_ties_by_key_and_omit_empty_rankings(answer):
    denials = [
        {"action": "deny", "src_ip": ip, "country_src": ""} for ip in ("b", "a", "")
    ]
    firewall = make_records(FIREWALL, *denials, {"src_ip": "c", "bytes_sent": "11"})
    flows = make_records(
        VPC_FLOW, {"dst_port": "100"}, {"dst_port": "22"}, action="REJECT"
    )
    assert answer("key_findings", firewall_raw=firewall, vpc_flow_raw=flows) == [
        ("block_rate", None, 0.75),
        ("failed_logins", None, 0.0),
        ("top_blocked_ip", "a", 1.0),
        ("top_denied_country", None, 3.0),
        ("top_rejected_port", "22", 1.0),
        ("top_talker", "c", 31.0),
        ("total_events", None, 4.0),
    ]


def test_rankings_return_top_ten_and_break_ties_by_key(answer):
    flows = make_records(
        VPC_FLOW,
        *({"dst_port": str(port)} for port in [*range(5, 16), "+15"]),
        action="REJECT",
    )
    assert answer("vpc_rejected_ports", vpc_flow_raw=flows) == [
        *((port, 1) for port in range(5, 14)),
        (15, 2),
    ]
    denials = [
        {"country_src": country, "action": "drop"} for country in ["", *"ABCDEFGHIJ"]
    ]
    assert answer(
        "denied_by_country", firewall_raw=make_records(FIREWALL, *denials, {}, {})
    ) == [(country, 1) for country in "ABCDEFGHIJ"]


def test_hour_bucket_uses_timestamp_prefix_even_if_unparseable(answer):
    firewall = make_records(
        FIREWALL,
        *(
            {"timestamp": text}
            for text in (
                timestamp_at(0),
                timestamp_at(3599),
                timestamp_at(3600),
                "yesterday at noon",
                "",
            )
        ),
    )
    hourly_counts = [
        ("2025-03-04T12", 2),
        ("2025-03-04T13", 1),
        ("yesterday at ", 1),
        (None, 1),
    ]
    assert answer("severity_by_hour", firewall_raw=firewall) == [
        (hour, "low", total) for hour, total in hourly_counts
    ]


def test_measures_on_monthly_totals_match_dashboard_percentages(spark):
    daily_totals = [("2025-03-01", 50_000, 30_000), ("2025-03-02", 100_000, 39_295)]
    daily_df = make_df(
        spark, daily_totals, day="string", total_events="bigint", blocked="bigint"
    )
    match_all_filter_df = make_table_df(
        spark, "dashboard_filters", [(1, None, None, None)]
    )
    assert (
        measures.block_rate(daily_df, match_all_filter_df).first().block_rate
        == 69_295 / 150_000
    )

    attempts = zip("abcdef", (5097, 4981, 4970, 4960, 4945, 4925), strict=True)
    deviations_df = measures.failed_auth_deviation(
        make_df(spark, attempts, user="string", failed_attempts="bigint")
    )
    assert deviations_df.filter("user = 'a'").first().deviation == pytest.approx(
        0.0236, abs=0.00005
    )


def test_reprocessing_uses_only_latest_file_version(answer):
    initial_records = make_records(
        FIREWALL, {"file_key": "a"}, {"file_key": "b"}, {"file_key": "b"}
    )
    latest_version = {
        "file_key": "b",
        "uploaded_at": NOON + timedelta(days=9),
        "action": "drop",
        "bytes_sent": "",
    }
    reuploads = make_records(
        FIREWALL, latest_version, {"file_key": "b"}, {"file_key": "c"}
    )
    assert answer(
        "reprocess_reuploads",
        firewall_raw=initial_records,
        firewall_reuploads=reuploads,
    ) == [
        ("a", "kept", 1, 1, 0, 0, 30),
        ("b", "replaced", 2, 1, 1, 1, None),
        ("c", "added", 0, 1, 0, 0, 30),
    ]


def test_unified_events_normalize_values_across_sources(answer):
    actual = answer(
        "unified_events",
        firewall_raw=make_records(FIREWALL, {"timestamp": "2025-03-04 24:00:00"}),
        vpn_raw=make_records(VPN, {"failure_reason": ""}),
        vpc_flow_raw=make_records(VPC_FLOW, {"protocol": "17"}),
    )
    assert [row[3:] for row in actual] == [
        (None, "fw-1", None, "192.0.2.1", "10.0.0.1", 443, "TCP", "ALLOW", 30, False),
        (
            timestamp_at(0),
            "eni-1",
            None,
            "10.0.0.2",
            "10.0.0.1",
            443,
            "UDP",
            "ALLOW",
            100,
            False,
        ),
        (
            timestamp_at(0),
            "fw-1",
            "ada",
            "192.0.2.1",
            None,
            None,
            None,
            "FAIL",
            0,
            True,
        ),
    ]


def test_failed_auth_alert_requires_five_failures_in_one_window(answer):
    seconds_by_user = {"ada": (0, 0, 299, 300, 599), "bo": (0, 0, 299, 300, 600)}
    vpn = make_records(
        VPN,
        *(
            {"user": user, "timestamp": timestamp_at(second)}
            for user, seconds in seconds_by_user.items()
            for second in seconds
        ),
    )
    assert answer("stream_failed_auth_alerts", vpn_raw=vpn) == [
        ("ada", timestamp_at(0), 5, timestamp_at(599))
    ]


def test_allowed_traffic_between_hostile_ips_alerts_in_both_directions(answer):
    verdicts = [
        ("a", True, NOON),
        ("a", True, NOON),
        ("b", True, NOON),
        ("c", False, NOON),
    ]
    traffic = [
        {"timestamp": timestamp_at(9)},
        {},
        {"action": "deny"},
        {"dst_ip": ""},
        {"src_ip": "c", "dst_ip": "d"},
    ]
    firewall = make_records(FIREWALL, *traffic, src_ip="a", dst_ip="b")
    actual = answer(
        "stream_hostile_ip_alerts", firewall_raw=firewall, ip_verdicts=verdicts
    )
    assert [row[1:] for row in actual] == [
        ("a", "b", "from_hostile", 2, timestamp_at(0)),
        ("a", None, "from_hostile", 1, timestamp_at(0)),
        ("b", "a", "to_hostile", 2, timestamp_at(0)),
    ]
