"""Tests for data quality audits, using small hand-computed cases on both sides of each threshold."""

from datetime import date, datetime, timedelta

from fenceline.schemas import FIREWALL, VPC_FLOW, VPN
from tests.support import (
    NOON,
    timestamp_at,
    make_notice_body,
    make_records,
    make_upload,
)


def test_duplicates_match_after_normalization_and_reference_earliest_upload(answer):
    reformatted = {
        "timestamp": "4/3/2025 12:0:0",
        "action": "accept",
        "file_key": "z",
        "uploaded_at": NOON,
    }
    firewall = make_records(
        FIREWALL, {}, {}, reformatted, {"dst_port": "0443"}, file_key="a"
    )
    expected = [("firewall", "a", 1, "z", 3, 3), ("firewall", "a", 2, "z", 3, 3)]
    assert answer("duplicate_records", firewall_raw=firewall) == expected


def test_record_is_late_from_second_midnight_after_event(answer):
    upload_times = [
        NOON - timedelta(microseconds=1),
        NOON,
        datetime(2025, 3, 5, 23, 59, 59),
        datetime(2025, 3, 6),
    ]
    vpn = make_records(
        VPN,
        *({"uploaded_at": time, "file_key": str(time.day)} for time in upload_times),
        {"timestamp": "never"},
    )
    assert answer("late_arrivals", vpn_raw=vpn) == [
        ("vpn", date(2025, 3, 4), 4, 1, 1, 3, 36 * 3600, 0)
    ]


def test_device_gap_must_exceed_one_hour_within_one_log(answer):
    firewall = make_records(
        FIREWALL,
        *({"timestamp": timestamp_at(second)} for second in (7201, 0, 3600, 3600)),
    )
    actual = answer(
        "device_silences",
        firewall_raw=firewall,
        vpn_raw=make_records(VPN, {"timestamp": timestamp_at(5000)}),
    )
    assert actual == [
        ("firewall", "fw-1", timestamp_at(3600), timestamp_at(7201), 3601)
    ]


def test_ragged_records_are_checked_against_own_file_header(answer):
    content = 'a,b\r\n1,2\n\n"x,\ny",2\n1\n1,2,\n'
    uploads = [
        make_upload(1, "raw/vpn/a.csv", "a\n1,2"),
        make_upload(2, "raw/vpn/a.csv", content),
        make_upload(3, "raw/vpn/b.csv", "a,b"),
    ]
    assert answer("ragged_records", log_uploads=uploads) == [
        ("raw/vpn/a.csv", "vpn", 3, 2, 1),
        ("raw/vpn/a.csv", "vpn", 4, 2, 3),
    ]


def test_notice_is_stale_only_if_it_precedes_upload(answer):
    before_upload = NOON - timedelta(seconds=1)
    uploads = [
        make_upload(upload_id, f"raw/{name}.csv", "")
        for upload_id, name in enumerate("abc")
    ]
    notices = [
        (1, NOON, make_notice_body("raw/a.csv", "raw/d.csv", "other.txt")),
        (2, before_upload, make_notice_body("raw/b.csv")),
    ]
    assert answer(
        "reconcile_notices", log_uploads=uploads, arrival_notices=notices
    ) == [
        ("raw/b.csv", "stale_notice", NOON, before_upload),
        ("raw/c.csv", "no_notice", NOON, None),
        ("raw/d.csv", "no_file", None, NOON),
    ]


def test_notice_parsing_ignores_malformed_json_but_accepts_duplicate_fields(answer):
    invalid_bodies = [
        make_notice_body("raw/invalid.csv") + suffix
        for suffix in (',"end"', ',"end"]', "]", " {}", ",")
    ]
    invalid_bodies.append(make_notice_body("raw/invalid.csv").replace('"', "'"))
    duplicate_fields_body = '{"id": 1, "id": 2, "Records": [7, {"s3": {"object": {"key": "raw/valid.csv", "v": 1, "v": 2}}}]}'
    notices = [
        (notice_id, NOON, body)
        for notice_id, body in enumerate([*invalid_bodies, duplicate_fields_body])
    ]
    assert answer("reconcile_notices", arrival_notices=notices) == [
        ("raw/valid.csv", "no_file", None, NOON)
    ]


def test_routing_reports_latest_upload_per_key(answer):
    versions = [
        make_upload(9, "raw/vpn_a.csv", "old"),
        make_upload(1, "raw/vpn_a.csv", "", hour=1),
        make_upload(2, "raw/vpn_a.csv", "é", hour=1),
    ]
    other_uploads = [
        make_upload(3, "raw/vpn/firewall/_a.csv", ""),
        make_upload(4, "raw/dns/a.csv", "x"),
        make_upload(5, "raw/vpn/a.CSV", "x"),
    ]
    assert answer("route_raw_files", log_uploads=versions + other_uploads) == [
        ("raw/dns/a.csv", 1, 4, 1, "unknown_source", None),
        ("raw/vpn/a.CSV", 1, 5, 1, "ignored", None),
        ("raw/vpn/firewall/_a.csv", 1, 3, 0, "routed", "firewall"),
        ("raw/vpn_a.csv", 3, 2, 2, "routed", "vpn"),
    ]


def test_missing_malformed_and_out_of_range_are_mutually_exclusive(answer):
    ports = ["0", "65535", "65536", "-1", " 80", "2147483648", "", None]
    profile = answer(
        "field_quality_profile",
        firewall_raw=make_records(
            FIREWALL, *({"dst_port": port} for port in ports), src_ip="::1"
        ),
    )
    stats_by_field = {row[:2]: row[2:] for row in profile}
    assert len(stats_by_field) == 38
    assert stats_by_field["firewall", "dst_port"] == (8, 2, 2, 2, 10)
    assert stats_by_field["firewall", "src_ip"] == (8, 0, 8, 0, 3)
    assert stats_by_field["vpn", "user"] == (0, 0, 0, 0, None)


def test_allowed_values_check_normalizes_only_outcome_fields(answer):
    firewall = make_records(
        FIREWALL,
        {"action": "drop"},
        {"action": "block"},
        {"action": "Block", "file_key": "b"},
        {"severity": "Low"},
    )
    flows = make_records(VPC_FLOW, {"protocol": "06"}, {"protocol": ""})
    assert answer(
        "vocabulary_violations", firewall_raw=firewall, vpc_flow_raw=flows
    ) == [
        ("firewall", "action", "BLOCK", 2, 2),
        ("firewall", "severity", "Low", 1, 1),
        ("vpc-flow", "protocol", "06", 1, 1),
    ]


def test_file_manifest_counts_missing_fields_and_flagged_records_separately(answer):
    invalid_date_record = {"file_key": "b", "timestamp": "2025-02-30 00:00:00"}
    vpn = make_records(
        VPN,
        {"user": " ", "timestamp": timestamp_at(-5)},
        {"user": None, "failure_reason": ""},
        invalid_date_record,
        file_key="a",
    )
    assert answer("file_manifest", vpn_raw=vpn) == [
        ("vpn", "a", 2, 2, 1, timestamp_at(-5), timestamp_at(0)),
        ("vpn", "b", 1, 0, 0, None, None),
    ]
