"""Test standard reports and measures on cases small enough to verify by hand."""

from datetime import date

import pytest

from fenceline.reports import measures, standard, trends, vpn_usage
from fenceline.schemas import FIREWALL, VPN
from tests.support import (
    timestamp_at,
    make_df,
    make_log_df,
    collect_rows,
    collect_sorted_rows,
    make_table_df,
)

DAY = 86400


def test_drop_action_counts_as_blocked(spark):
    log_df = make_log_df(
        spark, FIREWALL, {"action": "DROP"}, {"action": "reset"}, {"action": "monitor"}
    )
    assert collect_rows(standard.daily_summary(log_df)) == [
        ("2025-03-04", 3, 0, 1, 0, 1, 90)
    ]


def test_top_talkers_ignores_records_missing_a_byte_count(spark):
    incomplete = {"bytes_sent": "100", "bytes_received": ""}
    complete = {"bytes_sent": "1", "bytes_received": "2"}
    log_df = make_log_df(spark, FIREWALL, incomplete, complete)
    assert collect_rows(standard.top_talkers(log_df)) == [("192.0.2.1", 3)]


def test_out_of_range_byte_count_does_not_fail_report(spark):
    log_df = make_log_df(spark, FIREWALL, {"bytes_sent": str(2**63 - 1)}, {})
    assert collect_rows(standard.top_talkers(log_df)) == [("192.0.2.1", 30)]


def test_ties_break_by_ascending_key_with_nulls_last(spark):
    log_df = make_log_df(
        spark,
        FIREWALL,
        *({"src_ip": ip} for ip in ["", "b", "a", "z", "z"]),
        action="deny",
    )
    assert collect_rows(standard.top_blocked_ips(log_df, n=None)) == [
        ("z", 2),
        ("a", 1),
        ("b", 1),
        (None, 1),
    ]
    assert collect_rows(standard.top_blocked_ips(log_df, n=2)) == [("z", 2), ("a", 1)]


def test_unparseable_timestamp_gets_separate_hour_bucket(spark):
    log_df = make_log_df(
        spark, FIREWALL, {"timestamp": ""}, {"timestamp": "2025-03-04 12:00:00Z"}, {}
    )
    assert collect_rows(standard.traffic_by_hour(log_df), "hour") == [
        ("2025-03-04 12",),
        ("2025-03-04T12",),
        (None,),
    ]


@pytest.mark.parametrize(("n", "average"), [(10, 7.5), (None, 6.5)])
def test_average_includes_only_users_in_report(spark, n, average):
    log_df = make_log_df(
        spark,
        VPN,
        *({"user": f"user{count}"} for count in range(1, 13) for _ in range(count)),
    )
    deviations_df = measures.failed_auth_deviation(standard.vpn_failed_auth(log_df, n))
    assert set(collect_rows(deviations_df, "average_attempts")) == {(average,)}


def test_zero_deviation_uses_above_average_color(spark):
    report_df = make_df(
        spark, [("a", 1), ("b", 2), ("c", 3)], **standard.VPN_FAILED_AUTH.column_types
    )
    expected = [(-0.5, "#7DD3FC"), (0.0, "#FF4D4F"), (0.5, "#FF4D4F")]
    assert (
        collect_sorted_rows(
            measures.failed_auth_deviation(report_df), "deviation", "color"
        )
        == expected
    )


def test_gateway_imbalance_ranges_from_zero_to_two(spark):
    usage = [
        ("a", "vpn-gw-01", 1, 300),
        ("a", "vpn-gw-02", 1, 100),
        ("b", "vpn-gw-02", 1, 100),
        ("c", "lab", 1, 9),
    ]
    imbalance_df = measures.gateway_imbalance(
        make_df(spark, usage, **standard.VPN_SESSIONS.column_types)
    )
    assert collect_sorted_rows(imbalance_df) == [
        ("a", 300, 100, 1.0),
        ("b", 0, 100, 2.0),
        ("c", 0, 0, 0.0),
    ]


@pytest.fixture
def daily(spark):
    days = [
        ("2025-03-01", 10, 10),
        ("2025-03-02", 90, 0),
        ("2025-03-0x", 60, 0),
        (None, 40, 40),
    ]
    return make_df(spark, days, day="string", total_events="bigint", blocked="bigint")


def test_block_rate_is_ratio_of_sums_and_date_bounds_exclude_malformed_days(
    spark, daily
):
    march_1 = date(2025, 3, 1)
    march_9 = date(2025, 3, 9)
    filters = [
        (1, None, None, None),
        (2, None, march_9, None),
        (3, march_9, march_1, None),
    ]
    rates_df = measures.block_rate(
        daily, make_table_df(spark, "dashboard_filters", filters)
    )
    assert collect_sorted_rows(rates_df) == [
        (1, 4, 200, 50, 0.25),
        (2, 2, 100, 10, 0.1),
        (3, 0, 0, 0, 0.0),
    ]


def test_date_range_filter_is_inclusive(daily):
    assert measures.filter_date_range(daily).count() == 4
    assert (
        measures.filter_date_range(daily, date(2025, 3, 1), date(2025, 3, 2)).count()
        == 2
    )
    assert collect_rows(
        measures.filter_date_range(daily, first_day=date(2025, 3, 2)), "day"
    ) == [("2025-03-02",)]


def test_previous_rank_can_fall_outside_top_n(spark):
    denials = [(0, "a"), (0, "a"), (0, "b"), (0, "c"), (1, "c"), (3, "c")]
    overrides = (
        {"timestamp": timestamp_at(day * DAY), "src_ip": ip} for day, ip in denials
    )
    log_df = make_log_df(spark, FIREWALL, *overrides, action="DENY")
    top_ips_df = trends.daily_top_blocked_ips(log_df, n=1).orderBy("event_date")
    assert collect_rows(top_ips_df, "src_ip", "previous_rank", "share") == [
        ("a", None, 0.5),
        ("c", 3, 1.0),
        ("c", None, 1.0),
    ]


def test_sessions_are_paired_across_days(spark):
    events = [
        ("END", 0),
        ("START", 10),
        ("START", 20),
        ("END", 20),
        ("END", 20),
        ("START", 30),
        ("END", 3 * DAY),
    ]
    overrides = (
        {"event_type": f"SESSION_{kind}", "timestamp": timestamp_at(second)}
        for kind, second in events
    )
    log_df = make_log_df(spark, VPN, *overrides)
    assert collect_sorted_rows(
        vpn_usage.paired_sessions(log_df), "start_time", "end_time", "state"
    ) == [
        (timestamp_at(10), None, "no_end"),
        (timestamp_at(20), timestamp_at(20), "closed"),
        (timestamp_at(30), timestamp_at(3 * DAY), "closed"),
        (None, timestamp_at(0), "no_start"),
    ]


def test_back_to_back_sessions_do_not_overlap(spark):
    midnight = DAY // 2
    sessions = [(midnight - 100, 50), (midnight + 100, 200), (midnight, 1)]
    end_events = (
        {"timestamp": timestamp_at(end), "session_duration_sec": str(duration)}
        for end, duration in sessions
    )
    peaks_df = vpn_usage.peak_concurrency(
        make_log_df(spark, VPN, *end_events, event_type="SESSION_END", status="success")
    )
    expected = [(timestamp_at(midnight - 1), 3, 2), (timestamp_at(midnight), 1, 1)]
    assert (
        collect_sorted_rows(peaks_df, "peak_time", "sessions", "peak_sessions")
        == expected
    )
