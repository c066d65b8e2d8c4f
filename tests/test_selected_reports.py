"""Tests for computing the standard reports across multiple date filters at once."""

import re
from datetime import date

import pytest

from fenceline.operators import joins
from fenceline.reports.selected import reports_by_selection
from fenceline.reports.standard import RANKINGS, TOP_TALKERS, VPN_SESSIONS
from fenceline.schemas import FIREWALL, SOURCES
from tests.support import assert_same_rows, make_df, collect_rows, make_table_df

EPOCH = date(1970, 1, 1)
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
# Synthetic traffic as (event_date, src_ip, bytes_sent).
TRAFFIC = [
    (MONDAY, "a", 1),
    (MONDAY, "a", 1),
    (TUESDAY, "a", 10),
    (EPOCH, "a", 100),
    (None, "a", 1000),
    (MONDAY, None, 3),
    (TUESDAY, None, 4),
    (TUESDAY, "b", None),
]


def build_reports(spark, *filters):
    rows = [
        {"event_date": day, "src_ip": ip, "bytes_sent": sent, "bytes_received": 0}
        for day, ip, sent in TRAFFIC
    ]
    logs = {
        source: make_df(spark, rows if source is FIREWALL else [], **source.log_types)
        for source in SOURCES
    }
    return reports_by_selection(
        logs,
        make_table_df(spark, "dashboard_filters", [(*row, None) for row in filters]),
    )


def test_report_rows_are_not_shuffled_per_filter(spark):
    for report, report_df in build_reports(
        spark, (1, None, None), (2, MONDAY, TUESDAY)
    ).items():
        plan = re.sub(
            r"#\d+L?", "", report_df._jdf.queryExecution().executedPlan().toString()
        )
        filter_shuffle_keys = set(
            re.findall(r"Exchange hashpartitioning\((filter_id.*?), \d+\)", plan)
        )
        # Only the top rows of a ranking are shuffled by filter_id.
        assert filter_shuffle_keys <= (
            {"filter_id"} if report in RANKINGS else set()
        ), report.name


@pytest.mark.parametrize("max_broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_filtered_reports_count_null_keys_null_dates_and_duplicates(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    duplicate_filters = [(4, MONDAY, MONDAY)] * 2
    reports = build_reports(
        spark,
        (1, None, None),
        (2, None, EPOCH),
        (3, TUESDAY, MONDAY),
        *duplicate_filters
    )
    expected = [
        (1, "a", 1112),
        (1, None, 7),
        (1, "b", None),
        (2, "a", 100),
        (4, "a", 4),
        (4, None, 6),
    ]
    assert_same_rows(collect_rows(reports[TOP_TALKERS]), expected)
    assert reports[VPN_SESSIONS].isEmpty()
