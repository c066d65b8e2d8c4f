"""Test recurring report publishing and how saved dashboard filters apply to reports and measures."""

from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from fenceline.plans.publish import refresh_reports
from fenceline.reports.exports import export_reports
from fenceline.reports.standard import DAILY_SUMMARY, TOP_BLOCKED_IPS, TOP_TALKERS
from fenceline.schemas import FIREWALL, VPC_FLOW, VPN
from fenceline.sources.uploads import UploadTable
from tests.support import (
    timestamp_at,
    make_csv,
    list_data_files,
    make_df,
    make_records,
    collect_rows,
    make_table_df,
    make_upload,
)

DAY = 86400


def test_refresh_rewrites_only_date_partitions_of_changed_files(spark, lake):
    def refresh_daily_counts(uploads):
        reports = refresh_reports(
            lake, UploadTable(make_table_df(spark, "log_uploads", uploads))
        )
        return collect_rows(reports[DAILY_SUMMARY], "day", "total_events")

    unchanged = make_upload(1, "raw/firewall/a.csv", make_csv(FIREWALL, {}))
    original, reupload = (
        make_upload(
            n,
            "raw/firewall/b.csv",
            make_csv(FIREWALL, {"timestamp": timestamp_at(n * DAY)}),
        )
        for n in (2, 3)
    )
    assert refresh_daily_counts([unchanged, original]) == [
        ("2025-03-04", 1),
        ("2025-03-06", 1),
    ]
    unchanged_files = list_data_files(
        f"{lake.curated(FIREWALL).path}/event_date=2025-03-04"
    )
    assert refresh_daily_counts([unchanged, original, reupload]) == [
        ("2025-03-04", 1),
        ("2025-03-07", 1),
    ]
    assert (
        list_data_files(lake.curated(FIREWALL).path).items() >= unchanged_files.items()
    )


def test_failed_export_leaves_existing_reports_unchanged(spark, tmp_path):
    blocked_df = make_df(spark, [("192.0.2.1", 1)], **TOP_BLOCKED_IPS.column_types)
    export_reports(spark, {TOP_BLOCKED_IPS: blocked_df}, str(tmp_path))
    published = {path: path.read_text() for path in tmp_path.glob("*.csv")}
    failing_df = spark.range(1).select(raise_error("lost input").cast("string"))
    with pytest.raises(Exception, match="lost input"):
        export_reports(
            spark,
            {TOP_BLOCKED_IPS: blocked_df.limit(0), TOP_TALKERS: failing_df},
            str(tmp_path),
        )
    assert {path: path.read_text() for path in tmp_path.glob("*.csv")} == published


def test_dashboard_filters_apply_before_ranking(answer):
    today = date(2025, 3, 4)
    tomorrow = date(2025, 3, 5)
    extra_flows = [
        {"dst_port": "12", "timestamp": timestamp_at(DAY)},
        *[{"dst_port": "99", "timestamp": "2025-03-04 noon"}] * 3,
    ]
    flows = make_records(
        VPC_FLOW,
        *({"dst_port": str(port)} for port in range(2, 13)),
        *extra_flows,
        action="REJECT",
    )
    filters = [
        (1, today, today, None),
        (2, today, None, None),
        (3, None, None, []),
        (4, tomorrow, today, None),
    ]
    cells = answer("curated_sql_reports", vpc_flow_raw=flows, dashboard_filters=filters)
    ports = {
        filter_id: {int(cell[3]): cell[5] for cell in cells if cell[0] == filter_id}
        for filter_id, *_ in filters
    }
    assert ports == {
        1: dict.fromkeys(range(2, 12), 1),
        2: {12: 2, **dict.fromkeys(range(2, 11), 1)},
        3: {99: 3, 12: 2, **dict.fromkeys(range(2, 10), 1)},
        4: {},
    }


def test_filtered_failures_are_compared_with_unfiltered_top_user_average(answer):
    vpn_records = make_records(
        VPN, *({"user": user} for user in ("ada", "ada", "ada", "bo", "bo", ""))
    )
    filters = [
        (filter_id, None, None, users)
        for filter_id, users in enumerate([None, ["bo", "bo", None], []])
    ]
    assert [
        row[-4:]
        for row in answer(
            "dashboard_from_exports", vpn_raw=vpn_records, dashboard_filters=filters
        )
    ] == [
        (6, 2.0, 2.0, "#FF4D4F"),
        (2, 2.0, 0.0, "#FF4D4F"),
        (0, 2.0, -1.0, "#7DD3FC"),
    ]
