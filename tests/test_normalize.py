"""Test record validation and normalization."""

from datetime import datetime, timezone

from fenceline.operators.normalize import (
    normalize_records,
    to_typed_log,
    validate_records,
)
from fenceline.quality import issues
from fenceline.schemas import FIREWALL, SOURCES, VPN
from fenceline.sources.tables import read_records
from tests.support import (
    make_df,
    make_log_df,
    make_records,
    collect_rows,
    collect_sorted_rows,
    make_table_df,
)


def test_only_null_and_empty_fields_are_issues(spark):
    missing = {"src_ip": "", "dst_ip": None}
    malformed = {"src_ip": " ", "dst_port": "abc", "timestamp": "?"}
    log_df = make_log_df(spark, FIREWALL, {}, missing, malformed)
    assert collect_rows(
        log_df, "src_ip", "dst_port", "timestamp", "_issue_count", "_has_issues"
    ) == [
        ("192.0.2.1", 443, "2025-03-04T12:00:00", 0, False),
        (None, 443, "2025-03-04T12:00:00", 2, True),
        (" ", None, "?", 0, False),
    ]


def test_vpn_success_is_normalized_and_flagged_for_missing_failure_reason(spark):
    log_df = make_log_df(
        spark,
        VPN,
        {"event_type": "AUTH_SUCCESS", "status": "auth_success", "failure_reason": ""},
    )
    assert collect_rows(log_df, "event_type", "status", "_has_issues", "_source") == [
        ("AUTH_SUCCESS", "SUCCESS", True, "vpn")
    ]


def test_missing_user_column_resolves_to_null_not_session_user(spark):
    validated_df = validate_records(
        make_df(spark, [("fail",)], status="string"), ["user", "status"]
    )
    assert collect_rows(validated_df, "user", "_issue_count") == [(None, 1)]


def test_processed_at_uses_argument_or_defaults_to_utc_now(spark):
    raw_df = make_table_df(spark, "vpn_raw", make_records(VPN, {}))
    assert (
        normalize_records(raw_df, VPN, "2025-01-01T00:00:00").first()["_processed_at"]
        == "2025-01-01T00:00:00"
    )
    processed_at = datetime.strptime(
        normalize_records(raw_df, VPN).first()["_processed_at"] + "Z",
        "%Y-%m-%dT%H:%M:%S%z",
    )
    assert 0 <= (datetime.now(timezone.utc) - processed_at).total_seconds() < 600


def test_normalization_is_idempotent(spark, awkward_dir):
    for source, raw_df in read_records(spark, awkward_dir).items():
        normalized_df = normalize_records(raw_df, source, "2025-01-01T00:00:00")
        assert collect_sorted_rows(
            normalize_records(normalized_df, source, "2025-01-01T00:00:00")
        ) == collect_sorted_rows(normalized_df)


def test_typed_log_matches_declared_schema(spark):
    for source in SOURCES:
        assert to_typed_log(
            make_table_df(spark, source.record_table, []), source
        ).dtypes == list(source.log_types.items())


def test_issue_sample_can_truncate_mid_record(spark):
    raw_records = make_records(
        FIREWALL, {}, {}, {}, {}, device_id="", src_ip=None, severity=""
    )
    incomplete_df = issues.flagged_records(
        {FIREWALL: make_table_df(spark, "firewall_raw", raw_records[::-1])}
    )
    sample = collect_sorted_rows(
        issues.issue_sample(incomplete_df), "issue_no", "message", "issues_count"
    )
    assert len(sample) == 10
    assert sample[-2:] == [
        (9, "row 3: missing field 'severity'", 12),
        (10, "row 4: missing field 'device_id'", 12),
    ]
