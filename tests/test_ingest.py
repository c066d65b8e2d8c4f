"""Test batch ingestion output and its handling of re-uploads, restarts and rebuilds."""

import csv
import json
import random
from pathlib import Path

import pytest

from fenceline.operators.normalize import to_typed_log
from fenceline.plans import ingest, landing, publish, zones
from fenceline.schemas import FIREWALL, SOURCES, VPN
from fenceline.sources.notices import NOTICE_TYPES
from fenceline.sources.uploads import UploadTable, raw_files, read_pieces
from fenceline.storage.manifest import Manifest
from tests.support import (
    NOON,
    make_csv,
    list_data_files,
    uri_to_path,
    make_notice_body,
    make_records,
    collect_rows,
    collect_sorted_rows,
    make_table_df,
    make_upload,
)

A = "raw/vpn/a.csv"
B = "raw/vpn/b.csv"
C = "raw/vpn/c.csv"


def make_upload_store(lake, *uploads):
    return UploadTable(make_table_df(lake.spark, "log_uploads", uploads))


def make_vpn_csv(*users):
    return make_csv(VPN, *({"user": user} for user in users))


def read_stored_users(lake):
    return collect_sorted_rows(lake.processed(VPN).read(), "file_key", "user")


def test_writes_standard_csv_in_schema_order_and_reports_counts_and_issues(lake):
    special_char_name = ' "o,b"\r\nrien\\ '
    reordered_csv = make_csv(
        VPN,
        {"user": special_char_name},
        {},
        header=["status", "note", "user", "timestamp"],
    )
    store = make_upload_store(
        lake,
        make_upload(1, "raw/vpn_a.csv", reordered_csv),
        make_upload(2, "raw/x.csv", ""),
    )
    entries_df = ingest.ingest_raw_zone(lake, store)
    entry, skipped = entries_df.orderBy("upload_id").collect()

    assert entry.processed_key == "processed/vpn_a.csv"
    assert (entry.record_count, entry.issues_count, entry.refused) == (2, 16, 2)
    assert len(entry.first_issues) == 10
    assert entry.first_issues[7:9] == [
        "row 1: missing field 'failure_reason'",
        "row 2: missing field 'device_id'",
    ]
    assert (skipped.status, skipped.record_count) == ("skipped", None)
    (output,) = list_data_files(lake.path("processed"))
    assert output.parent == uri_to_path(
        lake.path(f"processed/vpn/file_id={entry.file_id}")
    )
    with output.open(newline="") as csv_file:
        first_row, _ = csv.DictReader(csv_file)
    assert list(first_row)[:14] == [
        *VPN.fields,
        "_source",
        "_processed_at",
        "_has_issues",
    ]
    assert (first_row["user"], first_row["status"], first_row["_processed_at"]) == (
        special_char_name,
        "FAIL",
        entry.processed_at,
    )


def test_ingested_logs_match_normalized_records(lake):
    # Fuzz with characters that CSV writers and number parsers treat specially.
    rng, tokens = random.Random(0), [
        *"a1 ,\"'\\#\r\n\t\0\ufeff",
        "drop",
        "4/3/2025 1:2:3",
        "1e3",
    ]
    overrides = {
        source: [
            {
                name: "".join(rng.choices(tokens, k=rng.randrange(4)))
                for name in source.fields
            }
            for _ in range(500)
        ]
        for source in SOURCES
    }
    uploads = (
        make_upload(
            n, f"raw/{source.name}/a.csv", make_csv(source, *overrides[source]), 24
        )
        for n, source in enumerate(SOURCES)
    )
    ingest.ingest_raw_zone(lake, make_upload_store(lake, *uploads))
    for source, stored_df in lake.processed_logs().items():
        expected_df = to_typed_log(
            make_table_df(
                lake.spark,
                source.record_table,
                make_records(source, *overrides[source]),
            ),
            source,
        )
        assert collect_sorted_rows(
            stored_df.drop("_processed_at")
        ) == collect_sorted_rows(expected_df.drop("_processed_at"))


@pytest.mark.parametrize("max_broadcast_ids", [2, 1, 0])
def test_reads_same_uploads_regardless_of_broadcast_threshold(spark, max_broadcast_ids):
    uploads = [
        make_upload(1, A, "old"),
        make_upload(2, A, "a"),
        make_upload(3, B, "b"),
        make_upload(4, "raw/firewall/a.csv", "other"),
    ]
    store = UploadTable(make_table_df(spark, "log_uploads", uploads), max_broadcast_ids)
    assert collect_sorted_rows(
        read_pieces(store, raw_files(store.listing("raw/")), [VPN]), "content"
    ) == [("a",), ("b",)]


def test_ingesting_selected_keys_is_idempotent(lake):
    store = make_upload_store(
        lake,
        make_upload(1, A, make_vpn_csv("ada")),
        make_upload(2, B, make_vpn_csv("bo")),
    )
    for _ in range(2):
        assert collect_rows(
            ingest.ingest_raw_zone(lake, store, keys=[B], sources=[VPN]), "object_key"
        ) == [(B,)]
    assert read_stored_users(lake) == [(B, "bo")]
    assert lake.manifest.current().count() == 1


def test_incremental_ingest_rewrites_only_changed_files_including_empty_reuploads(lake):
    initial_uploads = [
        make_upload(1, A, make_vpn_csv("ada")),
        make_upload(2, B, make_vpn_csv("bo", "bea")),
        make_upload(3, C, make_vpn_csv("cy")),
    ]
    ingest.ingest_incremental(lake, make_upload_store(lake, *initial_uploads))
    files_before = list_data_files(lake.path("processed"))

    updated_store = make_upload_store(
        lake,
        *initial_uploads,
        make_upload(4, B, make_vpn_csv("ben")),
        make_upload(0, C, "", hour=1),
    )
    states = collect_sorted_rows(
        ingest.ingest_incremental(lake, updated_store), "object_key", "state"
    )
    assert states == [(A, "kept"), (B, "replaced"), (C, "replaced")]
    assert read_stored_users(lake) == [(A, "ada"), (B, "ben")]
    files_after = list_data_files(lake.path("processed"))
    assert (len(files_after), len(files_after.items() & files_before.items())) == (3, 1)

    assert set(
        collect_rows(ingest.ingest_incremental(lake, updated_store), "state")
    ) == {("kept",)}
    assert list_data_files(lake.path("processed")) == files_after


def test_retry_overwrites_partial_output_of_failed_run(lake, monkeypatch):
    store = make_upload_store(lake, make_upload(1, A, make_vpn_csv("ada", "al")))

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Manifest, "append", raise_connection_error)
        ingest.ingest_incremental(lake, store)
    (output,) = list_data_files(lake.path("processed"))
    output.write_text(output.read_text()[:-60])

    assert collect_rows(ingest.ingest_incremental(lake, store), "state") == [("new",)]
    assert read_stored_users(lake) == [(A, "ada"), (A, "al")]


def test_rebuild_drops_deleted_files_and_overwrites_reports(lake):
    old_store = make_upload_store(
        lake,
        make_upload(1, A, make_vpn_csv("ada")),
        make_upload(2, "raw/firewall/a.csv", make_csv(FIREWALL, {})),
    )
    assert collect_rows(
        publish.refresh_dashboard(lake, old_store),
        "total_events",
        "failed_logins_top10",
    ) == [(1, 1)]

    metrics_df = publish.refresh_dashboard(
        lake, make_upload_store(lake, make_upload(3, B, make_vpn_csv("bo", "bo")))
    )
    assert collect_rows(
        metrics_df, "total_events", "failed_logins_top10", "top_talker"
    ) == [(0, 2, None)]
    assert read_stored_users(lake) == [(B, "bo"), (B, "bo")]
    assert collect_rows(lake.manifest.current(), "object_key") == [(B,)]
    assert all(uri_to_path(lake.processed(source).path).is_dir() for source in SOURCES)
    assert [path.is_file() for path in uri_to_path(lake.reports_folder).iterdir()] == [
        True
    ] * 9


def test_curation_applies_reuploads_and_rebuilds_without_reading_unchanged_files(lake):
    def curate_and_read_users():
        zones.curate_ingested(lake, VPN)
        return collect_sorted_rows(lake.curated(VPN).read(), "user")

    initial_uploads = [
        make_upload(1, A, make_vpn_csv("ada")),
        make_upload(2, B, make_vpn_csv("bo")),
        make_upload(3, C, make_vpn_csv("cy")),
    ]
    ingest.ingest_raw_zone(
        lake, make_upload_store(lake, *initial_uploads), sources=[VPN]
    )
    assert curate_and_read_users() == [("ada",), ("bo",), ("cy",)]

    for output in list_data_files(lake.path("processed")):
        output.with_name("damaged.csv.gz").write_text(
            "made-up damage: reading this file would fail"
        )
    updated_store = make_upload_store(
        lake, make_upload(4, B, make_vpn_csv("ben")), make_upload(5, C, "")
    )
    ingest.ingest_raw_zone(lake, updated_store, sources=[VPN])
    assert curate_and_read_users() == [("ada",), ("ben",)]

    ingest.rebuild(lake, updated_store)
    assert curate_and_read_users() == [("ben",)]


def test_notified_ingest_reads_only_referenced_keys_and_is_idempotent(lake):
    store = make_upload_store(
        lake,
        make_upload(1, A, make_vpn_csv("ada")),
        make_upload(2, B, make_vpn_csv("bo")),
    )
    bodies = [
        make_notice_body(A, C, "raw/dns/x.csv"),
        make_notice_body(A),
        make_notice_body(B)[:-2],
        json.dumps({"Event": "ping"}),
    ]
    notices_df = make_table_df(
        lake.spark,
        "arrival_notices",
        [(n, NOON, body) for n, body in enumerate(bodies)],
    )

    outputs = []
    for _ in range(2):
        report = collect_sorted_rows(
            ingest.ingest_notified(lake, store, notices_df),
            "object_key",
            "notices",
            "status",
        )
        assert report == [
            ("raw/dns/x.csv", 1, "skipped"),
            (A, 2, "processed"),
            (C, 1, "missing"),
        ]
        assert collect_sorted_rows(
            lake.table(ingest.REJECTED_NOTICES_PATH, NOTICE_TYPES).read(), "notice_id"
        ) == [(2,), (3,)]
        outputs.append(list_data_files(lake.path("processed")))
    assert outputs[0] == outputs[1]
    assert read_stored_users(lake) == [(A, "ada")]


def test_staging_preserves_content_and_prevents_path_traversal(lake, tmp_path):
    content = "\ufeff" + make_vpn_csv("zoë")
    keys = [
        "landing/vpn_1.csv",
        "landing/vpn_x/../../../../escaped.csv",
        "landing/vpn-1.csv",
    ]
    report_df = landing.stage_and_ingest(
        lake,
        make_upload_store(
            lake, *(make_upload(n, key, content) for n, key in enumerate(keys))
        ),
    )

    assert dict(collect_rows(report_df, "object_key", "record_count")) == dict(
        zip(keys, [1, 1, None], strict=True)
    )
    assert uri_to_path(lake.path("raw/vpn/vpn_1.csv")).read_bytes() == content.encode()
    staged_paths = [
        path for path in Path(tmp_path).rglob("*.csv") if "processed" not in path.parts
    ]
    assert [path.parent for path in staged_paths] == [
        uri_to_path(lake.path("raw/vpn"))
    ] * 2


def test_staging_preserves_file_name_and_source(lake):
    report_df = landing.stage_and_ingest(
        lake,
        make_upload_store(
            lake, make_upload(1, "landing/vpn_x/firewall/a.csv", make_vpn_csv("ada"))
        ),
    )
    ((raw_key,),) = collect_rows(report_df, "raw_key")
    assert read_stored_users(lake) == [("raw/vpn/vpn_x/firewall/a.csv", "ada")]
    uri_to_path(lake.path(raw_key)).write_text(make_vpn_csv("bo"))
    ingest.ingest_incremental(lake, lake.uploads)
    assert read_stored_users(lake) == [(raw_key, "bo")]
