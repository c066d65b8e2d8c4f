"""Tests for curated tables, SQL tables and exported reports."""

import os
import random
from datetime import date

import pytest

from fenceline.plans import zones
from fenceline.reports import exports, standard
from fenceline.schemas import FIREWALL, VPN
from fenceline.storage import keyed, processed
from fenceline.storage.catalog import register_tables, run_sql
from fenceline.storage.dated import DatePartitionedTable
from fenceline.storage.lake import Lake
from tests.support import (
    timestamp_at,
    list_data_files,
    make_df,
    uri_to_path,
    make_log_df,
    make_records,
    collect_rows,
    collect_sorted_rows,
    make_table_df,
)

DAY = 86400


def make_changes_for_days(file_key, *days):
    return [
        {
            "file_key": file_key,
            "timestamp": "" if day is None else timestamp_at(day * DAY),
        }
        for day in days
    ]


@pytest.fixture
def curated(lake):
    """Curated firewall table where file a covers March 4, March 5 and a null date, and file b covers March 5 and 6."""
    log_df = make_log_df(
        lake.spark,
        FIREWALL,
        *make_changes_for_days("a", 0, 1, None),
        *make_changes_for_days("b", 1, 2),
    )
    zones.write_curated(lake, {FIREWALL: log_df})
    return lake.curated(FIREWALL)


@pytest.fixture
def moved_file(spark):
    return make_table_df(
        spark,
        "firewall_reuploads",
        make_records(FIREWALL, *make_changes_for_days("a", 3)),
    )


def read_stored_days(table):
    return collect_sorted_rows(table.read().selectExpr("file_key", "day(event_date)"))


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(
    lake, curated, moved_file
):
    unaffected_files = list_data_files(f"{curated.path}/event_date=2025-03-06")
    assert set(zones.refresh_curated(lake, FIREWALL, moved_file)) == {
        "2025-03-04",
        "2025-03-05",
        "2025-03-07",
        None,
    }
    assert read_stored_days(curated) == [("a", 7), ("b", 5), ("b", 6)]
    assert zones.refresh_curated(lake, FIREWALL, moved_file) == ["2025-03-07"]
    assert read_stored_days(curated) == [("a", 7), ("b", 5), ("b", 6)]
    assert list_data_files(f"{curated.path}/event_date=2025-03-06") == unaffected_files
    assert [path.name for path in uri_to_path(curated.path).parent.iterdir()] == [
        "firewall"
    ]


def test_retrying_interrupted_refresh_recovers_rows_from_other_files(
    lake, curated, moved_file, monkeypatch
):
    def truncate_partition_and_fail(table, *_):
        empty_df = table.read().drop("event_date").limit(0)
        empty_df.write.parquet(f"{table.path}/event_date=2025-03-05", mode="overwrite")
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DatePartitionedTable, "_swap_in", truncate_partition_and_fail)
        zones.refresh_curated(lake, FIREWALL, moved_file)
    assert ("b", 5) not in read_stored_days(curated)

    zones.refresh_curated(lake, FIREWALL, moved_file)
    assert read_stored_days(curated) == [("a", 7), ("b", 5), ("b", 6)]


def test_date_range_query_prunes_partitions(lake, curated):
    for path in list_data_files(f"{curated.path}/event_date=2025-03-04"):
        path.write_text("made-up damage: reading this file would fail")
    summary_df = zones.summarize_dates(lake, date(2025, 3, 5), date(2025, 3, 6))
    assert collect_sorted_rows(summary_df, "event_date", "total_events") == [
        (date(2025, 3, 5), 2),
        (date(2025, 3, 6), 1),
    ]


def test_refresh_does_not_read_unaffected_partitions(lake, curated, moved_file):
    for path in list_data_files(f"{curated.path}/event_date=2025-03-06"):
        path.write_text("made-up damage: reading this file would fail")
    assert set(zones.refresh_curated(lake, FIREWALL, moved_file)) == {
        "2025-03-04",
        "2025-03-05",
        "2025-03-07",
        None,
    }


def test_compaction_drops_superseded_changes_but_keeps_batch_replayable(
    lake, monkeypatch
):
    def make_counts_df(**counts_by_key):
        rows = [(key, count, date(2025, 3, 4)) for key, count in counts_by_key.items()]
        return make_df(
            lake.spark, rows, key="string", count="bigint", event_date="date"
        )

    monkeypatch.setattr(keyed, "BATCHES_PER_COMPACTION", 2)
    table = lake.keyed_table("live/counts", {"key": "string", "count": "bigint"}, "key")
    table.upsert(make_counts_df(a=1, b=1, c=1), 0)
    table.upsert(make_counts_df(a=2), 1, withdrawn=make_counts_df(a=1, b=1))
    table.upsert(make_counts_df(c=3), 2)
    assert table.changes.read().count() == 3
    assert collect_sorted_rows(table.read(before=2), "key", "count") == [
        ("a", 2),
        ("c", 1),
    ]
    assert collect_sorted_rows(table.read(), "key", "count") == [("a", 2), ("c", 3)]


def test_rerunning_curation_replaces_registered_table(lake, curated):
    march_range = date(2025, 3, 1), date(2025, 3, 31)
    assert zones.summarize_dates(lake, *march_range).count() == 3
    zones.write_curated(
        lake,
        {FIREWALL: make_log_df(lake.spark, FIREWALL, *make_changes_for_days("c", 9))},
    )
    assert read_stored_days(curated) == [("c", 13)]
    assert collect_rows(zones.summarize_dates(lake, *march_range), "event_date") == [
        (date(2025, 3, 13),)
    ]


def test_special_characters_round_trip_through_processed_zone_and_export(
    lake, tmp_path
):
    # Random strings built from characters that CSV writers treat specially.
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("a ,\"'\\#\r\n\t\0\ufeff\u2028", k=rng.randint(1, 5)))
        for _ in range(5000)
    ]
    lake.processed(VPN).overwrite(
        make_log_df(
            lake.spark, VPN, *({"timestamp": text, "user": text} for text in texts)
        )
    )
    stored_df = lake.processed(VPN).read().orderBy("row_num")
    assert collect_rows(stored_df, "timestamp", "user") == [
        (text, text) for text in texts
    ]

    exports.export_csv(
        stored_df.selectExpr("user", "row_num AS failed_attempts"),
        str(tmp_path),
        "out.csv",
    )
    loaded_df = exports.load_reports(lake.spark, str(tmp_path))[
        standard.VPN_FAILED_AUTH
    ]
    assert collect_rows(loaded_df, "user") == [(text,) for text in texts]


def test_file_is_written_in_chunks_and_sparse_replacement_leaves_no_stale_rows(
    lake, monkeypatch
):
    monkeypatch.setattr(processed, "ROWS_PER_PIECE", 10)
    table = lake.processed(VPN)
    log_df = make_log_df(lake.spark, VPN, *[{}] * 45)
    table.overwrite(log_df)
    assert (len(list_data_files(table.path)), table.read().count()) == (5, 45)
    table.replace_files(log_df.filter("row_num IN (12, 33)"))
    assert collect_sorted_rows(table.read(), "row_num") == [(12,), (33,)]


def test_overwrite_scans_input_once(lake):
    log_df = make_log_df(lake.spark, VPN, {}, {}, {"file_key": "b"})
    rows_read = lake.spark.sparkContext.accumulator(0)

    def track_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    for expected_total in (3, 6):
        lake.processed(VPN).overwrite(log_df.mapInArrow(track_rows_read, log_df.schema))
        assert rows_read.value == expected_total


def test_overwrite_keeps_duplicates_and_null_keys_and_removes_old_chunks(
    lake, monkeypatch
):
    monkeypatch.setattr(processed, "ROWS_PER_PIECE", 10)
    table = lake.processed(VPN)
    null_keys = {"file_key": None, "row_num": None}
    table.overwrite(make_log_df(lake.spark, VPN, *[{}] * 25, file_key="a"))
    log_df = make_log_df(
        lake.spark, VPN, {"row_num": 12}, {"row_num": 12}, null_keys, file_key="a"
    )
    table.overwrite(log_df)
    assert collect_rows(table.read().orderBy("file_key"), "file_key", "row_num") == [
        ("", None),
        ("a", 12),
        ("a", 12),
    ]
    table.overwrite(log_df.limit(0))
    assert table.read().isEmpty()


def test_registered_tables_include_files_added_later(lake):
    def count_rows():
        return lake.spark.sql(f"SELECT count(*) FROM {lake.database}.vpn_logs").first()[
            0
        ]

    register_tables(lake)
    assert count_rows() == 0
    lake.processed(VPN).replace_files(make_log_df(lake.spark, VPN, {}, {}))
    assert count_rows() == 2
    Lake(lake.spark, lake.root, "elsewhere").processed(VPN).replace_files(
        make_log_df(lake.spark, VPN, {"file_key": "b"})
    )
    assert count_rows() == 3


def test_register_tables_rejects_database_owned_by_another_lake(lake, tmp_path):
    register_tables(lake)
    with pytest.raises(ValueError, match="choose another database"):
        register_tables(Lake(lake.spark, str(tmp_path / "other"), lake.database))


def test_lake_rejects_root_with_unmanaged_output(spark, tmp_path):
    (tmp_path / "processed" / "vpn").mkdir(parents=True)
    (tmp_path / "processed" / "vpn" / "theirs.csv").touch()
    with pytest.raises(FileExistsError, match="processed"):
        Lake(spark, str(tmp_path))


def test_lake_supports_special_characters_in_root_path(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "ada's 100% lake[1]"), "odd_root")
    zones.write_processed(
        lake, {VPN: make_table_df(spark, "vpn_raw", make_records(VPN, {}))}
    )
    zones.write_curated(lake, {VPN: lake.processed(VPN).read()})
    assert lake.curated(VPN).read().count() == 1
    assert (
        run_sql(
            lake,
            "SELECT user FROM vpn_logs UNION ALL SELECT user FROM vpn_logs_by_date",
        ).count()
        == 2
    )


def test_export_writes_single_quoted_csv_and_overwrites_previous_file(spark, tmp_path):
    report_df = make_df(
        spark, [(' "a",\r\nb ', 2), (None, None)], **standard.TOP_TALKERS.column_types
    )
    exports.export_csv(report_df, str(tmp_path), "out.csv")
    assert (
        tmp_path / "out.csv"
    ).read_bytes() == b'"src_ip","total_bytes"\n" ""a"",\r\nb ","2"\n"",""\n'
    assert collect_rows(
        exports.load_reports(spark, str(tmp_path))[standard.TOP_TALKERS]
    ) == collect_rows(report_df)

    exports.export_csv(report_df.limit(0), str(tmp_path), "out.csv")
    assert (tmp_path / "out.csv").read_text() == '"src_ip","total_bytes"\n'
    assert os.listdir(tmp_path) == ["out.csv"]


def test_large_export_and_small_rerun_each_write_one_ordered_file(spark, tmp_path):
    for row_count in (2_000_001, 3):
        report_df = spark.range(1, row_count + 1, numPartitions=12).selectExpr(
            "'a' AS src_ip", "id AS total_bytes"
        )
        exports.export_csv(report_df, str(tmp_path), "out.csv")
        assert [(path.name, path.is_file()) for path in tmp_path.glob("[!.]*")] == [
            ("out.csv", True)
        ]
        unpivoted_df = exports.unpivot_exports(
            exports.load_reports(spark, str(tmp_path))
        )
        assert collect_rows(
            unpivoted_df.selectExpr("count(*)", "count_if(position = value)")
        ) == [(row_count, row_count)]


def test_load_reports_matches_by_header_and_uses_latest_file(spark, tmp_path):
    (tmp_path / "z-old.csv").write_text("dst_port,rejected_count\n1,1\n")
    os.utime(tmp_path / "z-old.csv", (0, 0))
    (tmp_path / "copy [2].csv").write_bytes(
        '\ufeff"dst_port","rejected_count"\r\n"22","7"\r\n,3\r\n'.encode()
    )
    (tmp_path / "x.csv.metadata").write_text("src_ip,total_bytes\n")
    (tmp_path / "unknown.csv").write_text("rejected_count,dst_port\n1,1\n")
    (tmp_path / "empty.csv").touch()
    loaded_reports = exports.load_reports(spark, str(tmp_path))
    assert list(loaded_reports) == [standard.VPC_REJECTED_PORTS]
    assert collect_rows(loaded_reports[standard.VPC_REJECTED_PORTS]) == [
        (22, 7),
        (None, 3),
    ]
