"""Tests for ingesting files from disk through the library API and the CLI."""

import csv
import io
import os
import random
import tracemalloc

import pyarrow as pa
import pytest

from fenceline import cli
from fenceline.plans import ingest
from fenceline.quality.uploads import detect_header_drift
from fenceline.schemas import FIREWALL, SOURCES, VPN
from fenceline.sources import folder_tasks
from fenceline.sources.folder_tasks import split_on_record_boundaries
from fenceline.sources.folders import UploadFolder
from fenceline.storage import processed_tasks
from fenceline.streaming.ingest import watch_raw_folder
from fenceline.streaming.runner import await_next_batch
from tests.support import (
    make_csv,
    uri_to_path,
    make_notice_body,
    collect_rows,
    collect_sorted_rows,
)


def put(lake, key, content):
    path = uri_to_path(lake.path(key))
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())


def command(lake, name, *args):
    return cli.run(
        lake.spark,
        cli.parse_arguments([name, lake.root, *args, "--database", lake.database]),
    )


def collect_with_peak_memory(batches):
    tracemalloc.start()
    try:
        return pa.Table.from_batches(list(batches)), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def read_csv(data):
    return [row for row in csv.reader(io.StringIO(data.decode(), newline="")) if row]


@pytest.mark.parametrize("piece_bytes", [3, 7, 50, 10_000])
def test_split_yields_each_record_once_for_any_chunk_size(piece_bytes):
    rng = random.Random(piece_bytes)
    buffer = io.StringIO()
    rows = [
        [
            "".join(rng.choices('é,"\r\n', k=rng.randrange(6)))
            for _ in range(rng.randrange(4))
        ]
        for _ in range(200)
    ]
    csv.writer(buffer).writerows([["a\n", "b"], *rows])
    data, seen_rows = buffer.getvalue().encode(), []
    for row_offset, chunk in split_on_record_boundaries(io.BytesIO(data), piece_bytes):
        header, *chunk_rows = read_csv(chunk)
        assert (header, row_offset) == (["a\n", "b"], len(seen_rows))
        assert len(chunk) < piece_bytes + 100
        seen_rows += chunk_rows
    assert seen_rows == read_csv(data)[1:]


def test_write_task_yields_results_before_consuming_all_input(tmp_path):
    line_fields = {
        "piece": 0,
        "all_pieces": [0],
        "row_num": 1,
        "line": b"a\n",
        "missing": [2],
        "refused": False,
    }
    keys = [str(n) for n in range(600)]
    batches = (
        pa.RecordBatch.from_pylist(
            [{"folder": f"vpn/{key}", "object_key": key, **line_fields}]
        )
        for key in keys
    )
    result_batches = iter(
        processed_tasks.write_pieces(f"file:{tmp_path}", {"vpn": "user\n"}, 10, batches)
    )
    first_batch = next(result_batches)
    assert first_batch.num_rows == len(os.listdir(tmp_path / "vpn")) < len(keys)
    assert (
        pa.Table.from_batches([first_batch, *result_batches])["object_key"].to_pylist()
        == keys
    )


def test_lists_large_folder_in_multiple_batches(tmp_path):
    names = sorted(f"{n}.csv" for n in range(600))
    for name in names:
        (tmp_path / name).touch()
    folder_batch = pa.RecordBatch.from_pylist(
        [{"object_key": "", "is_folder": True}], folder_tasks.ENTRY_SCHEMA
    )
    batches = list(
        folder_tasks.expand_folders(f"file:{tmp_path}", True, [folder_batch])
    )
    assert max(batch.num_rows for batch in batches) < len(names)
    assert sorted(pa.Table.from_batches(batches)["object_key"].to_pylist()) == names


def test_put_files_materializes_one_file_at_a_time(tmp_path):
    file_size, file_count = 100_000, 100
    files_batch = pa.record_batch(
        {
            "object_key": [f"raw/{n}" for n in range(file_count)],
            "content": ["x" * file_size] * file_count,
        }
    )
    listing, peak_bytes = collect_with_peak_memory(
        folder_tasks.put_files(f"file:{tmp_path}", [files_batch])
    )
    assert peak_bytes < 10 * file_size
    assert listing["size_bytes"].to_pylist() == [file_size] * file_count


def test_reading_small_file_does_not_allocate_full_chunk(tmp_path):
    (tmp_path / "a.csv").write_text("user\nada\n")
    files_batch = pa.record_batch({"object_key": ["a.csv"]})
    chunks, peak_bytes = collect_with_peak_memory(
        folder_tasks.read_files(f"file:{tmp_path}", 2**24, [files_batch])
    )
    assert peak_bytes < 2**20
    assert chunks["content"].to_pylist() == ["user\nada\n"]


def test_writes_files_larger_than_batch_without_truncation(spark, lake):
    files_df = spark.range(20).selectExpr(
        "concat('raw/', id) AS object_key", "repeat('x', 1500000) AS content"
    )
    assert collect_rows(lake.uploads.put(files_df), "size_bytes") == [(1_500_000,)] * 20


def test_ingests_hidden_empty_nested_and_invalid_utf8_files(lake):
    put(lake, "raw/vpn/_é %20+[1].csv", make_csv(VPN, {}))
    put(lake, "raw/vpn_empty.csv", "")
    # Synthetic file containing an invalid UTF-8 byte.
    put(lake, "raw/a/b/c/vpn/d.csv", b"\xef\xbb\xbfuser\nzo\xff\n")
    put(lake, "raw/vpn/notes.txt", "not a log")

    entries_df = ingest.ingest_raw_zone(lake, lake.uploads, sources=[VPN])
    expected = [
        ("raw/a/b/c/vpn/d.csv", 1),
        ("raw/vpn/_é %20+[1].csv", 1),
        ("raw/vpn_empty.csv", 0),
    ]
    assert collect_sorted_rows(entries_df, "object_key", "record_count") == expected
    assert collect_sorted_rows(lake.processed(VPN).read(), "user") == [
        ("ada",),
        ("zo\ufffd",),
    ]
    assert collect_rows(detect_header_drift(lake.uploads), "object_key") == [
        ("raw/a/b/c/vpn/d.csv",)
    ]


def test_rebuild_raises_when_raw_folder_is_missing(lake):
    with pytest.raises(FileNotFoundError):
        ingest.rebuild(lake, lake.uploads)


def test_preserves_row_numbers_across_chunks_of_large_file(lake):
    users = [f'user\n"{n}"' for n in range(1, 301)]
    put(lake, "raw/vpn/large.csv", make_csv(VPN, *({"user": user} for user in users)))
    ingest.ingest_raw_zone(
        lake, UploadFolder(lake.spark, lake.root, piece_bytes=1000), sources=[VPN]
    )
    assert collect_sorted_rows(lake.processed(VPN).read(), "row_num", "user") == list(
        enumerate(users, start=1)
    )

    put(lake, "raw/vpn/large.csv", make_csv(VPN, {}))
    ingest.ingest_incremental(lake, lake.uploads)
    assert collect_rows(lake.processed(VPN).read(), "user") == [("ada",)]


def test_reingests_changed_file_with_same_or_older_mtime(lake):
    for user, mtime in [("ada", 2000), ("another size", 2000), ("restored one", 1000)]:
        put(lake, "raw/vpn/a.csv", make_csv(VPN, {"user": user}))
        os.utime(uri_to_path(lake.path("raw/vpn/a.csv")), (mtime, mtime))
        ingest.ingest_incremental(lake, lake.uploads)
        assert collect_rows(lake.processed(VPN).read(), "user") == [(user,)]
    assert collect_rows(ingest.ingest_incremental(lake, lake.uploads), "state") == [
        ("kept",)
    ]


def test_ingests_watched_folder_without_notifications(lake):
    put(lake, "raw/vpn/_a.csv", make_csv(VPN, {}))
    stream = watch_raw_folder(lake, every="1 second")
    try:
        await_next_batch(stream)
        put(lake, "raw/vpn/_a.csv", "")
        put(lake, "raw/vpn/b.csv", make_csv(VPN, {"user": "bo"}))
        await_next_batch(stream)
    finally:
        stream.stop()
    assert collect_rows(lake.processed(VPN).read(), "user") == [("bo",)]


def test_each_notification_key_is_ingested_pending_or_rejected(lake):
    put(lake, "raw/vpn/export.csv/part-0.csv", make_csv(VPN, {}))
    put(lake, "secret.csv", make_csv(VPN, {"user": "outside the raw zone"}))
    keys = [
        "raw/vpn/export.csv/part-0.csv",
        "raw/vpn/../../secret.csv",
        f"raw/vpn/{'long' * 70}.csv",
    ]
    put(lake, "notices/1.json", make_notice_body(*keys))
    command(lake, "watch", lake.path("notices"))
    assert collect_rows(lake.processed(VPN).read(), "file_key") == [(keys[0],)]
    assert collect_rows(
        lake.table(ingest.REJECTED_KEYS_PATH, ingest.KEY_TYPES).read()
    ) == [(keys[1],)]


def test_cli_runs_end_to_end_from_landing_zone_to_dashboard(lake):
    put(lake, "landing/firewall_1.csv", make_csv(FIREWALL, {"action": "drop"}, {}))
    assert collect_rows(command(lake, "stage"), "raw_key", "record_count") == [
        ("raw/firewall/firewall_1.csv", 2)
    ]
    assert uri_to_path(lake.path("landing/firewall_1.csv")).exists()

    put(lake, "raw/firewall/2.csv", make_csv(FIREWALL, {}, {}))
    assert collect_rows(command(lake, "ingest")) == [("firewall", "processed", 2, 4, 0)]
    assert lake.manifest.read().count() == 2
    assert collect_rows(
        command(lake, "sql", "SELECT sum(bytes_sent) FROM firewall_logs")
    ) == [(40,)]
    assert collect_rows(command(lake, "publish"), "total_events", "blocked") == [(4, 1)]
    assert collect_rows(command(lake, "curate"), "source", "records") == [
        ("firewall", 4)
    ]
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {source.log_table}_by_date)" for source in SOURCES
    )
    assert collect_rows(command(lake, "sql", f"SELECT {count_subqueries}")) == [
        (4, 0, 0)
    ]
    filter_args = "--last-day", "2025-03-04", "--users", "ada"
    assert collect_rows(
        command(lake, "measures", *filter_args), "block_rate", "active_users"
    ) == [(0.25, 0)]
    assert collect_rows(command(lake, "dashboard"), "block_rate", "top_blocked_ip") == [
        (0.25, "192.0.2.1")
    ]


def test_watch_ingests_new_and_overwritten_file_from_notifications(lake):
    for i, users in enumerate([["ada", "al"], ["bo"]]):
        put(lake, "raw/vpn/a.csv", make_csv(VPN, *({"user": user} for user in users)))
        put(
            lake,
            f"notices/{i}.json",
            make_notice_body(
                "raw/vpn/a.csv", "raw/vpn/gone.csv", "raw/vpn/../vpn/a.csv"
            ),
        )
        command(lake, "watch", lake.path("notices"))
        assert collect_sorted_rows(lake.processed(VPN).read(), "user") == [
            (user,) for user in users
        ]


def test_named_query_writes_parquet_output(spark, awkward_dir, tmp_path):
    cli.main(
        ["query", "top_talkers", awkward_dir, "--output", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10
