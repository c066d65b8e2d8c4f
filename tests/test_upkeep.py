"""Tests that compaction and retention account for every record exactly once, even after an interrupted run."""

from datetime import date

import pytest

from fenceline import cli
from fenceline.schemas import FIREWALL
from fenceline.storage.dated import DatePartitionedTable
from tests.support import (
    timestamp_at,
    list_data_files,
    make_df,
    uri_to_path,
    make_log_df,
    collect_sorted_rows,
)

DAY = 86400
TODAY = date(2025, 3, 4)


def die(*_arguments, **_named):
    raise InterruptedError


def run_with_injected_failure(monkeypatch, method_name, job, *args):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatePartitionedTable, method_name, die)
        job(*args)


@pytest.fixture
def scattered(spark, lake):
    """Curated table with two files each in the TODAY and null-date partitions, and one in the next day's."""
    table = lake.curated(FIREWALL)
    table.overwrite(
        make_log_df(
            spark,
            FIREWALL,
            {},
            {"timestamp": "never"},
            {"timestamp": timestamp_at(DAY)},
        ),
        change_id=7,
    )
    table.append(make_log_df(spark, FIREWALL, {}, {"timestamp": ""}))
    return table


def test_compaction_keeps_large_partition_in_multiple_files(spark, scattered):
    scattered.append(make_log_df(spark, FIREWALL, *[{}] * 60))
    partition_path = f"{scattered.path}/event_date={TODAY}"
    scattered.merge_files(
        sum(path.stat().st_size for path in list_data_files(partition_path)) // 2 + 1
    )
    assert len(list_data_files(partition_path)) == 2
    assert scattered.read().count() == 65


def test_compaction_stages_original_files_without_reencoding(scattered, monkeypatch):
    table_dir = uri_to_path(scattered.path)
    files_to_compact = [
        path
        for path in table_dir.glob("event_date=*/part-*")
        if path.parent.name != "event_date=2025-03-05"
    ]
    run_with_injected_failure(monkeypatch, "_swap_in", scattered.merge_files, 2**20)
    (staging_dir,) = table_dir.parent.glob("*.staged-*")
    staged_contents = {
        path.relative_to(staging_dir): path.read_bytes()
        for path in list_data_files(staging_dir)
    }
    assert staged_contents == {
        path.relative_to(table_dir): path.read_bytes() for path in files_to_compact
    }


def test_partitions_that_fit_in_one_file_are_compacted_without_shuffle(
    scattered, monkeypatch
):
    rows_before = collect_sorted_rows(scattered.read())
    monkeypatch.setattr("fenceline.storage.dated.deal_out", die)
    scattered.merge_files(2**20)
    assert collect_sorted_rows(scattered.file_sizes(), "files") == [(1,)] * 3
    assert collect_sorted_rows(scattered.read()) == rows_before


def test_compaction_preserves_clustering_with_special_characters_in_path(spark, lake):
    column_types = {"key": "int", "event_date": "date"}
    table = lake.dated_table("live/a %20 [b]", column_types, clustered_by=["key"])
    for keys in ([1, 4], [2, 3]):
        table.append(make_df(spark, [(key, TODAY) for key in keys], **column_types))
    assert table.merge_files(2**20) == [str(TODAY)]
    assert [row.key for row in table.read().collect()] == [1, 2, 3, 4]


def test_interrupted_compaction_completes_on_retry(scattered, monkeypatch):
    rows_before = collect_sorted_rows(scattered.read())
    run_with_injected_failure(monkeypatch, "_swap_in", scattered.merge_files, 2**20)
    min(list_data_files(f"{scattered.path}/event_date={TODAY}")).unlink()
    scattered.merge_files(2**20)
    assert collect_sorted_rows(scattered.read()) == rows_before
    assert len(list(uri_to_path(scattered.path).glob("event_date=*/part-*"))) == 3


def test_compaction_keeps_original_files_if_staged_copy_is_incomplete(
    scattered, monkeypatch
):
    files_before = list_data_files(scattered.path)
    original_scan = DatePartitionedTable._scan
    monkeypatch.setattr(
        DatePartitionedTable,
        "_scan",
        lambda table, path: original_scan(table, path).limit(
            1 if "staged" in path else 9
        ),
    )
    with pytest.raises(RuntimeError, match="left as it was"):
        scattered.merge_files(2**20)
    assert list_data_files(scattered.path) == files_before


def test_compact_and_expire_commands(spark, lake, scattered):
    def run_command(name, *args):
        return cli.run(spark, cli.parse_arguments([name, lake.root, *args]))

    assert collect_sorted_rows(run_command("compact"), "files_after") == [(1,)] * 3
    assert collect_sorted_rows(run_command("expire", "2025-03-05")) == [
        ("firewall", 2, 3)
    ]
