"""Tests that streaming results match batch results regardless of arrival order, restarts and replays."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fenceline.operators.normalize import to_typed_log
from fenceline.registry import QUERIES
from fenceline.schemas import FIREWALL, VPC_FLOW, VPN
from fenceline.sources.tables import stream_log, stream_table
from fenceline.sql_text import statement
from fenceline.streaming import episodes, ingest, queries, reports
from fenceline.streaming.runner import await_all
from tests.awkward import generate_edge_case_tables
from tests.support import (
    NOON,
    append_part_file,
    assert_matches_sql,
    timestamp_at,
    make_csv,
    list_data_files,
    make_log_df,
    make_notice_body,
    make_records,
    collect_rows,
    collect_sorted_rows,
    make_upload,
    write_tables,
)

STREAMING_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ == queries.__name__
]
MIDNIGHT = 12 * 3600


def delete_last_commit(root):
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(root).glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def deliver_in_parts(spark, name, folder):
    """Feed the query shuffled input in four parts, checking it against the reference SQL after each.

    The second and third runs start by replaying a batch; the fourth is a clean restart.
    """
    tables = generate_edge_case_tables(seed=2)
    verdicts = tables.pop("ip_verdicts")
    data_dir = write_tables(folder / "data", ip_verdicts=verdicts)
    root = str(folder / "lake")
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    for part in range(4):
        write_tables(
            data_dir, **{table: rows[part::4] for table, rows in tables.items()}
        )
        assert_matches_sql(
            QUERIES[name](spark, data_dir, root), data_dir, statement(name)
        )
        if part < 2:
            delete_last_commit(root)


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(deliver_in_parts, spark, name, tmp_path_factory.mktemp(name))
        for name in STREAMING_QUERIES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("replay", [False, True])
def test_file_arriving_after_its_notice_is_ingested_without_new_notice(
    spark, tmp_path, replay
):
    data_dir = write_tables(
        tmp_path / "data",
        arrival_notices=[(1, NOON, make_notice_body("raw/vpn/a.csv"))],
    )
    root = str(tmp_path / "lake")
    assert queries.ingest_on_notice(spark, data_dir, root).isEmpty()
    if replay:
        delete_last_commit(root)
    append_part_file(
        data_dir,
        "log_uploads",
        [
            make_upload(1, "raw/vpn/a.csv", make_csv(VPN, {})),
            make_upload(2, "raw/vpn/b.csv", ""),
        ],
    )
    assert collect_rows(
        queries.ingest_on_notice(spark, data_dir, root), "object_key"
    ) == [("raw/vpn/a.csv",)]


@pytest.mark.parametrize(
    "name",
    [
        "stream_daily_summary_reuploads",
        "stream_attack_episodes",
        "stream_hostile_ip_alerts",
    ],
)
def test_incremental_update_writes_only_changed_rows(spark, tmp_path, name):
    action = "ALLOW" if name == "stream_hostile_ip_alerts" else "DENY"
    records = make_records(
        FIREWALL,
        *({"src_ip": f"host{n}", "file_key": f"file{n}"} for n in range(200)),
        action=action,
    )
    data_dir = write_tables(
        tmp_path / "data", firewall_raw=records, ip_verdicts=[("10.0.0.1", True, NOON)]
    )
    QUERIES[name](spark, data_dir, root := str(tmp_path / "lake"))
    files_before = list_data_files(f"{root}/live")
    append_part_file(data_dir, "firewall_raw", records[:1])
    assert_matches_sql(QUERIES[name](spark, data_dir, root), data_dir, statement(name))
    files_after = list_data_files(f"{root}/live")
    assert files_before.items() < files_after.items()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in files_after.keys() - files_before.keys()
        )
        <= 2
    )


def test_stream_uses_rocksdb_state_store_without_changing_session_config(
    spark, awkward_dir, tmp_path
):
    queries.stream_top_blocked_ips(spark, awkward_dir, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoints/top_blocked_ips/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_backlog_is_processed_in_micro_batches_with_few_state_stores(
    spark, lake, tmp_path
):
    for hour_offsets in ([0, 1], [0], [-48, 0]):
        append_part_file(
            tmp_path,
            "firewall_raw",
            make_records(
                FIREWALL,
                *({"timestamp": timestamp_at(3600 * hour)} for hour in hour_offsets),
            ),
        )
    rate_limited_df = to_typed_log(
        stream_table(spark, str(tmp_path), "firewall_raw", max_batch_bytes=1), FIREWALL
    )
    stream = reports.start_hourly_traffic_stream(lake, rate_limited_df)
    await_all(stream)

    assert [
        progress.stateOperators[0].numStateStoreInstances
        for progress in stream.recentProgress
    ] == [4, 4, 4]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    totals = collect_sorted_rows(
        reports.hourly_traffic_table(lake).read(), "hour", "total"
    )
    assert totals == [("2025-03-02T12", 1), ("2025-03-04T12", 3), ("2025-03-04T13", 1)]


def test_ip_reenters_leaderboard_with_cumulative_count(spark, lake, tmp_path):
    def ingest_and_get_top_ip(src_ips):
        append_part_file(
            tmp_path,
            "firewall_raw",
            make_records(FIREWALL, *({"src_ip": ip} for ip in src_ips), action="DENY"),
        )
        await_all(
            reports.start_leaderboard_stream(
                lake, stream_log(spark, str(tmp_path), FIREWALL), n=1
            )
        )
        return collect_rows(table.read(), "src_ip", "blocked_count")

    table = reports.leaderboard_table(lake)
    spark.sql(
        "SELECT 'left by a run that died' AS src_ip, 9L AS blocked_count"
    ).write.parquet(f"{table.path}/x/draft")
    assert ingest_and_get_top_ip("aa") == [("a", 2)]
    assert ingest_and_get_top_ip("bbb") == [("b", 3)]
    assert ingest_and_get_top_ip("c") == [("b", 3)]
    assert ingest_and_get_top_ip("aa") == [("a", 4)]


def test_late_record_merges_two_episodes_in_running_stream(lake, tmp_path):
    def ingest_and_get_episodes(*seconds):
        denials = make_records(
            FIREWALL,
            *({"timestamp": timestamp_at(MIDNIGHT + second)} for second in seconds),
            action="DENY",
        )
        append_part_file(data_dir, "firewall_raw", denials)
        stream.processAllAvailable()
        return collect_sorted_rows(
            episodes.read_episodes(lake, min_denials=1), "first_time", "denials"
        )

    data_dir = write_tables(tmp_path / "data")
    stream = episodes.start_episode_stream(
        lake, stream_log(lake.spark, data_dir, FIREWALL), every="200 milliseconds"
    )
    try:
        assert ingest_and_get_episodes(-400, -200, 400) == [
            (timestamp_at(MIDNIGHT - 400), 2),
            (timestamp_at(MIDNIGHT + 400), 1),
        ]
        assert ingest_and_get_episodes(100) == [(timestamp_at(MIDNIGHT - 400), 4)]
        assert ingest_and_get_episodes(700) == [(timestamp_at(MIDNIGHT - 400), 5)]
    finally:
        stream.stop()


def test_bypass_alert_is_emitted_once_when_denials_arrive_after_flow(spark, tmp_path):
    flows = make_records(
        VPC_FLOW, {"timestamp": timestamp_at(MIDNIGHT + 100), "src_ip": "192.0.2.1"}
    )
    data_dir = write_tables(tmp_path / "data", vpc_flow_raw=flows)
    root = str(tmp_path / "lake")
    assert queries.stream_bypass_alerts(spark, data_dir, root).isEmpty()
    for second in (-200, 100):
        append_part_file(
            data_dir,
            "firewall_raw",
            make_records(
                FIREWALL,
                {"timestamp": timestamp_at(MIDNIGHT + second), "action": "drop"},
            ),
        )
        assert collect_rows(
            queries.stream_bypass_alerts(spark, data_dir, root), "flow_time"
        ) == [(timestamp_at(MIDNIGHT + 100),)]


def test_curation_reports_quality_metrics_in_stream_progress(lake, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", vpn_raw=make_records(VPN, {}, {"user": "", "src_ip": ""})
    )
    stream = ingest.curate_log(lake, VPN, stream_log(lake.spark, data_dir, VPN))
    await_all(stream)
    metrics = stream.recentProgress[0].observedMetrics[ingest.QUALITY_METRICS]
    assert metrics.asDict() == {"records": 2, "flagged_records": 1, "issues_count": 2}


def test_curated_table_rejects_mixed_streaming_and_batch_writes(spark, lake, tmp_path):
    data_dir = write_tables(tmp_path / "data", vpn_raw=make_records(VPN, {}))
    await_all(ingest.curate_log(lake, VPN, stream_log(spark, data_dir, VPN)))
    with pytest.raises(ValueError, match="written by a stream"):
        lake.curated(VPN).overwrite(make_log_df(spark, VPN, {}))

    lake.curated(FIREWALL).overwrite(make_log_df(spark, FIREWALL, {}))
    with pytest.raises(ValueError, match="written by a batch job"):
        ingest.curate_log(lake, FIREWALL, stream_log(spark, data_dir, FIREWALL))
