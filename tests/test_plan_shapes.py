"""Test the physical plan properties that determine query scalability."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from fenceline.operators.joins import join_summary
from fenceline.plans.lines import build_processed_lines
from fenceline.registry import QUERIES
from fenceline.schemas import SOURCES, VPN
from fenceline.sources.tables import read_log, read_uploads
from fenceline.sources.uploads import parse_records, raw_files, read_pieces
from fenceline.storage.processed import file_id
from tests.support import session_settings

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_LIMIT = 8000


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_max_method_size(df):
    debug = getattr(
        df.sparkSession._jvm.org.apache.spark.sql.execution.debug, "package"
    )
    stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max(stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size()))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_blocked_ips", ["action", "src_ip"]),
        ("top_talkers", ["src_ip", "bytes_sent", "bytes_received"]),
        ("vpc_rejected_ports", ["dst_port", "action"]),
    ],
)
def test_ranking_prunes_columns_and_shuffles_once(spark, awkward_dir, name, columns):
    plan = get_final_plan(QUERIES[name](spark, awkward_dir))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        ",".join(f"{column}:string" for column in columns)
    ]
    assert (plan.count("Exchange"), plan.count("TakeOrderedAndProject")) == (1, 1)


@pytest.mark.parametrize("name", ["normalize_firewall", "quality_issues"])
def test_row_level_queries_do_not_shuffle(spark, awkward_dir, name):
    assert "Exchange" not in get_final_plan(QUERIES[name](spark, awkward_dir))


@pytest.mark.parametrize("name", ["issue_sample", "daily_top_blocked_ips"])
def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(QUERIES[name](spark, awkward_dir)),
    )


def test_findings_scan_each_log_once(spark, awkward_dir):
    assert (
        get_final_plan(QUERIES["key_findings"](spark, awkward_dir)).count("FileScan")
        == 3
    )


def test_profile_distinct_counts_deduplicate_key_pairs_without_expand(
    spark, awkward_dir
):
    plan = get_final_plan(QUERIES["source_ip_profile"](spark, awkward_dir))
    groupings = re.findall(
        r"Aggregate\(keys?=\[(.*?)\], functions=\[(.*?)\]", re.sub(r"#\d+", "", plan)
    )
    composite_key_groupings = {
        grouping for grouping in groupings if grouping[0] != "src_ip"
    }
    assert composite_key_groupings == {
        (f"src_ip, {column}", "") for column in ("user", "dst_ip", "dst_port")
    }
    assert "Expand" not in plan


def test_content_scan_pushes_down_filters_and_avoids_hash_shuffle(spark, awkward_dir):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        store = read_uploads(spark, awkward_dir)
        plan = get_final_plan(
            read_pieces(store, raw_files(store.listing("raw/")), [VPN])
        )
    downstream_plan, _, scan = plan.partition("content:string")[0].partition("FileScan")
    assert (
        "BroadcastHashJoin" in downstream_plan
        and "hashpartitioning" not in downstream_plan
    )
    assert (
        "StringStartsWith(object_key,raw/)" in scan
        and "StringContains(object_key,/vpn/)" in scan
    )


def test_largest_generated_methods_stay_below_jit_limit(spark, awkward_dir):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            get_max_method_size(QUERIES["field_quality_profile"](spark, awkward_dir))
            < JIT_LIMIT
        )
        store = read_uploads(spark, awkward_dir)
        lines_df = build_processed_lines(
            parse_records(read_pieces(store, raw_files(store.listing("raw/")))), "now"
        )
        assert (
            get_max_method_size(lines_df.select("line", "missing", "refused"))
            < JIT_LIMIT
        )
        for source in SOURCES:
            log_df = read_log(spark, awkward_dir, source).withColumn(
                "file_id", file_id("file_key")
            )
            assert (
                get_max_method_size(log_df.sortWithinPartitions("file_id")) < JIT_LIMIT
            )


def test_join_summary_avoids_partition_skew_without_broadcast(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        skewed_df = spark.range(90_000).selectExpr(
            "id AS row_num", "if(id % 3 = 0, id, -1) AS key"
        )
        joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 2 * 90_000 / 8
