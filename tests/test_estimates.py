"""Tests that estimates stay within their error bounds, even when cardinality far exceeds sketch capacity."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import current_date, lit

from fenceline.reports import estimates, queries
from tests.support import collect_rows, query_named_statement, make_table_df


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=3 if count else 0)


def test_distinct_sources(spark, data_dir):
    exact_counts = query_named_statement(
        data_dir,
        "unified_events",
        """SELECT source, event_time::DATE, count(), count(DISTINCT src_ip),
                  count(DISTINCT (src_ip, dst_ip)) FILTER (src_ip IS NOT NULL AND dst_ip IS NOT NULL)
           FROM t WHERE source <> 'vpn' GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_distinct_sources(spark, data_dir))
    }
    assert actual == {
        (source, date): (records, approx_count(ips), approx_count(pairs))
        for source, date, records, ips, pairs in exact_counts
    }


def test_merged_sketches_deduplicate_users_at_full_precision(spark):
    logins_df = spark.range(0, 900_000, numPartitions=8).selectExpr(
        "'SUCCESS' AS status",
        "string(id % 500000) AS user",
        "timestampadd(DAY, id div 30000, TIMESTAMP_NTZ '2025-03-01') AS event_time",
    )
    match_all_filter_df = make_table_df(
        spark, "dashboard_filters", [(1, None, None, None)]
    )
    result_df = estimates.active_users(
        estimates.build_daily_user_sketches(logins_df), match_all_filter_df
    )
    assert collect_rows(result_df) == [
        (1, 30, 900_000, pytest.approx(500_000, rel=0.02))
    ]


def assert_quantiles(row, sorted_sizes):
    assert (row["flows"], row["max_bytes"]) == (len(sorted_sizes), sorted_sizes[-1])
    for name, quantile in estimates.FLOW_QUANTILES.items():
        lower_rank = bisect_left(sorted_sizes, row[name])
        upper_rank = bisect_right(sorted_sizes, row[name])
        assert lower_rank < upper_rank
        assert lower_rank <= (quantile + 0.005) * len(sorted_sizes) and upper_rank >= (
            quantile - 0.005
        ) * len(sorted_sizes)


def test_quantiles_handle_many_values_beyond_double_precision(spark):
    sizes = range(2**60 + 1, 2**60 + 1_000_000, 2)
    flows_df = spark.range(sizes.start, sizes.stop, 2, 16).selectExpr(
        "'ALLOW' AS action", "22 AS dst_port", "id AS bytes"
    )
    assert_quantiles(estimates.estimate_flow_size_quantiles(flows_df).first(), sizes)


def assert_heavy_hitters(actual, exact_counts, total):
    assert {ip for ip, count in exact_counts.items() if count >= 0.005 * total} <= {
        ip for ip, _, _ in actual
    }
    for ip, blocked_count, blocked_total in actual:
        assert exact_counts[ip] >= 0.003 * total
        assert (blocked_count, blocked_total) == (
            pytest.approx(exact_counts[ip], abs=0.001 * total),
            total,
        )


def test_blocked_ip_heavy_hitters(spark, data_dir):
    sql = "SELECT src_ip, count() FROM t WHERE outcome IN ('DENY', 'FAIL') AND src_ip IS NOT NULL GROUP BY ALL"
    exact_counts = dict(query_named_statement(data_dir, "unified_events", sql))
    assert_heavy_hitters(
        collect_rows(queries.approx_heavy_blocked_ips(spark, data_dir)),
        exact_counts,
        sum(exact_counts.values()),
    )


def test_sketches_handle_high_cardinality_ips(spark):
    src_ip_expr = """CASE WHEN id % 1000 < 330 THEN 'hot' WHEN id % 1000 < 335 THEN 'warm'
                      WHEN id % 1000 < 337 THEN 'mild' ELSE string(id) END AS src_ip"""
    events_df = spark.range(0, 1_000_000, numPartitions=16).selectExpr(
        src_ip_expr, "'DENY' AS outcome", "'a' AS dst_ip"
    )
    assert_heavy_hitters(
        collect_rows(estimates.find_blocked_heavy_hitters(events_df)),
        {"hot": 330_000, "warm": 5000, "mild": 2000},
        1_000_000,
    )
    single_day_df = events_df.withColumns(
        {"source": lit("firewall"), "event_date": current_date()}
    )
    assert collect_rows(
        estimates.estimate_distinct_sources(single_day_df), "src_ips", "ip_pairs"
    ) == [(approx_count(663_003), approx_count(663_003))]
