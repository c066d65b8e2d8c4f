"""Approximate aggregations using mergeable sketches, whose size does not grow with traffic volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from fenceline.functions.numbers import total
from fenceline.functions.outcomes import DENIED_OUTCOMES
from fenceline.operators.frames import with_pushdown_barrier, filter_not_null
from fenceline.operators.selections import join_date_selections
from fenceline.operators.timeline import with_epoch_seconds

# 2^14 HyperLogLog registers: 16 KB per sketch and a standard error of 0.8%.
DISTINCT_PRECISION = 14
# A KLL sketch of this size has a normalized rank error below 0.15% at 99% confidence.
QUANTILE_PRECISION = 2048
# A frequent-items sketch of this size overcounts by at most 0.022% of all records.
TRACKED_ADDRESSES = 10_000
HEAVY_HITTER_SHARE = 0.004
_MERGE_GROUPS = 256

FLOW_QUANTILES = {"p50_bytes": 0.5, "p95_bytes": 0.95, "p99_bytes": 0.99}
DAILY_USER_TYPES = {"events": "bigint", "users": "binary", "event_date": "date"}


def estimate_distinct_sources(events: DataFrame) -> DataFrame:
    """Count records and estimate distinct source IPs and IP pairs per log source and date."""
    ip_pair_hash = when(
        isnotnull("src_ip") & isnotnull("dst_ip"), xxhash64("src_ip", "dst_ip")
    )
    return events.groupBy("source", "event_date").agg(
        count("*").alias("records"),
        hll_sketch_estimate(_distinct_sketch("src_ip")).alias("src_ips"),
        hll_sketch_estimate(_distinct_sketch(ip_pair_hash)).alias("ip_pairs"),
    )


def build_daily_user_sketches(vpn: DataFrame) -> DataFrame:
    """Aggregate successful events by date into a count and an HLL sketch of users (schema: `DAILY_USER_TYPES`)."""
    return (
        with_epoch_seconds(vpn.filter("status = 'SUCCESS'"), "user")
        .groupBy("event_date")
        .agg(count("*").alias("events"), _distinct_sketch("user").alias("users"))
    )


def active_users(daily_sketches: DataFrame, selections: DataFrame) -> DataFrame:
    """Estimate distinct active users for each saved date selection by merging its daily sketches."""
    return (
        join_date_selections(daily_sketches, selections)
        .groupBy("filter_id")
        .agg(
            count("event_date").alias("days"),
            total("events").alias("events"),
            hll_sketch_estimate(
                hll_union_agg("users", allowDifferentLgConfigK=True)
            ).alias("active_users"),
        )
    )


def estimate_flow_size_quantiles(flows: DataFrame) -> DataFrame:
    """Return approximate size quantiles and the maximum size of allowed flows per destination port."""
    return (
        with_pushdown_barrier(flows, "bytes")
        .filter("action = 'ALLOW' AND bytes >= 0")
        .groupBy("dst_port")
        .agg(
            count("*").alias("flows"),
            kll_sketch_agg_bigint("bytes", QUANTILE_PRECISION).alias("sizes"),
            F.max("bytes").alias("max_bytes"),
        )
        .withColumns(
            {
                name: kll_sketch_get_quantile_bigint("sizes", lit(q))
                for name, q in FLOW_QUANTILES.items()
            }
        )
        .select("dst_port", "flows", *FLOW_QUANTILES, "max_bytes")
    )


def find_blocked_heavy_hitters(
    events: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find source IPs estimated to account for at least `min_share` of all denied records, in a single pass.

    Sketches are built per partition, so individual records are never shuffled. They are merged in
    two stages so that no single task receives a sketch from every partition.
    """
    denied = filter_not_null(
        events.filter(col("outcome").isin(*DENIED_OUTCOMES)), "src_ip"
    )
    sketches = denied.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("records"),
        expr(f"approx_top_k_accumulate(src_ip, {TRACKED_ADDRESSES}) AS sketch"),
    )
    # `approx_top_k_combine` cannot handle empty input, so group by a constant to produce no rows in that case.
    merged = sketches.groupBy(lit("all")).agg(
        F.sum("records").alias("refused_total"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch), {TRACKED_ADDRESSES}) AS frequent"
        ),
    )
    frequent_ips = merged.select(
        inline("frequent").alias("src_ip", "refused"), "refused_total"
    )
    return frequent_ips.filter(col("refused") >= min_share * col("refused_total"))


def _distinct_sketch(column: Column | str) -> Column:
    return hll_sketch_agg(column, DISTINCT_PRECISION)
