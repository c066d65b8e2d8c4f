"""Graph analysis of the internal network, using accepted flows as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fenceline.functions.addresses import ipv4_to_long, long_to_ipv4, is_internal
from fenceline.functions.times import format_epoch_seconds
from fenceline.operators.graph import connected_components, earliest_arrivals, page_rank
from fenceline.operators.joins import join_summary, semi_join
from fenceline.operators.timeline import with_epoch_seconds
from fenceline.runtime.scratch import materialize
from fenceline.threats.addresses import get_hostile_addresses


def find_host_components(flows: DataFrame) -> DataFrame:
    """Assign each host in the graph to a connected component, labeled by its lexicographically smallest IP."""
    undirected_edges = _build_internal_edges(flows).selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    edges = materialize(undirected_edges.distinct())
    degrees = (
        edges.selectExpr("stack(2, src, dst) AS node")
        .groupBy("node")
        .agg(count("*").alias("peers"))
    )
    hosts = materialize(connected_components(edges).join(degrees, "node")).withColumn(
        "ip", long_to_ipv4(col("node"))
    )
    components = hosts.groupBy("component").agg(
        F.min("ip").alias("group_ip"), count("*").alias("count")
    )
    labeled_hosts = join_summary(hosts, components, ["component"], spread_by=["node"])
    return labeled_hosts.selectExpr("ip", "group_ip", "count AS group_size", "peers")


def compute_host_page_rank(flows: DataFrame) -> DataFrame:
    """Compute PageRank for each host in the graph. Inbound edges from many or high-ranking hosts raise the score."""
    ranks = page_rank(_build_internal_edges(flows))
    return ranks.select(
        long_to_ipv4(col("node")).alias("ip"), "in_links", "out_links", "score"
    )


def compute_hostile_reachability(flows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the earliest time each internal host was reachable from a hostile IP, and the previous hop."""
    hostile_ips = get_hostile_addresses(verdicts)
    flows_to_internal = _filter_accepted_to_internal(flows)
    is_internal_src = is_internal(col("src_ip"))
    # All edges end at internal hosts, so no path can pass through a non-hostile external IP.
    hostile_ingress = semi_join(flows_to_internal, hostile_ips.toDF("src_ip")).filter(
        ~is_internal_src
    )
    candidate_flows = with_epoch_seconds(
        flows_to_internal.filter(is_internal_src).unionByName(hostile_ingress)
    )
    edges = candidate_flows.selectExpr("src_ip AS src", "dst_ip AS dst", "second")
    return earliest_arrivals(edges, hostile_ips.toDF("node")).select(
        col("node").alias("ip"),
        format_epoch_seconds(col("reached")).alias("reached_at"),
        col("via").alias("via_ip"),
    )


def _filter_accepted_to_internal(flows: DataFrame) -> DataFrame:
    return flows.filter("action = 'ALLOW' AND src_ip != dst_ip").filter(
        is_internal(col("dst_ip"))
    )


def _build_internal_edges(flows: DataFrame) -> DataFrame:
    internal_flows = _filter_accepted_to_internal(flows).filter(
        is_internal(col("src_ip"))
    )
    return internal_flows.select(
        ipv4_to_long(col("src_ip")).alias("src"),
        ipv4_to_long(col("dst_ip")).alias("dst"),
    )
