"""Firewall policy audit based on logged allow and deny decisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, min_by, struct

from fenceline.functions.times import format_iso_timestamp
from fenceline.operators.frames import filter_not_null
from fenceline.runtime.scratch import materialize

_POLICY_KEYS = ("device_id", "policy_name")
_CONNECTION_KEYS = ("src_ip", "dst_ip", "protocol", "dst_port")


def audit_policies(firewall: DataFrame) -> DataFrame:
    """Summarize usage per device and policy, and count allowed connections that another policy on the device denies.

    `conflicting_policy` is the policy that denied the most of those connections, with ties broken by ascending name.
    Records with a null device or policy are grouped under null and excluded from conflict detection. Policies are
    compared after aggregation to avoid skew: even the busiest connection has only one row per matching policy.
    """
    action = col("action")
    decisions = materialize(
        firewall.groupBy(*_POLICY_KEYS, *_CONNECTION_KEYS).agg(
            count("*").alias("hits"),
            count_if(action == "ALLOW").alias("allowed"),
            count_if(action == "DENY").alias("denied"),
            F.max("event_time").alias("last_hit"),
        )
    )
    has_connection_keys = " AND ".join(
        f"{name} IS NOT NULL" for name in _CONNECTION_KEYS
    )
    usage = decisions.groupBy(*_POLICY_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("hits", "allowed", "denied")),
        format_iso_timestamp(F.max("last_hit")).alias("last_hit"),
        expr(f"count_if(allowed > 0 AND {has_connection_keys}) AS allowed_connections"),
    )
    conflicts = _find_policy_conflicts(
        filter_not_null(decisions, *_POLICY_KEYS, *_CONNECTION_KEYS)
    )
    return usage.join(conflicts, list(_POLICY_KEYS), "left").fillna(
        {"contested_connections": 0}
    )


def _find_policy_conflicts(decisions: DataFrame) -> DataFrame:
    join_keys = ["device_id", *_CONNECTION_KEYS]
    denying_policy = col("rival")
    denials = decisions.filter("denied > 0").select(
        *join_keys, col("policy_name").alias("rival")
    )
    return (
        decisions.filter("allowed > 0")
        .join(denials, join_keys)
        .filter(denying_policy != col("policy_name"))
        # Count a connection once per denying policy, but only once in `contested_connections`.
        .withColumn(
            "is_first",
            denying_policy
            == F.min(denying_policy).over(
                Window.partitionBy(*join_keys, "policy_name")
            ),
        )
        .groupBy(*_POLICY_KEYS, denying_policy)
        .agg(count("*").alias("connections"), count_if("is_first").alias("contested"))
        .groupBy(*_POLICY_KEYS)
        .agg(
            F.sum("contested").alias("contested_connections"),
            min_by(denying_policy, struct(-col("connections"), denying_policy)).alias(
                "conflicting_policy"
            ),
        )
    )
