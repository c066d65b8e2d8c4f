"""Lookup joins that broadcast small tables to avoid shuffling document text, and salt hot keys otherwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fenceline.operators.joins import find_hot_keys, salted_join

MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Count a materialized, narrow table (ids, numbers, digests) and add a broadcast hint if it is small."""
    return broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def join_skewed_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `lookup`, using a broadcast join if `lookup` is small and a salted join otherwise.

    `lookup` must be materialized and narrow, with one row per `key` and that key's row count in `count`.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup.drop("count")), key, how)
    return salted_join(
        rows, lookup.drop("count"), [key], find_hot_keys(lookup, [key]), spread_by, how
    )
