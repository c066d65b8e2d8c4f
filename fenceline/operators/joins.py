"""Skew-resistant joins for data in which one key may account for a large share of the rows.

Adaptive query execution (AQE) alone is not enough. It detects skew by compressed size, which hides
large numbers of identical records, and it is disabled for stateful streams.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fenceline.functions.numbers import total
from fenceline.operators.frames import union_all
from fenceline.runtime.scratch import Scratch, materialize
from fenceline.runtime.session import SHUFFLE_PARTITIONS

MIN_HOT_ROWS = 10_000
MAX_HOT_KEYS = 1000
MAX_BROADCAST_BYTES = 128 * 2**20
BYTES_PER_ENTRY = 64
_LIST_SALT_BUCKETS = 64
_SALTS_PER_PARTITION = 8


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = ("row_num",),
    scratch: Scratch | None = None,
) -> DataFrame:
    """Join `rows` to a summary that has one row per key, including that key's row `count`.

    The summary is materialized first. If its size is below the session's broadcast threshold,
    `rows` are not shuffled; otherwise its counts determine which keys to salt.
    """
    summary = materialize(summary, scratch)
    return salted_join(
        rows, summary, keys, find_hot_keys(summary, keys), spread_by, how
    )


def find_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return fingerprints of the keys with the largest `count`.

    Every other key has fewer than `MIN_HOT_ROWS` rows or under 0.1% of all rows.
    """
    top_keys = (
        key_counts.filter(f"count >= {MIN_HOT_ROWS}")
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return [
        fingerprint for (fingerprint,) in top_keys.select(_fingerprint(keys)).collect()
    ]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot: Sequence[int],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `lookup`, salting the `hot` keys returned by `find_hot_keys`.

    Rows with a hot key are distributed across all partitions by a hash of the `spread_by` columns.
    """
    if not hot:
        return rows.join(lookup, list(keys), how)
    key_columns = ", ".join(f"`{key}`" for key in keys)
    fingerprints = ", ".join(map(str, hot))
    is_hot = expr(f"xxhash64({key_columns}) IN ({fingerprints})")
    num_salts = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get(SHUFFLE_PARTITIONS)
    )
    return _join_on_salt(
        rows, lookup, keys, when(is_hot, num_salts).otherwise(1), spread_by, how
    )


def join_low_cardinality(
    rows: DataFrame,
    lookup: DataFrame,
    lookup_count: int,
    keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Inner join on keys that are all hot, broadcasting the narrow `lookup` if small and salting otherwise.

    For a broadcast, `rows` are repartitioned by `spread_by` before the join fans them out, so a later
    grouping that includes those columns does not shuffle the joined rows.
    """
    if lookup_count * BYTES_PER_ENTRY <= MAX_BROADCAST_BYTES:
        # Without an explicit partition count, AQE would coalesce partitions based on their pre-join size.
        num_partitions = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        return rows.repartition(num_partitions, *spread_by).join(
            broadcast(lookup), list(keys)
        )
    return _join_on_salt(
        rows, lookup.hint("merge"), keys, lit(_LIST_SALT_BUCKETS), spread_by, "inner"
    )


def semi_join(
    rows: DataFrame, lookup: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return the rows with a match in `lookup`, whose only column is the string join key.

    The lookup is broadcast if its measured size is small enough. Otherwise every key is salted,
    which requires no scan of `rows` and therefore also works on a stream.
    """
    return _broadcast_or_salted_join(
        rows, materialize(lookup), "left_semi", max_broadcast_bytes
    )


def anti_join(
    rows: DataFrame,
    exclusions: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows with no null-safe match on all columns of the materialized `exclusions` table.

    Uses the same broadcast-or-salt strategy as `semi_join`.
    """
    key = struct(*exclusions.columns).alias("unwanted")
    return _broadcast_or_salted_join(
        rows.select("*", key), exclusions.select(key), "left_anti", max_broadcast_bytes
    ).drop("unwanted")


def prefilter_by_group_size(
    records: DataFrame, keys: Sequence[str], min_size: int
) -> DataFrame:
    """Apply a cheap prefilter that keeps all records whose `keys` occur at least `min_size` times.

    Only 8-byte fingerprints are counted. Hash collisions can produce false positives, so the
    caller must still group by the actual keys.
    """
    fingerprinted = records.select("*", _fingerprint(keys))
    frequent_keys = (
        fingerprinted.groupBy("fingerprint").count().filter(f"count >= {min_size}")
    )
    return join_summary(
        fingerprinted, frequent_keys, ["fingerprint"], "left_semi"
    ).drop("fingerprint")


def prefilter_by_shared_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    scratch: Scratch | None = None,
) -> list[DataFrame]:
    """Prefilter each side of a join to the records whose `keys` also occur on the other side.

    As in `prefilter_by_group_size`, hash collisions can produce false positives.
    """
    sides = [records.select("*", _fingerprint(keys)) for records in (left, right)]
    key_counts = (
        union_all(
            side.selectExpr("fingerprint", f"{index} AS side")
            for index, side in enumerate(sides)
        )
        .groupBy("fingerprint")
        .agg(expr("min(side) < max(side) AS shared"), count("*").alias("count"))
    )
    shared_keys = materialize(key_counts.filter("shared"), scratch)
    hot_keys = find_hot_keys(shared_keys, ["fingerprint"])
    filtered_sides = (
        salted_join(
            side, shared_keys, ["fingerprint"], hot_keys, ["row_num"], "left_semi"
        )
        for side in sides
    )
    return [side.drop("fingerprint") for side in filtered_sides]


def _broadcast_or_salted_join(
    rows: DataFrame, lookup: DataFrame, how: str, max_broadcast_bytes: int
) -> DataFrame:
    (key,) = lookup.columns
    (estimated_bytes,) = lookup.agg(
        total(octet_length(col(key).cast("string")) + BYTES_PER_ENTRY)
    ).first()
    if estimated_bytes <= max_broadcast_bytes:
        return rows.join(broadcast(lookup), key, how)
    return _join_on_salt(
        rows, lookup.hint("merge"), [key], lit(_LIST_SALT_BUCKETS), ["row_num"], how
    )


def _fingerprint(keys: Sequence[str]) -> Column:
    return xxhash64(*keys).alias("fingerprint")


def _join_on_salt(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    num_salts: Column,
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    salted = rows.withColumn("salt", pmod(F.hash(*spread_by), num_salts))
    replicated = lookup.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")
