"""Attack episodes: firewall denials sessionized by source IP address.

Spark's session windows either need a watermark or re-emit every episode with each batch, and they
shuffle all records for an address to one task. Instead, each batch is pre-aggregated into time
spans, which are merged only with overlapping or adjacent stored episodes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, sequence
from pyspark.sql.streaming import StreamingQuery

from fenceline.functions.times import MINUTE, epoch_seconds_to_date
from fenceline.operators.timeline import (
    sessionize_spans,
    aggregate_slot_spans,
    span_bounds,
    span_times,
    with_epoch_seconds,
)
from fenceline.runtime.scratch import materialize
from fenceline.storage.dated import collect_dates, date_filter
from fenceline.storage.keyed import KeyedTable
from fenceline.storage.lake import Lake
from fenceline.streaming.runner import for_each_batch

_EPISODE_TYPES = {
    "src_ip": "string",
    "first_second": "bigint",
    "last_second": "bigint",
    "denials": "bigint",
    "critical": "bigint",
}


def start_episode_stream(
    lake: Lake, firewall: DataFrame, every: str | None = None, max_gap: int = 5 * MINUTE
) -> StreamingQuery:
    """Start the stream that maintains the episode table. A late record may extend an episode or merge two."""
    table = _episode_table(lake)

    def upsert_batch(denials: DataFrame, batch_id: int) -> None:
        counts = count("*").alias("denials"), count_if(
            col("severity") == "critical"
        ).alias("critical")
        spans = aggregate_slot_spans(denials, ["src_ip"], max_gap, *counts).drop("slot")
        if table.changes.exists():
            _upsert_episodes(table, materialize(spans), max_gap, batch_id)
        else:
            table.upsert(_merge_spans(spans, max_gap), batch_id)

    denial_stream = with_epoch_seconds(
        firewall.filter("action = 'DENY'"), "src_ip"
    ).select("src_ip", "second", "severity")
    return for_each_batch(
        denial_stream.writeStream, lake, "attack_episodes", every, upsert_batch
    )


def read_episodes(lake: Lake, min_denials: int = 10) -> DataFrame:
    """Read the stored episodes with at least `min_denials` denials."""
    return (
        _episode_table(lake)
        .read()
        .filter(
            (col("denials") >= min_denials)
            & (col("event_date") == epoch_seconds_to_date(col("first_second")))
        )
        .select("src_ip", *span_times(), "denials", "critical")
    )


def _episode_table(lake: Lake) -> KeyedTable:
    """Return the table with one row per episode and date spanned. Short episodes are kept, as they may grow."""
    return lake.keyed_table(
        "live/attack_episodes", _EPISODE_TYPES, "src_ip", "first_second"
    )


def _upsert_episodes(
    table: KeyedTable, spans: DataFrame, max_gap: int, batch_id: int
) -> None:
    """Merge `spans` with the episode snapshot from before this batch, so that replays are idempotent."""
    partition_filter = date_filter(
        collect_dates(spans.select(_explode_dates(margin=max_gap)))
    )
    batch_start, batch_end = spans.agg(*span_bounds()).first()
    if batch_start is None:
        return
    # An episode only grows at its end, so once a version matches this filter, all later versions do too.
    overlaps_batch = (col("last_second") >= batch_start - max_gap) & (
        col("first_second") <= batch_end + max_gap
    )

    def filter_candidates(changes: DataFrame) -> DataFrame:
        return changes.filter(partition_filter & overlaps_batch).join(
            spans.select("src_ip").distinct(), "src_ip", "left_semi"
        )

    candidates = materialize(
        table.read(filter_candidates, before=batch_id).drop("event_date").distinct()
    )
    existing = candidates.select("*", _explode_dates())
    merged = materialize(_merge_spans(spans.unionByName(candidates), max_gap))
    table.upsert(
        merged.subtract(existing), batch_id, withdrawn=existing.subtract(merged)
    )


def _merge_spans(spans: DataFrame, max_gap: int) -> DataFrame:
    return (
        sessionize_spans(spans, ["src_ip"], max_gap)
        .groupBy("src_ip", "run_start")
        .agg(
            *span_bounds(),
            F.sum("denials").alias("denials"),
            F.sum("critical").alias("critical")
        )
        .select(*_EPISODE_TYPES, _explode_dates())
    )


def _explode_dates(margin: int = 0) -> Column:
    start_date = epoch_seconds_to_date(col("first_second") - margin)
    end_date = epoch_seconds_to_date(col("last_second") + margin)
    return explode(sequence(start_date, end_date)).alias("event_date")
