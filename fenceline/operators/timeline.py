"""Skew-resistant time-series operators over each key's events.

A window over a key's raw records would send a high-volume address or account to a single task.
These operators pre-aggregate records per key and time slot, so the size of a window partition is
bounded by the time range rather than the event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from fenceline.functions.times import (
    DAY,
    format_epoch_seconds,
    to_time_bucket,
    to_epoch_seconds,
)
from fenceline.operators.frames import with_pushdown_barrier, filter_not_null, union_all
from fenceline.operators.joins import join_summary
from fenceline.runtime.scratch import Scratch


def with_epoch_seconds(log: DataFrame, *required_columns: str) -> DataFrame:
    """Keep records with a valid time and non-null `required_columns`, adding the epoch time as `second`."""
    return filter_not_null(
        with_pushdown_barrier(log, "event_time"), "event_time", *required_columns
    ).withColumns(
        {
            "event_date": to_date("event_time"),
            "second": to_epoch_seconds(col("event_time")),
        }
    )


def aggregate_slot_spans(
    events: DataFrame, keys: Sequence[str], slot_seconds: int, *measures: Column
) -> DataFrame:
    """Aggregate `first_second`, `last_second` and `measures` per key and `slot` of `slot_seconds`."""
    return events.groupBy(
        *keys, to_time_bucket(col("second"), slot_seconds).alias("slot")
    ).agg(
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
        *measures,
    )


def span_bounds() -> list[Column]:
    """Return aggregate expressions that merge spans into one."""
    return [
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
    ]


def span_times() -> list[Column]:
    """Format a span's bounds as the string columns `first_time` and `last_time`."""
    return [
        format_epoch_seconds(col(f"{bound}_second")).alias(f"{bound}_time")
        for bound in ("first", "last")
    ]


def sessionize_spans(spans: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Assign the same `run_start` to a key's spans that overlap or are at most `max_gap` seconds apart.

    A slot no wider than `max_gap` cannot contain a session boundary, so sessionizing such slots is
    equivalent to sessionizing the raw records.
    """
    key_window = Window.partitionBy(*keys).orderBy("first_second")
    max_previous_end = F.max("last_second").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("first_second") - max_previous_end <= max_gap
    with_starts = spans.withColumn(
        "run_start", when(is_same_session, None).otherwise(col("first_second"))
    )
    return with_starts.withColumn("run_start", F.max("run_start").over(key_window))


def compute_span_gaps(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the `gap` in seconds before each of a key's disjoint spans; null for the first span."""
    previous_end = lag("last_second").over(
        Window.partitionBy(*keys).orderBy("first_second")
    )
    return spans.withColumn("gap", col("first_second") - previous_end)


def with_adjacent_events(
    events: DataFrame, keys: Sequence[str], *tie_breakers: str
) -> DataFrame:
    """Deduplicate each key's events and add the previous and next event as `before` and `after`.

    Both are structs of `second` and any `tie_breakers`, or null if there is no such event. A first
    window finds neighbors within each day. A second window links the first and last events of each
    day across day boundaries.
    """
    order_columns = ("second", *tie_breakers)
    event = struct(*order_columns)
    day = to_time_bucket(col("second"), DAY)
    day_window = Window.partitionBy(*keys, "day").orderBy(*order_columns)
    return (
        events.select(*keys, *order_columns)
        .distinct()
        .withColumn("day", day)
        .withColumns(
            {
                "before": lag(event).over(day_window),
                "after": lead(event).over(day_window),
            }
        )
        # Set `day` to null for events still missing a neighbor, so they share a window partition.
        .withColumn("day", when(isnotnull("before") & isnotnull("after"), day))
        .withColumns(
            {
                "before": coalesce("before", lag(event).over(day_window)),
                "after": coalesce("after", lead(event).over(day_window)),
            }
        )
        .drop("day")
    )


def join_preceding_events(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    within: int,
    at_least: int = 0,
    latest_by: Sequence[str] = (),
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return the `probes` that have `events` with the same keys from `at_least` to `within` seconds earlier.

    Adds `matches`, the number of such events, and `latest`, a struct of the `second` and the
    `latest_by` columns of the most recent one. Ties are broken by the greatest `latest_by` values.

    This is a range join that never materializes row pairs. Both sides are aggregated to one row per
    key and second, and each count is the difference of two running totals partitioned by key and
    day. Events shortly before midnight are replicated into the next day's partition.
    """
    second = col("second")
    event_seconds = _aggregate_per_second(events, keys, latest_by).withColumn(
        "day",
        explode(
            sequence(to_time_bucket(second, DAY), to_time_bucket(second + within, DAY))
        ),
    )
    probe_seconds = (
        probes.groupBy(*keys, "second")
        .count()
        .withColumn("day", to_time_bucket(second, DAY))
    )

    day_window = Window.partitionBy(*keys, "day").orderBy("second")
    through_range_end = day_window.rangeBetween(Window.unboundedPreceding, -at_least)
    before_range_start = day_window.rangeBetween(Window.unboundedPreceding, -within - 1)
    match_count = F.sum("events").over(through_range_end) - coalesce(
        F.sum("events").over(before_range_start), lit(0)
    )
    matched_seconds = (
        union_all([event_seconds, probe_seconds])
        .withColumns(
            {"matches": match_count, "latest": F.max("latest").over(through_range_end)}
        )
        .filter("events IS NULL AND matches > 0")
        .drop("events", "day")
    )
    return join_summary(
        probes, matched_seconds, [*keys, "second"], scratch=scratch
    ).drop("count")


def _aggregate_per_second(
    events: DataFrame, keys: Sequence[str], latest_by: Sequence[str]
) -> DataFrame:
    latest = struct("second", *latest_by)
    return events.groupBy(*keys, "second").agg(
        count("*").alias("events"),
        (F.max(latest) if latest_by else latest).alias("latest"),
    )
