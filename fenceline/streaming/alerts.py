"""Streaming jobs that maintain alert tables from log streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    sequence,
    to_date,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from fenceline.functions.times import (
    HOUR,
    epoch_seconds_to_date,
    format_epoch_seconds,
    format_iso_timestamp,
    to_time_bucket,
)
from fenceline.operators.frames import union_all
from fenceline.operators.joins import join_summary, semi_join, prefilter_by_shared_keys
from fenceline.operators.timeline import join_preceding_events, with_epoch_seconds
from fenceline.runtime.scratch import Scratch
from fenceline.storage.dated import DatePartitionedTable
from fenceline.storage.keyed import KeyedTable
from fenceline.storage.lake import Lake
from fenceline.streaming.runner import for_each_batch
from fenceline.threats.addresses import get_hostile_addresses
from fenceline.threats.network import BYPASS_WINDOW, CONNECTION_KEYS, filter_connections

_CONTACT_KEYS = ("hostile_ip", "peer_ip", "direction")
_FLOW_TYPES = {
    "file_key": "string",
    "row_num": "bigint",
    "src_ip": "string",
    "dst_ip": "string",
    "dst_port": "int",
}
_HISTORY_TYPES = {
    **_FLOW_TYPES,
    "action": "string",
    "second": "bigint",
    "hour": "bigint",
    "event_date": "date",
}


def failed_auth_table(lake: Lake) -> KeyedTable:
    """Return the output table of `alert_on_failed_auth`."""
    column_types = {
        "user": "string",
        "window_start": "string",
        "failures": "bigint",
        "last_failure": "string",
    }
    return lake.keyed_table(
        "live/failed_auth_alerts", column_types, "user", "window_start"
    )


def hostile_contact_table(lake: Lake) -> KeyedTable:
    """Return the output table of `alert_on_hostile_contact`."""
    column_types = {
        **dict.fromkeys(_CONTACT_KEYS, "string"),
        "hits": "bigint",
        "first_time": "string",
    }
    return lake.keyed_table("live/hostile_ip_alerts", column_types, *_CONTACT_KEYS)


def bypass_table(lake: Lake) -> DatePartitionedTable:
    """Return the output table of `alert_on_bypass`."""
    return lake.dated_table(
        "live/bypass_alerts",
        {**_FLOW_TYPES, "flow_time": "string", "event_date": "date"},
    )


def alert_on_failed_auth(
    lake: Lake, vpn: DataFrame, every: str | None = None, min_failures: int = 5
) -> StreamingQuery:
    """Upsert an alert per user and 10-minute window (5-minute slide) with at least `min_failures` failed logins."""
    alerts = (
        with_epoch_seconds(vpn.filter("status = 'FAIL'"), "user")
        .groupBy("user", window("event_time", "10 minutes", "5 minutes"))
        .agg(
            count("*").alias("failures"),
            format_iso_timestamp(F.max("event_time")).alias("last_failure"),
        )
        .filter(col("failures") >= min_failures)
        .withColumns(
            {
                "window_start": format_iso_timestamp(col("window.start")),
                "event_date": to_date("window.start"),
            }
        )
    )
    writer = alerts.drop("window").writeStream.outputMode("update")
    return for_each_batch(
        writer, lake, "failed_auth_alerts", every, failed_auth_table(lake).upsert
    )


def alert_on_hostile_contact(
    lake: Lake, firewall: DataFrame, verdicts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert an alert per date, direction and host pair for allowed traffic to or from a hostile IP address.

    The verdicts are read once, when the stream starts.
    """
    bidirectional_traffic = with_epoch_seconds(
        firewall.filter("action = 'ALLOW'")
    ).selectExpr(
        "row_num",
        "event_date",
        "event_time",
        "stack(2, src_ip, dst_ip, 'from_hostile', dst_ip, src_ip, 'to_hostile') AS (hostile_ip, peer_ip, direction)",
    )
    alerts = (
        semi_join(
            bidirectional_traffic, get_hostile_addresses(verdicts).toDF("hostile_ip")
        )
        .groupBy("event_date", *_CONTACT_KEYS)
        .agg(
            count("*").alias("hits"),
            format_iso_timestamp(F.min("event_time")).alias("first_time"),
        )
    )
    writer = alerts.writeStream.outputMode("update")
    return for_each_batch(
        writer, lake, "hostile_ip_alerts", every, hostile_contact_table(lake).upsert
    )


def alert_on_bypass(
    lake: Lake,
    firewall: DataFrame,
    flows: DataFrame,
    every: str | None = None,
    window_seconds: int = BYPASS_WINDOW,
) -> StreamingQuery:
    """Alert once on each accepted flow whose connection was denied at most `window_seconds` earlier.

    Either side may arrive arbitrarily late. A stream-stream join would need unbounded state for both
    inputs and would pair every denial with every flow. Instead, both are appended to a history table
    clustered by hour and connection, and each batch reads only the hours around its own records.
    """
    history = lake.dated_table(
        "live/bypass_history", _HISTORY_TYPES, clustered_by=["hour", *CONNECTION_KEYS]
    )
    alerts = bypass_table(lake)

    def correlate_batch(batch: DataFrame, _batch_id: int) -> None:
        hours, dates = _get_overlapping_hours_and_dates(batch, window_seconds)
        with Scratch(lake.spark) as scratch:
            candidates = batch
            if history.exists():
                batch_connections = batch.groupBy(*CONNECTION_KEYS).count()
                history_in_range = history.read_dates(dates).filter(
                    col("hour").isin(hours)
                )
                matched_history = join_summary(
                    history_in_range,
                    batch_connections,
                    CONNECTION_KEYS,
                    "left_semi",
                    scratch=scratch,
                )
                candidates = batch.unionByName(scratch.store(matched_history))
            # `subtract` also deduplicates, so duplicate history rows from a replayed batch are harmless.
            alerts.append(
                _detect_bypasses(candidates, window_seconds, scratch).subtract(
                    alerts.read_dates(dates)
                )
            )
        history.append(batch)

    denied = with_epoch_seconds(filter_connections(firewall, "DENY"))
    accepted = with_epoch_seconds(filter_connections(flows, "ALLOW"))
    events = (
        union_all([denied, accepted])
        .withColumn("hour", to_time_bucket(col("second"), HOUR))
        .select(*_HISTORY_TYPES)
    )
    return for_each_batch(
        events.writeStream, lake, "bypass_alerts", every, correlate_batch
    )


def _get_overlapping_hours_and_dates(
    records: DataFrame, window_seconds: int
) -> tuple[list[int], list[str]]:
    """Collect the hours and dates within `window_seconds` of any record. The time span bounds the result size."""
    second = col("second")
    hour_range = sequence(
        to_time_bucket(second - window_seconds, HOUR),
        to_time_bucket(second + window_seconds, HOUR),
    )
    dates = collect_set(epoch_seconds_to_date(col("hour") * HOUR).cast("string"))
    return tuple(
        records.select(explode(hour_range).alias("hour"))
        .agg(collect_set("hour"), dates)
        .first()
    )


def _detect_bypasses(
    records: DataFrame, window_seconds: int, scratch: Scratch
) -> DataFrame:
    join_inputs = prefilter_by_shared_keys(
        records.filter("action = 'ALLOW'"),
        records.filter("action = 'DENY'"),
        CONNECTION_KEYS,
        scratch,
    )
    flows = join_preceding_events(
        *join_inputs, CONNECTION_KEYS, within=window_seconds, scratch=scratch
    )
    return flows.select(
        *_FLOW_TYPES,
        format_epoch_seconds(col("second")).alias("flow_time"),
        "event_date"
    )
