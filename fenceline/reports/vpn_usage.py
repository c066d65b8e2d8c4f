"""VPN usage reports: user activity, session durations and gateway load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    sequence,
    struct,
    try_sum,
    when,
)

from fenceline.functions.times import (
    DAY,
    HOUR,
    epoch_seconds_to_date,
    format_epoch_seconds,
    format_iso_timestamp,
    to_time_bucket,
)
from fenceline.operators.frames import filter_not_null
from fenceline.operators.timeline import with_epoch_seconds, with_adjacent_events
from fenceline.reports.measures import failed_auth_deviation, sum_gigabytes, sum_hours
from fenceline.runtime.scratch import materialize

# Gateway session timeout. Records with a longer duration are invalid.
MAX_SESSION_SEC = 8 * HOUR


def user_scorecard(vpn: DataFrame) -> DataFrame:
    """Summarize each user's failed logins versus the overall average, top failure reason and successful usage."""
    failed = col("status") == "FAIL"
    succeeded = col("status") == "SUCCESS"
    by_reason = (
        filter_not_null(vpn, "user")
        .groupBy("user", when(failed, col("failure_reason")).alias("reason"))
        .agg(
            count_if(failed).alias("failures"),
            count_if(succeeded).alias("successes"),
            try_sum(when(succeeded, col("session_duration_sec"))).alias("seconds"),
            try_sum(when(succeeded, col("bytes_transferred"))).alias("bytes"),
            F.max(when(succeeded, col("event_time"))).alias("last_success"),
        )
    )
    most_frequent_first = when(isnotnull("reason"), struct(-col("failures"), "reason"))
    by_user = by_reason.groupBy("user").agg(
        F.sum("failures").alias("failed_attempts"),
        F.sum("successes").alias("successes"),
        min_by("reason", most_frequent_first).alias("top_failure_reason"),
        sum_hours("seconds").alias("session_hours"),
        sum_gigabytes("bytes").alias("data_gb"),
        format_iso_timestamp(F.max("last_success")).alias("last_success"),
    )
    return failed_auth_deviation(materialize(by_user)).select(
        "user",
        "failed_attempts",
        "successes",
        "deviation",
        "top_failure_reason",
        "session_hours",
        "data_gb",
        "last_success",
    )


def paired_sessions(vpn: DataFrame) -> DataFrame:
    """Reconstruct sessions from start and end events, with a `state` of closed, no_end or no_start.

    A start immediately followed by an end for the same user and gateway forms a closed session.
    Events are deduplicated, and starts sort before ends within the same second.
    """
    keys = ("user", "vpn_gateway")
    events = with_epoch_seconds(
        vpn.filter("event_type IN ('SESSION_START', 'SESSION_END')"), *keys
    )
    adjacent = with_adjacent_events(
        events.withColumn("is_end", col("event_type") == "SESSION_END"), keys, "is_end"
    )
    start = when(~col("is_end"), col("second"))
    end = when(col("is_end"), col("second")).when(
        col("after.is_end"), col("after.second")
    )
    is_matched_end = col("is_end") & col("before.is_end").eqNullSafe(False)
    return adjacent.filter(~is_matched_end).select(
        *keys,
        format_epoch_seconds(start).alias("start_time"),
        format_epoch_seconds(end).alias("end_time"),
        when(start.isNull(), "no_start")
        .when(end.isNull(), "no_end")
        .otherwise("closed")
        .alias("state"),
        (end - start).alias("duration_sec"),
    )


def peak_concurrency(vpn: DataFrame) -> DataFrame:
    """Compute the active session count, peak concurrency and peak time per gateway and date.

    Sessions are split at midnight and converted to +1 and -1 deltas, which are summed per second.
    The running total therefore covers at most 86,401 rows per gateway and date.
    """
    end_events = vpn.filter("event_type = 'SESSION_END' AND status = 'SUCCESS'").filter(
        col("session_duration_sec").between(1, MAX_SESSION_SEC)
    )
    end_sec = col("second")
    start_sec = end_sec - col("session_duration_sec")
    midnight = col("day") * DAY
    deltas = array(
        struct(greatest(start_sec, midnight).alias("second"), lit(1).alias("step")),
        struct(least(end_sec, midnight + DAY).alias("second"), lit(-1).alias("step")),
    )
    return (
        with_epoch_seconds(end_events, "vpn_gateway")
        .withColumn(
            "day",
            explode(
                sequence(
                    to_time_bucket(start_sec, DAY), to_time_bucket(end_sec - 1, DAY)
                )
            ),
        )
        .select(
            "vpn_gateway",
            epoch_seconds_to_date(midnight).alias("event_date"),
            inline(deltas),
        )
        .groupBy("vpn_gateway", "event_date", "second")
        .agg(F.sum("step").alias("change"), count_if(col("step") > 0).alias("opened"))
        .withColumn(
            "open",
            F.sum("change").over(
                Window.partitionBy("vpn_gateway", "event_date").orderBy("second")
            ),
        )
        .groupBy("vpn_gateway", "event_date")
        .agg(
            F.sum("opened").alias("sessions"),
            F.max("open").alias("peak_sessions"),
            format_epoch_seconds(
                min_by("second", struct(-col("open"), "second"))
            ).alias("peak_time"),
        )
    )
