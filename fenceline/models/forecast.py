"""Forecast each firewall device's events per hour for one week."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    percentile,
    pmod,
    try_divide,
    when,
)

from fenceline.functions.numbers import safe_divide, total
from fenceline.functions.times import HOUR, format_epoch_hours, to_time_bucket
from fenceline.models.evaluation import EvaluationResult
from fenceline.operators.timeline import with_epoch_seconds
from fenceline.runtime.scratch import materialize

BASELINE_DAYS = 21
FORECAST_DAYS = 7
# Age at which a day's weight decays to one half. Weights never reach zero.
HALF_LIFE_DAYS = 21
# Prior strength: above this many events, a device's own seasonality outweighs the fleet-wide prior.
PRIOR_EVENTS = 50
# Counts are clipped at three Poisson standard deviations above this quantile for their hour of day.
USUAL_QUANTILE = 0.85

_SEASON_KEYS = ["weekend", "hour_of_day"]


def forecast_week(firewall: DataFrame, start: date) -> EvaluationResult:
    """Return the `forecast`, `actual` count and naive `baseline` for each hour of the week from `start`.

    Every device with a record before `start` is forecast from its full history, weighted by recency.
    The baseline is the device's three-week mean for that hour of day. The model improves on it by
    separating weekends from weekdays, clipping outliers, and shrinking low-volume devices toward the
    fleet-wide daily seasonality. The history stays sparse: hours without events are never materialized.
    """
    start_hour = (start - date(1970, 1, 1)).days * 24
    offset = (to_time_bucket(col("second"), HOUR) - start_hour).alias("offset")
    counts = materialize(
        with_epoch_seconds(firewall, "device_id")
        .groupBy("device_id", offset)
        .agg(count("*").alias("actual"))
    )
    history = counts.filter("offset < 0").withColumns(_calendar_features(start))
    forecast_offsets = expr(
        f"explode(sequence(0L, {24 * FORECAST_DAYS - 1}L)) AS offset"
    )
    predictions = materialize(
        history.select("device_id")
        .distinct()
        .select("device_id", forecast_offsets)
        .withColumns(_calendar_features(start))
        .join(_seasonal_rates(history), ["device_id", *_SEASON_KEYS])
        .join(counts, ["device_id", "offset"], "left")
        .fillna({"actual": 0})
        .select(
            "device_id",
            format_epoch_hours(col("offset") + start_hour).alias("hour"),
            "actual",
            "baseline",
            "forecast",
        )
    )
    errors = predictions.selectExpr(
        *(
            f"avg(pow({name} - actual, 2)) AS {name}_mse"
            for name in ("forecast", "baseline")
        )
    )
    return EvaluationResult(predictions, errors.first().asDict())


def _calendar_features(start: date) -> dict[str, Column]:
    """Derive the season keys, `age` in days and recency `weight` from an hour's `offset` relative to `start`."""
    day_offset = floor(col("offset") / 24)
    return {
        "hour_of_day": pmod("offset", 24),
        "weekend": pmod(day_offset + start.weekday(), 7) >= 5,
        "age": -day_offset,
        "weight": 1 / (1 + F.pow(day_offset / HALF_LIFE_DAYS, 2)),
    }


def _observed_days(history: DataFrame) -> DataFrame:
    """Count weighted `days` per device and season since the device's first event, skipping days no device logged."""
    # This window is unpartitioned, but its input has only one row per calendar date.
    cumulative_window = Window.orderBy("age")
    dates = history.select("age", "weekend", "weight").distinct()
    weekend_weight, total_weight = (
        F.sum(col("weight") * mask).over(cumulative_window)
        for mask in (col("weekend").cast("int"), 1)
    )
    dates = dates.select(
        "age",
        weekend_weight.alias("weekends"),
        (total_weight - weekend_weight).alias("workdays"),
    )
    return (
        history.groupBy("device_id")
        .agg(F.max("age").alias("age"))
        .join(broadcast(dates), "age")
        .selectExpr(
            "device_id", "stack(2, true, weekends, false, workdays) AS (weekend, days)"
        )
        .selectExpr("*", "explode(sequence(0L, 23L)) AS hour_of_day")
    )


def _seasonal_rates(history: DataFrame) -> DataFrame:
    """Compute the `baseline` and `forecast` (a gamma-Poisson posterior mean) per device and season."""
    device_hour_window = Window.partitionBy("device_id", "hour_of_day")
    event_counts = (
        history.withColumn(
            "usual", percentile("actual", USUAL_QUANTILE).over(device_hour_window)
        )
        .groupBy("device_id", *_SEASON_KEYS)
        .agg(
            expr("sum(weight * least(actual, usual + 3 * sqrt(usual + 1))) AS events"),
            total(when(col("age") <= BASELINE_DAYS, col("actual"))).alias("recent"),
        )
    )
    seasonal_stats = materialize(
        _observed_days(history)
        .join(event_counts, ["device_id", *_SEASON_KEYS], "left")
        .fillna(0, ["events", "recent"])
        .withColumn(
            "device_events", F.sum("events").over(Window.partitionBy("device_id"))
        )
        .withColumn(
            "baseline", F.sum("recent").over(device_hour_window) / BASELINE_DAYS
        )
        .withColumn(
            "on_any_day",
            F.sum("events").over(device_hour_window)
            / F.sum("days").over(device_hour_window),
        )
    )
    fleet_profile = seasonal_stats.groupBy(*_SEASON_KEYS).agg(
        safe_divide(F.sum("events"), F.sum("device_events")).alias("fleet_share")
    )
    expected = col("device_events") * col("fleet_share")
    posterior_mean = (
        try_divide(expected, "days")
        * (col("events") + PRIOR_EVENTS)
        / (expected + PRIOR_EVENTS)
    )
    # The fleet profile has 48 rows regardless of fleet size, so it is safe to broadcast.
    joined = seasonal_stats.join(broadcast(fleet_profile), _SEASON_KEYS)
    return joined.select(
        "device_id",
        *_SEASON_KEYS,
        "baseline",
        coalesce(posterior_mean, "on_any_day").alias("forecast"),
    )
