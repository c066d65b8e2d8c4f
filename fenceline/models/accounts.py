"""Detect days on which a VPN account deviates from its own behavioral baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    cume_dist,
    desc,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    try_sum,
    when,
)

from fenceline.operators.timeline import with_epoch_seconds
from fenceline.runtime.scratch import Scratch, materialize

# Features of successful events, scored by how rare each value is for the user.
CATEGORICAL_FEATURES = {
    "hours": "string(hour(event_time) div 4)",
    "address": "src_ip",
    "method": "lower(trim(auth_method))",
    "gateway": "lower(trim(vpn_gateway))",
}
# Daily totals that are suspicious when unusually large.
NUMERIC_FEATURES = {"volume": "total_bytes", "failures": "failures"}

_USER_DAY_KEYS = ["user", "event_date"]


def rank_anomalous_days(vpn: DataFrame) -> DataFrame:
    """Score and `rank` each user-day with a successful login against that user's other such days.

    Each signal yields a surprisal: the negative log probability of the user having a day at least
    that extreme. A new address therefore scores high for a user with a stable IP and low for one whose
    IP changes often, and a short history cannot produce a high score. `score` is the sum of the
    surprisals and `main_signal` names the largest. Tied scores share a rank.
    """
    with Scratch(vpn.sparkSession) as scratch:
        scored_days = materialize(
            _score_days(_with_surprisal_scores(scratch.store(_aggregate_activity(vpn))))
        )
    # Scores are sums of logarithms rounded to two decimals, so there are at most about 40,000 distinct
    # values regardless of row count. This bounds the unpartitioned window and the broadcast.
    higher_score_count = F.sum("count").over(Window.orderBy(desc("score"))) - col(
        "count"
    )
    ranks = (
        scored_days.groupBy("score")
        .count()
        .select("score", (higher_score_count + 1).alias("rank"))
    )
    return (
        scored_days.join(broadcast(ranks), "score")
        .select("rank", *scored_days.columns)
        .orderBy("rank", *_USER_DAY_KEYS)
    )


def _aggregate_activity(vpn: DataFrame) -> DataFrame:
    """Aggregate by user, date and categorical features, which are null for failures as anyone can cause those."""
    features = (
        F.expr(f"if(status = 'SUCCESS', {expr}, NULL) AS {name}")
        for name, expr in CATEGORICAL_FEATURES.items()
    )
    return (
        with_epoch_seconds(vpn.filter("status IN ('SUCCESS', 'FAIL')"), "user")
        .groupBy(*_USER_DAY_KEYS, *features)
        .agg(
            F.expr("count_if(status = 'SUCCESS') AS successes"),
            F.expr("count_if(status = 'FAIL') AS failures"),
            F.expr("try_sum(greatest(bytes_transferred, 0)) AS total_bytes"),
        )
    )


def _with_surprisal_scores(activity: DataFrame) -> DataFrame:
    """Compute each signal's surprisal per user and date. Window partitions hold at most one row per date."""
    min_frequencies = (
        activity.unpivot(_USER_DAY_KEYS, list(CATEGORICAL_FEATURES), "habit", "value")
        .filter("value != ''")
        .distinct()
        .withColumn(
            "days_seen", count("*").over(Window.partitionBy("user", "habit", "value"))
        )
        .groupBy(*_USER_DAY_KEYS)
        .agg(
            *(
                F.expr(f"min(days_seen) FILTER (WHERE habit = '{name}') AS {name}")
                for name in CATEGORICAL_FEATURES
            )
        )
    )
    sums = (
        try_sum(name).alias(name) for name in ("successes", *NUMERIC_FEATURES.values())
    )
    totals = activity.groupBy(*_USER_DAY_KEYS).agg(*sums)
    return totals.join(min_frequencies, _USER_DAY_KEYS).withColumns(
        {
            **{
                f"{signal}_surprise": _categorical_surprisal(signal)
                for signal in CATEGORICAL_FEATURES
            },
            **{
                f"{signal}_surprise": _numeric_surprisal(value_col)
                for signal, value_col in NUMERIC_FEATURES.items()
            },
        }
    )


def _score_days(user_days: DataFrame) -> DataFrame:
    surprisals = {
        signal: col(f"{signal}_surprise")
        for signal in (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
    }
    max_surprisal = greatest(*surprisals.values())
    main_signal = coalesce(
        *(
            when(surprisal == max_surprisal, signal)
            for signal, surprisal in surprisals.items()
        )
    )
    return user_days.select(
        *_USER_DAY_KEYS,
        F.round(sum(surprisals.values()), 2).alias("score"),
        when(max_surprisal > 0, main_signal).alias("main_signal"),
        "successes",
        *NUMERIC_FEATURES.values(),
        *surprisals.values(),
    )


def _categorical_surprisal(frequency_col: str) -> Column:
    """Compute surprisal from the fraction of the user's days whose rarest value is at least as rare as this day's."""
    return log(
        1
        / cume_dist().over(
            Window.partitionBy("user").orderBy(asc_nulls_last(frequency_col))
        )
    )


def _numeric_surprisal(value_col: str) -> Column:
    """Compute surprisal from a leave-one-out, heavy-tailed fit to the user's log-transformed daily values."""
    user_window = Window.partitionBy("user")
    log_value = log1p(value_col)
    sample_size = count(log_value).over(user_window) - 1
    mean = try_divide(F.sum(log_value).over(user_window) - log_value, sample_size)
    sum_of_squares = (
        F.sum(log_value * log_value).over(user_window)
        - log_value * log_value
        - sample_size * mean * mean
    )
    # One pseudo-observation with variance 4 keeps a short or constant history from inflating the score.
    z_score = greatest(log_value - mean, lit(0.0)) / sqrt(
        (sum_of_squares + 4) / (sample_size + 1)
    )
    return coalesce(log1p(z_score * z_score) * log1p(sample_size) / 2, lit(0.0))
