"""Score source addresses by how much their firewall behavior resembles that of known hostile ones."""

from collections import Counter
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    expr,
    isnull,
    lit,
    log,
    log1p,
    to_date,
    when,
)

from fenceline.functions.numbers import record_bytes
from fenceline.models.evaluation import EvaluationResult
from fenceline.operators.frames import filter_not_null
from fenceline.runtime.scratch import materialize
from fenceline.schemas import FIREWALL

REGULARIZATION = 0.05

# Kinds of event. The share of each among an address's events is a feature.
BEHAVIOR_CONDITIONS = {
    "denied": "action = 'DENY'",
    "reset": "action = 'RESET'",
    "severe": "severity IN ('high', 'critical')",
    "web": "dst_port IN (80, 443)",
    "remote_access": "dst_port IN (21, 22, 23, 135, 139, 445, 3389, 5900)",
    "database": "dst_port IN (1433, 3306, 5432, 6379)",
    "at_night": "hour(event_time) NOT BETWEEN 6 AND 21",
    "on_weekend": "weekday(event_date) >= 5",
}


def score_addresses(
    firewall: DataFrame, verdicts: DataFrame, test_from: date
) -> EvaluationResult:
    """Give every source address its `role`, `label` and a `score` from 0 to 1.

    A logistic regression learns from the verdicts made before `test_from`; addresses first labeled
    later are held out to measure it. Only if the early verdicts lack one of the two labels is there
    nothing to learn, and the score is then the share of denials. The metrics name the `method`.
    """
    labeled = _aggregate_features(firewall).join(
        _build_labels(verdicts, test_from), "src_ip", "left"
    )
    addresses = materialize(labeled.fillna({"role": "unlabeled"}))
    class_sizes = addresses.groupBy("role").agg(
        expr("least(count_if(label), count_if(NOT label))")
    )
    smaller_class = Counter(dict(class_sizes.collect()))

    learnable = smaller_class["train"] > 0
    score = (
        _fit_score_expr(addresses.filter("role = 'train'"))
        if learnable
        else _smoothed_rate("denied")
    )
    scored = addresses.withColumns(
        {"score": score, "denial_share": expr("denied / events")}
    )
    metrics = {
        f"{ranking}_auc": (
            _area_under_curve(scored.filter("role = 'test'"), ranking)
            if smaller_class["test"]
            else None
        )
        for ranking in ("score", "denial_share")
    }
    method = "logistic_regression" if learnable else "denial_share"
    details = {"method": method, "smaller_training_class": smaller_class["train"]}
    return EvaluationResult(
        scored.select("src_ip", "role", "label", "score"), metrics | details
    )


def _aggregate_features(firewall: DataFrame) -> DataFrame:
    size = when(col("action") == "ALLOW", log1p(record_bytes(FIREWALL)))
    return (
        filter_not_null(firewall, "src_ip")
        .groupBy("src_ip")
        .agg(
            count("*").alias("events"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in BEHAVIOR_CONDITIONS.items()
            ),
            count_distinct("dst_port").alias("ports"),
            avg(size).alias("log_size"),
        )
    )


def _build_labels(verdicts: DataFrame, test_from: date) -> DataFrame:
    early = bool_or(
        when(to_date("reviewed_at") < test_from.isoformat(), col("hostile"))
    )
    return (
        filter_not_null(verdicts, "hostile")
        .groupBy(col("ip").alias("src_ip"))
        .agg(
            when(early.isNull(), "test").otherwise("train").alias("role"),
            coalesce(early, bool_or("hostile")).alias("label"),
        )
    )


def _smoothed_rate(behavior: str) -> Column:
    """A share drawn towards one half, so that a single event does not look like a habit."""
    return expr(f"({behavior} + 0.5D) / (events + 1)")


def _fit_score_expr(training: DataFrame) -> Column:
    """Fit the model and write it out as an expression, so that scoring is plain generated code."""
    features = [
        *map(_smoothed_rate, BEHAVIOR_CONDITIONS),
        log("events"),
        log1p("ports"),
        coalesce("log_size", lit(0.0)),
        isnull("log_size").cast("double"),
    ]
    examples = training.select(
        array_to_vector(array(*features)).alias("features"), col("label").cast("double")
    )
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(examples)
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, model.intercept)))


def _area_under_curve(held_out: DataFrame, ranking: str) -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=ranking)
    return evaluator.evaluate(held_out.select(ranking, col("label").cast("double")))
