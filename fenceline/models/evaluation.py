"""Model predictions and their evaluation metrics on held-out data."""

import json
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from fenceline.runtime.files import HadoopPath
from fenceline.storage.lake import Lake

logger = logging.getLogger(__name__)


class EvaluationResult(NamedTuple):
    """Predictions and named `metrics`. A metric is None if it cannot be computed from the held-out data."""

    rows: DataFrame
    metrics: dict[str, float | str | None]


def report_metrics(lake: Lake, model_name: str, result: EvaluationResult) -> None:
    """Log a model's metrics and write them to `models/<model_name>.json` in the lake."""
    metrics_json = json.dumps(result.metrics)
    logger.info("Held-out quality of %s: %s", model_name, metrics_json)
    HadoopPath(lake.spark, lake.path(f"models/{model_name}.json")).write_line(
        metrics_json
    )
