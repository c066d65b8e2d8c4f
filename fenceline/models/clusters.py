"""Cluster source addresses by behavior, such as scanners, heavy users and ordinary clients."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, count_if, lit

from fenceline.operators.frames import filter_not_null
from fenceline.runtime.scratch import Scratch, materialize

logger = logging.getLogger(__name__)

# Per-address features: event volume, denial rate and number of distinct destination ports.
FEATURE_EXPRS = ("ln(events)", "denied / events", "ln(1 + ports)")
_MAX_FIT_ATTEMPTS = 5
_MAX_ITERATIONS = 100


def cluster_addresses(firewall: DataFrame, k: int = 5) -> DataFrame:
    """Return each source address's `events`, `denied`, `ports` and k-means `cluster` based on `FEATURE_EXPRS`.

    Most addresses share a feature vector with many others, so the model is fitted on the distinct
    vectors, weighted by address count.
    """
    addresses = materialize(
        filter_not_null(firewall, "src_ip")
        .groupBy("src_ip")
        .agg(
            count("*").alias("events"),
            count_if(col("action") == "DENY").alias("denied"),
            count_distinct("dst_port").alias("ports"),
        )
    )
    moments = addresses.selectExpr(
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in FEATURE_EXPRS)
    ).first()
    feature_stats = zip(FEATURE_EXPRS, moments, strict=True)
    standardized = [
        (F.expr(expr) - mean) / stddev
        for expr, (mean, stddev) in feature_stats
        if stddev
    ]
    if not standardized:
        return addresses.withColumn("cluster", lit(0))
    features = array_to_vector(array(*standardized))
    with Scratch(firewall.sparkSession) as scratch:
        weighted_points = scratch.store(
            addresses.groupBy("events", "denied", "ports").count()
        )
        model = _fit_kmeans(weighted_points.withColumn("features", features), k)
    return model.transform(addresses.withColumn("features", features)).drop("features")


def _fit_kmeans(weighted_points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    estimator = KMeans(
        k=k,
        weightCol="count",
        predictionCol="cluster",
        maxIter=_MAX_ITERATIONS,
        tol=1e-3,
    )
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = estimator.setSeed(seed).fit(weighted_points)
        if sum(size > 0 for size in model.summary.clusterSizes) == len(
            model.clusterCenters()
        ):
            break
    else:
        logger.warning("A cluster is still empty after %d attempts.", _MAX_FIT_ATTEMPTS)
    if model.summary.numIter >= _MAX_ITERATIONS:
        logger.warning(
            "The clusters had not settled after %d iterations.", _MAX_ITERATIONS
        )
    return model
