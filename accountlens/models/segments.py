"""Behavioural customer segmentation, as an alternative to fixed value tiers."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from accountlens.functions.dates import Period
from accountlens.plans.lifecycle import compute_rfm_metrics
from accountlens.session import run_concurrently
from accountlens.workspace import materialize

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")
# A single initialization may waste a cluster on one outlier customer, so keep the best of several runs.
_NUM_INITS = 3


def segment_buyers(
    orders: DataFrame, period: Period, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) metrics and their k-means cluster, ``segment_no``.

    Features are log-transformed and scaled to unit variance. Segment 1 has the highest spend.
    Buyers with identical features are aggregated into one point, weighted by their count.
    """
    rfm = materialize(compute_rfm_metrics(orders, period))
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_COLUMNS
    ]
    num_buyers, means, stddevs = rfm.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if not num_buyers:
        return rfm.withColumn("segment_no", lit(1))
    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]

    points = materialize(
        rfm.groupBy(array(*scaled_features).alias("point")).agg(
            count("*").alias("buyers")
        )
    )
    training_df = points.withColumn("features", array_to_vector(col("point")))
    params = {
        "k": num_segments,
        "weightCol": "buyers",
        "initSteps": 3,
        "maxIter": 100,
        "tol": 0.005,
    }
    fit_jobs = [
        partial(KMeans(seed=seed + run, **params).fit, training_df)
        for run in range(_NUM_INITS)
    ]
    model = min(
        run_concurrently(orders.sparkSession, *fit_jobs),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda centroid: -centroid[-1],
    )
    distances = [
        sum((feature - value) ** 2 for feature, value in zip(scaled_features, centroid))
        for centroid in centroids
    ]
    nearest_segment = array_position("distances", array_min("distances")).cast("int")
    return (
        rfm.withColumn("distances", array(*distances))
        .withColumn("segment_no", nearest_segment)
        .drop("distances")
    )
