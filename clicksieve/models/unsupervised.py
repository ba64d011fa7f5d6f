"""Clustering and anomaly detection without labels or thresholds."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.operators.profile import count_by_window
from clicksieve.plans.workspace import materialize, materialize_and_count

_WINDOW_COUNTS = ("clicks", "views", "categories", "top_count")

# A variance or standard deviation below this is floating-point noise, so the values are treated as constant.
_SPREAD_EPSILON = 1e-9


def cluster_ips_by_behaviour(
    actions: DataFrame, num_clusters: int = 6, seed: int = 7
) -> DataFrame:
    """Return each IP's total and peak actions, category count, click share and k-means ``cluster_id``.

    Counts are log-transformed and every feature is standardized. Most IPs share their feature vector
    with others, so the model is fitted on the distinct vectors, weighted by IP count.
    """
    volumes = (
        count_by_window(actions)
        .groupBy("ip")
        .agg(
            F.sum("actions").alias("actions"),
            F.max("actions").alias("peak_actions"),
            (F.sum("clicks") / F.sum("actions")).alias("click_share"),
        )
    )
    category_counts = actions.groupBy("ip").agg(
        F.count_distinct("category_id").alias("categories")
    )
    feature_cols = ["actions", "peak_actions", "categories", "click_share"]
    ips, ip_count = materialize_and_count(
        volumes.join(category_counts, "ip").select("ip", *feature_cols)
    )
    if not ip_count:
        return ips.withColumn("cluster_id", F.lit(0))

    features = [
        F.log("actions"),
        F.log("peak_actions"),
        F.log1p("categories"),
        F.col("click_share"),
    ]
    feature_stats = ips.select(
        *[F.array(F.avg(value), F.stddev_pop(value)) for value in features]
    ).first()
    scaled = [
        (value - mean) / stddev if stddev > _SPREAD_EPSILON else F.lit(0.0)
        for value, (mean, stddev) in zip(features, feature_stats)
    ]
    vector = array_to_vector(F.array(*scaled))
    training = materialize(
        ips.groupBy(*feature_cols).count().sortWithinPartitions(*feature_cols)
    ).withColumn("features", vector)
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=50,
        tol=0.005,
        solver="row",
        weightCol="count",
    ).fit(training)
    return (
        model.setPredictionCol("cluster_id")
        .transform(ips.withColumn("features", vector))
        .drop("features")
    )


def anomaly_scores(profile: DataFrame) -> DataFrame:
    """Compute each window's ``score``: the Mahalanobis distance of its log-transformed counts from the mean.

    The distance accounts for correlation between counts, so many clicks without views stand out even
    when neither count is an outlier alone. The model consists of four means and a covariance matrix.
    """
    windows, window_count = materialize_and_count(
        profile.select("ip", "window_start", *_WINDOW_COUNTS)
    )
    if not window_count:
        return windows.withColumn("score", F.lit(0.0))

    log_counts = [F.log1p(name) for name in _WINDOW_COUNTS]
    means, covariance = windows.select(
        F.array(*[F.avg(value) for value in log_counts]),
        F.array(
            *[
                F.array(*[F.covar_pop(row, column) for column in log_counts])
                for row in log_counts
            ]
        ),
    ).first()
    eigenvalues, eigenvectors = np.linalg.eigh(np.array(covariance))
    squared_distance = F.lit(0.0)
    for variance, eigenvector in zip(eigenvalues.tolist(), eigenvectors.T.tolist()):
        if variance > _SPREAD_EPSILON:
            projection = sum(
                weight * (value - mean)
                for weight, value, mean in zip(eigenvector, log_counts, means)
            )
            squared_distance += projection * projection / variance
    return windows.withColumn("score", F.sqrt(squared_distance))
