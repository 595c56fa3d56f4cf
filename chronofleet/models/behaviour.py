"""Device behaviour segmentation by clustering each device's action distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofleet.fleet import REGULAR_EVENTS


def build_device_profiles(actions: DataFrame, min_actions: int) -> DataFrame:
    """Return one share column per regular event for devices with enough regular ``actions``."""
    name = F.col("event_name")
    return (
        actions.where(F.col("deviceid").isNotNull() & name.isin(*REGULAR_EVENTS))
        .groupBy("deviceid")
        .agg(
            F.count("*").alias("actions"),
            *[
                (F.count_if(name == event) / F.count("*")).alias(event)
                for event in REGULAR_EVENTS
            ],
        )
        .where(F.col("actions") >= min_actions)
    )


def assign_clusters(profiles: DataFrame, num_clusters: int, num_runs: int) -> DataFrame:
    """Add ``cluster_id`` from the best of several k-means runs, to avoid poor local optima."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0).cast("bigint"))
    points = profiles.withColumn("features", array_to_vector(F.array(*REGULAR_EVENTS)))
    models = [
        KMeans(k=num_clusters, seed=seed, tol=1e-3).fit(points)
        for seed in range(num_runs)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    cluster_id = F.col("prediction").cast("bigint").alias("cluster_id")
    return best_model.transform(points).select(*profiles.columns, cluster_id)


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Return the device count and mean profile of each cluster."""
    means = [F.avg(event).alias(f"mean_{event}") for event in REGULAR_EVENTS]
    return clustered.groupBy("cluster_id").agg(F.count("*").alias("devices"), *means)


def with_distance(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each profile's Euclidean ``distance`` to its centroid, given one centroid per cluster."""
    squared_diffs = [
        (F.col(event) - F.col(f"mean_{event}")) ** 2 for event in REGULAR_EVENTS
    ]
    joined = clustered.join(F.broadcast(centroids), "cluster_id")
    return joined.withColumn("distance", F.sqrt(sum(squared_diffs)))
