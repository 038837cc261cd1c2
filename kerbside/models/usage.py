"""K-means clustering of stations by their daily occupancy profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.analytics.readings import filter_valid_dock_counts, working_docks
from kerbside.functions.clock import utc_hour
from kerbside.session import cached, materialize, run_concurrently
from kerbside.sources.folders import Folder

_HOURS_PER_DAY = 24
_KMEANS_RESTARTS = 6
_PROFILES_PER_TASK = 100_000


def build_occupancy_profiles(stations: DataFrame) -> DataFrame:
    """Return each station's mean occupancy by hour of day, dropping stations missing any hour."""
    # Round to nine decimals to remove floating-point noise caused by summation order, so that
    # equal profiles compare equal.
    occupancy = F.round(F.avg(F.col("free_bikes") / working_docks()), 9)
    hourly_occupancy = [
        F.max(F.when(F.col("hour") == hour, F.col("fill")))
        for hour in range(_HOURS_PER_DAY)
    ]
    return (
        filter_valid_dock_counts(stations)
        .filter(working_docks() > 0)
        .groupBy("id", utc_hour("ts").alias("hour"))
        .agg(occupancy.alias("fill"))
        .groupBy("id")
        .agg(
            F.count("*").alias("hours"),
            F.avg("fill").alias("mean_fill"),
            F.array(*hourly_occupancy).alias("profile"),
        )
        .filter(F.col("hours") == _HOURS_PER_DAY)
        .drop("hours")
    )


def usage_clusters(
    stations: DataFrame, folder: Folder, num_clusters: int = 4
) -> DataFrame:
    """Cluster stations by occupancy and save each cluster's mean profile to a new folder."""
    profiles = materialize(build_occupancy_profiles(stations))
    centroids = F.lit(_fit_best_centroids(profiles, num_clusters)).cast(
        "array<array<double>>"
    )
    distances = F.transform(
        centroids, lambda centroid: _euclidean_distance("profile", centroid)
    )
    nearest_cluster = F.array_position("distances", F.array_min("distances")) - 1
    assignments = profiles.withColumn("distances", distances)
    assignments = assignments.withColumn("cluster_no", nearest_cluster.cast("int"))
    mean_profile = F.array(
        *[F.avg(F.col("profile")[hour]) for hour in range(_HOURS_PER_DAY)]
    )
    assignments.groupBy("cluster_no").agg(
        F.count("*").alias("stations"), mean_profile.alias("mean_profile")
    ).write.parquet(folder.path)
    cluster_profiles = stations.sparkSession.read.parquet(folder.path)
    return assignments.join(F.broadcast(cluster_profiles), "cluster_no").select(
        "id",
        "mean_fill",
        "cluster_no",
        _euclidean_distance("profile", "mean_profile").alias("distance"),
    )


def _fit_best_centroids(profiles: DataFrame, num_clusters: int) -> list[list[float]]:
    """Return the lowest-cost centroids of several k-means runs, to avoid poor local optima."""
    profile_counts = profiles.groupBy("profile").count()
    num_distinct = profile_counts.count()
    if num_distinct <= num_clusters:
        return sorted(row.profile for row in profile_counts.collect())
    # Initialization depends on partitioning and row order, so fix both for reproducible results.
    points = (
        profile_counts.repartition(num_distinct // _PROFILES_PER_TASK + 1, "profile")
        .sortWithinPartitions("profile")
        .select(array_to_vector(F.col("profile")).alias("features"), "count")
    )

    def fit_kmeans(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(
            k=num_clusters, seed=seed, weightCol="count", maxIter=50, tol=1e-3
        ).fit(points)
        return model.summary.trainingCost, sorted(
            c.tolist() for c in model.clusterCenters()
        )

    with cached(points):
        restarts = [partial(fit_kmeans, seed) for seed in range(_KMEANS_RESTARTS)]
        return min(run_concurrently(profiles.sparkSession, restarts))[1]


def _euclidean_distance(left: Column | str, right: Column | str) -> Column:
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
