"""K-means clustering of pickup zones by hourly demand profile."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemarts.models.pickups import pickup_hour_of_day, pickup_zone
from lakemarts.session import materialized

HOURS_PER_DAY = 24
MAX_ITERATIONS = 300
# A centroid has converged when it moves no more than this in every dimension.
CONVERGENCE_TOLERANCE = 1e-12

Centroid = list[float]


def zone_demand_clusters(trips: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Return each zone's ``trip_count``, 1-based ``cluster`` and ``distance`` to its centroid.

    The result is converged: each centroid is the mean of its zones' profiles, and each zone is
    assigned to its nearest centroid. No cluster is empty given at least ``k`` distinct profiles.
    """
    profiles = materialized(hourly_profiles(trips))
    # With at most k distinct profiles, each profile is its own centroid.
    distinct_profiles = profiles.select("profile").distinct().take(k + 1)
    centroids = sorted(profile for (profile,) in distinct_profiles)
    if len(centroids) > k:
        kmeans = KMeans(
            k=k, seed=seed, tol=CONVERGENCE_TOLERANCE, maxIter=MAX_ITERATIONS
        )
        model = kmeans.fit(
            profiles.select(array_to_vector("profile").alias("features"))
        )
        centroids = _refine_centroids(
            profiles, [centroid.tolist() for centroid in model.clusterCenters()], k
        )
    assignments = _assign_clusters(profiles, centroids or [[0.0] * HOURS_PER_DAY])
    return assignments.select("zone_id", "trip_count", "cluster", "distance")


def hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return each zone's ``trip_count`` and ``profile``, its share of trips per hour of day."""
    trips_with_zone = trips.filter(F.isnotnull("pickup_location_id"))
    counts = trips_with_zone.groupBy(pickup_zone(), pickup_hour_of_day(trips)).count()
    by_zone = counts.groupBy("zone_id").agg(
        F.sum("count").alias("trip_count"),
        F.map_from_entries(F.collect_list(F.struct("pickup_hour", "count"))).alias(
            "by_hour"
        ),
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)),
        lambda hour: F.coalesce(F.try_element_at("by_hour", hour), F.lit(0))
        / F.col("trip_count"),
    )
    return by_zone.select("zone_id", "trip_count", profile.alias("profile"))


def _refine_centroids(
    profiles: DataFrame, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Run Lloyd's algorithm with exact distances until convergence, reseeding empty clusters.

    MLlib uses approximate distances and may leave a cluster empty. Where possible, it is reseeded
    with the zone farthest from its assigned centroid. One pass usually confirms convergence.
    """
    mean = vector_to_array(Summarizer.mean(array_to_vector("profile"))).alias("mean")
    farthest_in_cluster = F.max(F.struct("distance", "profile")).alias("misfit")
    for _ in range(MAX_ITERATIONS):
        cluster_stats = sorted(
            _assign_clusters(profiles, centroids)
            .groupBy("cluster")
            .agg(mean, farthest_in_cluster)
            .collect()
        )
        new_centroids = [row["mean"] for row in cluster_stats]
        farthest = max(row["misfit"] for row in cluster_stats)
        if len(new_centroids) < k and farthest["distance"] > CONVERGENCE_TOLERANCE:
            new_centroids.append(farthest["profile"])
        elif all(
            _centroids_match(centroids[row["cluster"] - 1], row["mean"])
            for row in cluster_stats
        ):
            return new_centroids
        centroids = new_centroids
    raise RuntimeError(f"the clusters did not settle within {MAX_ITERATIONS} passes")


def _assign_clusters(profiles: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    candidates = [
        F.struct(
            _distance_to_centroid(centroid).alias("distance"),
            F.lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in enumerate(centroids, start=1)
    ]
    with_nearest = profiles.withColumn("nearest", F.array_min(F.array(*candidates)))
    return with_nearest.select(*profiles.columns, "nearest.*")


def _distance_to_centroid(centroid: Centroid) -> Column:
    squared_diffs = F.zip_with("profile", F.lit(centroid), lambda x, y: (x - y) ** 2)
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _centroids_match(a: Centroid, b: Centroid) -> bool:
    return all(abs(x - y) <= CONVERGENCE_TOLERANCE for x, y in zip(a, b))
