"""Weighted 2D k-means with verified convergence and no empty clusters."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, lit, struct

Centroid = tuple[float, float]


def cluster(
    points: DataFrame, weight_col: str, k: int, tolerance: float, seed: int = 0
) -> DataFrame:
    """Add the ``site_id``, ``site_lat`` and ``site_lng`` of each point's nearest centroid.

    Distance is Euclidean in ``lat`` and ``lng``. There are ``k`` centroids, unless there are fewer
    distinct positions, and each is within ``tolerance`` of the weighted mean of its points.
    MLlib guarantees neither, so its result is checked and refined until both hold. This terminates
    because each refinement lowers the sum of squared distances; usually the first check passes.
    """
    if points.isEmpty():
        return _assign_nearest_centroid(points, [(0.0, 0.0)]).drop("squared")
    features = array_to_vector(array("lat", "lng")).alias("features")
    kmeans = KMeans(
        k=k, weightCol=weight_col, tol=tolerance / 10, maxIter=200, seed=seed
    )
    model = kmeans.fit(points.select(features, weight_col))
    centroids = sorted((float(lat), float(lng)) for lat, lng in model.clusterCenters())
    while (
        updated := _update_centroids(points, weight_col, centroids, k, tolerance)
    ) is not None:
        centroids = updated
    return _assign_nearest_centroid(points, centroids).drop("squared")


def _assign_nearest_centroid(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    candidates = [
        struct(
            (F.pow(col("lat") - lat, 2) + F.pow(col("lng") - lng, 2)).alias("squared"),
            lit(site_id).alias("site_id"),
            lit(lat).alias("site_lat"),
            lit(lng).alias("site_lng"),
        )
        for site_id, (lat, lng) in enumerate(centroids)
    ]
    nearest = array_min(array(*candidates))
    return points.withColumn("nearest", nearest).select(*points.columns, "nearest.*")


def _update_centroids(
    points: DataFrame,
    weight_col: str,
    centroids: list[Centroid],
    k: int,
    tolerance: float,
) -> list[Centroid] | None:
    """Return updated centroids, or None if converged. A missing one is seeded at an outlier."""
    position = struct("lat", "lng")
    weight = col(weight_col)
    clusters = (
        _assign_nearest_centroid(points, centroids)
        .groupBy("site_id")
        .agg(
            *(
                (F.sum(col(axis) * weight) / F.sum(weight)).alias(axis)
                for axis in ("lat", "lng")
            ),
            (F.min(position) != F.max(position)).alias("is_divisible"),
            F.max(struct("squared", "lat", "lng")).alias("furthest"),
        )
        .collect()
    )
    furthest_points = [row.furthest for row in clusters if row.is_divisible]
    if len(clusters) < k and furthest_points:
        _, lat, lng = max(furthest_points)
        return sorted([*(centroids[row.site_id] for row in clusters), (lat, lng)])
    max_shift = max(
        math.dist(centroids[row.site_id], (row.lat, row.lng)) for row in clusters
    )
    if max_shift > tolerance or len(clusters) < len(centroids):
        return sorted((row.lat, row.lng) for row in clusters)
    return None
