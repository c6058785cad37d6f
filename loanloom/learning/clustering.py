"""Deterministic k-means for a few features in [0, 1], independent of input partitioning.

Spark's built-in k-means initializes from a random sample of the partitions, so its clusters vary between
runs, and every restart needs extra passes over the data. This implementation runs the restarts on a
fixed-size histogram, then refines the best centroids on the full dataset using exact sums.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, floor, lit

# Histogram resolution per feature: three features give at most 21^3 bins.
GRID_STEPS = 20
MAX_FEATURES = 4
RESTARTS = 20
# Convergence threshold: stop when at most this fraction of rows would be reassigned to another cluster.
SETTLED_SHARE = 0.005


def assign_segments(df: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Add a zero-based ``segment``, ordered by the centroids' first feature. ``df`` should be cheap to rescan."""
    if len(features) > MAX_FEATURES:
        raise ValueError(
            f"a histogram over more than {MAX_FEATURES} features would be too large"
        )
    bin_means, weights = _group_means(
        df, features, *[floor(col(name) * GRID_STEPS) for name in features]
    )
    if len(bin_means) == 0:
        return df.withColumn("segment", lit(0))
    segment = _nearest_centroid(
        features, _best_initial_centroids(bin_means, weights, k)
    )
    # Every iteration that reassigns rows lowers the sum of squared distances, so the loop terminates.
    while True:
        next_segment = _nearest_centroid(
            features, _group_means(df, features, segment)[0]
        )
        if df.filter(next_segment != segment).count() <= SETTLED_SHARE * weights.sum():
            return df.withColumn("segment", segment)
        segment = next_segment


def _group_means(
    df: DataFrame, features: Sequence[str], *group_cols: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Collect each group's mean vector and row count, sorted by group key. The number of groups must be bounded."""
    means = array(
        *[avg(col(name).cast("decimal(8,7)")).cast("double") for name in features]
    )
    group_stats = sorted(
        df.groupBy(*group_cols)
        .agg(means.alias("mean"), count("*").alias("size"))
        .collect()
    )
    return np.array([row.mean for row in group_stats]), np.array(
        [row.size for row in group_stats], dtype=float
    )


def _nearest_centroid(features: Sequence[str], centroids: np.ndarray) -> Column:
    def build_distance_sql(centroid: np.ndarray) -> str:
        return " + ".join(
            f"pow(`{name}` - {value}D, 2)" for name, value in zip(features, centroid)
        )

    candidates = ", ".join(
        f"struct({build_distance_sql(centroid)}, {i})"
        for i, centroid in enumerate(centroids)
    )
    return expr(f"array_min(array({candidates})).col2")


def _best_initial_centroids(
    points: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    rng = np.random.default_rng(0)
    candidates = [
        _refine_centroids(
            points, weights, _init_kmeans_plus_plus(points, weights, k, rng)
        )
        for _ in range(RESTARTS)
    ]
    best = min(
        candidates,
        key=lambda centroids: weights
        @ _squared_distances(points, centroids).min(axis=1),
    )
    return best[np.lexsort(best.T[::-1])]


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centroids with k-means++ (Arthur and Vassilvitskii, 2007)."""
    centroid_indices, sampling_weights = [], weights
    while len(centroid_indices) < k and sampling_weights.sum() > 0:
        centroid_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[centroid_indices]
        ).min(axis=1)
    return points[centroid_indices]


def _refine_centroids(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    cost = np.inf
    while (
        weights @ (distances := _squared_distances(points, centroids)).min(axis=1)
        < cost
    ):
        assignments = distances.argmin(axis=1)
        cost = weights @ distances.min(axis=1)
        member_weights = (assignments == np.unique(assignments)[:, None]) * weights
        centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
    return centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
