"""K-means clustering of tickers by momentum, signal frequency and liquidity."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numeric import TOLERANCE, fraction_true
from ebbline.functions.signals import NO_SIGNAL
from ebbline.workspace import materialize

PROFILE_FEATURES = ("mean_rsi", "signal_share", "log_volume")

# Grid resolutions for binning profiles, in cells per standard deviation. Outliers are clipped to the
# edge cells, so the first grid has at most 49**3 cells. A finer grid is tried only if too few cells
# are occupied.
_GRID_RESOLUTIONS = tuple(4**level for level in range(1, 9))
_GRID_STDDEVS = 6
_TARGET_GRID_CELLS = 200

_NUM_RESTARTS = 24
_MAX_ITERATIONS_PER_RESTART = 100
# K-means has converged once every center moves less than `_SETTLED` standard deviations and at least
# `_CONVERGENCE_RATIO` of the profiles keep their cluster assignment.
_SETTLED = 0.005
_CONVERGENCE_RATIO = 0.98


def build_ticker_profiles(history: DataFrame) -> DataFrame:
    """Compute `PROFILE_FEATURES` for each ticker that has an RSI and a positive mean volume."""
    return (
        history.filter(F.col("mean_volume") > 0)
        .groupBy("ticker")
        .agg(
            F.avg("rsi").alias("mean_rsi"),
            fraction_true(F.col("action_signal") != NO_SIGNAL).alias("signal_share"),
            F.log(F.max("mean_volume")).alias("log_volume"),
        )
        .filter(F.col("mean_rsi").isNotNull())
    )


def with_cluster(profiles: DataFrame, clusters: int = 5, seed: int = 42) -> DataFrame:
    """Add a zero-based `cluster` column by running k-means on the standardized features.

    K-means is sensitive to initialization, and MLlib's initialization depends on partitioning.
    Instead, the best of several restarts is chosen on a bounded grid summary, then refined over all
    profiles until convergence. The result is deterministic for the same profiles.
    """
    profiles = materialize(profiles)
    moments = profiles.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in PROFILE_FEATURES)
    ).first()
    features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(PROFILE_FEATURES, moments)
        if stddev is not None and stddev > TOLERANCE
    ]
    if not features:
        return profiles.withColumn("cluster", F.lit(0))

    centers = _best_start(*_summarize_on_grid(profiles, features), clusters, seed)
    # Every reassignment lowers the sum of squared distances, so this loop always terminates.
    while True:
        cluster = _nearest_center(features, centers)
        centroids, _ = _compute_centroids(profiles, cluster, features)
        if (
            centroids.shape == centers.shape
            and np.abs(centroids - centers).max() < _SETTLED
        ):
            (unchanged_fraction,) = profiles.agg(
                fraction_true(cluster == _nearest_center(features, centroids))
            ).first()
            if unchanged_fraction >= _CONVERGENCE_RATIO:
                return profiles.withColumn("cluster", cluster)
        centers = centroids


def _summarize_on_grid(
    profiles: DataFrame, features: Sequence[Column]
) -> tuple[np.ndarray, np.ndarray]:
    bound = F.lit(_GRID_STDDEVS)
    clipped_features = [
        F.least(F.greatest(feature, -bound), bound) for feature in features
    ]
    for resolution in _GRID_RESOLUTIONS:
        cell = F.array(*(F.rint(feature * resolution) for feature in clipped_features))
        centroids, counts = _compute_centroids(profiles, cell, features)
        if len(counts) >= min(_TARGET_GRID_CELLS, counts.sum()):
            break
    return centroids, counts


def _compute_centroids(
    profiles: DataFrame, group_key: Column, features: Sequence[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and row count of each group, sorted by group key."""
    rows = sorted(
        profiles.groupBy(group_key).agg(F.count("*"), *map(F.avg, features)).collect()
    )
    return np.array([row[2:] for row in rows]), np.array([row[1] for row in rows])


def _nearest_center(features: Sequence[Column], centers: np.ndarray) -> Column:
    def squared_distance(center: list[float]) -> Column:
        return sum(
            (feature - coord) * (feature - coord)
            for feature, coord in zip(features, center)
        )

    distances = F.array(*map(squared_distance, centers.tolist()))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _best_start(
    points: np.ndarray, weights: np.ndarray, clusters: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost weighted k-means centers across several k-means++ initializations."""

    def squared_distances(centers: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centers) ** 2).sum(axis=2)

    def run_kmeans(centers: np.ndarray) -> np.ndarray:
        for _ in range(_MAX_ITERATIONS_PER_RESTART):
            labels = squared_distances(centers).argmin(axis=1)
            member_weights = (np.unique(labels)[:, None] == labels) * weights
            previous = centers
            centers = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
            if np.array_equal(previous, centers):
                break
        return np.unique(centers, axis=0)

    def init_centers() -> np.ndarray:
        center_indices, sampling_weights = [], weights
        while len(center_indices) < min(clusters, len(points)):
            center_indices.append(
                rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(points[center_indices]).min(
                axis=1
            )
        return points[center_indices]

    rng = np.random.default_rng(seed)
    candidates = (run_kmeans(init_centers()) for _ in range(_NUM_RESTARTS))
    return min(
        candidates, key=lambda centers: weights @ squared_distances(centers).min(axis=1)
    )
