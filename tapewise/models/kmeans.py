"""Two-dimensional k-means with multiple initializations to avoid poor local optima.

A single run often ends in a poor local optimum, and each restart would cost many Spark passes. Restarts
therefore run on a bounded-size grid summary, and only the best result is refined on the full dataset.
"""

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asinh,
    avg,
    col,
    count,
    count_if,
    floor,
    hypot,
    lit,
    max_by,
    struct,
    when,
)

from tapewise.models.convergence import ConvergenceError

# Grid cells widen with distance from the origin, so standardized points occupy a bounded number of cells.
CELLS_PER_UNIT = 16
NUM_INITS = 24
MAX_STEPS = 100

# Centroids have converged when another iteration would reassign at most this fraction of the points.
CONVERGENCE_TOLERANCE = 0.002


def with_clusters(points: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_id`` to points with standardized ``x`` and ``y`` columns. The input is scanned multiple times.

    Clusters are never empty, so there are fewer than ``num_clusters`` only if there are fewer distinct points.
    Emits a ``ConvergenceError`` warning if the centroids do not converge.
    """
    cells = points.groupBy(*(floor(asinh(axis) * CELLS_PER_UNIT) for axis in "xy"))
    summary = cells.agg(
        avg("x").alias("x"), avg("y").alias("y"), count("*").alias("weight")
    ).toArrow()
    if len(summary) == 0:
        return points.withColumn("cluster_id", lit(0))
    centroids = _select_initial_centroids(
        np.column_stack([summary["x"], summary["y"]]),
        summary["weight"].to_numpy(),
        num_clusters,
    )
    return points.withColumn(
        "cluster_id",
        _nearest_centroid(_refine_centroids(points, centroids, num_clusters))["number"],
    )


def _nearest_centroid(centroids: list[tuple[float, float]]) -> Column:
    """Return a struct with the ``distance`` to the nearest centroid and that centroid's index (``number``)."""
    candidates = (
        struct(
            hypot(col("x") - x, col("y") - y).alias("distance"),
            lit(index).alias("number"),
        )
        for index, (x, y) in enumerate(centroids)
    )
    return array_min(array(*candidates))


def _refine_centroids(
    points: DataFrame, centroids: list[tuple[float, float]], num_clusters: int
) -> list[tuple[float, float]]:
    """Run Lloyd's algorithm on all points, reseeding each missing centroid at an existing cluster's furthest point."""
    previous = None
    for _ in range(MAX_STEPS):
        point = struct("x", "y")
        nearest = _nearest_centroid(centroids)
        is_reassigned = (
            nearest["number"] != _nearest_centroid(previous)["number"]
            if previous
            else lit(True)
        )
        cluster_stats = points.groupBy(nearest["number"]).agg(
            struct(avg("x"), avg("y")).alias("mean"),
            count("*").alias("size"),
            count_if(is_reassigned).alias("moved"),
            when(F.min(point) < F.max(point), max_by(point, nearest["distance"])).alias(
                "furthest"
            ),
        )
        cluster_stats = sorted(cluster_stats.collect())
        seeds = [tuple(row.furthest) for row in cluster_stats if row.furthest][
            : num_clusters - len(cluster_stats)
        ]
        if not seeds and sum(
            row.moved for row in cluster_stats
        ) <= CONVERGENCE_TOLERANCE * sum(row.size for row in cluster_stats):
            break
        previous = centroids
        centroids = [tuple(row.mean) for row in cluster_stats] + seeds
    else:
        warnings.warn(
            f"k-means still moved points after {MAX_STEPS} steps",
            ConvergenceError,
            stacklevel=2,
        )
    return sorted(centroids)


def _select_initial_centroids(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int
) -> list[tuple[float, float]]:
    rng = np.random.default_rng(0)
    fits = (
        _fit_centroids(
            cells,
            weights,
            _kmeans_plus_plus(cells, weights, min(num_clusters, len(cells)), rng),
        )
        for _ in range(NUM_INITS)
    )
    best_centroids = min(
        fits,
        key=lambda centroids: weights
        @ _squared_distances(cells, centroids).min(axis=1),
    )
    return [(x, y) for x, y in best_centroids.tolist()]


def _kmeans_plus_plus(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample k-means++ seeds, each in proportion to its weighted squared distance from the nearest earlier seed."""
    seed_indices, sampling_weights = [], weights
    for _ in range(num_clusters):
        seed_indices.append(
            rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(cells, cells[seed_indices]).min(
            axis=1
        )
    return cells[seed_indices]


def _fit_centroids(
    cells: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    for _ in range(MAX_STEPS):
        labels = _squared_distances(cells, centroids).argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        previous = centroids
        centroids = member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
        if np.array_equal(previous, centroids):
            break
    return centroids


def _squared_distances(cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((cells[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
