"""Cluster rows into regimes with a deterministic k-means that is independent of partitioning.

MLlib samples its initial centroids from each partition, so its result depends on the partitioning.
Here the centroids are initialised from a coarse histogram of all rows, which does not. They also
start close enough to convergence that only a few passes over the data are needed.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    asinh,
    avg,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    rint,
    struct,
)

# Histogram cells are 1/3 unit wide near zero and widen outwards; indices are clipped at this value.
_MAX_CELL_INDEX = 10
_MAX_DIMENSIONS = 4
_RESTARTS = 5
_MAX_ITERATIONS = 100
_DISTANCE_EPSILON = 1e-18


def assign_regimes(
    df: DataFrame,
    features: Sequence[str],
    n_regimes: int = 3,
    *,
    min_stable_fraction: float = 0.995,
) -> DataFrame:
    """Add ``regime``, numbered from 0 by ascending mean of the first standardised feature.

    Iteration stops once at least ``min_stable_fraction`` of the rows are nearest to their own
    regime's mean. ``df`` is read in every iteration, so materialize it first.
    """
    if len(features) > _MAX_DIMENSIONS:
        raise ValueError(
            f"reduce the rows to at most {_MAX_DIMENSIONS} coordinates first"
        )
    points = df.select(*features)
    centroids = _init_centroids(points, n_regimes)
    if centroids is None:
        return df.withColumn("regime", lit(0))

    # Invariant: ``centroids`` are the means of the rows assigned to each of ``prev_centroids``.
    prev_centroids = None
    for _ in range(_MAX_ITERATIONS):
        means, stable_fraction = _lloyd_iteration(points, centroids, prev_centroids)
        if stable_fraction >= min_stable_fraction:
            regime_ids = lit(
                np.argsort(np.argsort(centroids[:, 0], kind="stable")).tolist()
            )
            return df.withColumn(
                "regime", get(regime_ids, _nearest_centroid(features, prev_centroids))
            )
        prev_centroids = centroids if len(means) == len(centroids) else None
        centroids = means
        if len(means) < n_regimes and (new_centroid := _farthest_point(points, means)):
            prev_centroids = None
            centroids = np.vstack([means, new_centroid])
    raise RuntimeError(f"regimes did not settle within {_MAX_ITERATIONS} passes")


def _lloyd_iteration(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray | None
) -> tuple[np.ndarray, float]:
    """Return the updated centroids and the fraction of rows whose assignment did not change."""
    prev_cluster = (
        lit(-1)
        if prev_centroids is None
        else _nearest_centroid(points.columns, prev_centroids)
    )
    clusters = (
        points.withColumns(
            {
                "_now": _nearest_centroid(points.columns, centroids),
                "_before": prev_cluster,
            }
        )
        .groupBy("_now")
        .agg(count("*"), expr("count_if(_now = _before)"), *map(avg, points.columns))
    )
    summary = np.array(sorted(clusters.collect()))
    return summary[:, 3:], summary[:, 2].sum() / summary[:, 1].sum()


def _farthest_point(points: DataFrame, centroids: np.ndarray) -> Sequence[float] | None:
    """Return the point farthest from its nearest centroid, or ``None`` if all are centroids."""
    distance = array_min(_squared_distances(points.columns, centroids))
    distance, *point = points.agg(F.max(struct(distance, *points.columns))).first()[0]
    return point if distance > _DISTANCE_EPSILON else None


def _squared_distances(features: Sequence[str], centroids: np.ndarray) -> Column:
    distances = (
        " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(features, centroid)
        )
        for centroid in centroids.tolist()
    )
    return expr(f"array({', '.join(distances)})")


def _nearest_centroid(features: Sequence[str], centroids: np.ndarray) -> Column:
    distances = _squared_distances(features, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _init_centroids(points: DataFrame, n_regimes: int) -> np.ndarray | None:
    """Return the best centroids from several k-means restarts on a histogram of the points.

    The histogram's size is bounded regardless of the row count.
    """
    bound = lit(_MAX_CELL_INDEX)
    cell_keys = [
        least(greatest(rint(asinh(name) * 3), -bound), bound) for name in points.columns
    ]
    cells = (
        points.groupBy(*cell_keys).agg(count("*"), *map(avg, points.columns)).collect()
    )
    if not cells:
        return None
    histogram = np.array(sorted(cells))[:, len(cell_keys) :]
    rng = np.random.default_rng(0)
    runs = (
        _weighted_kmeans(histogram[:, 1:], histogram[:, 0], n_regimes, rng)
        for _ in range(_RESTARTS)
    )
    return min(runs, key=lambda run: run[0])[1]


def _weighted_kmeans(
    means: np.ndarray, counts: np.ndarray, n_regimes: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means from randomly chosen cells and return its cost and centroids."""
    centroids = rng.choice(
        means, min(n_regimes, len(means)), replace=False, p=counts / counts.sum()
    )
    for _ in range(_MAX_ITERATIONS):
        distances = ((means[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        weights = (nearest == np.unique(nearest)[:, None]) * counts
        centroids, prev_centroids = (
            weights @ means / weights.sum(axis=1, keepdims=True),
            centroids,
        )
        if np.array_equal(centroids, prev_centroids):
            break
    return counts @ distances.min(axis=1), centroids
