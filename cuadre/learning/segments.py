"""Behavioural client segmentation across all businesses, using k-means on RFM measures.

The features are the standardised logarithms of recency, frequency and spend. With a single
initialisation k-means often converges to a poor local optimum, and each restart would cost many
passes over all clients. Restarts therefore run on a coarse histogram of the features, and only the
best result is refined on the full dataset.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.sources.scratch import materialize

_Z_SCORE_COLUMNS = {
    "recency_days": "recency_z",
    "frequency": "frequency_z",
    "monetary": "monetary_z",
}
_MAX_MEASURE = 1e308

# Per feature, 24 bins within four standard deviations plus two overflow bins: at most 26^3 cells.
_BINS, _BINNED_RANGE = 24, 4.0

_NUM_RESTARTS = 20
_SEED = 7
_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 0.02

Centroid = Sequence[float]


def segment_clients(rfm_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add standardised features and a ``segment`` to the output of ``compute_rfm_measures``.

    Segments are numbered from 0 in ascending order of spend. All ``num_segments`` are used if there
    are at least that many distinct feature vectors.
    """
    features_df = _standardise_measures(materialize(rfm_df))
    return _assign_segments(
        features_df,
        _refine_centroids(
            features_df,
            _choose_initial_centroids(features_df, num_segments),
            num_segments,
        ),
    ).drop("distance")


def describe_segments(segmented_df: DataFrame) -> DataFrame:
    """Return the client count, centroid and mean unscaled RFM measures of each segment."""
    return segmented_df.groupBy("segment").agg(
        F.count("*").alias("clients"),
        *(F.avg(z_col).alias(z_col) for z_col in _Z_SCORE_COLUMNS.values()),
        *(F.avg(measure).alias(f"mean_{measure}") for measure in _Z_SCORE_COLUMNS),
    )


def _standardise_measures(rfm_df: DataFrame) -> DataFrame:
    log_df = rfm_df.withColumns(
        {
            z_col: F.expr(f"log1p(least(greatest({measure}, 0), {_MAX_MEASURE}))")
            for measure, z_col in _Z_SCORE_COLUMNS.items()
        }
    )
    stats = log_df.agg(
        *(
            F.struct(F.avg(z_col), F.stddev_pop(z_col)).alias(z_col)
            for z_col in _Z_SCORE_COLUMNS.values()
        )
    ).first()
    return log_df.withColumns(
        {
            z_col: (F.col(z_col) - mean) / stddev if stddev else F.lit(0.0)
            for z_col, (mean, stddev) in stats.asDict().items()
        }
    )


def _refine_centroids(
    features_df: DataFrame, centroids: list[Centroid], num_segments: int
) -> list[Centroid]:
    """Run Lloyd's algorithm with one aggregation per iteration.

    An empty cluster is reseeded with the point farthest from its assigned centroid.
    """
    z_cols = list(_Z_SCORE_COLUMNS.values())
    aggregations = [
        F.array(*map(F.avg, z_cols)).alias("mean"),
        F.max(F.struct("distance", *z_cols)).alias("worst"),
    ]
    iterations = 0
    while True:
        centroids = sorted(centroids, key=lambda centroid: centroid[::-1])
        clusters = (
            _assign_segments(features_df, centroids)
            .groupBy("segment")
            .agg(*aggregations)
            .collect()
        )
        iterations += 1
        if len(clusters) < num_segments and any(
            row.worst.distance > 0 for row in clusters
        ):
            _, *farthest_point = max(row.worst for row in clusters)
            centroids = [centroids[row.segment] for row in clusters] + [farthest_point]
        elif iterations >= _MAX_ITERATIONS or all(
            math.dist(row.mean, centroids[row.segment]) < _CONVERGENCE_TOLERANCE
            for row in clusters
        ):
            return centroids
        else:
            centroids = [row.mean for row in clusters]


def _choose_initial_centroids(
    features_df: DataFrame, num_segments: int
) -> list[Centroid]:
    z_cols = list(_Z_SCORE_COLUMNS.values())
    lower_bound = F.lit(-_BINNED_RANGE)
    upper_bound = F.lit(_BINNED_RANGE)
    cells = (
        features_df.groupBy(
            *(
                F.width_bucket(z_col, lower_bound, upper_bound, _BINS)
                for z_col in z_cols
            )
        )
        .agg(F.array(*map(F.avg, z_cols)).alias("mean"), F.count("*").alias("clients"))
        .collect()
    )
    if not cells:
        return [[0.0] * len(z_cols)]
    cell_means, weights = map(
        np.array, zip(*((cell.mean, cell.clients) for cell in sorted(cells)))
    )
    rng = np.random.default_rng(_SEED)
    trials = (
        _run_weighted_kmeans(cell_means, weights, num_segments, rng)
        for _ in range(_NUM_RESTARTS)
    )
    return min(trials)[1]


def _run_weighted_kmeans(
    cell_means: np.ndarray,
    weights: np.ndarray,
    num_segments: int,
    rng: np.random.Generator,
) -> tuple[float, list[Centroid]]:
    """Run weighted k-means seeded from random cells. Return the squared error and the centroids."""
    centroids = rng.choice(
        cell_means, min(num_segments, len(cell_means)), replace=False
    )
    for _ in range(_MAX_ITERATIONS):
        distances = ((cell_means[:, None] - centroids) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        previous_centroids = centroids
        member_weights = (np.unique(labels)[:, None] == labels) * weights
        centroids = (
            member_weights @ cell_means / member_weights.sum(axis=1, keepdims=True)
        )
        if np.array_equal(centroids, previous_centroids):
            break
    return weights @ distances.min(axis=1), centroids.tolist()


def _assign_segments(
    features_df: DataFrame, centroids: Sequence[Centroid]
) -> DataFrame:
    """Add each point's nearest ``segment`` and its squared ``distance`` from that centroid."""
    distance_exprs = (
        " + ".join(
            f"pow({z_col} - ({coord!r}D), 2)"
            for z_col, coord in zip(_Z_SCORE_COLUMNS.values(), centroid)
        )
        for centroid in centroids
    )
    return (
        features_df.withColumn("distances", F.array(*map(F.expr, distance_exprs)))
        .withColumn("distance", F.array_min("distances"))
        .withColumn("segment", F.expr("int(array_position(distances, distance) - 1)"))
        .drop("distances")
    )
