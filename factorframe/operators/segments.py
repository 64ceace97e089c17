"""K-means clustering of factor vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.functions.draws import uniform
from factorframe.functions.vectors import (
    array_from_exprs,
    squared_distance,
    squared_norm,
)
from factorframe.plans.arrays import to_matrix
from factorframe.plans.workspace import materialize, small_table

SEEDING_POINTS_PER_SEGMENT = 200
SEEDING_TRIES = 10
SEEDING_STEPS = 25


def nearest_center(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest center and the squared distance to it."""
    distances = np.stack([np.square(points - center).sum(axis=1) for center in centers])
    return distances.argmin(axis=0), distances.min(axis=0)


def _seed_centers(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centers from several weighted k-means++ runs on a small sample."""
    rng = np.random.default_rng(seed)

    def run_kmeans() -> np.ndarray:
        centers = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while (
            len(centers) < k
            and (costs := weights * nearest_center(points, centers)[1]).sum() > 0
        ):
            centers = np.vstack(
                [centers, points[rng.choice(len(points), p=costs / costs.sum())]]
            )
        for _ in range(SEEDING_STEPS):
            member_weights = (
                nearest_center(points, centers)[0] == np.arange(len(centers))[:, None]
            ) * weights
            cluster_weights = member_weights.sum(axis=1, keepdims=True)
            np.divide(
                member_weights @ points,
                cluster_weights,
                out=centers,
                where=cluster_weights > 0,
            )
        return centers

    return min(
        (run_kmeans() for _ in range(SEEDING_TRIES)),
        key=lambda c: weights @ nearest_center(points, c)[1],
    )


def _assign_to_centers(centers: np.ndarray) -> Column:
    @F.arrow_udf("struct<center: bigint, distance: double>")
    def assign(vectors: pa.Array) -> pa.Array:
        nearest = nearest_center(to_matrix(vectors, centers.shape[1]), centers)
        return pa.StructArray.from_arrays(nearest, ["center", "distance"])

    return assign("features")


def _mean_vector(rank: int) -> Column:
    return array_from_exprs(
        f"sum(weight * features[{f}]) / sum(weight)" for f in range(rank)
    )


def _compute_cluster_stats(points: DataFrame, centers: np.ndarray) -> list:
    """Run one distributed assignment step and return a row of statistics for each non-empty cluster."""
    grouped = points.withColumn("nearest", _assign_to_centers(centers)).groupBy(
        "nearest.center"
    )
    cluster_stats = grouped.agg(
        F.min("id").alias("segment"),
        F.sum("weight").alias("size"),
        _mean_vector(centers.shape[1]).alias("mean"),
        F.expr("sum(weight * nearest.distance) AS cost"),
        F.max("nearest.distance").alias("radius"),
        F.expr("max_by(id, nearest.distance) AS farthest_id"),
    )
    return sorted(cluster_stats.collect())


def _seeding_sample(
    points: DataFrame, rank: int, sample_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the points and weights of a fixed-size coreset that approximates the full set of vectors.

    Importance sampling favors outliers, which a uniform sample would miss (Bachem, Lucic and Krause, KDD 2018).
    """
    sum_squares_expr = F.sum(F.col("weight") * squared_norm("features", rank))
    total_weight, center, sum_squares = points.agg(
        F.sum("weight"), _mean_vector(rank), sum_squares_expr
    ).collect()[0]
    if not total_weight:
        return np.empty((0, rank)), np.empty(0)
    variance = (
        max(sum_squares / total_weight - sum(value**2 for value in center), 0.0) or 1.0
    )
    importance = F.col("weight") * (
        1 + squared_distance("features", "center", rank) / variance
    )
    candidates = points.withColumn("center", F.lit(center)).select(
        "features", "weight", importance.alias("importance")
    )
    candidates = candidates.withColumn(
        "priority", F.col("importance") / uniform(seed, "features")
    )
    rows = candidates.orderBy(F.desc("priority")).limit(sample_size + 1).collect()
    threshold = rows.pop().priority if len(rows) > sample_size else 0.0
    weights = [row.weight * max(1.0, threshold / row.importance) for row in rows]
    return np.array([row.features for row in rows]), np.array(weights)


def segment_vectors(
    factors: DataFrame, rank: int, k: int, tolerance: float = 0.005, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Cluster vectors into ``k`` non-empty segments, capped at the number of distinct vectors.

    Centers are initialized from a small sample and refined over all vectors until the relative decrease in total
    squared distance is below ``tolerance``. Each segment is labeled with its smallest id. Returns the assignments
    ``(id, segment, sq_distance)`` and the segments ``(segment, size, mean)``.
    """
    points = materialize(
        factors.groupBy("features").agg(
            F.count("*").alias("weight"), F.min("id").alias("id")
        )
    )
    sample, weights = _seeding_sample(
        points, rank, SEEDING_POINTS_PER_SEGMENT * k, seed
    )
    centers = (
        _seed_centers(sample, weights, k, seed) if len(sample) else np.zeros((1, rank))
    )
    previous_cost = math.inf
    while cluster_stats := _compute_cluster_stats(points, centers):
        cost = sum(row.cost for row in cluster_stats)
        widest_cluster = max(cluster_stats, key=lambda row: row.radius)
        new_centers = [row["mean"] for row in cluster_stats]
        if len(cluster_stats) < len(centers) and widest_cluster.radius > 0:
            # Reinitialize empty clusters at the point farthest from its assigned center.
            outlier = (
                points.filter(F.col("id") == widest_cluster.farthest_id)
                .first()
                .features
            )
            new_centers = [
                *(centers[row.center] for row in cluster_stats),
                *[outlier] * (len(centers) - len(cluster_stats)),
            ]
        elif not cost < (1 - tolerance) * previous_cost:
            break
        centers, previous_cost = np.array(new_centers), cost
    schema = "center bigint, segment bigint, size bigint, mean array<double>"
    segments = small_table(
        factors.sparkSession, [row[:4] for row in cluster_stats], schema
    )
    assignments = factors.withColumn(
        "center", _assign_to_centers(centers)["center"]
    ).join(F.broadcast(segments), "center", "left")
    return (
        assignments.select(
            "id",
            "segment",
            squared_distance("features", "mean", rank).alias("sq_distance"),
        ),
        segments.drop("center"),
    )
