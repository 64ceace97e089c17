"""Change of basis for a model's factors without retraining: Procrustes alignment and rank truncation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.functions.vectors import max_abs_value, squared_distance, weighted_sum
from factorframe.model import SIDES, Model
from factorframe.operators.scoring import prediction, root_mean_square, with_vectors
from factorframe.plans.arrays import multiply_by_matrix, triangular_factor
from factorframe.plans.concurrency import map_concurrently
from factorframe.plans.workspace import materialize, small_table

# Singular values below this fraction of the largest are treated as rounding error.
ZERO_TOLERANCE = 1e-12


def align(model: Model, target: Model) -> DataFrame:
    """Align the model's nonzero vectors to ``target`` and return ``(side, id, features, distance)``.

    Both sides get the same rotation or reflection, so predictions are unchanged. It is the orthogonal Procrustes
    solution (Schoenemann, Psychometrika 1966) over ids that are nonzero in both models; only those get a ``distance``.
    """
    rank = model.rank
    source_vectors, target_vectors = (
        m.vectors().filter(max_abs_value("features") > 0) for m in (model, target)
    )
    paired = materialize(
        source_vectors.join(
            target_vectors.withColumnRenamed("features", "goal"), ["side", "id"], "left"
        )
    )
    covariance = paired.agg(
        *(weighted_sum(f"features[{factor}]", "goal", rank) for factor in range(rank))
    ).first()
    u, _, vt = np.linalg.svd(np.array(covariance))
    aligned = paired.withColumn("features", multiply_by_matrix("features", u @ vt))
    return aligned.select(
        "side",
        "id",
        "features",
        F.sqrt(squared_distance("features", "goal", rank)).alias("distance"),
    )


def principal_form(model: Model) -> Model:
    """Return a model with the same predictions whose first k factors give the best rank-k approximation for every k.

    With ``W = Q1 R1``, ``H^T = Q2 R2`` and ``R1 R2^T = U S V^T``, its factor matrices are
    ``W R2^T V / sqrt(S)`` and ``H^T R1^T U / sqrt(S)``.
    """
    spark = model.w.sparkSession
    r_w, r_h = map_concurrently(
        spark,
        lambda side: triangular_factor(model.side(side), "features", model.rank),
        SIDES,
    )
    u, singular_values, vt = np.linalg.svd(r_w @ r_h.T)
    scale = np.divide(
        1,
        np.sqrt(singular_values),
        out=np.zeros(model.rank),
        where=singular_values > ZERO_TOLERANCE * singular_values[0],
    )
    transforms = {"w": r_h.T @ vt.T * scale, "h": r_w.T @ u * scale}

    def transform_side(side: str) -> DataFrame:
        return materialize(
            model.side(side).withColumn(
                "features", multiply_by_matrix("features", transforms[side])
            )
        )

    return Model(*map_concurrently(spark, transform_side, SIDES), model.rank)


def compress(
    observations: DataFrame, model: Model, max_rmse_ratio: float
) -> tuple[Model, DataFrame]:
    """Truncate the model to the lowest rank whose RMSE is at most ``max_rmse_ratio`` times the original RMSE.

    Also returns ``(num_factors, rmse, chosen)`` for every rank, computed in one pass. If there are no observations,
    the rank is unchanged.
    """
    principal_model = principal_form(model)
    ranks = range(1, model.rank + 1)
    rmse_exprs = (
        root_mean_square(F.col("rating") - prediction(rank)) for rank in ranks
    )
    rmse_by_rank = dict(
        zip(ranks, with_vectors(observations, principal_model).agg(*rmse_exprs).first())
    )
    eligible_ranks = (
        rank
        for rank, rmse in rmse_by_rank.items()
        if rmse is not None and rmse <= max_rmse_ratio * rmse_by_rank[model.rank]
    )
    selected_rank = min(eligible_ranks, default=model.rank)
    w, h = (
        principal_model.side(side).withColumn(
            "features", F.slice("features", 1, selected_rank)
        )
        for side in SIDES
    )
    rows = [(rank, rmse, rank == selected_rank) for rank, rmse in rmse_by_rank.items()]
    report = small_table(
        observations.sparkSession, rows, "num_factors int, rmse double, chosen boolean"
    )
    return Model(w, h, selected_rank), report
