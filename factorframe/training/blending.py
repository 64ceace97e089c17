"""Blend saved models into one predictor using ridge regression on their predictions."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.functions.vectors import resize_vector
from factorframe.model import Model
from factorframe.operators.scoring import with_vectors
from factorframe.plans.arrays import triangular_factor
from factorframe.plans.concurrency import map_concurrently
from factorframe.plans.joins import lookup_join
from factorframe.plans.workspace import materialize, save_and_measure, small_table

SCHEMA = "name string, weight double, model_rmse double, blend_rmse double"


def _with_predictions(
    observations: DataFrame, vectors: DataFrame, ranks: dict[str, int]
) -> DataFrame:
    """Add ``predictions``, one per model. Vectors are collected into a map per id, so two joins cover all models."""
    rank = max(ranks.values())
    model_indices = small_table(
        observations.sparkSession, enumerate(ranks), "place int, name string"
    )
    entry = F.struct("place", resize_vector("values", rank))
    vectors_by_id = lookup_join(vectors, model_indices, "name", "inner").groupBy(
        "side", "id"
    )
    vectors_by_id = materialize(
        vectors_by_id.agg(F.map_from_entries(F.collect_list(entry)).alias("features"))
    )
    dot_product = "aggregate(zip_with(w[place], h[place], (a, b) -> a * b), 0D, (total, term) -> total + term)"
    predictions = F.expr(
        f"transform(sequence(0, {len(ranks) - 1}), place -> coalesce({dot_product}, 0D))"
    )
    return with_vectors(
        observations, Model.from_vectors(vectors_by_id, rank)
    ).withColumn("predictions", predictions)


def blend(
    observations: DataFrame, is_validation: Column, vectors: DataFrame, penalty: float
) -> DataFrame:
    """Fit blend weights and return one ``SCHEMA`` row per model in the vectors ``(name, side, id, values)``.

    The weights minimize squared error on the training set with L2 regularization of strength ``penalty``. RMSE is
    measured on the validation set, selected by ``is_validation``. Each set is collected to the driver only as a
    triangular matrix with one column per model and one for the rating.
    """
    spark = observations.sparkSession
    vectors = materialize(vectors)
    ranks = dict(sorted(vectors.groupBy("name").agg(F.max(F.size("values"))).collect()))
    if not ranks:
        return small_table(spark, [], SCHEMA)
    augmented_row = F.array_append("predictions", F.col("rating")).alias("line")
    augmented_df = _with_predictions(observations, vectors, ranks).select(
        is_validation.alias("validates"), augmented_row
    )
    augmented_df, metrics = save_and_measure(
        augmented_df, n_valid=F.count_if("validates")
    )
    splits = augmented_df.filter("NOT validates"), augmented_df.filter("validates")
    r_train, r_valid = map_concurrently(
        spark, lambda df: triangular_factor(df, "line", len(ranks) + 1), splits
    )

    identity = np.eye(len(ranks))
    ridge_matrix = np.vstack([r_train[:, :-1], math.sqrt(penalty) * identity])
    weights = np.linalg.lstsq(ridge_matrix, np.pad(r_train[:, -1], (0, len(ranks))))[0]

    def rmse(coefficients: np.ndarray) -> float | None:
        n_valid = metrics["n_valid"]
        return (
            float(np.linalg.norm(r_valid @ np.append(coefficients, -1)))
            / math.sqrt(n_valid)
            if n_valid
            else None
        )

    rows = [
        (name, weight, rmse(one_hot), rmse(weights))
        for name, weight, one_hot in zip(ranks, weights, identity)
    ]
    return small_table(spark, rows, SCHEMA)
