"""Singular values of a model and of the ratings matrix, used to guide rank selection."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.functions.draws import uniform
from factorframe.functions.vectors import weighted_sum
from factorframe.model import SIDES, Model
from factorframe.plans.arrays import multiply_by_matrix, triangular_factor
from factorframe.plans.concurrency import map_concurrently
from factorframe.plans.sparse import SparseMatrix
from factorframe.plans.workspace import (
    Checkpoints,
    release_shuffle_files,
    save_and_measure,
    small_table,
)

# Singular values below this fraction of the largest are treated as rounding error.
ZERO_TOLERANCE = 1e-6


def model_spectrum(model: Model) -> DataFrame:
    """Return ``(component, singular_value, energy_share)`` for ``W @ H`` without materializing the product.

    Given the QR decompositions ``W = Q1 @ R1`` and ``H.T = Q2 @ R2``, the product has the same singular values
    as the small matrix ``R1 @ R2.T``.
    """
    spark = model.w.sparkSession
    r_w, r_h = map_concurrently(
        spark,
        lambda side: triangular_factor(model.side(side), "features", model.rank),
        SIDES,
    )
    values = np.linalg.svd(r_w @ r_h.T, compute_uv=False)
    values[values < ZERO_TOLERANCE * values[0]] = 0.0
    energy = np.square(values).sum()
    rows = [
        (component, value, value**2 / energy if energy else None)
        for component, value in enumerate(values, 1)
    ]
    return small_table(
        spark, rows, "component int, singular_value double, energy_share double"
    )


def leading_singular_values(
    observed: DataFrame, k: int, tolerance: float = 0.02, seed: int = 42
) -> DataFrame:
    """Estimate the top ``k`` singular values of the matrix of cell means, centered on the global mean rating.

    Uses randomized subspace iteration (Halko, Martinsson and Tropp, 2011): a random block of ``3 * k`` vectors
    is repeatedly multiplied by ``A.T @ A`` and orthonormalized. The estimates converge from below. Even on a
    flat spectrum, the error after t iterations is about t times the last change, so that product is checked
    against ``tolerance``.

    Returns ``(component, singular_value, total_energy)``.
    """
    width = 3 * k
    mean, n_obs = observed.agg(
        F.expr("coalesce(avg(rating), 0D)"), F.count("*")
    ).collect()[0]
    cells = observed.groupBy("row_id", "col_id").agg(
        (F.avg("rating") - mean).alias("entry")
    )
    checkpoints = Checkpoints()
    shuffle_bytes = 8 * (width + 2) * n_obs
    with SparseMatrix(cells, shuffle_bytes) as matrix:

        def multiply(side: str, block: DataFrame, *extra_aggs: Column) -> DataFrame:
            return matrix.gather(side, block, width).agg(
                weighted_sum("entry", "block", width).alias("block"), *extra_aggs
            )

        random_vector = F.transform(
            F.sequence(F.lit(1), F.lit(width)),
            lambda index: uniform(seed, "id", index) - 0.5,
        )
        energy = F.expr("sum(entry * entry)").alias("energy")
        initial_block = multiply(
            "h",
            matrix.per_id("w").count().select("id", random_vector.alias("block")),
            energy,
        )
        block, metrics = save_and_measure(
            initial_block, checkpoints.save, energy=F.expr("coalesce(sum(energy), 0D)")
        )
        estimates = np.zeros(k)
        for iteration in itertools.count():
            _, sigma, vt = np.linalg.svd(triangular_factor(block, "block", width))
            if iteration:
                previous, estimates = estimates, np.sqrt(sigma[:k])
                max_error = np.maximum(
                    tolerance * estimates, ZERO_TOLERANCE * estimates[0]
                )
                if (
                    np.all((iteration - 1) * np.abs(estimates - previous) <= max_error)
                    and iteration > 2
                ):
                    break
            is_nonzero = sigma > sigma[0] * np.finfo(float).eps * width
            basis_transform = vt.T * np.divide(
                1.0, sigma, out=np.zeros(width), where=is_nonzero
            )
            basis = block.select(
                "id", multiply_by_matrix("block", basis_transform).alias("block")
            )
            release_shuffle_files(observed.sparkSession, shuffle_bytes)
            block = checkpoints.save(multiply("h", multiply("w", basis)))
    rows = [
        (component, value, metrics["energy"])
        for component, value in enumerate(estimates, 1)
    ]
    return small_table(
        observed.sparkSession,
        rows,
        "component int, singular_value double, total_energy double",
    )
