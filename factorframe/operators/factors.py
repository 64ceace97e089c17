"""Factor table operations: initialization, upserts and zero-filling of missing ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.functions.draws import gaussian_vector
from factorframe.functions.vectors import (
    divide_by_scalar,
    is_valid_vector,
    max_abs_value,
    coalesce_to_zeros,
    squared_norm,
)
from factorframe.model import SIDES, Model
from factorframe.operators.matrix import explode_sides
from factorframe.plans.workspace import num_shuffle_partitions

INIT_SCALE = 0.01


def with_initial_vectors(ids: DataFrame, rank: int, seed: int) -> DataFrame:
    """Add ``features``: a small Gaussian vector that depends only on the seed and the columns ``side`` and ``id``."""
    if rank < 1:
        raise ValueError(f"the rank must be at least 1, not {rank}")
    # Each id is only a few bytes but needs many hashes, so size-based partitioning would give too little parallelism.
    repartitioned = ids.repartition(num_shuffle_partitions(ids.sparkSession), "id")
    return repartitioned.withColumn(
        "features", gaussian_vector("side", "id", rank, seed, INIT_SCALE)
    )


def init_factors(observations: DataFrame, rank: int, seed: int) -> DataFrame:
    """Return ``(side, id, features)`` with an initial vector for every observed row and column."""
    return with_initial_vectors(explode_sides(observations).distinct(), rank, seed)


def densify_factors(factors: DataFrame, size: int, rank: int) -> DataFrame:
    """Return ``(id, features, zero_filled)`` for every id in ``[0, size)``, dropping out-of-range ids."""
    all_ids = factors.sparkSession.range(size)
    return all_ids.join(factors, "id", "left").select(
        "id",
        coalesce_to_zeros("features", rank).alias("features"),
        F.isnull("features").alias("zero_filled"),
    )


def unit_vectors(factors: DataFrame, rank: int) -> DataFrame:
    """Return L2-normalized ``(id, features)``, excluding zero vectors.

    Vectors are first divided by their maximum absolute value to avoid underflow and overflow when squaring.
    """
    scaled = factors.withColumn("scale", max_abs_value("features")).filter("scale > 0")
    scaled = scaled.select(
        "id", divide_by_scalar("features", "scale", rank).alias("features")
    )
    with_norm = scaled.withColumn("length", F.sqrt(squared_norm("features", rank)))
    return with_norm.select(
        "id", divide_by_scalar("features", "length", rank).alias("features")
    )


def unchanged_factors(base: Model, replacements: Model) -> Model:
    """Return the base vectors whose ids have no replacement."""
    w, h = (
        base.side(side).join(replacements.side(side).select("id"), "id", "anti")
        for side in SIDES
    )
    return Model(w, h, base.rank)


def upsert_factors(
    base: Model, replacements: Model, unchanged: Model | None = None
) -> Model:
    """Upsert ``replacements`` into ``base`` by id, keeping all other vectors.

    Callers that repeatedly replace the same ids can pass precomputed ``unchanged_factors`` to skip the anti join.
    """
    if base.rank != replacements.rank:
        raise ValueError(
            f"cannot merge vectors of rank {replacements.rank} into a model of rank {base.rank}"
        )
    unchanged = unchanged or unchanged_factors(base, replacements)
    return Model(
        *(unchanged.side(side).unionByName(replacements.side(side)) for side in SIDES),
        base.rank,
    )


def update_rejection_reason(rank: int) -> Column:
    """Return ``bad_side``, ``bad_id`` or ``bad_vector`` for an invalid ``factor_updates`` row, or null if valid."""
    return (
        F.when(F.expr("NOT coalesce(side IN ('w', 'h'), false)"), "bad_side")
        .when(F.expr("NOT coalesce(vector_id >= 0, false)"), "bad_id")
        .when(~is_valid_vector("features", rank), "bad_vector")
    )


def rejected_updates(updates: DataFrame, rank: int) -> DataFrame:
    """Return the invalid updates to quarantine, each with its rejection ``reason``."""
    return updates.withColumn("reason", update_rejection_reason(rank)).filter(
        F.col("reason").isNotNull()
    )


def update_versions(updates: DataFrame, rank: int) -> DataFrame:
    """Return the valid updates as vector versions ``(side, id, features, emitted_at, update_id)``."""
    valid_updates = updates.filter(update_rejection_reason(rank).isNull())
    return valid_updates.selectExpr(
        "side", "vector_id AS id", "features", "emitted_at", "update_id"
    )


def base_versions(model: Model) -> DataFrame:
    """Return a model's vectors as versions with a null timestamp, which sorts before every update."""
    return model.vectors().selectExpr(
        "*", "timestamp(NULL) AS emitted_at", "bigint(NULL) AS update_id"
    )


def latest_versions(versions: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest version of each vector by ``emitted_at``, breaking ties by highest ``update_id``.

    Uses an aggregate rather than a window so that ids with many versions are partially aggregated before the shuffle.
    """
    latest = F.max(F.struct("emitted_at", "update_id", "features")).alias("newest")
    merged = versions.groupBy("side", "id").agg(latest, *aggregates)
    return merged.select(
        "side",
        "id",
        "newest.features",
        "newest.emitted_at",
        "newest.update_id",
        *merged.columns[3:],
    )


def apply_updates(base: Model, updates: DataFrame) -> DataFrame:
    """Apply the latest valid update to each vector and return ``(side, id, features, action, update_id)``.

    ``action`` is ``kept``, ``replaced`` or ``inserted``. The operation is idempotent with respect to the vectors.
    """
    versions = base_versions(base).unionByName(update_versions(updates, base.rank))
    merged = latest_versions(
        versions, F.bool_or(F.isnull("update_id")).alias("in_base")
    )
    action = (
        F.when(F.isnull("update_id"), "kept")
        .when(F.col("in_base"), "replaced")
        .otherwise("inserted")
    )
    return merged.select("side", "id", "features", action.alias("action"), "update_id")
