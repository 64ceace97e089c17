"""Recommendations and nearest neighbors in factor space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorframe.model import Model
from factorframe.operators.factors import unit_vectors
from factorframe.plans.workspace import materialize
from factorframe.search.inner_product import InnerProductSearch
from factorframe.search.levels import Layout
from factorframe.search.matches import Ranking

# Cosines are compared at this precision so that parallel vectors tie regardless of their norm.
COSINE_DECIMALS = 9


def recommend(
    observed: DataFrame,
    model: Model,
    k: int,
    recall: float | None = None,
    layout: Layout = Layout(),
) -> DataFrame:
    """Return each row's top ``k`` unrated columns by predicted rating, as ``(row_id, place, col_id, score)``.

    The result is exact unless ``recall`` is below 1.
    """
    rated = observed.selectExpr("row_id AS id", "col_id AS target")
    index = InnerProductSearch(model.h, model.rank, Ranking(k), rated, layout)
    return index.search(model.w, recall).toDF("row_id", "place", "col_id", "score")


def recommendation_hits(
    observed: DataFrame, held_out: Column, model: Model, k: int
) -> DataFrame:
    """Return ``(row_id, n_targets, n_recommended, n_hits)`` for each row that has at least one target.

    A *target* is a cell whose observations are all held out. Each row gets ``k`` recommendations, excluding its other
    observed cells, and a hit is a recommended target.
    """
    cells = materialize(
        observed.groupBy("row_id", "col_id").agg(
            F.bool_and(held_out).alias("is_target")
        )
    )
    targets = cells.filter("is_target")
    target_counts = materialize(
        targets.groupBy("row_id").agg(F.count("*").alias("n_targets"))
    )
    eval_model = Model(
        model.w.join(target_counts.selectExpr("row_id AS id"), "id", "semi"),
        model.h,
        model.rank,
    )
    recommendations = recommend(cells.filter("NOT is_target"), eval_model, k).join(
        targets, ["row_id", "col_id"], "left"
    )
    hit_counts = recommendations.groupBy("row_id").agg(
        F.count("*").cast("int").alias("n_recommended"),
        F.count("is_target").cast("int").alias("n_hits"),
    )
    return target_counts.join(hit_counts, "row_id", "left").fillna(0)


def similar_vectors(
    factors: DataFrame,
    rank: int,
    k: int,
    recall: float | None = None,
    layout: Layout = Layout(),
) -> DataFrame:
    """Return each nonzero vector's ``k`` nearest neighbors by cosine, as ``(id, place, neighbor_id, cosine)``."""
    normalized = materialize(unit_vectors(factors, rank))
    # Ties go to the smaller id, so only the first k + 1 duplicates of a vector can be returned as neighbors.
    duplicate_rank = F.row_number().over(Window.partitionBy("features").orderBy("id"))
    targets = materialize(
        normalized.withColumn("copy_no", duplicate_rank)
        .filter(F.col("copy_no") <= k + 1)
        .drop("copy_no")
    )
    self_pairs = targets.selectExpr("id", "id AS target")
    index = InnerProductSearch(
        targets, rank, Ranking(k, COSINE_DECIMALS), self_pairs, layout
    )
    return index.search(normalized, recall).toDF("id", "place", "neighbor_id", "cosine")
