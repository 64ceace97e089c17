"""Serving jobs for the stored model: recommendations, nearest neighbors and request scoring."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.functions.dates import utc_month
from factorframe.jobs.inputs import (
    STORED_PENALTY,
    STORED_RANK,
    load_observed_ratings,
    load_stored_model,
    stored_side,
)
from factorframe.model import SIDES, Model
from factorframe.operators.matrix import is_held_out
from factorframe.operators.scoring import predict, root_mean_square
from factorframe.operators.serving import score_as_of
from factorframe.plans.workspace import (
    materialize,
    output_folder,
    save_and_measure,
    small_table,
    write_table,
)
from factorframe.search import co_rating
from factorframe.search.allocation import allocate
from factorframe.search.corrections import Neighborhood, corrections
from factorframe.search.explanations import explain
from factorframe.search.neighbors import recommend, recommendation_hits, similar_vectors
from factorframe.sources.tables import read_table
from factorframe.sources.versions import Versions

logger = logging.getLogger(__name__)

# The approximate jobs must reach 90% recall. The target is higher to allow for sampling error.
RECALL = 0.96


def _report_metrics(
    spark: SparkSession, title: str, figures: dict[str, float | None], folder: str
) -> None:
    logger.info("%s: %s", title, figures)
    with Versions(spark, folder).writing() as staged_version:
        schema = ", ".join(f"{name} double" for name in figures)
        small_table(spark, [figures.values()], schema).write.csv(
            staged_version.path, header=True
        )


def generate_top_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Write the top ``count`` unrated columns for each row, ranked by predicted rating."""
    recommendations = recommend(
        load_observed_ratings(spark, data_dir),
        load_stored_model(spark, data_dir),
        count,
    )
    return write_table(
        recommendations, f"{output_folder(spark, out_dir)}/recommendations"
    )


def approx_recommendations(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Recommend unrated columns using an approximate search over each row's most likely candidates."""
    recommendations = recommend(
        load_observed_ratings(spark, data_dir),
        load_stored_model(spark, data_dir),
        count,
        RECALL,
    )
    return recommendations.select("row_id", "col_id", "place", "score")


def similar_columns(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Find each column's nearest neighbors by the cosine similarity of their vectors."""
    return similar_vectors(
        stored_side(spark, data_dir, "h"), STORED_RANK, count
    ).withColumnRenamed("id", "col_id")


def approx_similar_rows(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find each row's approximate nearest neighbors by the cosine similarity of their vectors."""
    neighbors = similar_vectors(
        stored_side(spark, data_dir, "w"), STORED_RANK, count, RECALL
    )
    return neighbors.selectExpr("id AS row_id", "neighbor_id", "cosine")


def co_rated_columns(
    spark: SparkSession, data_dir: str, count: int = 10, min_common: int = 3
) -> DataFrame:
    """Find the columns with the highest rater overlap, including cosine similarity as a sanity check on the model."""
    observed = load_observed_ratings(spark, data_dir)
    col_factors = stored_side(spark, data_dir, "h")
    return co_rating.co_rated_columns(
        observed, col_factors, STORED_RANK, count, min_common
    )


def score_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each requested cell using point-in-time vectors as of the request timestamp."""
    requests, updates = (
        read_table(spark, data_dir, name)
        for name in ("cell_requests", "factor_updates")
    )
    return score_as_of(requests, load_stored_model(spark, data_dir), updates)


def explain_requested_cells(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Refit each request's row vector and return the rated columns that contribute most to its prediction."""
    requests = read_table(spark, data_dir, "cell_requests")
    observed = load_observed_ratings(spark, data_dir)
    return explain(
        requests,
        observed,
        stored_side(spark, data_dir, "h"),
        STORED_RANK,
        STORED_PENALTY,
        count,
    )


def evaluate_holdout_recall(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Evaluate each row's recommendations on the latest month's ratings. Log and write mean precision and recall."""
    observed = load_observed_ratings(spark, data_dir, "received_at").withColumn(
        "month", utc_month("received_at")
    )
    in_last_month = F.col("month") == F.lit(observed.agg(F.max("month")).first()[0])
    hits = recommendation_hits(
        observed, in_last_month, load_stored_model(spark, data_dir), count
    )
    metrics = {
        f"precision_at_{count}": F.col("n_hits") / count,
        f"recall_at_{count}": F.expr("n_hits / n_targets"),
    }
    scores, means = save_and_measure(
        hits.withColumns(metrics), **{name: F.avg(name) for name in metrics}
    )
    _report_metrics(
        spark,
        "mean scores of the recommendations",
        means,
        f"{output_folder(spark, out_dir)}/means",
    )
    return scores


def correct_with_neighbors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    neighborhood: Neighborhood = Neighborhood(),
) -> DataFrame:
    """Correct held-out predictions using the residuals of similar columns. Log and write the RMSE before and after."""
    cells = (
        load_observed_ratings(spark, data_dir)
        .groupBy("row_id", "col_id")
        .agg(F.avg("rating").alias("rating"))
    )
    scored = materialize(
        predict(materialize(cells), load_stored_model(spark, data_dir))
    )
    residuals = scored.select(
        "row_id", "col_id", F.when(~is_held_out(), F.col("residual")).alias("error")
    )
    held_out = scored.filter(is_held_out()).join(
        corrections(residuals, neighborhood), ["row_id", "col_id"], "left"
    )
    corrected, rmse = save_and_measure(
        held_out.selectExpr(
            *cells.columns,
            "prediction AS base_prediction",
            "coalesce(n_neighbors, 0) AS n_neighbors",
            "prediction + coalesce(correction, 0) AS prediction",
        ),
        rmse_before=root_mean_square("rating - base_prediction"),
        rmse_after=root_mean_square("rating - prediction"),
    )
    _report_metrics(
        spark,
        "error on the held-out cells",
        rmse,
        f"{output_folder(spark, out_dir)}/rmse",
    )
    return corrected


def allocate_limited_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    per_row: int = 3,
    per_column: int | None = None,
) -> DataFrame:
    """Allocate capacity-limited columns to rows and write the result. Capacity defaults to twice the mean demand."""
    model = Model(
        *(stored_side(spark, data_dir, side).filter("id >= 0") for side in SIDES),
        STORED_RANK,
    )
    if per_column is None:
        per_column = max(
            -(-2 * per_row * model.w.count() // max(model.h.count(), 1)), 1
        )
    allocation = allocate(
        load_observed_ratings(spark, data_dir), model, per_row, per_column
    )
    return write_table(allocation, f"{output_folder(spark, out_dir)}/allocation")
