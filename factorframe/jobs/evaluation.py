"""Jobs that evaluate the stored model against the typed ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorframe.jobs.inputs import (
    STORED_PENALTY,
    load_observed_ratings,
    load_stored_model,
)
from factorframe.model import Model, explode_factors
from factorframe.operators import diagnostics, estimates, scoring


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Model]:
    return load_observed_ratings(spark, data_dir), load_stored_model(spark, data_dir)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the prediction and the residual to every observation."""
    return scoring.predict(*_load_inputs(spark, data_dir))


def compute_loss_and_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared loss, the RMSE and the regularized training objective."""
    return scoring.objective(*_load_inputs(spark, data_dir), STORED_PENALTY)


def reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared error both with duplicate cells summed and with them scored separately."""
    return scoring.reconstruction_error(*_load_inputs(spark, data_dir))


def compute_objective_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the objective's full gradient to identify vectors that are far from convergence."""
    return explode_factors(
        diagnostics.objective_gradients(*_load_inputs(spark, data_dir), STORED_PENALTY),
        "gradient",
    )


def compute_error_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the error by row and column degree (rating count) to expose poor fits on sparse ids."""
    return diagnostics.error_by_degree(*_load_inputs(spark, data_dir))


def find_worst_fit_ids(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """List the row and column ids that contribute most to the loss."""
    return diagnostics.worst_fit_ids(*_load_inputs(spark, data_dir), count)


def compute_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's error against global, row and column mean baselines."""
    return diagnostics.baseline_errors(*_load_inputs(spark, data_dir))


def evaluate_ranking_quality(
    spark: SparkSession, data_dir: str, depth: int = 10
) -> DataFrame:
    """Compute DCG and NDCG at ``depth`` for the model's ranking of each row's rated columns."""
    return diagnostics.ranking_quality(*_load_inputs(spark, data_dir), depth)


def evaluate_calibration(
    spark: SparkSession, data_dir: str, num_bins: int = 20
) -> DataFrame:
    """Compare predicted and actual ratings in equal-frequency prediction bins."""
    return diagnostics.prediction_calibration(*_load_inputs(spark, data_dir), num_bins)


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 absolute error for each matrix column."""
    return estimates.residual_quantiles(
        *_load_inputs(spark, data_dir), {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def sampled_loss_estimate(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Estimate the mean squared error and its standard error from a random sample of the observations."""
    # Include the file name and row index in the sampling key so that duplicate events are sampled independently.
    observed_df = load_observed_ratings(
        spark, data_dir, "_metadata.file_name", "_metadata.row_index"
    )
    sample_df, n_obs = estimates.draw_sample(
        observed_df, ["rating_id", "file_name", "row_index"], fraction, seed
    )
    return estimates.estimate_loss(
        sample_df, load_stored_model(spark, data_dir)
    ).selectExpr(f"{n_obs}L AS n_obs", "*")
