"""Training jobs that read either rating files or the typed ratings table and the stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe import workflows
from factorframe.jobs.files import FINAL_H, FINAL_W
from factorframe.jobs.inputs import (
    EVENT_ORDER,
    STORED_PENALTY,
    STORED_RANK,
    load_deduplicated_events,
    load_observed_ratings,
    load_stored_model,
    stored_side,
)
from factorframe.model import Model, explode_factors
from factorframe.operators.factors import upsert_factors
from factorframe.operators.matrix import is_held_out
from factorframe.operators.scoring import root_mean_square
from factorframe.plans.workspace import output_folder, write_table
from factorframe.sources.model_files import ModelFiles
from factorframe.sources.registry import ModelRegistry
from factorframe.sources.tables import read_table, table_path
from factorframe.sources.versions import Versions
from factorframe.training import least_squares, offsets, schedules, selection
from factorframe.training.settings import Settings
from factorframe.training.sgd import factorize, sgd_pass

STANDARD = Settings(rank=10, num_blocks=2, epochs=30, beta=0.6, penalty=0.1)
UNPENALIZED = Settings(rank=20, num_blocks=3, epochs=15, beta=0.5, penalty=0.0)
BALANCED = Settings(rank=10, num_blocks=32, epochs=2, beta=0.6, penalty=0.1)


def _build_training_paths(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> dict[str, str]:
    out_dir = output_folder(spark, out_dir)
    return {
        "v_path": table_path(data_dir, "rating_lines"),
        "w_path": f"{out_dir}/{FINAL_W}",
        "h_path": f"{out_dir}/{FINAL_H}",
        "work_dir": out_dir,
    }


def _save_and_get_factor_values(model: Model, out_dir: str | None) -> DataFrame:
    return explode_factors(
        model.save(output_folder(model.w.sparkSession, out_dir)).vectors()
    )


def train_and_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Factorize the rating files with the standard settings and return the values of the exported W and H files."""
    paths = _build_training_paths(spark, data_dir, out_dir)
    workflows.train_to_files(spark, STANDARD, **paths)
    return (
        ModelFiles.read_pair(spark, paths["w_path"], paths["h_path"])
        .values()
        .drop("file_name")
    )


def train_with_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and export like ``train_and_export``, and return the training loss and RMSE for each epoch."""
    return workflows.train_to_files(
        spark,
        STANDARD,
        **_build_training_paths(spark, data_dir, out_dir),
        track_loss=True,
    ).history


def train_and_validate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and export a model, then reload it and report its reconstruction error."""
    return workflows.train_and_validate(
        spark, STANDARD, **_build_training_paths(spark, data_dir, out_dir)
    )


def train_unpenalized_and_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a higher-rank model without regularization, then evaluate it using only the V, W and H files."""
    paths = _build_training_paths(spark, data_dir, out_dir)
    workflows.train_to_files(spark, UNPENALIZED, **paths)
    return workflows.evaluate_saved(spark, **paths).drop("n_cells")


def resume_training_from_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefix: str = "run7_",
    epochs: int = 3,
) -> DataFrame:
    """Resume an interrupted run from its last complete snapshot, saving a new snapshot after each epoch."""
    out_dir = output_folder(spark, out_dir)
    return workflows.resume_series(
        spark,
        table_path(data_dir, "rating_lines"),
        ModelFiles.archived(spark, data_dir),
        prefix,
        f"{out_dir}/{prefix}",
        out_dir,
        epochs=epochs,
        num_blocks=3,
        beta=STANDARD.beta,
        penalty=STANDARD.penalty,
    )


def sgd_stratum_pass(
    spark: SparkSession, data_dir: str, stratum: int = 1, epoch: int = 0
) -> DataFrame:
    """Run one SGD pass over a single stratum, starting from the stored model, and return the updated vectors."""
    ratings = load_observed_ratings(spark, data_dir)
    model = load_stored_model(spark, data_dir)
    return explode_factors(
        sgd_pass(
            ratings, model, Settings(num_blocks=3), epoch, stratum, EVENT_ORDER
        ).vectors()
    )


def factorize_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = STANDARD,
) -> DataFrame:
    """Factorize the typed ratings from a seeded initialization and write factor tables for downstream jobs."""
    return _save_and_get_factor_values(
        factorize(
            load_observed_ratings(spark, data_dir), settings, order=EVENT_ORDER
        ).model,
        out_dir,
    )


def factorize_warm_start(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Warm-start from the stored model using many blocks. A rerun with the same ``out_dir`` resumes at the next epoch."""
    out_dir = output_folder(spark, out_dir)
    stored_model = load_stored_model(spark, data_dir)
    fit = factorize(
        load_observed_ratings(spark, data_dir),
        Settings(num_blocks=8, epochs=2),
        order=EVENT_ORDER,
        start=stored_model,
        progress_dir=f"{out_dir}/progress",
        save_every=1,
    )
    registry = ModelRegistry(spark, out_dir)
    registry.release(registry.add(upsert_factors(stored_model, fit.model)))
    return explode_factors(fit.model.vectors())


def train_with_early_stop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train until the holdout error stops improving, and save the model from the best epoch."""
    ratings = load_observed_ratings(spark, data_dir)
    stored_model = load_stored_model(spark, data_dir)
    fit = schedules.train_with_early_stop(
        ratings, is_held_out(), STANDARD, stored_model, EVENT_ORDER
    )
    fit.model.save(output_folder(spark, out_dir))
    return fit.history


def train_adaptive_step(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train with a step size that adapts to the loss, since a decaying step size nearly stalls on a large matrix."""
    ratings = load_observed_ratings(spark, data_dir)
    stored_model = load_stored_model(spark, data_dir)
    fit = schedules.train_adaptive_step(
        ratings, Settings(epochs=8, step_size=0.05), stored_model, EVENT_ORDER
    )
    fit.model.save(output_folder(spark, out_dir))
    return fit.history


def train_nonnegative(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train with a non-negativity constraint so that the factors can be interpreted as additive preferences."""
    settings = Settings(num_blocks=4, epochs=3, nonnegative=True)
    fit = factorize(
        load_observed_ratings(spark, data_dir),
        settings,
        order=EVENT_ORDER,
        start=load_stored_model(spark, data_dir),
    )
    return _save_and_get_factor_values(fit.model, out_dir)


def train_shuffled_blocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on random blocks, reshuffling the order each epoch to avoid bias from id ranges or arrival order."""
    ratings = load_observed_ratings(spark, data_dir)
    stored_model = load_stored_model(spark, data_dir)
    return _save_and_get_factor_values(
        schedules.train_shuffled(
            ratings, Settings(num_blocks=4, epochs=3), stored_model
        ).model,
        out_dir,
    )


def train_balanced_blocks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = BALANCED,
) -> DataFrame:
    """Train on load-balanced id ranges so that no skewed range dominates a stratum's runtime, and export W and H."""
    ratings = load_observed_ratings(spark, data_dir)
    stored_model = load_stored_model(spark, data_dir)
    paths = _build_training_paths(spark, data_dir, out_dir)
    fit, blocks = workflows.train_balanced(
        ratings, settings, stored_model, EVENT_ORDER, paths["w_path"], paths["h_path"]
    )
    factor_values = explode_factors(fit.model.vectors().join(blocks, ["side", "id"]))
    return factor_values.select("side", "id", "factor", "block", "value")


def parameter_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run each listed configuration and write its errors. A rerun with the same ``out_dir`` skips completed ones."""
    out_dir = output_folder(spark, out_dir)
    configs = read_table(spark, data_dir, "train_configs")
    results = selection.parameter_sweep(
        load_observed_ratings(spark, data_dir),
        configs,
        f"{out_dir}/progress",
        EVENT_ORDER,
    )
    with Versions(spark, f"{out_dir}/results").writing() as staged_version:
        results.filter("status = 'failed'").select("config_id", "error").write.parquet(
            f"{staged_version.path}/failures"
        )
        return write_table(results.drop("error"), f"{staged_version.path}/table")


def cross_validate_penalty(
    spark: SparkSession,
    data_dir: str,
    penalties: tuple[float, ...] = (0.0, 0.1, 1.0),
    num_folds: int = 3,
) -> DataFrame:
    """Select the regularization penalty by cross-validation over cells, starting each run from the stored model."""
    ratings = load_observed_ratings(spark, data_dir)
    stored_model = load_stored_model(spark, data_dir)
    return selection.cross_validate_penalty(
        ratings, Settings(epochs=2), penalties, num_folds, stored_model, EVENT_ORDER
    )


def adaptive_parameter_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epoch_budget: int | None = None,
) -> DataFrame:
    """Search hyperparameters near the listed configurations within an epoch budget, and release the best model."""
    configs = read_table(spark, data_dir, "train_configs")
    ratings = load_observed_ratings(spark, data_dir)
    trials, best_model = selection.search_settings(
        ratings, is_held_out(), configs, epoch_budget, EVENT_ORDER
    )
    if best_model is not None:
        registry = ModelRegistry(spark, output_folder(spark, out_dir))
        registry.release(registry.add(best_model))
    return trials


def alternating_least_squares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, sweeps: int = 3
) -> DataFrame:
    """Refine the stored model with exact alternating least squares (ALS), as a baseline for SGD training."""
    ratings = load_observed_ratings(spark, data_dir)
    stored_model = load_stored_model(spark, data_dir)
    return _save_and_get_factor_values(
        least_squares.alternating_least_squares(
            ratings, stored_model, STORED_PENALTY, sweeps
        ),
        out_dir,
    )


def factorize_implicit_feedback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    confidence: float = 10.0,
    sweeps: int = 3,
) -> DataFrame:
    """Factorize rating events as implicit feedback, treating unobserved cells as low-confidence negatives."""
    events = load_deduplicated_events(spark, data_dir)
    initial_h = stored_side(spark, data_dir, "h")
    model = least_squares.factorize_implicit(
        events, initial_h, STORED_RANK, confidence, STORED_PENALTY, sweeps
    )
    return _save_and_get_factor_values(model, out_dir)


def fit_bias_baseline(
    spark: SparkSession, data_dir: str, damping: float = 5.0, sweeps: int = 10
) -> DataFrame:
    """Fit row and column biases around the mean rating, as a baseline for factorization models."""
    return offsets.fit_biases(load_observed_ratings(spark, data_dir), damping, sweeps)


def biased_factorization_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save biases and factor vectors on 80% of the cells, and predict the holdout set."""
    events = load_deduplicated_events(spark, data_dir)
    model = offsets.factorize_with_biases(events.filter(~is_held_out()))
    model.save(output_folder(spark, out_dir))
    return model.predict(events.filter(is_held_out()))


def temporal_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each month's ratings with a model trained only on earlier months, and write the RMSE by month."""
    out_dir = output_folder(spark, out_dir)
    predictions = offsets.backtest_by_month(
        load_deduplicated_events(spark, data_dir, "received_at")
    )
    predictions = predictions.select("rating_id", "month_start", "rating", "prediction")
    predictions = write_table(predictions, f"{out_dir}/predictions")
    monthly_rmse = predictions.groupBy("month_start").agg(
        F.count("*").alias("n_obs"),
        root_mean_square("rating - prediction").alias("rmse"),
    )
    monthly_rmse.write.parquet(f"{out_dir}/rmse_by_month")
    return predictions
