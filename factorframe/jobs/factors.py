"""Jobs that maintain and analyze the stored factor tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe import filesystem
from factorframe.jobs.inputs import (
    STORED_PENALTY,
    STORED_RANK,
    load_observed_ratings,
    load_stored_model,
    stored_side,
)
from factorframe.model import SIDES, Model, explode_factors
from factorframe.operators import factors, retention, spectrum
from factorframe.operators.matrix import measure_shape
from factorframe.operators.segments import segment_vectors
from factorframe.operators.serving import publish_if_better
from factorframe.plans.concurrency import map_concurrently, run_concurrently
from factorframe.plans.workspace import materialize, output_folder
from factorframe.sources.registry import ModelRegistry
from factorframe.sources.tables import read_table, table_path
from factorframe.training.least_squares import fold_in

PURGED_TABLES = (
    "ratings",
    "cell_requests",
    "factor_updates",
    "row_factors",
    "col_factors",
)


def init_factors(
    spark: SparkSession, data_dir: str, rank: int = STORED_RANK, seed: int = 42
) -> DataFrame:
    """Generate a deterministic initial factor vector for every observed row and column."""
    return explode_factors(
        factors.init_factors(load_observed_ratings(spark, data_dir), rank, seed)
    )


def densify_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend both factor tables to the matrix's full id range, filling missing ids with zero vectors."""
    model = load_stored_model(spark, data_dir)
    shape = measure_shape(load_observed_ratings(spark, data_dir))
    w_df, h_df = (
        factors.densify_factors(model.side(side), shape.size(side), model.rank).select(
            F.lit(side).alias("side"), "*"
        )
        for side in SIDES
    )
    return w_df.unionByName(h_df)


def merge_factor_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest update for each vector, write the merged tables and quarantine invalid updates."""
    out_dir = output_folder(spark, out_dir)
    updates_df = read_table(spark, data_dir, "factor_updates")
    merged_df = materialize(
        factors.apply_updates(load_stored_model(spark, data_dir), updates_df)
    )
    run_concurrently(
        spark,
        lambda: Model.from_vectors(merged_df, STORED_RANK).save(out_dir),
        lambda: factors.rejected_updates(updates_df, STORED_RANK).write.parquet(
            f"{out_dir}/quarantine"
        ),
    )
    return explode_factors(merged_df)


def gate_model_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a candidate model from the updates, and publish it only if its overall RMSE is below the live model's."""
    registry = ModelRegistry(spark, output_folder(spark, out_dir))
    if registry.live_version() is None:
        registry.release(registry.add(load_stored_model(spark, data_dir)))
    merged_df = materialize(
        factors.apply_updates(
            registry.live(), read_table(spark, data_dir, "factor_updates")
        )
    )
    return publish_if_better(
        load_observed_ratings(spark, data_dir),
        registry,
        Model.from_vectors(merged_df, STORED_RANK),
    )


def fold_in_new_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit vectors for observed ids that are missing from the stored model, and write the extended model."""
    model = load_stored_model(spark, data_dir)
    fitted_df = materialize(
        fold_in(load_observed_ratings(spark, data_dir), model, STORED_PENALTY)
    )
    factors.upsert_factors(model, Model.from_vectors(fitted_df, model.rank)).save(
        output_folder(spark, out_dir)
    )
    return explode_factors(fitted_df)


def model_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the singular values of the stored model's factor product, which indicate its effective rank."""
    return spectrum.model_spectrum(load_stored_model(spark, data_dir))


def cluster_row_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 8
) -> DataFrame:
    """Cluster raters into segments by their factor vectors, and write each segment's centroid and size."""
    assignments_df, segments_df = segment_vectors(
        stored_side(spark, data_dir, "w"), STORED_RANK, count
    )
    segments_df.coalesce(1).write.parquet(f"{output_folder(spark, out_dir)}/segments")
    return assignments_df.withColumnRenamed("id", "row_id")


def purge_inactive_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 90
) -> DataFrame:
    """Copy a data directory without the raters inactive for ``days``, and refit the columns that they rated.

    The input is not modified and must be deleted separately to complete the erasure. Returns the removed and
    refitted entries.
    """
    out_dir = output_folder(spark, out_dir)
    if any(
        filesystem.exists(spark, table_path(out_dir, name)) for name in PURGED_TABLES
    ):
        raise FileExistsError(f"{out_dir} holds tables already; choose a new folder")
    ratings_df, requests_df, updates_df, w_df, h_df = (
        spark.read.parquet(table_path(data_dir, name)) for name in PURGED_TABLES
    )
    expired_df = retention.expired_rows(ratings_df, requests_df, days)
    observed_df = load_observed_ratings(spark, data_dir)
    row_factors_df = stored_side(spark, data_dir, "w")
    changes_df = materialize(
        retention.unlearn(
            observed_df, expired_df, row_factors_df, STORED_RANK, STORED_PENALTY
        )
    )
    refitted_df = changes_df.filter("side = 'h'").selectExpr("id AS col_id", "features")
    purged_dfs = {
        "ratings": retention.drop_expired_rows(ratings_df, expired_df),
        "cell_requests": retention.drop_expired_rows(requests_df, expired_df),
        "factor_updates": retention.drop_expired_updates(updates_df, expired_df),
        "row_factors": retention.drop_expired_rows(w_df, expired_df),
        "col_factors": h_df.join(refitted_df, "col_id", "anti").unionByName(
            refitted_df, allowMissingColumns=True
        ),
    }
    map_concurrently(
        spark,
        lambda name: purged_dfs[name].write.parquet(table_path(out_dir, name)),
        PURGED_TABLES,
    )
    return changes_df
