"""Jobs that import, export, validate and score rating files and model files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe import workflows
from factorframe.jobs.inputs import (
    STORED_PENALTY,
    STORED_RANK,
    load_observed_ratings,
    load_stored_model,
    stored_side,
)
from factorframe.model import SIDES, Model, explode_factors
from factorframe.operators import scoring
from factorframe.operators.matrix import (
    Shape,
    explode_sides,
    is_held_out,
    measure_shape,
)
from factorframe.operators.rebasing import compress
from factorframe.plans.workspace import materialize, output_folder, write_table
from factorframe.sources import model_files, rating_files
from factorframe.sources.model_export import export_model, write_factors
from factorframe.sources.model_files import ModelFiles
from factorframe.sources.snapshots import Snapshots, paired_vectors
from factorframe.sources.tables import table_path
from factorframe.training.blending import blend

FINAL_W, FINAL_H = "w.csv", "h.csv"


def _load_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_files.parse_lines(
        rating_files.read_lines(spark, table_path(data_dir, "rating_lines"))
    )


def _load_final_model_files(spark: SparkSession, data_dir: str) -> ModelFiles:
    return ModelFiles.archived(spark, data_dir).named(FINAL_W, FINAL_H)


def _export_side(spark: SparkSession, data_dir: str, side: str, path: str) -> list[str]:
    size = measure_shape(load_observed_ratings(spark, data_dir)).size(side)
    write_factors(stored_side(spark, data_dir, side), path, side, size, STORED_RANK)
    return [path]


def ingest_rating_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest rating lines into a typed table, quarantine malformed lines, and return each line's status."""
    parsed = materialize(_load_parsed_lines(spark, data_dir))
    rating_files.RatingStore(spark, output_folder(spark, out_dir)).ingest(parsed)
    return parsed.drop("line")


def audit_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each rating file before training, reporting duplicates and any line where a strict load would stop."""
    return rating_files.audit_lines(_load_parsed_lines(spark, data_dir))


def read_row_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the final W file as a table of dense row vectors. Return the exploded values, null where unparseable."""
    vectors = model_files.row_vectors(_load_final_model_files(spark, data_dir).lines)
    factors = model_files.as_factors(vectors, "values").withColumnRenamed(
        "id", "row_id"
    )
    factors.drop("values").write.parquet(
        table_path(output_folder(spark, out_dir), "row_factors")
    )
    return explode_factors(factors.select("row_id", F.col("values").alias("features")))


def read_col_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the final H file and transpose it into a table of one vector per column."""
    factors = model_files.as_factors(
        model_files.col_vectors(_load_final_model_files(spark, data_dir).pieces)
    )
    path = table_path(output_folder(spark, out_dir), "col_factors")
    return write_table(factors.withColumnRenamed("id", "col_id"), path)


def read_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import all model snapshots into one table, partitioned by series and epoch, and record the skipped files."""
    out_dir = output_folder(spark, out_dir)
    snapshots = Snapshots(ModelFiles.archived(spark, data_dir))
    snapshots.skipped().write.parquet(f"{out_dir}/skipped")
    return snapshots.save(f"{out_dir}/snapshots")


def write_row_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the stored row vectors as a dense W file, then read it back and return its lines."""
    paths = _export_side(
        spark, data_dir, "w", f"{output_folder(spark, out_dir)}/{FINAL_W}"
    )
    return model_files.read_row_lines(spark, paths).select("line_no", "line")


def write_col_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the stored column vectors as a dense H file, then read it back and return its fields."""
    paths = _export_side(
        spark, data_dir, "h", f"{output_folder(spark, out_dir)}/{FINAL_H}"
    )
    fields = model_files.col_fields(model_files.read_col_pieces(spark, paths))
    return fields.selectExpr("factor AS line_no", "id AS field_no", "field")


def audit_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved model file's shape and its counts of unparseable values and uncovered rated ids."""
    parsed = materialize(_load_parsed_lines(spark, data_dir).select("row_id", "col_id"))
    return model_files.audit_files(
        ModelFiles.archived(spark, data_dir), parsed.dropna()
    )


def compute_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vector drift between saved epochs to check whether training converges."""
    snapshots = Snapshots(ModelFiles.archived(spark, data_dir))
    return scoring.snapshot_drift(snapshots.vectors(), snapshots.epochs())


def evaluate_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the final W and H files against the rating files."""
    ratings_path = table_path(data_dir, "rating_lines")
    files = _load_final_model_files(spark, data_dir)
    return workflows.score_files(
        spark, ratings_path, files, output_folder(spark, out_dir)
    ).drop("rmse")


def compute_snapshot_error_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every saved epoch of every series against the rating files."""
    ratings_path = table_path(data_dir, "rating_lines")
    return workflows.score_series(
        spark,
        ratings_path,
        ModelFiles.archived(spark, data_dir),
        output_folder(spark, out_dir),
    )


def align_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Align the final W and H files to the stored model's factor space so their vectors can be compared."""
    files = _load_final_model_files(spark, data_dir)
    stored_model = load_stored_model(spark, data_dir)
    return workflows.align_files(files, stored_model, output_folder(spark, out_dir))


def blend_saved_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and write ensemble weights for all saved models, comparing the blend with each model on held-out cells."""
    vectors = paired_vectors(ModelFiles.archived(spark, data_dir), FINAL_W, FINAL_H)
    weights = blend(
        load_observed_ratings(spark, data_dir), is_held_out(), vectors, STORED_PENALTY
    )
    weights = weights.withColumnRenamed("name", "w_file").coalesce(1)
    return write_table(weights, f"{output_folder(spark, out_dir)}/weights")


def compress_model_rank(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    allowed_ratio: float = 1.01,
) -> DataFrame:
    """Export the stored model at the lowest rank within the allowed error ratio, and return the RMSE of each rank."""
    out_dir = output_folder(spark, out_dir)
    observed = load_observed_ratings(spark, data_dir)
    stored_model = Model(
        *(stored_side(spark, data_dir, side).filter("id >= 0") for side in SIDES),
        STORED_RANK,
    )
    compressed_model, report = compress(observed, stored_model, allowed_ratio)
    # Size the exported files to cover every id that has a rating or a vector.
    ids = explode_sides(observed).union(stored_model.vectors().drop("features"))
    sizes = dict(ids.groupBy("side").agg(F.max("id") + 1).collect())
    shape = Shape(0, *(sizes.get(side, 0) for side in SIDES))
    export_model(
        compressed_model, shape, f"{out_dir}/{FINAL_W}", f"{out_dir}/{FINAL_H}"
    )
    return report
