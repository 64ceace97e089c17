"""Streaming jobs that process all available input, then stop. A rerun with the same output directory resumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorframe import filesystem
from factorframe.jobs.inputs import load_stored_model
from factorframe.model import explode_factors
from factorframe.plans.workspace import output_folder
from factorframe.sources.tables import BYTES_PER_BATCH, read_table, stream_table
from factorframe.streaming.learning import (
    ARRIVAL_ORDER,
    MonthlyTrainer,
    OnlineRowTrainer,
)
from factorframe.streaming.ratings import (
    CellFileIngest,
    DegreeTracker,
    RatingIngest,
    watch_rating_files,
)
from factorframe.streaming.replay import replay_in_order, restore_text_files
from factorframe.streaming.serving import (
    ErrorMonitor,
    FeedbackMatcher,
    RequestScorer,
    ServedModel,
    union_requests_and_ratings,
)
from factorframe.training.settings import Settings


def _replay_ratings(
    spark: SparkSession, data_dir: str, out_dir: str, batches: int
) -> DataFrame:
    ratings = read_table(spark, data_dir, "ratings")
    return replay_in_order(
        ratings, "rating_id", ARRIVAL_ORDER, f"{out_dir}/feed", batches
    )


def stream_files_to_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Ingest rating files in micro-batches and maintain a table of rating sums per cell."""
    out_dir = output_folder(spark, out_dir)
    input_glob = restore_text_files(
        read_table(spark, data_dir, "rating_lines"), f"{out_dir}/feed"
    )
    n_bytes = sum(
        filesystem.get_total_bytes(spark, folder)
        for folder in filesystem.glob(spark, input_glob)
    )
    # A micro-batch reads only whole files up to the byte limit, so it is rarely full.
    stream = watch_rating_files(
        spark, input_glob, min(n_bytes // max(batches - 1, 1) + 1, BYTES_PER_BATCH)
    )
    return CellFileIngest(spark, out_dir).catch_up(stream)


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate rating events, classifying each as on time, late, undated or invalid."""
    job = RatingIngest(spark, output_folder(spark, out_dir))
    return job.catch_up(stream_table(spark, data_dir, "ratings")).drop(
        "rated_at", "received_at"
    )


def stream_degrees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the degrees and matrix shape needed for training as ratings arrive."""
    return DegreeTracker(spark, output_folder(spark, out_dir)).catch_up(
        stream_table(spark, data_dir, "ratings")
    )


def stream_windowed_error(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the stored model's error on incoming ratings over seven-day sliding windows."""
    job = ErrorMonitor(
        spark, output_folder(spark, out_dir), load_stored_model(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "ratings"))


def stream_merge_factor_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert vector updates into the served model, handling duplicate and out-of-order events."""
    job = ServedModel(
        spark, output_folder(spark, out_dir), load_stored_model(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "factor_updates"))


def stream_score_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score a stream of cell requests with the stored model."""
    job = RequestScorer(
        spark, output_folder(spark, out_dir), load_stored_model(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "cell_requests"))


def stream_request_feedback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join served predictions to subsequent ratings to measure online error."""
    job = FeedbackMatcher(
        spark, output_folder(spark, out_dir), load_stored_model(spark, data_dir)
    )
    requests, ratings = (
        stream_table(spark, data_dir, name) for name in ("cell_requests", "ratings")
    )
    return job.catch_up(union_requests_and_ratings(requests, ratings))


def stream_online_row_steps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Update each row vector with one gradient step per incoming rating, keeping the column vectors fixed."""
    out_dir = output_folder(spark, out_dir)
    job = OnlineRowTrainer(
        spark, out_dir, load_stored_model(spark, data_dir), Settings()
    )
    return explode_factors(
        job.catch_up(_replay_ratings(spark, data_dir, out_dir, batches))
    )


def stream_continuous_training(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Train both factor tables month by month, scoring each month before training on it."""
    out_dir = output_folder(spark, out_dir)
    job = MonthlyTrainer(spark, out_dir, load_stored_model(spark, data_dir), Settings())
    job.catch_up(_replay_ratings(spark, data_dir, out_dir, batches))
    job.publish_open_month()
    return job.result()
