"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet`` (a file or directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorframe import filesystem

SCHEMAS = {
    "ratings": (
        "rating_id bigint, row_id bigint, col_id bigint, rating double, rated_at timestamp, received_at timestamp"
    ),
    "rating_lines": "line_id bigint, file_name string, line string",
    "row_factors": "row_id bigint, features array<double>",
    "col_factors": "col_id bigint, features array<double>",
    "factor_updates": "update_id bigint, side string, vector_id bigint, features array<double>, emitted_at timestamp",
    "w_lines": "file_name string, line_no bigint, line string",
    "h_pieces": "file_name string, line_no int, first_field bigint, piece string",
    "cell_requests": "request_id bigint, row_id bigint, col_id bigint, requested_at timestamp",
    "train_configs": (
        "config_id bigint, num_factors int, num_workers int, num_iterations int, beta_value double, lambda_value double"
    ),
}

BYTES_PER_BATCH = 64 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table's files as a stream, including files added later."""
    # The file source accepts a directory or a glob pattern, but not the plain path of a single file.
    pattern = f"{filesystem.literal(data_dir)}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(pattern)
    )
