"""Jobs that profile, reshape and partition the ratings matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.jobs.inputs import (
    EVENT_COLUMNS,
    EVENT_ORDER,
    STORED_RANK,
    load_observed_ratings,
)
from factorframe.operators import blocks, connectivity, estimates, matrix, spectrum
from factorframe.plans.concurrency import run_concurrently
from factorframe.plans.joins import lookup_join_both_axes
from factorframe.plans.workspace import output_folder, write_table
from factorframe.sources.cell_store import CellStore
from factorframe.sources.rating_files import write_ratings
from factorframe.sources.tables import read_table
from factorframe.training.settings import Settings


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, shape, density and mean of the matrix, and count the invalid rating records."""
    return matrix.matrix_stats(read_table(spark, data_dir, "ratings"))


def axis_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations in each row and each column."""
    return matrix.degrees(load_observed_ratings(spark, data_dir))


def add_rating_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add row and column degrees to each observation. Training divides the regularization penalty by them."""
    return matrix.with_degrees(load_observed_ratings(spark, data_dir))


def aggregate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the observations into one record per cell, with the sum and count of its ratings."""
    return matrix.coalesce_cells(load_observed_ratings(spark, data_dir))


def stratify_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_blocks: int = 3
) -> DataFrame:
    """Write the observations partitioned by stratum and row block to allow partition pruning on either."""
    strata = blocks.stratify(load_observed_ratings(spark, data_dir), num_blocks)
    path = f"{output_folder(spark, out_dir)}/strata"
    # Rebalancing coalesces a small block into one file and splits a skewed block across tasks.
    strata.hint("rebalance", "stratum", "row_block").write.partitionBy(
        "stratum", "row_block"
    ).parquet(path)
    return spark.read.schema(strata.schema).parquet(path).select(*strata.columns)


def select_stratum(
    spark: SparkSession,
    data_dir: str,
    stratum: int = 1,
    epoch: int = 0,
    settings: Settings = Settings(num_blocks=3),
) -> DataFrame:
    """Return one stratum's observations with the visit number and step size used in training."""
    observed = load_observed_ratings(spark, data_dir)
    shape = matrix.measure_shape(observed)
    stratum_ratings = blocks.select_stratum(
        blocks.stratify(observed, settings.num_blocks, shape), stratum
    )
    step_no = F.col("visit_no") + settings.first_step(shape.n_obs, epoch, stratum)
    return blocks.number_visits(stratum_ratings, EVENT_ORDER).select(
        "row_block",
        "visit_no",
        "rating_id",
        "row_id",
        "col_id",
        step_no.alias("step_no"),
        F.lit(settings.size_of_step(step_no)).alias("step_size"),
    )


def profile_block_load(
    spark: SparkSession, data_dir: str, candidates: tuple[int, ...] = (2, 3, 8, 32)
) -> DataFrame:
    """Profile stratum size and skew for each candidate number of blocks."""
    return blocks.block_load_profile(load_observed_ratings(spark, data_dir), candidates)


def compute_balanced_block_ranges(
    spark: SparkSession, data_dir: str, num_blocks: int = 32
) -> DataFrame:
    """Compute id ranges with roughly equal observation counts, for data where equal-width ranges are skewed."""
    return blocks.balanced_block_ranges(
        load_observed_ratings(spark, data_dir), num_blocks
    )


def compact_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reindex both axes with contiguous ids, and write both id mappings and the reindexed rating files."""
    out_dir = output_folder(spark, out_dir)
    observed = load_observed_ratings(spark, data_dir)
    row_map, col_map = matrix.split_sides(
        matrix.id_indexes(observed), "index", ("row_index", "col_index")
    )
    id_maps = run_concurrently(
        spark,
        lambda: write_table(row_map, f"{out_dir}/row_map"),
        lambda: write_table(col_map, f"{out_dir}/col_map"),
    )
    indexed = lookup_join_both_axes(observed, *id_maps).select(
        *EVENT_COLUMNS, "row_index", "col_index"
    )
    write_ratings(
        indexed.selectExpr("row_index AS row_id", "col_index AS col_id", "rating"),
        f"{out_dir}/ratings",
    )
    return indexed


def upsert_rating_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each monthly batch into a table that holds the latest rating per cell."""
    store = CellStore(spark, output_folder(spark, out_dir))
    store.merge(read_table(spark, data_dir, "ratings"))
    return store.cells.read()


def matrix_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the rating graph. Predictions across components are not meaningful."""
    return connectivity.components(load_observed_ratings(spark, data_dir))


def dense_core(
    spark: SparkSession, data_dir: str, min_degree: int = STORED_RANK
) -> DataFrame:
    """Find the k-core, where each row and column has at least ``min_degree`` cells (the model rank by default)."""
    return connectivity.k_core(load_observed_ratings(spark, data_dir), min_degree)


def leading_singular_values(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Estimate the largest singular values of the centered matrix, which indicate its effective rank."""
    return spectrum.leading_singular_values(
        load_observed_ratings(spark, data_dir), count
    )


def approx_matrix_growth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate cumulative distinct row, column and cell counts by month. A rerun reads only the latest months."""
    observed = load_observed_ratings(spark, data_dir, "received_at")
    return estimates.matrix_growth(
        estimates.refresh_sketches(
            observed, f"{output_folder(spark, out_dir)}/sketches"
        )
    )


def approx_heavy_ids(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter ids that could overload a training block, using a single pass and bounded memory."""
    return estimates.heavy_hitter_ids(load_observed_ratings(spark, data_dir), share)
