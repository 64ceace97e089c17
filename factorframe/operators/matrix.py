"""Operations on the sparse ratings matrix: observations, shape, degrees and cells.

An *observation* is a row with ``row_id``, ``col_id`` and ``rating``. Ids are zero-based matrix indices and may
have gaps. A rating of 0 is a valid observation; a cell with no observation is treated as missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.functions.vectors import is_finite
from factorframe.model import AXIS, SIDES
from factorframe.plans.joins import lookup_join_both_axes, with_size_stats
from factorframe.plans.running import number_rows


def has_valid_ids() -> Column:
    """Return true if both ids are non-null and non-negative. The result is never null."""
    return F.expr("coalesce(row_id >= 0 AND col_id >= 0, false)")


def is_observation() -> Column:
    """Return true if both ids are valid and the rating is finite. The result is never null."""
    return has_valid_ids() & F.coalesce(is_finite("rating"), F.lit(False))


def filter_observations(ratings: DataFrame) -> DataFrame:
    """Return the valid rating rows, including duplicates. The id predicates are pushed down to the scan."""
    return ratings.filter(F.expr("row_id >= 0 AND col_id >= 0") & is_finite("rating"))


def rejection_reason() -> Column:
    """Return ``bad_id`` or ``bad_rating`` for an invalid rating row, or null if valid."""
    return F.when(~has_valid_ids(), "bad_id").when(~is_observation(), "bad_rating")


def cell_fold(num_folds: int) -> Column:
    """Return the fold ``(row_id + col_id) mod num_folds``. Duplicates share a fold; each id is spread across folds."""
    return F.expr(f"int((row_id % {num_folds} + col_id % {num_folds}) % {num_folds})")


def is_held_out() -> Column:
    """Return true for the 20% of cells held out from training for validation."""
    return cell_fold(5) == 0


def explode_sides(cells: DataFrame, *columns: Column | str) -> DataFrame:
    """Unpivot each record into two ``(side, id, *columns)`` rows, for ``row_id`` and ``col_id``, in one scan."""
    return cells.select(
        F.expr("stack(2, 'w', row_id, 'h', col_id) AS (side, id)"), *columns
    )


def split_sides(
    df: DataFrame, value_col: str, aliases: tuple[str, str]
) -> list[DataFrame]:
    """Split ``(side, id, value_col)`` into a table keyed by ``row_id`` and one keyed by ``col_id``."""
    return [
        df.filter(F.col("side") == side).select(
            F.col("id").alias(AXIS[side]), F.col(value_col).alias(name)
        )
        for side, name in zip(SIDES, aliases)
    ]


@dataclass(frozen=True)
class Shape:
    """The observation count and matrix dimensions (maximum id plus one on each axis)."""

    n_obs: int
    n_rows: int
    n_cols: int

    def size(self, side: str) -> int:
        """Return the number of rows for side ``w`` or columns for side ``h``."""
        return {"w": self.n_rows, "h": self.n_cols}[side]


def measure_shape(observations: DataFrame) -> Shape:
    """Compute the matrix shape in one scan."""
    n_obs, max_row_id, max_col_id = observations.agg(
        F.count("*"), F.max("row_id"), F.max("col_id")
    ).collect()[0]
    return Shape(n_obs, max_row_id + 1, max_col_id + 1) if n_obs else Shape(0, 0, 0)


def matrix_stats(ratings: DataFrame) -> DataFrame:
    """Return one row with the matrix size, shape, density, mean rating and number of rejected rows."""
    masked_ratings = ratings.select(
        *(
            F.when(is_observation(), F.col(c)).alias(c)
            for c in ("row_id", "col_id", "rating")
        )
    )
    cells = masked_ratings.groupBy("row_id", "col_id").agg(
        F.count("rating").alias("n_obs"),
        F.count("*").alias("n_listed"),
        F.sum("rating").alias("rating_sum"),
    )
    return cells.selectExpr(
        "coalesce(sum(n_obs), 0) AS n_obs",
        "coalesce(sum(n_listed - n_obs), 0) AS n_rejected",
        "coalesce(max(row_id) + 1, 0) AS n_rows",
        "coalesce(max(col_id) + 1, 0) AS n_cols",
        "count(DISTINCT row_id) AS rows_seen",
        "count(DISTINCT col_id) AS cols_seen",
        "count(row_id) AS n_cells",
        "count(row_id) / ((max(row_id) + 1D) * (max(col_id) + 1D)) AS density",
        "try_divide(sum(rating_sum), sum(n_obs)) AS mean_rating",
    )


def degrees(observations: DataFrame) -> DataFrame:
    """Return ``(side, id, degree)`` with the observation count of each observed row and column."""
    return (
        explode_sides(observations)
        .groupBy("side", "id")
        .agg(F.count("*").alias("degree"))
    )


def with_degrees(observations: DataFrame) -> DataFrame:
    """Add ``row_degree`` and ``col_degree``. Training divides each observation's regularization penalty by these."""
    row_degrees = with_size_stats(
        observations.groupBy("row_id").agg(F.count("*").alias("row_degree"))
    )
    col_degrees = with_size_stats(
        observations.groupBy("col_id").agg(F.count("*").alias("col_degree"))
    )
    return lookup_join_both_axes(observations, row_degrees, col_degrees).select(
        *observations.columns, "row_degree", "col_degree"
    )


def coalesce_cells(observations: DataFrame) -> DataFrame:
    """Sum and count the ratings of each cell, returning ``(row_id, col_id, rating_sum, n_obs)``."""
    return observations.groupBy("row_id", "col_id").agg(
        F.sum("rating").alias("rating_sum"), F.count("*").alias("n_obs")
    )


def add_cells(cells: DataFrame) -> DataFrame:
    """Merge per-cell aggregates from multiple batches."""
    return cells.groupBy("row_id", "col_id").agg(
        F.sum("rating_sum").alias("rating_sum"), F.sum("n_obs").alias("n_obs")
    )


def newest_ratings(versions: DataFrame) -> DataFrame:
    """Deduplicate to the latest rating per cell by ``rated_at``, summing ``n_versions``.

    Null timestamps sort first, and ties are broken by highest ``rating_id``. The output can be merged
    incrementally with further versions, in any order.
    """
    latest = F.max(F.struct("rated_at", "rating_id", "rating")).alias("newest")
    return (
        versions.groupBy("row_id", "col_id")
        .agg(latest, F.sum("n_versions").alias("n_versions"))
        .select(
            "row_id",
            "col_id",
            "newest.rating",
            "newest.rating_id",
            "newest.rated_at",
            "n_versions",
        )
    )


def id_indexes(observations: DataFrame) -> DataFrame:
    """Return ``(side, id, index)``, mapping each axis's observed ids to contiguous zero-based indices in id order."""
    return number_rows(
        explode_sides(observations).distinct(), ["side"], ["id"], "index"
    )
