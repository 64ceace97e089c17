"""Predictions and error metrics for observed cells.

Only the input cells are scored, so the cost scales with the number of observations rather than the matrix size.
Observations with a missing vector get a prediction of 0 and are still included in the metrics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from factorframe.functions.vectors import dot, resize_vector, squared_norm
from factorframe.model import AXIS, SIDES, Model
from factorframe.operators.matrix import explode_sides, coalesce_cells
from factorframe.plans.concurrency import run_concurrently
from factorframe.plans.joins import lookup_join_on_grid
from factorframe.plans.sparse import join_in_place
from factorframe.plans.workspace import save_and_measure

# Per-vector memory overhead in a join's hash table, excluding the vector's values.
BYTES_PER_ENTRY = 88


def with_vectors(
    cells: DataFrame, model: Model, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Add each cell's row vector ``w`` and column vector ``h``, null where missing."""
    w, h = (model.keyed(side, side) for side in SIDES)
    return lookup_join_on_grid(
        cells, w, h, 8 * model.rank + BYTES_PER_ENTRY, skewed_like=skewed_like
    )


def prediction(rank: int, w: str = "w", h: str = "h") -> Column:
    """Return the dot product of two vector columns, or 0 if either is null."""
    return F.coalesce(dot(w, h, rank), F.lit(0.0))


def root_mean_square(error: Column | str) -> Column:
    """Return a root mean square aggregate expression, which is null for empty input."""
    error = F.expr(error) if isinstance(error, str) else error
    return F.sqrt(F.avg(error * error))


def predict(observations: DataFrame, model: Model) -> DataFrame:
    """Add ``prediction``, ``residual`` and the cold-start flag ``cold``, which is true if either vector is missing."""
    scored = with_vectors(observations, model).withColumn(
        "prediction", prediction(model.rank)
    )
    return scored.selectExpr(
        *observations.columns,
        "prediction",
        "rating - prediction AS residual",
        "w IS NULL OR h IS NULL AS cold",
    )


def squared_loss(
    observations: DataFrame, model: Model, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*group_cols, n_obs, loss, rmse)``, where ``loss`` is the unregularized sum of squared residuals."""
    return (
        predict(observations, model)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_obs"),
            F.expr("coalesce(sum(residual * residual), 0D)").alias("loss"),
        )
        .withColumn("rmse", F.expr("sqrt(try_divide(loss, n_obs))"))
    )


def measure_fit(observations: DataFrame, model: Model) -> Row:
    """Collect the single ``squared_loss`` row for use in driver-side loop conditions."""
    return squared_loss(observations, model).collect()[0]


def objective(observations: DataFrame, model: Model, penalty: float) -> DataFrame:
    """Return ``squared_loss``, the L2 ``penalty`` on observed ids' vectors, and their sum, the training objective."""
    loss = squared_loss(observations, model)
    observed_vectors = model.vectors().join(
        explode_sides(observations).distinct(), ["side", "id"], "semi"
    )
    l2_penalty = observed_vectors.agg(
        (penalty * F.sum(squared_norm("features", model.rank))).alias("penalty")
    )
    combined = loss.unionByName(l2_penalty, allowMissingColumns=True).selectExpr(
        "sum(n_obs) AS n_obs",
        "sum(loss) AS loss",
        "sum(rmse) AS rmse",
        "coalesce(sum(penalty), 0D) AS penalty",
    )
    return combined.withColumn("objective", F.expr("loss + penalty"))


def cell_errors(observations: DataFrame, model: Model) -> DataFrame:
    """Return one row with the mean squared error under both strategies for handling duplicate cells.

    ``mse_sum`` compares the sum of a cell's ratings with the prediction, weighted by the number of ratings.
    ``mse_keep`` treats duplicates as separate observations, as training does. Duplicates are aggregated before the
    join, and the within-cell variance is added back to recover ``mse_keep``.
    """
    cells = observations.groupBy("row_id", "col_id").agg(
        F.count("*").alias("n"),
        F.sum("rating").alias("total"),
        F.var_pop("rating").alias("spread"),
    )
    scored = with_vectors(cells, model, skewed_like=observations).withColumn(
        "prediction", prediction(model.rank)
    )
    return scored.selectExpr(
        "coalesce(sum(n), 0) AS n_obs",
        "count(*) AS n_cells",
        "count_if(n > 1) AS n_repeated_cells",
        "sum(n * power(total - prediction, 2)) / sum(n) AS mse_sum",
        "sum(n * (power(total / n - prediction, 2) + spread)) / sum(n) AS mse_keep",
    )


def reconstruction_error(observations: DataFrame, model: Model) -> DataFrame:
    """Unpivot ``cell_errors`` into one row per ``duplicates`` strategy: ``sum`` and ``keep``."""
    stacked = cell_errors(observations, model).selectExpr(
        "*", "stack(2, 'sum', mse_sum, 'keep', mse_keep) AS (duplicates, mse)"
    )
    return stacked.select("duplicates", "n_obs", "n_repeated_cells", "mse")


def error_curve(observations: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return ``(prefix, epoch, mse)`` for snapshots ``(prefix, epoch, side, id, values)``, summing duplicate ratings.

    All snapshots are scored in one pass. The joins keep only the cells that a snapshot covers. Uncovered cells
    predict 0, so their loss is the matrix's total sum of squares minus that of the covered cells.
    """
    snapshot_keys = ["prefix", "epoch"]
    sum_squares_sql = "sum(n_obs * rating_sum * rating_sum)"
    (cells, cell_metrics), (vectors, vector_metrics) = run_concurrently(
        observations.sparkSession,
        lambda: save_and_measure(
            coalesce_cells(observations),
            n_obs=F.sum("n_obs"),
            energy=F.expr(sum_squares_sql),
        ),
        lambda: save_and_measure(snapshots, rank=F.max(F.size("values"))),
    )
    rank = vector_metrics["rank"] or 0
    w, h = (
        vectors.filter(F.col("side") == side).select(
            *snapshot_keys,
            F.col("id").alias(AXIS[side]),
            resize_vector("values", rank).alias(side),
        )
        for side in SIDES
    )
    covered_cells = join_in_place(cells, w, h, also_on=snapshot_keys)
    covered_stats = (
        covered_cells.withColumn("error", F.col("rating_sum") - dot("w", "h", rank))
        .groupBy(*snapshot_keys)
        .agg(
            F.expr("sum(n_obs) AS n_obs"),
            F.expr(f"{sum_squares_sql} AS energy"),
            F.expr("sum(n_obs * error * error) AS loss"),
        )
    )
    n_obs = F.lit(cell_metrics["n_obs"]).cast("bigint")
    total_sum_squares = F.lit(cell_metrics["energy"]).cast("double")
    uncovered_loss = F.when(F.col("n_obs") == n_obs, 0.0).otherwise(
        total_sum_squares - F.col("energy")
    )
    snapshot_stats = (
        vectors.select(*snapshot_keys)
        .distinct()
        .join(covered_stats, snapshot_keys, "left")
        .fillna(0)
    )
    return snapshot_stats.select(
        *snapshot_keys, ((F.col("loss") + uncovered_loss) / n_obs).alias("mse")
    )


def snapshot_drift(snapshots: DataFrame, epochs: DataFrame) -> DataFrame:
    """Summarize vector drift (Euclidean distance from the previous epoch) by prefix, epoch and side.

    An id that is missing from one of the two snapshots is treated as the zero vector in that snapshot.
    """
    epoch_window = Window.partitionBy("prefix", "side", "id").orderBy("epoch")
    transitions = snapshots.withColumns(
        {
            "before": F.when(
                F.lag("epoch").over(epoch_window) == F.col("epoch") - 1,
                F.lag("values").over(epoch_window),
            ),
            "stays": F.lead("epoch").over(epoch_window).eqNullSafe(F.col("epoch") + 1),
        }
    )

    def distance_sql(other: str) -> str:
        diffs = f"zip_with(values, coalesce({other}, array(0D)), (a, b) -> coalesce(a, 0D) - coalesce(b, 0D))"
        return f"sqrt(aggregate({diffs}, 0D, (total, gap) -> total + gap * gap))"

    distances = transitions.selectExpr(
        "prefix",
        "side",
        f"stack(2, epoch, {distance_sql('before')}, epoch + 1, if(stays, NULL, {distance_sql('NULL')})) AS (epoch, move)",
    )
    summary = distances.groupBy("prefix", "epoch", "side").agg(
        F.count("move").alias("n_ids"),
        F.count_if(F.col("move") > 0).alias("n_moved"),
        F.avg("move").alias("mean_move"),
        F.max("move").alias("max_move"),
    )
    return summary.join(epochs.filter("epoch > 0"), ["prefix", "epoch"], "semi")
