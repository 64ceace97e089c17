"""Model diagnostics: gradients, error breakdowns, baselines, ranking quality and calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorframe.functions.vectors import array_from_exprs
from factorframe.model import AXIS, SIDES, Model
from factorframe.operators.matrix import explode_sides, coalesce_cells
from factorframe.operators.scoring import (
    predict,
    prediction,
    root_mean_square,
    with_vectors,
)
from factorframe.plans.concurrency import map_concurrently
from factorframe.plans.joins import lookup_join, lookup_join_both_axes
from factorframe.plans.running import running_sum
from factorframe.plans.workspace import materialize, save_and_measure


def _with_vectors_and_lookups(
    cells: DataFrame, model: Model, **lookups: DataFrame
) -> DataFrame:
    """Like ``with_vectors``, with a lookup table pre-joined to each side so that the cells are joined only twice."""

    def build_lookup(side: str) -> DataFrame:
        return materialize(
            lookups[side].join(model.keyed(side, side), AXIS[side], "full")
        )

    return lookup_join_both_axes(
        cells, *map_concurrently(cells.sparkSession, build_lookup, SIDES)
    )


def objective_gradients(
    observations: DataFrame, model: Model, penalty: float
) -> DataFrame:
    """Return the gradient of the regularized objective for each observed id as ``(side, id, features)``."""
    scored = with_vectors(observations, model).withColumn(
        "residual", F.col("rating") - prediction(model.rank)
    )
    exploded = scored.selectExpr(
        "stack(2, 'w', row_id, w, h, 'h', col_id, h, w) AS (side, id, own, other)",
        "residual",
    )
    gradient = array_from_exprs(
        f"2 * {float(penalty)!r}D * coalesce(first(own[{f}]), 0D) - 2 * coalesce(sum(residual * other[{f}]), 0D)"
        for f in range(model.rank)
    )
    return exploded.groupBy("side", "id").agg(gradient.alias("features"))


def error_by_degree(observations: DataFrame, model: Model) -> DataFrame:
    """Aggregate errors by ``row_band`` and ``col_band`` (degree rounded down to a power of two; 0 for all bands)."""
    bands = {
        side: observations.groupBy(AXIS[side]).agg(
            F.expr("shiftleft(1L, length(bin(count(*))) - 1)").alias(name)
        )
        for side, name in zip(SIDES, ("row_band", "col_band"))
    }
    residual = F.col("rating") - prediction(model.rank)
    scored = _with_vectors_and_lookups(observations, model, **bands).withColumn(
        "residual", residual
    )
    # Pre-aggregate before the cube, which expands every input row into four.
    band_stats = scored.groupBy("row_band", "col_band").agg(
        F.count("*").alias("n"),
        F.sum("residual").alias("total"),
        F.expr("sum(residual * residual)").alias("loss"),
    )
    totals = band_stats.cube("row_band", "col_band").agg(
        F.sum("n").alias("n_obs"),
        (F.sum("total") / F.sum("n")).alias("mean_residual"),
        F.sqrt(F.sum("loss") / F.sum("n")).alias("rmse"),
    )
    return totals.filter("n_obs > 0").fillna(0, ["row_band", "col_band"])


def worst_fit_ids(observations: DataFrame, model: Model, count: int) -> DataFrame:
    """Return the top ``count`` rows and top ``count`` columns by loss, each with its highest-error observation.

    All aggregates are numeric so that Spark uses hash aggregation. A struct would force a sort of every observation.
    """
    errors = materialize(
        predict(observations, model).selectExpr(
            "row_id", "col_id", "rating_id", "abs(residual) AS error"
        )
    )
    exploded = explode_sides(errors, "rating_id", "error")
    agg_exprs = "count(*) AS n_obs", "sum(error * error) AS loss", "max(error) AS error"
    id_stats, metrics = save_and_measure(
        exploded.groupBy("side", "id").agg(*map(F.expr, agg_exprs)),
        loss=F.expr("coalesce(sum(if(side = 'w', loss, 0D)), 0D)"),
    )
    loss_rank = F.row_number().over(
        Window.partitionBy("side").orderBy(F.desc("loss"), "id")
    )
    loss_share = F.try_divide("loss", F.lit(metrics["loss"])).alias("loss_share")
    top_ids = materialize(
        id_stats.withColumn("place", loss_rank).filter(F.col("place") <= count)
    )
    max_error_rows = lookup_join(
        exploded, top_ids, ["side", "id"], "inner", also_on=["error"]
    )
    worst_fits = max_error_rows.groupBy("side", "place", "id", "n_obs", "loss").agg(
        F.min("rating_id").alias("worst_rating_id")
    )
    return worst_fits.select(
        "side", "place", "id", "n_obs", "loss", loss_share, "worst_rating_id"
    )


def baseline_errors(observations: DataFrame, model: Model) -> DataFrame:
    """Return ``(predictor, n_obs, rmse, mae)`` for the model and the global, row and column mean baselines.

    Row and column means exclude the cell being predicted (leave-one-out) and fall back to the global mean.
    """
    cells, metrics = save_and_measure(
        coalesce_cells(observations),
        mean=F.expr("coalesce(sum(rating_sum) / sum(n_obs), 0D)"),
    )
    totals = {
        side: cells.groupBy(AXIS[side]).agg(
            F.sum("rating_sum").alias(f"{side}_sum"), F.sum("n_obs").alias(f"{side}_n")
        )
        for side in SIDES
    }
    global_mean = F.lit(metrics["mean"])
    row_mean, col_mean = (
        F.coalesce(
            F.expr(f"try_divide({side}_sum - rating_sum, {side}_n - n_obs)"),
            global_mean,
        )
        for side in SIDES
    )
    predictors = {
        "model": prediction(model.rank),
        "global_mean": global_mean,
        "row_mean": row_mean,
        "col_mean": col_mean,
    }
    join_keys = ["row_id", "col_id"]
    predictions = (
        _with_vectors_and_lookups(cells, model, **totals)
        .withColumns(predictors)
        .select(*join_keys, *predictors)
    )
    scores = [
        F.struct(
            F.lit(name).alias("predictor"),
            F.count("*").alias("n_obs"),
            root_mean_square(f"rating - {name}").alias("rmse"),
            F.expr(f"avg(abs(rating - {name}))").alias("mae"),
        )
        for name in predictors
    ]
    return (
        lookup_join(observations, predictions, join_keys)
        .agg(F.array(*scores).alias("scores"))
        .select(F.inline("scores"))
    )


def ranking_quality(observations: DataFrame, model: Model, k: int) -> DataFrame:
    """Return ``(row_id, n_cells, dcg, ndcg)`` at cutoff ``k`` for rows with at least two cells."""
    cells = observations.groupBy("row_id", "col_id").agg(
        F.expr("greatest(avg(rating), 0D) AS gain")
    )
    scored = materialize(
        with_vectors(cells, model).select(
            *cells.columns, prediction(model.rank).alias("score")
        )
    )
    ranking_inputs = scored.selectExpr(
        "row_id",
        "col_id",
        "gain",
        "stack(2, false, score, true, gain) AS (ideal, merit)",
    )
    # Spark also applies the top-k filter before the shuffle, so a skewed row_id shuffles only its top cells.
    position = F.row_number().over(
        Window.partitionBy("row_id", "ideal").orderBy(F.desc("merit"), "col_id")
    )
    dcg_scores = (
        ranking_inputs.withColumn("place", position)
        .filter(F.col("place") <= k)
        .groupBy("row_id")
        .agg(
            F.expr("sum(gain / log2(place + 1)) FILTER (WHERE NOT ideal) AS dcg"),
            F.expr("sum(gain / log2(place + 1)) FILTER (WHERE ideal) AS best"),
        )
    )
    cell_counts = (
        scored.groupBy("row_id")
        .agg(F.count("*").alias("n_cells"))
        .filter("n_cells >= 2")
    )
    ndcg = F.when(F.col("best") > 0, F.least(F.col("dcg") / F.col("best"), F.lit(1.0)))
    return cell_counts.join(dcg_scores, "row_id").select(
        "row_id", "n_cells", "dcg", ndcg.alias("ndcg")
    )


def prediction_calibration(
    observations: DataFrame, model: Model, num_bins: int
) -> DataFrame:
    """Compare predicted and actual ratings in equal-frequency prediction bins, excluding cold-start observations.

    Binning is exact. Duplicate observations are aggregated into one row, whose count is split across the bins it spans.
    """
    warm_predictions = predict(observations, model).filter("NOT cold")
    deduplicated, metrics = save_and_measure(
        warm_predictions.groupBy("prediction", "rating_id", "rating").agg(
            F.count("*").alias("copies")
        ),
        n=F.sum("copies"),
    )
    n = metrics["n"] or 1

    def bin_index_sql(position: str) -> str:
        return f"{num_bins} * ({position}) div {n}"

    def bin_start_sql(bin_index: str) -> str:
        return f"(({bin_index}) * {n}L + {num_bins - 1}) div {num_bins}"

    binned = (
        running_sum(deduplicated, [], ["prediction", "rating_id"], "copies", "stop")
        .withColumn("start", F.col("stop") - F.col("copies"))
        .withColumn(
            "bin",
            F.expr(
                f"explode(sequence({bin_index_sql('start')}, {bin_index_sql('stop - 1')}))"
            ),
        )
        .withColumn(
            "share",
            F.expr(
                f"least(stop, {bin_start_sql('bin + 1')}) - greatest(start, {bin_start_sql('bin')})"
            ),
        )
        .filter("share > 0")
    )
    return binned.groupBy(F.col("bin").cast("int").alias("bin")).agg(
        F.expr("sum(share) AS n_obs"),
        F.expr("min(prediction) AS min_prediction"),
        F.expr("max(prediction) AS max_prediction"),
        F.expr("sum(share * prediction) / sum(share) AS mean_prediction"),
        F.expr("sum(share * rating) / sum(share) AS mean_rating"),
    )


def compare_models(
    observations: DataFrame, current: Model, candidate: Model, tolerance: float = 1e-9
) -> DataFrame:
    """Return one row with each model's RMSE and counts of the observations the candidate fits better or worse."""
    candidate_factors = {side: candidate.keyed(side, f"new_{side}") for side in SIDES}
    errors = _with_vectors_and_lookups(
        observations, current, **candidate_factors
    ).select(
        F.abs(F.col("rating") - prediction(current.rank)).alias("current"),
        F.abs(F.col("rating") - prediction(candidate.rank, "new_w", "new_h")).alias(
            "candidate"
        ),
    )
    return errors.agg(
        F.count("*").alias("n_obs"),
        F.count_if(F.col("current") - F.col("candidate") > tolerance).alias("n_better"),
        F.count_if(F.col("candidate") - F.col("current") > tolerance).alias("n_worse"),
        root_mean_square("current").alias("rmse_current"),
        root_mean_square("candidate").alias("rmse_candidate"),
    )
