"""Low-cost approximate statistics with known error, using mergeable sketches and deterministic sampling."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from factorframe.functions.dates import is_on_or_after_utc_day, utc_month
from factorframe.functions.draws import uniform
from factorframe.model import Model
from factorframe.operators.matrix import explode_sides
from factorframe.operators.scoring import predict
from factorframe.plans.workspace import materialize, write_table
from factorframe.sources.versions import Versions

# 2^14 registers give a standard error of 0.8% in about 16 KB.
SKETCH_BITS = 14
COUNTED = ("rows", "cols", "cells")
MERGE_GROUPS = 1024


def _merge_group() -> Column:
    """Return a grouping key for merging per-partition sketches in two stages, avoiding a single-task bottleneck."""
    return F.spark_partition_id() % MERGE_GROUPS


def monthly_sketches(observations: DataFrame) -> DataFrame:
    """Return the observation count and HyperLogLog sketches of rows, columns and cells per UTC month received."""
    keys = dict(
        zip(COUNTED, (F.col("row_id"), F.col("col_id"), F.xxhash64("row_id", "col_id")))
    )
    partial_sketches = observations.groupBy(
        utc_month("received_at").alias("month_start"), _merge_group()
    ).agg(
        F.count("*").alias("n_obs"),
        *(F.hll_sketch_agg(key, SKETCH_BITS).alias(name) for name, key in keys.items()),
    )
    return partial_sketches.groupBy("month_start").agg(
        F.sum("n_obs").alias("n_obs"),
        *(F.hll_union_agg(name).alias(name) for name in COUNTED),
    )


def refresh_sketches(observations: DataFrame, folder: str) -> DataFrame:
    """Incrementally refresh and return the ``monthly_sketches`` stored in ``folder``.

    The latest stored month is recomputed because it may have been incomplete. Earlier ratings are not reread.
    """
    versions = Versions(observations.sparkSession, folder)
    sketches = monthly_sketches(observations)
    if latest_path := versions.latest():
        stored = observations.sparkSession.read.schema(sketches.schema).parquet(
            latest_path
        )
        if latest_month := stored.agg(F.max("month_start")).collect()[0][0]:
            recent = monthly_sketches(
                observations.filter(is_on_or_after_utc_day("received_at", latest_month))
            )
            sketches = stored.filter(F.col("month_start") < latest_month).unionByName(
                recent
            )
    with versions.writing() as staged_version:
        return write_table(sketches, staged_version.path)


def matrix_growth(sketches: DataFrame) -> DataFrame:
    """Compute running totals by month using only the output of ``monthly_sketches``."""
    # A single window partition is safe here: it holds only one small row per calendar month.
    cumulative_window = Window.partitionBy(F.isnull("month_start")).orderBy(
        "month_start"
    )
    return sketches.select(
        "month_start",
        F.sum("n_obs").over(cumulative_window).alias("n_obs"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"est_{name}"
            )
            for name in COUNTED
        ),
    )


def residual_quantiles(
    observations: DataFrame,
    model: Model,
    quantiles: Mapping[str, float],
    relative_error: float = 0.001,
) -> DataFrame:
    """Return the observation count and named approximate quantiles of the absolute residual per ``col_id``."""
    estimates = F.percentile_approx(
        F.abs("residual"), list(quantiles.values()), math.ceil(1 / relative_error)
    )
    col_stats = (
        predict(observations, model)
        .groupBy("col_id")
        .agg(F.count("*").alias("n_obs"), estimates.alias("estimates"))
    )
    return col_stats.select(
        "col_id",
        "n_obs",
        *(F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)),
    )


def heavy_hitter_ids(observations: DataFrame, support: float) -> DataFrame:
    """Return ``(side, id, est_degree, n_obs)`` for all ids with relative frequency of at least ``support``.

    Ids below ``support / 2`` are never returned. One pass builds a frequent-items sketch per side. With
    ``16 / support`` counters its error is below ``support / 4``, so a ``0.75 * support`` threshold meets both bounds.
    """
    num_counters = math.ceil(16 / support)
    sketch = F.expr(f"approx_top_k_accumulate(id, {num_counters})").alias("sketch")
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {math.ceil(2 / support)})"
    )
    partial_sketches = (
        explode_sides(observations)
        .groupBy("side", _merge_group())
        .agg(sketch, F.count("*").alias("n_obs"))
    )
    top_k_by_side = partial_sketches.groupBy("side").agg(
        top_k.alias("top"), F.sum("n_obs").alias("n_obs")
    )
    candidates = top_k_by_side.selectExpr(
        "side", "inline(top) AS (id, est_degree)", "n_obs"
    )
    return candidates.filter(F.col("est_degree") >= 0.75 * support * F.col("n_obs"))


def draw_sample(
    rows: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> tuple[DataFrame, int]:
    """Return a Bernoulli sample and the input row count. Sampling hashes ``keys``, which must be unique per row.

    Uses one scan and no shuffle. The sample does not depend on how the input is partitioned.
    """
    metrics = Observation()
    instrumented = rows.observe(metrics, F.count("*").alias("rows"))
    return (
        materialize(instrumented.filter(uniform(seed, *keys) < fraction)),
        metrics.get["rows"],
    )


def estimate_loss(sample: DataFrame, model: Model) -> DataFrame:
    """Estimate the MSE as ``(n_sample, est_mse, std_error)``. The same sample can be reused across epochs."""
    return predict(sample, model).selectExpr(
        "count(*) AS n_sample",
        "if(count(*) >= 2, avg(residual * residual), NULL) AS est_mse",
        "if(count(*) >= 2, stddev_samp(residual * residual) / sqrt(count(*)), NULL) AS std_error",
    )
