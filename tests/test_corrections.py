"""Tests for correcting predictions with the residuals of neighboring columns."""

import datetime as dt
from functools import partial

import numpy as np
import pytest

from factorframe.jobs import serving, serving_sql
from factorframe.plans.workspace import materialize
from factorframe.search import corrections
from tests.support.frames import generate_random_ratings
from tests.support.tables import Tables, assert_same_rows
from tests.support.traffic import traffic


def test_corrections_match_sql_on_skewed_data_across_many_tiles(
    spark, tmp_path, monkeypatch, large_table_plans
):
    rng = np.random.default_rng(0)
    now = dt.datetime(2024, 1, 1)
    is_rated = rng.random((150, 200)) < 0.05
    is_rated[:3], is_rated[:, 0] = True, True
    values = (
        (3 + np.outer(rng.normal(size=150), rng.normal(size=200))).round().clip(0, 5)
    )
    ratings = [
        (n, row, col, values[row, col], now, now)
        for n, (row, col) in enumerate(np.argwhere(is_rated).tolist())
    ]
    vectors = [(vector_id, [0.3**0.5] * 10) for vector_id in range(1, 190)]
    tables = Tables.write(
        tmp_path / "data",
        {"ratings": ratings, "row_factors": vectors, "col_factors": vectors},
    )
    monkeypatch.setattr(corrections, "CODES_PER_SHARE", 300)
    monkeypatch.setattr(
        serving, "corrections", partial(corrections.corrections, pairs_per_tile=1_000)
    )
    expected = tables.arrow(serving_sql.CORRECT_WITH_NEIGHBORS)
    assert_same_rows(
        serving.correct_with_neighbors(spark, tables.path, str(tmp_path / "out")),
        expected,
    )
    assert max(expected["n_neighbors"].to_pylist()) == 20

    residuals = (
        expected["rating"].to_numpy() - expected[name].to_numpy()
        for name in ("base_prediction", "prediction")
    )
    rmse_before, rmse_after = spark.read.csv(
        f"{tmp_path}/out/rmse/*", header=True, inferSchema=True
    ).first()
    assert [rmse_before, rmse_after] == pytest.approx(
        [np.sqrt(np.mean(residual**2)) for residual in residuals]
    ) and rmse_after < rmse_before


def test_tile_lists_are_shuffled_once(spark):
    error_expr = (
        "if((row_id + col_id) % 5 > 0, sin(row_id * 1000 + col_id), NULL) AS error"
    )
    cells_df = (
        generate_random_ratings(spark, 60_000, 3000, 20_000)
        .select("row_id", "col_id")
        .distinct()
    )
    cells_df = materialize(cells_df.selectExpr("*", error_expr))
    with traffic(spark) as io_metrics:
        assert corrections.corrections(cells_df).count() < 100
    assert io_metrics.shuffled + io_metrics.written < 120 * 60_000
