"""Check that a block that fits in one task is trained in one round, even when packed into multiple chunks."""

import numpy as np
import pytest

from factorframe.model import explode_factors
from factorframe.training import packing
from factorframe.training.grid import TrainingGrid
from factorframe.training.settings import Settings
from factorframe.training.sgd import factorize
from tests.support import serial
from tests.support.frames import create_ratings_df, inject_failure_at_call
from tests.support.tables import assert_same_rows

SETTINGS = Settings(rank=2, num_blocks=2, epochs=1)


def generate_sparse_ratings(n_ratings: int, n_ids: int) -> list[tuple]:
    rng = np.random.default_rng(0)
    return [
        (row, col, rng.uniform(1, 5))
        for row, col in rng.integers(0, n_ids, (n_ratings, 2)).tolist()
    ]


@pytest.mark.parametrize(
    ("n_ids", "n_turns"), [(40, 2), (4000, 4)], ids=["few_vectors", "too_many_vectors"]
)
def test_block_is_split_only_when_it_exceeds_vector_limit(
    spark, monkeypatch, n_ids, n_turns
):
    monkeypatch.setattr("factorframe.training.grid.VALUES_PER_TILE", 2000)
    ratings = generate_sparse_ratings(600, n_ids)
    tile_calls = inject_failure_at_call(monkeypatch, TrainingGrid, "_tiles", 0)
    fit = factorize(create_ratings_df(spark, ratings), SETTINGS, order=["rating_id"])
    expected = serial.train(serial.initialize_model(ratings, 2), ratings, SETTINGS)
    assert_same_rows(explode_factors(fit.model.vectors()), serial.values(expected))
    assert len(tile_calls) == n_turns


def test_chunking_preserves_update_order_and_step_numbers(spark, monkeypatch):
    monkeypatch.setattr(packing, "VISITS_PER_PIECE", 64)
    ratings = [(3, 4, 2.5)] * 150 + generate_sparse_ratings(1500, 60)
    ratings_df = create_ratings_df(spark, ratings).repartition(3)
    ratings_df = ratings_df.selectExpr(
        "if(rating_id < 150, NULL, rating_id) AS place", "row_id", "col_id", "rating"
    )
    fit = factorize(ratings_df, SETTINGS, order=["place"])
    expected = serial.train(serial.initialize_model(ratings, 2), ratings, SETTINGS)
    assert_same_rows(explode_factors(fit.model.vectors()), serial.values(expected))


def test_chunk_size_is_bounded_with_duplicate_sort_keys(spark, monkeypatch):
    monkeypatch.setattr(packing, "VISITS_PER_PIECE", 640)
    skewed_df = spark.range(0, 16_000, numPartitions=8).selectExpr(
        "0 AS turn", "0 AS task", "if(id % 2 = 0, 7, id) AS at"
    )
    chunk_sizes = (
        packing._assign_pieces(skewed_df, ["at"], 16_000)
        .groupBy("piece", "share")
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in chunk_sizes) == 16_000
        and max(row["count"] for row in chunk_sizes) < 1280
    )
