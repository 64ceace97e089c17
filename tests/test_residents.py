"""Tests that training on many unsplit blocks keeps row vectors task-local without changing the results."""

import pytest

from factorframe.model import explode_factors
from factorframe.training.settings import Diverged, Settings
from factorframe.training.sgd import factorize, training_grid
from tests.support import serial
from tests.support.frames import generate_random_model, generate_random_ratings
from tests.support.tables import as_tuples, assert_same_rows
from tests.support.traffic import traffic


@pytest.fixture(autouse=True)
def any_model_is_large(monkeypatch):
    monkeypatch.setattr(
        "factorframe.training.grid.ROW_BYTES_WORTH_STAYING", 0, raising=False
    )


@pytest.mark.parametrize("tile_size", [None, 1000], ids=["squares", "single_blocks"])
def test_row_vectors_are_shuffled_once_per_epoch(spark, tile_size):
    settings = Settings(num_blocks=8)
    num_cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    with training_grid(
        generate_random_ratings(spark, 50_000, 5000, 1000),
        settings,
        ["rating_id"],
        tile_size=tile_size,
    ) as grid:
        state = grid.train(
            grid.start(settings, generate_random_model(spark, 5000, 1000)),
            settings,
            range(1),
        )
        with traffic(spark) as metrics:
            grid.train(state, settings, range(1, 2))
    assert metrics.shuffled < 2.5 * 80 * (5000 + 1000)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= num_cached_before


def test_factors_and_losses_match_serial_training_with_empty_blocks(spark):
    ratings_df = generate_random_ratings(spark, 200, 100, 50).filter(
        "row_id div 20 != 2 AND row_id div 20 + col_id div 10 != 4"
    )
    ratings = as_tuples(ratings_df.drop("rating_id"))
    settings = Settings(rank=2, num_blocks=5, epochs=2)
    fit = factorize(ratings_df, settings, order=["rating_id"], track_loss=True)
    first_epoch_model = serial.run_epoch(
        serial.initialize_model(ratings, 2), ratings, settings, 0
    )
    second_epoch_model = serial.run_epoch(first_epoch_model, ratings, settings, 1)
    assert_same_rows(
        explode_factors(fit.model.vectors()), serial.values(second_epoch_model)
    )
    assert_same_rows(
        fit.history.drop("rmse"),
        enumerate(
            serial.loss(model, ratings)
            for model in (first_epoch_model, second_epoch_model)
        ),
    )


def test_divergence_raises_and_releases_cached_data(spark):
    num_cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    with pytest.raises(Diverged):
        factorize(
            generate_random_ratings(spark, 500, 10, 10),
            Settings(rank=2, num_blocks=5, epochs=1, step_size=1e6),
        )
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= num_cached_before
