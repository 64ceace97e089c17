"""Tests that grouping many small blocks into a few square tiles matches training the strata sequentially."""

import pytest

from factorframe.model import explode_factors
from factorframe.operators.blocks import stratify_by_table
from factorframe.training import packing
from factorframe.training.grid import TrainingGrid
from factorframe.training.settings import Settings
from factorframe.training.sgd import factorize, training_grid
from tests.support import serial
from tests.support.frames import (
    generate_random_model,
    generate_random_ratings,
    inject_failure_at_call,
)
from tests.support.tables import as_tuples, assert_same_rows
from tests.support.traffic import traffic


@pytest.mark.parametrize(("num_blocks", "n_turns"), [(32, 5), (11, 7)])
def test_tiled_training_matches_serial_in_fewer_rounds(
    spark, monkeypatch, num_blocks, n_turns
):
    monkeypatch.setattr(packing, "VISITS_PER_PIECE", 64)
    ratings_df = generate_random_ratings(spark, 2500, 352, 352)
    settings = Settings(rank=2, num_blocks=num_blocks, epochs=1)
    observed = as_tuples(ratings_df.drop("rating_id"))
    tile_calls = inject_failure_at_call(monkeypatch, TrainingGrid, "_tiles", 0)
    result = factorize(ratings_df, settings, order=["rating_id"])
    expected = serial.train(serial.initialize_model(observed, 2), observed, settings)
    assert_same_rows(explode_factors(result.model.vectors()), serial.values(expected))
    assert len(tile_calls) == n_turns


@pytest.mark.parametrize(
    "block", ["{} div 7 * 2", "{} % 9"], ids=["ranges_with_gaps", "scattered"]
)
def test_stratify_by_table_assigns_blocks_to_every_observation(spark, block):
    ratings_df = generate_random_ratings(spark, 500, 35, 35)
    blocks_df = spark.range(35).selectExpr(
        "explode(array('w', 'h')) AS side", "id", f"{block.format('id')} AS block"
    )
    assignments_df = stratify_by_table(ratings_df, blocks_df, 9).select(
        "rating_id", "row_block", "col_block"
    )
    assert_same_rows(
        assignments_df,
        ratings_df.selectExpr(
            "rating_id", block.format("row_id"), block.format("col_id")
        ),
    )


def test_epoch_with_eight_blocks_shuffles_model_five_times(spark):
    settings = Settings(num_blocks=8)
    with training_grid(
        generate_random_ratings(spark, 50_000, 5000, 1000), settings, ["rating_id"]
    ) as grid:
        state = grid.train(
            grid.start(settings, generate_random_model(spark, 5000, 1000)),
            settings,
            range(1),
        )
        with traffic(spark) as io_metrics:
            grid.train(state, settings, range(1, 2))
    assert io_metrics.shuffled < 6 * 80 * (5000 + 1000)
