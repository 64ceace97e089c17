"""Tests that online updates shuffle ratings without attaching their factor vectors."""

from factorframe.plans.workspace import materialize
from factorframe.training.online import step_rows
from factorframe.training.settings import Settings
from tests.support.frames import generate_random_model, generate_random_ratings
from tests.support.traffic import traffic


def test_vectors_are_not_shuffled_per_rating(spark, large_table_plans):
    ratings_df = generate_random_ratings(spark, 40_000, 1000, 500)
    model = generate_random_model(spark, 1000, 500)
    row_factors_df = model.keyed("w").selectExpr("*", "0L AS n_steps")
    with traffic(spark) as io_metrics:
        updated_df = materialize(
            step_rows(ratings_df, row_factors_df, model.h, Settings(), ["rating_id"])
        )
    assert sum(row.n_steps for row in updated_df.collect()) == 40_000
    assert io_metrics.shuffled < 40 * 40_000
