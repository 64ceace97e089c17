"""Tests that tracking loss during training adds little shuffle overhead."""

from dataclasses import replace

import pytest

from factorframe.jobs import training
from factorframe.operators import scoring
from factorframe.operators.scoring import measure_fit
from factorframe.streaming.learning import MonthlyTrainer
from factorframe.training.settings import Settings
from factorframe.training.sgd import factorize, training_grid
from tests.support import serial
from tests.support.frames import (
    generate_random_model,
    generate_random_ratings,
    create_ratings_df,
    inject_failure_at_call,
)
from tests.support.made_up import SMALL_RATINGS
from tests.support.tables import assert_same_rows
from tests.support.traffic import traffic

MODEL_BYTES = 80 * (5000 + 1000)


@pytest.fixture
def drawn(spark, large_table_plans):
    return generate_random_ratings(spark, 60_000, 5000, 1000), generate_random_model(
        spark, 5000, 1000
    )


def test_loss_tracking_with_two_blocks_avoids_extra_model_shuffle(spark, drawn):
    with training_grid(drawn[0], Settings(), []) as grid:
        state = grid.train(
            grid.start(Settings(), track_loss=True),
            Settings(),
            range(1),
            track_loss=True,
        )
        with traffic(spark) as io_metrics:
            grid.train(state, Settings(), range(1, 2), track_loss=True)
    assert io_metrics.shuffled < 2.5 * MODEL_BYTES


def test_partial_losses_sum_correctly_across_checkpoints_and_restarts(spark, tmp_path):
    ratings_df = create_ratings_df(spark, SMALL_RATINGS)
    settings = Settings(rank=2, epochs=4)
    options = {
        "order": ["rating_id"],
        "track_loss": True,
        "progress_dir": str(tmp_path),
        "save_every": 1,
    }
    factorize(ratings_df, replace(settings, epochs=2), **options)
    initial_model = serial.initialize_model(SMALL_RATINGS, 2)
    models = (
        serial.train(initial_model, SMALL_RATINGS, replace(settings, epochs=epochs))
        for epochs in range(1, 5)
    )
    expected = enumerate(serial.loss(model, SMALL_RATINGS) for model in models)
    assert_same_rows(
        factorize(ratings_df, settings, **options).history.drop("rmse"), expected
    )


def test_monthly_trainer_scores_without_vector_joins(
    spark, drawn, tmp_path, monkeypatch
):
    (ratings_df, initial_model), join_calls = drawn, inject_failure_at_call(
        monkeypatch, scoring, "with_vectors", 0
    )
    trainer = MonthlyTrainer(spark, str(tmp_path), initial_model, Settings())
    trainer.process(
        ratings_df.selectExpr("*", "timestamp_seconds(rating_id) AS received_at"), 0
    )
    trainer.publish_open_month()
    assert not join_calls
    expected_rmses = [
        measure_fit(ratings_df, model).rmse
        for model in (initial_model, trainer.model())
    ]
    assert_same_rows(trainer.result().drop("month_start"), [(60_000, *expected_rmses)])


def test_resumed_training_scores_snapshots_without_vector_joins(
    spark, awkward, monkeypatch
):
    join_calls = inject_failure_at_call(monkeypatch, scoring, "with_vectors", 0)
    assert (
        training.resume_training_from_snapshots(spark, awkward.path, epochs=1)
        .first()
        .rmse
        > 0
    )
    assert not join_calls
