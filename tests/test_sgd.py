"""Tests for the SGD trainer: numerical correctness, invariance to execution details, and failure handling."""

import logging
import math
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from factorframe.jobs.inputs import load_observed_ratings
from factorframe.model import explode_factors
from factorframe.operators.blocks import stratify
from factorframe.operators.scoring import cell_errors, squared_loss
from factorframe.plans.workspace import materialize
from factorframe.training.grid import TrainingGrid, state_to_model
from factorframe.training.settings import Diverged, InvalidSettings, Settings
from factorframe.training.sgd import factorize, sgd_pass, training_grid
from factorframe.training.steps import MAX_RUN_LENGTH, apply_sgd_steps, plan_waves
from factorframe.training.stopovers import PartitionedStateStore
from tests.support import serial
from tests.support.frames import (
    Stopped,
    create_model,
    get_plan_nodes,
    create_ratings_df,
    inject_failure_at_call,
)
from tests.support.made_up import SMALL_H, SMALL_RATINGS, SMALL_W
from tests.support.tables import as_tuples, assert_same_rows

SMALL_SETTINGS = Settings(rank=2, num_blocks=3, epochs=1, beta=0.5, penalty=0.1)


@pytest.fixture
def small(spark):
    return create_ratings_df(spark, SMALL_RATINGS), create_model(
        spark, SMALL_W, SMALL_H
    )


def test_strata_match_worked_example(small):
    strata_df = (
        stratify(small[0], 3)
        .orderBy("rating_id")
        .select("row_block", "col_block", "stratum")
    )
    assert as_tuples(strata_df) == [
        (0, 0, 0),
        (0, 1, 2),
        (0, 0, 0),
        (0, 0, 0),
        (1, 0, 1),
        (1, 1, 0),
        (2, 0, 2),
        (2, 1, 1),
    ]


def test_error_metrics_match_worked_example(spark, small):
    assert_same_rows(squared_loss(*small), [(8, 13.5, 1.299038)], 1e-6)
    with_duplicate_df = create_ratings_df(spark, [*SMALL_RATINGS, (0, 0, 2.0)])
    assert_same_rows(
        cell_errors(with_duplicate_df, small[1]), [(9, 8, 1, 2.388889, 2.5)], 1e-6
    )


def test_single_pass_matches_worked_example(small):
    expected = [
        ("w", 0, [0.99, 1.98]),
        ("w", 1, [1.141925, 1.379522]),
        ("w", 3, [1.78, 0.395]),
        ("h", 0, [1.189732, 2.176476]),
        ("h", 1, [0.944863, -0.052889]),
        ("h", 3, [1.786667, 0.943333]),
    ]
    assert_same_rows(
        sgd_pass(*small, SMALL_SETTINGS, epoch=0, stratum=0).vectors(), expected, 1e-6
    )


@pytest.mark.parametrize(
    ("num_blocks", "first_row", "loss"),
    [(3, [0.098794, 1.300585], 49.129649), (1, [0.598055, 1.769251], 7.716202)],
)
def test_single_epoch_matches_worked_example(small, num_blocks, first_row, loss):
    fit = factorize(
        small[0],
        replace(SMALL_SETTINGS, num_blocks=num_blocks),
        start=small[1],
        track_loss=True,
    )
    assert_same_rows(fit.model.w.filter("id = 0"), [(0, first_row)], 1e-6)
    assert_same_rows(fit.history, [(0, loss, math.sqrt(loss / 8))], 1e-6)


@given(
    cells=st.lists(
        st.tuples(st.integers(0, 150), st.sampled_from([0, 0, 0, 0, 1, 2])),
        min_size=1,
        max_size=200,
    ),
    transposed=st.booleans(),
    nonnegative=st.booleans(),
)
@example(
    cells=[(row, 0) for row in range(3 * MAX_RUN_LENGTH)],
    transposed=False,
    nonnegative=False,
)
@example(
    cells=[(0, n % 40) if n % 5 == 0 else (n, n % 2) for n in range(900)],
    transposed=False,
    nonnegative=False,
)
def test_vectorized_updates_match_serial_sgd(cells, transposed, nonnegative):
    ratings = [
        (*cell[:: -1 if transposed else 1], float(position % 5))
        for position, cell in enumerate(cells)
    ]
    settings = Settings(
        rank=3, num_blocks=1, beta=0.8, penalty=2.0, nonnegative=nonnegative
    )
    initial_model = {
        key: 50 * vector for key, vector in serial.initialize_model(ratings, 3).items()
    }
    index_by_key = {key: index for index, key in enumerate(initial_model)}
    plan = plan_waves(
        np.array(
            [
                (index_by_key["w", row], index_by_key["h", col])
                for row, col, _ in ratings
            ]
        )
    )
    vectors = np.array(list(initial_model.values()))
    rating_values = np.array(ratings)[plan["positions"], 2]
    penalties = settings.penalty / np.bincount(plan["pairs"].ravel())
    apply_sgd_steps(
        vectors,
        plan,
        rating_values,
        settings.size_of_step(plan["positions"]),
        penalties,
        nonnegative,
    )
    assert np.allclose(
        vectors,
        list(serial.run_epoch(initial_model, ratings, settings, 0).values()),
        rtol=0,
        atol=1e-12,
    )


def test_hot_key_updates_are_batched_into_max_length_runs():
    plan = plan_waves(np.array([(row, 0) for row in range(1, 10 * MAX_RUN_LENGTH + 1)]))
    assert plan["run_lengths"].tolist() == [MAX_RUN_LENGTH] * 10


def test_independent_hot_keys_are_scheduled_in_same_waves():
    plan = plan_waves(
        np.array([(row, row % 3) for row in range(3, 30 * MAX_RUN_LENGTH + 3)])
    )
    assert (
        len(plan["wave_ends"]) == 10
        and plan["run_lengths"].tolist() == [MAX_RUN_LENGTH] * 30
    )


@pytest.mark.parametrize("tile_size", [60, 400])
def test_matches_serial_training_when_duplicates_span_tiles(
    spark, awkward, large_table_plans, monkeypatch, tile_size
):
    monkeypatch.setattr("factorframe.training.grid.TURNS_PER_LEG", 4)
    monkeypatch.setattr("factorframe.training.stopovers.FOLDERS_PER_LEVEL", 2)
    settings = Settings(rank=3, num_blocks=3, epochs=2, beta=0.7)
    ratings = awkward.observed()
    expected_models = [
        serial.train(
            serial.initialize_model(ratings, 3), ratings, replace(settings, epochs=n)
        )
        for n in (1, 2)
    ]
    repartitioned_df = load_observed_ratings(spark, awkward.path).repartition(5)
    fit = factorize(
        repartitioned_df,
        settings,
        order=["rating_id"],
        track_loss=True,
        tile_size=tile_size,
    )
    assert_same_rows(
        explode_factors(fit.model.vectors()), serial.values(expected_models[-1])
    )
    assert_same_rows(
        fit.history.drop("rmse"),
        enumerate(serial.loss(model, ratings) for model in expected_models),
    )


def test_long_epoch_caches_one_checkpoint_interval_and_writes_only_active_vectors(
    spark, configured, monkeypatch
):
    monkeypatch.setattr("factorframe.training.grid.TURNS_PER_LEG", 2)
    ratings = [(row, 0, 1.0) for row in range(400)] + [
        (row, 400 * (row // 400), 2.0) for row in (400, 800, 1599)
    ]
    settings = Settings(rank=2, num_blocks=4, epochs=1)
    original_write = PartitionedStateStore._file
    written_row_counts = []
    cached_rdd_counts = []

    def record_counts_and_write(store, df, after):
        written_row_counts.append(df.count())
        cached_rdd_counts.append(spark.sparkContext._jsc.getPersistentRDDs().size())
        original_write(store, df, after)

    monkeypatch.setattr(PartitionedStateStore, "_file", record_counts_and_write)
    tile_calls = inject_failure_at_call(monkeypatch, TrainingGrid, "_tiles", 0)
    with configured({"spark.sql.shuffle.partitions": "16"}):
        fit = factorize(create_ratings_df(spark, ratings), settings, tile_size=20)
    expected = serial.train(serial.initialize_model(ratings, 2), ratings, settings)
    assert_same_rows(explode_factors(fit.model.vectors()), serial.values(expected))
    assert (
        len(written_row_counts) == 11
        and written_row_counts[0] == len(expected)
        and max(written_row_counts[1:]) < 50
    )
    assert max(cached_rdd_counts) - cached_rdd_counts[0] == 2
    assert (
        tile_calls[1][2] < tile_calls[0][2]
    ), "a turn in which only the crowded block has a tile takes fewer tasks"


@pytest.mark.parametrize("stratum", [0, 1])
def test_trains_only_selected_stratum_when_block_spans_multiple_tiles(small, stratum):
    with training_grid(
        small[0], SMALL_SETTINGS, [], only_stratum=stratum, tile_size=2
    ) as grid:
        state = grid.train(
            grid.start(SMALL_SETTINGS, small[1]), SMALL_SETTINGS, range(1)
        )
    assert_same_rows(
        state_to_model(state, SMALL_SETTINGS.rank).vectors(),
        sgd_pass(*small, SMALL_SETTINGS, 0, stratum).vectors(),
    )


def test_epoch_loss_is_logged_during_training(small, caplog):
    log_counts = []
    with caplog.at_level(logging.INFO, "factorframe"):
        options = {
            "track_loss": True,
            "save_every": 1,
            "on_save": lambda *_: log_counts.append(len(caplog.records)),
        }
        history_df = factorize(
            small[0], replace(SMALL_SETTINGS, epochs=3), **options
        ).history
    assert log_counts == [0, 1, 2] and [
        record.args for record in caplog.records
    ] == as_tuples(history_df)


@pytest.mark.parametrize(
    "settings",
    [Settings(1, 7, 2), Settings(2, 2, 0)],
    ids=["empty_blocks", "no_epochs"],
)
def test_factorize_returns_all_vectors(spark, settings):
    ratings = [*SMALL_RATINGS, (2**62, 1, 3.0)]
    fit = factorize(create_ratings_df(spark, ratings), settings)
    expected = serial.train(
        serial.initialize_model(ratings, settings.rank), ratings, settings
    )
    assert_same_rows(explode_factors(fit.model.vectors()), serial.values(expected))


def test_recovers_planted_low_rank_matrix(spark):
    cells = np.random.default_rng(0).integers(0, 40, (2000, 2)).tolist()
    ratings = [(row, col, 1.0 + (row % 3) * (col % 3)) for row, col in cells]
    fit = factorize(
        create_ratings_df(spark, ratings),
        Settings(4, 2, 6, 0.4, 0.01),
        order=["rating_id"],
        track_loss=True,
    )
    assert fit.history.collect()[-1].rmse < 0.1 * np.std(
        [rating for _, _, rating in ratings]
    )


def test_interrupted_training_resumes_from_last_checkpoint(
    spark, small, tmp_path, monkeypatch
):
    settings = Settings(rank=2, epochs=3)
    options = {"track_loss": True, "progress_dir": str(tmp_path), "save_every": 1}
    uninterrupted = factorize(small[0], settings, track_loss=True)
    train_calls = inject_failure_at_call(monkeypatch, TrainingGrid, "train", 3)
    with pytest.raises(Stopped):
        factorize(small[0], settings, **options)
    resumed = factorize(small[0], settings, **options)
    assert [call[3].start for call in train_calls] == [0, 1, 2, 2]
    assert_same_rows(
        resumed.model.vectors(), uninterrupted.model.vectors(), tolerance=0
    )
    assert_same_rows(resumed.history, uninterrupted.history)
    factorize(small[0].filter("rating_id > 0"), replace(settings, epochs=1), **options)
    assert (
        train_calls[-1][3].start == 0
    ), "other ratings must not continue from this progress"


def test_training_is_unaffected_by_cache_eviction(spark, small):
    with training_grid(small[0], SMALL_SETTINGS, []) as grid:
        state = grid.train(grid.start(SMALL_SETTINGS), SMALL_SETTINGS, range(1))
        expected_state = grid.train(state, SMALL_SETTINGS, range(1, 2))
        spark.catalog.clearCache()
        assert_same_rows(
            grid.train(state, SMALL_SETTINGS, range(1, 2)), expected_state, tolerance=0
        )


def test_each_sub_epoch_shuffles_vectors_once_without_shuffling_ratings(small):
    plans = []

    def record_plan_and_materialize(state):
        plans.append(get_plan_nodes(state))
        return materialize(state)

    with training_grid(small[0], SMALL_SETTINGS, []) as grid:
        grid.train(
            grid.train(grid.start(SMALL_SETTINGS), SMALL_SETTINGS, range(1)),
            SMALL_SETTINGS,
            range(1, 2),
            record_plan_and_materialize,
        )
    assert sum(node.startswith("Exchange") for node in plans[0]) == 3


def test_divergence_raises_without_committing_checkpoint(spark, tmp_path):
    ratings_df = create_ratings_df(spark, SMALL_RATINGS * 10)
    with pytest.raises(Diverged, match="not finite"):
        factorize(
            ratings_df, Settings(rank=2, epochs=2, beta=0.0), progress_dir=str(tmp_path)
        )
    assert not list(tmp_path.rglob("_COMPLETE"))


def test_warm_start_rejects_rank_mismatch(small):
    with pytest.raises(ValueError, match="rank"):
        factorize(small[0], replace(SMALL_SETTINGS, rank=3), start=small[1])


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("rank", 0),
        ("rank", 2.5),
        ("num_blocks", 0),
        ("epochs", -1),
        ("beta", None),
        ("beta", math.nan),
        ("penalty", -1),
        ("step_size", math.inf),
    ],
)
def test_invalid_setting_raises_with_field_name(name, value):
    with pytest.raises(InvalidSettings, match=name):
        Settings(**{name: value})
