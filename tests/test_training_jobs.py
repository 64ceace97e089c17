"""Check that the training jobs match serial reference implementations of the same algorithms."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from factorframe.jobs import factors, inputs_sql, streams, training
from factorframe.model import Model, explode_factors
from factorframe.sources.registry import ModelRegistry
from factorframe.training.settings import Settings
from tests.support import serial
from tests.support.tables import Tables, as_tuples, assert_same_rows

HOLDOUT_PREDICATE = "(row_id + col_id) % 5 = 0"
MONTH_EXPR = f"date_trunc('month', {inputs_sql.utc_day('received_at')})::DATE"


@cache
def standard_run(tables):
    """Train serially with the standard settings and return the final model and per-epoch losses."""
    model = serial.initialize_model(tables.listed, 10)
    losses = []
    for epoch in range(30):
        model = serial.run_epoch(
            model, tables.listed, Settings(10, 2, 30, 0.6, 0.1), epoch
        )
        losses.append(serial.loss(model, tables.listed))
    return model, losses


def get_matrix_shape(ratings):
    return [max(cell[axis] for cell in ratings) + 1 for axis in (0, 1)]


def load_saved_values(spark, model_dir):
    return explode_factors(Model.load(spark, str(model_dir), 10).vectors())


def test_train_and_export(spark, tables):
    zero_vectors = {
        (side, i): np.zeros(10)
        for side, size in zip("wh", get_matrix_shape(tables.listed))
        for i in range(size)
    }
    expected = zero_vectors | serial.round_to_export_precision(standard_run(tables)[0])
    assert_same_rows(
        training.train_and_export(spark, tables.path), serial.values(expected)
    )


def test_train_with_history(spark, tables, tmp_path):
    _, losses = standard_run(tables)
    expected = [
        (epoch, loss, math.sqrt(loss / len(tables.listed)))
        for epoch, loss in enumerate(losses)
    ]
    assert_same_rows(
        training.train_with_history(spark, tables.path, str(tmp_path)), expected
    )
    (csv_path,) = tmp_path.glob("history/*/rmse/*.csv")
    assert [line.split(",")[0] for line in csv_path.read_text().splitlines()] == [
        "epoch",
        *map(str, range(30)),
    ]


def test_train_and_validate(spark, tables):
    mse = serial.compute_summed_mse(
        serial.round_to_export_precision(standard_run(tables)[0]), tables.listed
    )
    expected = [(len(tables.listed), *get_matrix_shape(tables.listed), mse)]
    assert_same_rows(training.train_and_validate(spark, tables.path), expected)


def test_train_unpenalized_and_score(spark, tables):
    ratings = tables.listed
    model = serial.round_to_export_precision(
        serial.train(
            serial.initialize_model(ratings, 20), ratings, Settings(20, 3, 15, 0.5, 0.0)
        )
    )
    expected = [
        (
            len(ratings),
            serial.compute_summed_mse(model, ratings),
            serial.rmse(model, ratings),
        )
    ]
    assert_same_rows(training.train_unpenalized_and_score(spark, tables.path), expected)


def test_resume_training_from_snapshots(spark, tables):
    snapshot = tables.rows(
        f"WITH {inputs_sql.SNAPSHOT_VALUES} SELECT epoch, side, id, factor, coalesce(value, 0) FROM snapshot_values"
        " WHERE prefix = 'run7_' QUALIFY epoch = max(epoch) OVER ()"
    )
    rank = max(factor for _, side, _, factor, _ in snapshot if side == "h") + 1
    model = {}
    for _, side, vector_id, factor, value in snapshot:
        model.setdefault((side, vector_id), np.zeros(rank))[factor : factor + 1] = value
    expected = []
    for epoch in range(snapshot[0][0] + 1, snapshot[0][0] + 4):
        model = serial.round_to_export_precision(
            serial.run_epoch(model, tables.listed, Settings(rank, 3), epoch)
        )
        expected.append((epoch, serial.rmse(model, tables.listed)))
    assert_same_rows(
        training.resume_training_from_snapshots(spark, tables.path), expected
    )


def test_sgd_stratum_pass(spark, tables):
    ratings = tables.observed()
    blocks = {
        key: block_ratings
        for key, block_ratings in serial.group_by_block(ratings, 3).items()
        if key[0] == 1
    }
    model = serial.run_epoch(tables.stored, ratings, Settings(num_blocks=3), 0, blocks)
    updated_vectors = serial.restrict_to_observed(
        model, [cell for block_ratings in blocks.values() for cell in block_ratings]
    )
    assert_same_rows(
        training.sgd_stratum_pass(spark, tables.path), serial.values(updated_vectors)
    )


def test_factorize_ratings(spark, awkward):
    ratings = awkward.observed()
    model = serial.train(
        serial.initialize_model(ratings, 10), ratings, Settings(10, 2, 30, 0.6, 0.1)
    )
    assert_same_rows(
        training.factorize_ratings(spark, awkward.path), serial.values(model)
    )


def test_factorize_warm_start(spark, tables, tmp_path):
    ratings = tables.observed()
    model = serial.train(tables.stored, ratings, Settings(num_blocks=8, epochs=2))
    result_df = training.factorize_warm_start(spark, tables.path, str(tmp_path))
    assert_same_rows(
        result_df, serial.values(serial.restrict_to_observed(model, ratings))
    )
    assert_same_rows(
        explode_factors(ModelRegistry(spark, str(tmp_path)).live().vectors()),
        serial.values(model),
    )


def test_train_with_early_stop(spark, tables, tmp_path):
    train = tables.observed(where=f"NOT {HOLDOUT_PREDICATE}")
    validation = tables.observed(where=HOLDOUT_PREDICATE)
    models = [tables.stored]
    validation_rmses = [serial.rmse(tables.stored, validation)]
    while (
        len(models) == 1
        or validation_rmses[-1] < 0.99 * validation_rmses[-2]
        and len(models) <= 30
    ):
        models.append(serial.run_epoch(models[-1], train, Settings(), len(models) - 1))
        validation_rmses.append(serial.rmse(models[-1], validation))
    expected = [
        (epoch, serial.rmse(model, train), validation_rmses[epoch + 1])
        for epoch, model in enumerate(models[1:])
    ]
    assert_same_rows(
        training.train_with_early_stop(spark, tables.path, str(tmp_path)), expected
    )
    assert_same_rows(
        load_saved_values(spark, tmp_path),
        serial.values(models[1 + int(np.argmin(validation_rmses[1:]))]),
    )


def test_train_adaptive_step(spark, tables):
    ratings = tables.observed()
    model = tables.stored
    step_size = 0.05
    expected = []
    previous_loss = serial.loss(model, ratings)
    for epoch in range(8):
        model = serial.run_epoch(model, ratings, Settings(step_size=step_size), epoch)
        expected.append((epoch, step_size, serial.loss(model, ratings)))
        step_size = step_size * (1.05 if expected[-1][2] < previous_loss else 0.5)
        previous_loss = expected[-1][2]
    assert_same_rows(training.train_adaptive_step(spark, tables.path), expected)


def test_train_nonnegative(spark, tables):
    ratings = tables.observed()
    initial_model = {
        key: abs(vector)
        for key, vector in serial.restrict_to_observed(tables.stored, ratings).items()
    }
    model = serial.train(
        initial_model, ratings, Settings(num_blocks=4, epochs=3, nonnegative=True)
    )
    assert_same_rows(
        training.train_nonnegative(spark, tables.path), serial.values(model)
    )


def test_train_shuffled_blocks_matches_rmse_of_independent_shuffle(spark, sample):
    ratings = sample.observed()
    model = sample.stored
    rng = random.Random(1)
    block_by_key = {key: rng.randrange(4) for key in serial.degrees(ratings)}
    for epoch in range(3):
        blocks = defaultdict(list)
        for row, col, rating in rng.sample(ratings, len(ratings)):
            blocks[
                (block_by_key["w", row] - block_by_key["h", col]) % 4,
                block_by_key["w", row],
            ].append((row, col, rating))
        model = serial.run_epoch(model, ratings, Settings(num_blocks=4), epoch, blocks)
    trained_model = defaultdict(lambda: np.full(10, np.nan))
    for side, vector_id, factor, value in as_tuples(
        training.train_shuffled_blocks(spark, sample.path)
    ):
        trained_model[side, vector_id][factor] = value
    assert trained_model.keys() == block_by_key.keys()
    tolerance = 0.08 if len(ratings) < 30_000 else 0.03
    assert serial.rmse(trained_model, ratings) == pytest.approx(
        serial.rmse(model, ratings), rel=tolerance
    )


def test_train_balanced_blocks(spark, tables, tmp_path):
    ratings = tables.observed()
    block_by_key = {}
    blocks = defaultdict(list)
    cumulative_degree = Counter()
    for (side, vector_id), degree in sorted(serial.degrees(ratings).items()):
        block_by_key[side, vector_id] = 32 * cumulative_degree[side] // len(ratings)
        cumulative_degree[side] += degree
    for row, col, rating in ratings:
        blocks[
            (block_by_key["w", row] - block_by_key["h", col]) % 32,
            block_by_key["w", row],
        ].append((row, col, rating))
    model = serial.restrict_to_observed(tables.stored, ratings)
    for epoch in range(2):
        model = serial.run_epoch(model, ratings, Settings(num_blocks=32), epoch, blocks)
    expected = [
        (side, i, factor, block_by_key[side, i], value)
        for side, i, factor, value in serial.values(model)
    ]
    assert_same_rows(
        training.train_balanced_blocks(spark, tables.path, str(tmp_path)), expected
    )
    assert [spark.read.text(f"{tmp_path}/{side}.csv").count() for side in "wh"] == [
        get_matrix_shape(ratings)[0],
        10,
    ]


@np.errstate(all="ignore")
def test_parameter_sweep(spark, tables):
    ratings, expected = tables.observed(), []
    for config_id, *params in tables.rows("SELECT * FROM train_configs"):
        if (
            any(value is None or not 0 <= value < math.inf for value in params)
            or 0 in params[:2]
        ):
            expected.append((config_id, "invalid", None))
            continue
        rmse = serial.rmse(
            serial.train(
                serial.initialize_model(ratings, params[0]), ratings, Settings(*params)
            ),
            ratings,
        )
        expected.append(
            (config_id, "ok", rmse)
            if math.isfinite(rmse)
            else (config_id, "diverged", None)
        )
    assert {status for _, status, _ in expected} == {"ok", "invalid", "diverged"}
    assert_same_rows(training.parameter_sweep(spark, tables.path), expected)


def test_cross_validate_penalty(spark, tables):
    scores = []
    for fold in range(3):
        train, test = (
            tables.observed(where=f"(row_id + col_id) % 3 {op} {fold}")
            for op in ("<>", "=")
        )
        for penalty in (0.0, 0.1, 1.0):
            model = serial.train(
                tables.stored, train, Settings(epochs=2, penalty=penalty)
            )
            scores.append((penalty, fold, len(test), serial.rmse(model, test)))
    best_penalty = min(
        (0.0, 0.1, 1.0),
        key=lambda penalty: sum(score[3] for score in scores if score[0] == penalty),
    )
    expected = [(*score, score[0] == best_penalty) for score in scores]
    assert_same_rows(training.cross_validate_penalty(spark, tables.path), expected)


def test_adaptive_search_respects_epoch_budget_and_publishes_best_trial(
    spark, tables, tmp_path
):
    trials = training.adaptive_parameter_search(
        spark, tables.path, str(tmp_path), epoch_budget=30
    ).collect()
    (best_trial,) = [trial for trial in trials if trial.status == "best"]
    assert sum(trial.epochs_run for trial in trials) <= 30
    ranked_trials = sorted(
        (trial for trial in trials if trial.status != "diverged"),
        key=lambda trial: trial.valid_rmse,
    )
    assert best_trial == ranked_trials[0]
    assert ranked_trials[-1].epochs_run < max(
        trial.epochs_run for trial in trials
    ), "the weakest run must end early"
    train = tables.observed(where=f"NOT {HOLDOUT_PREDICATE}")
    validation = tables.observed(where=HOLDOUT_PREDICATE)
    settings = Settings(
        best_trial["rank"],
        best_trial.num_blocks,
        best_trial.epochs_run,
        best_trial.beta,
        best_trial.penalty,
    )
    model = serial.train(serial.initialize_model(train, settings.rank), train, settings)
    assert best_trial.valid_rmse == pytest.approx(serial.rmse(model, validation))
    assert_same_rows(
        explode_factors(ModelRegistry(spark, str(tmp_path)).live().vectors()),
        serial.values(model),
        1e-7,
    )


def test_alternating_least_squares(spark, tables):
    ratings, model = tables.observed(), tables.stored
    for side in "wh" * 3:
        model = model | serial.solve_least_squares(model, ratings, side)
    expected = serial.values(serial.restrict_to_observed(model, ratings))
    assert_same_rows(
        training.alternating_least_squares(spark, tables.path), expected, 1e-7
    )


def test_fold_in_new_ids(spark, tables, tmp_path):
    ratings = tables.observed()
    stored_model = tables.stored
    fitted_vectors = serial.solve_least_squares(
        stored_model, ratings, "w"
    ) | serial.solve_least_squares(stored_model, ratings, "h")
    new_vectors = {
        key: vector for key, vector in fitted_vectors.items() if key not in stored_model
    }
    rating_counts = Counter(
        ("w", row) for row, col, _ in ratings if ("h", col) in stored_model
    )
    rating_counts.update(
        ("h", col) for row, col, _ in ratings if ("w", row) in stored_model
    )
    expected = [(*row, rating_counts[row[:2]]) for row in serial.values(new_vectors)]
    assert_same_rows(
        factors.fold_in_new_ids(spark, tables.path, str(tmp_path)), expected
    )
    assert_same_rows(
        load_saved_values(spark, tmp_path), serial.values(stored_model | new_vectors)
    )


def test_factorize_implicit_feedback_matches_dense_solution(spark, tables):
    events = tables.observed("events")
    row_ids, row_indices = np.unique([row for row, _, _ in events], return_inverse=True)
    col_ids, col_indices = np.unique([col for _, col, _ in events], return_inverse=True)
    counts = np.zeros((len(row_ids), len(col_ids)), np.int32)
    np.add.at(counts, (row_indices, col_indices), 1)

    def solve_factors(counts, fixed_factors):
        weighted_terms = ((fixed_factors.T * (1 + 10 * n), n > 0) for n in counts)
        return np.array(
            [
                np.linalg.solve(
                    weighted @ fixed_factors + 0.1 * np.eye(10), weighted @ preferences
                )
                for weighted, preferences in weighted_terms
            ]
        )

    h = np.array(
        [tables.stored.get(("h", col), np.zeros(10)) for col in col_ids.tolist()]
    )
    for _ in range(3):
        w = solve_factors(counts, h)
        h = solve_factors(counts.T, w)
    model = {("w", row): vector for row, vector in zip(row_ids.tolist(), w)}
    model |= {("h", col): vector for col, vector in zip(col_ids.tolist(), h)}
    assert_same_rows(
        training.factorize_implicit_feedback(spark, tables.path),
        serial.values(model),
        1e-7,
    )


def test_fit_bias_baseline(spark, tables):
    row_ids, col_ids, ratings = map(np.array, zip(*tables.observed()))
    mean = ratings.mean()
    row_bias = np.zeros(row_ids.max() + 1)
    for _ in range(10):
        col_bias = np.bincount(col_ids, ratings - mean - row_bias[row_ids]) / (
            np.bincount(col_ids) + 5
        )
        row_bias = np.bincount(row_ids, ratings - mean - col_bias[col_ids]) / (
            np.bincount(row_ids) + 5
        )
    bias = {"w": row_bias, "h": col_bias}
    expected = [
        (side, i, n, bias[side][i], mean)
        for (side, i), n in serial.degrees(tables.observed()).items()
    ]
    assert_same_rows(training.fit_bias_baseline(spark, tables.path), expected)


def test_biased_factorization_beats_mean_baseline_on_holdout(spark, sample):
    result = training.biased_factorization_holdout(spark, sample.path).toArrow()
    holdout_query = f"WITH {inputs_sql.EVENTS} SELECT rating_id, row_id, col_id, rating FROM events WHERE {HOLDOUT_PREDICATE}"
    assert_same_rows(result.drop_columns("prediction"), sample.arrow(holdout_query))
    ratings = result["rating"].to_numpy()
    predictions = result["prediction"].to_numpy()
    mean = np.mean(
        [
            rating
            for _, _, rating in sample.observed("events", f"NOT {HOLDOUT_PREDICATE}")
        ]
    )
    assert np.linalg.norm(ratings - predictions) <= 0.82 * np.linalg.norm(
        ratings - mean
    )


def test_backtest_beats_historical_mean_baseline(spark, sample):
    result = training.temporal_backtest(spark, sample.path).toArrow()
    expected = sample.arrow(
        f"WITH {inputs_sql.EVENTS} SELECT rating_id, {MONTH_EXPR} AS month_start, rating, avg(rating) OVER"
        " (ORDER BY month_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS prediction"
        " FROM events QUALIFY prediction IS NOT NULL"
    )
    assert_same_rows(
        result.drop_columns("prediction"), expected.drop_columns("prediction")
    )
    model_error, baseline_error = (
        np.linalg.norm(t["rating"].to_numpy() - t["prediction"].to_numpy())
        for t in (result, expected)
    )
    assert model_error <= 0.88 * baseline_error


@pytest.mark.parametrize(
    ("job", "unseen"),
    [
        (training.biased_factorization_holdout, HOLDOUT_PREDICATE),
        (training.temporal_backtest, f"{MONTH_EXPR} = '2024-03-01'"),
    ],
    ids=["holdout", "backtest"],
)
def test_predictions_have_no_target_leakage(spark, awkward, tmp_path, job, unseen):
    perturbed_ratings = awkward.rows(
        f"SELECT * REPLACE (if({unseen}, 40 - rating, rating) AS rating) FROM ratings"
    )
    original_df, perturbed_df = (
        job(spark, tables.path).select("rating_id", "prediction")
        for tables in (awkward, Tables.write(tmp_path, {"ratings": perturbed_ratings}))
    )
    assert_same_rows(perturbed_df, original_df, 1e-7)


def test_stream_online_row_steps(spark, tables):
    row_vectors, step_counts = {}, Counter()
    for row, col, rating in tables.observed("events", order="received_at, rating_id"):
        w, h = row_vectors.get(
            row, tables.stored.get(("w", row), np.zeros(10))
        ), tables.stored.get(("h", col), np.zeros(10))
        row_vectors[row] = w + 2 * (100 + step_counts[row]) ** -0.6 * (
            (rating - w @ h) * h - 0.1 * w / (step_counts[row] + 1)
        )
        step_counts[row] += 1
    expected = [
        (row, factor, value, step_counts[row])
        for row, w in row_vectors.items()
        for factor, value in enumerate(w)
    ]
    assert_same_rows(streams.stream_online_row_steps(spark, tables.path), expected)


def test_stream_continuous_training(spark, tables):
    model, expected = tables.stored, []
    months = tables.rows(
        f"WITH {inputs_sql.EVENTS} SELECT DISTINCT {MONTH_EXPR} FROM events ORDER BY 1"
    )
    for epoch, (month,) in enumerate(months):
        ratings = tables.observed("events", f"{MONTH_EXPR} = '{month}'")
        previous_model = model
        model = serial.run_epoch(model, ratings, Settings(), epoch)
        expected.append(
            (
                month,
                len(ratings),
                serial.rmse(previous_model, ratings),
                serial.rmse(model, ratings),
            )
        )
    assert_same_rows(streams.stream_continuous_training(spark, tables.path), expected)


@pytest.mark.parametrize(
    "job",
    [
        training.resume_training_from_snapshots,
        training.sgd_stratum_pass,
        training.factorize_warm_start,
        training.train_nonnegative,
        training.train_shuffled_blocks,
        training.train_balanced_blocks,
        training.parameter_sweep,
        training.cross_validate_penalty,
        training.alternating_least_squares,
        training.factorize_implicit_feedback,
        training.fit_bias_baseline,
        training.biased_factorization_holdout,
        training.temporal_backtest,
        factors.fold_in_new_ids,
        streams.stream_online_row_steps,
        streams.stream_continuous_training,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty.path).collect() == []
