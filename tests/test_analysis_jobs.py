"""Tests for jobs with no SQL equivalent, checked against brute-force results or error bounds."""

import re
import shutil
from collections import Counter, defaultdict

import numpy as np
import pytest

from factorframe.jobs import (
    evaluation,
    factors,
    files,
    inputs_sql,
    matrix,
    serving,
    training,
)
from factorframe.jobs.inputs import load_observed_ratings, stored_side
from factorframe.search.explanations import explain
from factorframe.sources.tables import read_table
from tests.support import serial
from tests.support.tables import as_tuples, assert_same_rows


def test_matrix_components(spark, tables):
    assert_same_rows(
        matrix.matrix_components(spark, tables.path),
        serial.find_connected_components(tables.observed()),
    )


def test_dense_core(spark, tables):
    expected = serial.find_k_core(tables.observed(), 10)
    assert expected
    assert_same_rows(matrix.dense_core(spark, tables.path), expected)


def test_model_spectrum(spark, tables):
    (_, w), (_, h) = tables.stored_side("w"), tables.stored_side("h")
    singular_values = np.sqrt(
        np.sort(np.linalg.eigvals(w.T @ w @ (h.T @ h)).real)[::-1]
    )
    expected = [
        (position, value, value**2 / np.square(singular_values).sum())
        for position, value in enumerate(singular_values, 1)
    ]
    assert_same_rows(factors.model_spectrum(spark, tables.path), expected)


def test_leading_singular_values(spark, tables):
    cells = tables.arrow(
        f"WITH {inputs_sql.OBSERVED} SELECT row_id, col_id, avg(rating) - (SELECT avg(rating) FROM observed)"
        " FROM observed GROUP BY row_id, col_id"
    )
    rows, cols, entries = (column.to_numpy() for column in cells.columns)
    dense = np.zeros((rows.max() + 1, cols.max() + 1))
    dense[rows, cols] = entries
    positions, estimates, energy = zip(
        *as_tuples(matrix.leading_singular_values(spark, tables.path))
    )
    assert positions == tuple(range(1, 11))
    assert estimates == pytest.approx(
        np.sqrt(np.linalg.eigvalsh(dense.T @ dense)[:-11:-1]), rel=0.03
    )
    assert energy == pytest.approx([np.square(entries).sum()] * 10)


def lowest_k_means_cost(points, n_clusters):
    def compute_cost(seed):
        centers, labels = (
            np.random.default_rng(seed).permutation(np.unique(points, axis=0))[
                :n_clusters
            ],
            None,
        )
        while True:
            distances = np.square(points[:, None] - centers).sum(axis=2)
            if np.array_equal(labels, labels := distances.argmin(axis=1)):
                return distances.min(axis=1).sum()
            centers = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )

    return min(map(compute_cost, range(10)))


def test_cluster_row_factors(spark, tables, tmp_path):
    ids, points = tables.stored_side("w")
    result = (
        factors.cluster_row_factors(spark, tables.path, str(tmp_path))
        .toArrow()
        .sort_by("row_id")
    )
    row_ids, segments, distances = (column.to_numpy() for column in result.columns)
    assert row_ids.tolist() == ids.tolist()
    assert len(set(segments)) == 8
    assert len(np.unique(np.column_stack([points, segments]), axis=0)) == len(
        np.unique(points, axis=0)
    )
    expected_segments = []
    for segment in set(segments.tolist()):
        is_member = segments == segment
        assert ids[is_member].min() == segment
        centroid = points[is_member].mean(axis=0)
        assert distances[is_member] == pytest.approx(
            np.square(points[is_member] - centroid).sum(axis=1)
        )
        expected_segments.append((segment, int(is_member.sum()), centroid.tolist()))
    assert distances.sum() <= 1.25 * lowest_k_means_cost(points, 8)
    assert_same_rows(spark.read.parquet(str(tmp_path / "segments")), expected_segments)


def test_approx_matrix_growth(spark, tables):
    month = f"date_trunc('month', {inputs_sql.utc_day('received_at')})::DATE"
    expected = tables.rows(
        f"WITH {inputs_sql.OBSERVED} SELECT upto, count(*), count(DISTINCT row_id), count(DISTINCT col_id),"
        f" count(DISTINCT (row_id, col_id)) FROM (SELECT DISTINCT {month} AS upto FROM observed)"
        f" JOIN observed ON {month} <= upto GROUP BY upto ORDER BY upto"
    )
    result = sorted(as_tuples(matrix.approx_matrix_growth(spark, tables.path)))
    assert [row[:2] for row in result] == [row[:2] for row in expected]
    assert [row[2:] for row in result] == [
        pytest.approx(row[2:], rel=0.05, abs=3) for row in expected
    ]


def test_approx_heavy_ids(spark, tables):
    degrees = serial.degrees(tables.observed())
    total = len(tables.observed())
    heavy_hitters = {
        (side, i): rest
        for side, i, *rest in as_tuples(matrix.approx_heavy_ids(spark, tables.path))
    }
    assert {
        key for key, degree in degrees.items() if degree >= 0.002 * total
    } <= heavy_hitters.keys()
    for key, (estimate, n_obs) in heavy_hitters.items():
        assert n_obs == total and degrees[key] >= 0.001 * total >= abs(
            estimate - degrees[key]
        )


def test_approx_residual_quantiles(spark, tables):
    query = "SELECT col_id, list_sort(list(abs(residual))) FROM scored GROUP BY col_id"
    errors = dict(tables.rows(f"WITH {inputs_sql.SCORED} {query}"))
    result = as_tuples(evaluation.approx_residual_quantiles(spark, tables.path))
    assert sorted(row[:2] for row in result) == sorted(
        (col, len(sorted_errors)) for col, sorted_errors in errors.items()
    )
    for col, n, *estimates in result:
        assert estimates == sorted(estimates)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            low, high = np.clip(
                [np.floor((q - 0.005) * n), np.ceil((q + 0.005) * n) + 1], 1, n
            ).astype(int)
            assert (
                errors[col][low - 1] - 1e-12
                <= estimate
                <= errors[col][high - 1] + 1e-12
            )


def test_sampled_loss_estimate(spark, tables):
    ((total, mse, stddev),) = tables.rows(
        f"WITH {inputs_sql.SCORED} SELECT count(*), avg(residual ** 2), stddev_pop(residual ** 2) FROM scored"
    )
    (result,) = evaluation.sampled_loss_estimate(spark, tables.path).collect()
    assert result.n_obs == total
    assert abs(result.n_sample - 0.1 * total) <= 2 * total**0.5
    assert abs(result.est_mse - mse) <= 5 * stddev / result.n_sample**0.5
    assert result.std_error == pytest.approx(stddev / result.n_sample**0.5, rel=0.5)


def group_results_by_row(result_df, *columns):
    results_by_row = defaultdict(list)
    for row_id, *rest in as_tuples(result_df.select("row_id", *columns)):
        results_by_row[row_id].append(rest)
    return results_by_row


def test_approx_recommendations(spark, tables):
    (rows, w), (cols, h) = tables.stored_side("w"), tables.stored_side("h")
    rated_cols = defaultdict(list)
    for row, col, _ in tables.observed():
        rated_cols[row].append(col)
    recs_by_row = group_results_by_row(
        serving.approx_recommendations(spark, tables.path), "place", "col_id", "score"
    )
    hit_counts = Counter()
    for row, vector in zip(rows.tolist(), w):
        exact_scores = np.where(np.isin(cols, rated_cols[row]), -np.inf, h @ vector)
        positions, rec_ids, rec_scores = zip(*sorted(recs_by_row.pop(row)))
        assert positions == tuple(
            range(1, min(10, np.isfinite(exact_scores).sum()) + 1)
        ) and len(set(rec_ids)) == len(rec_ids)
        assert np.allclose(
            rec_scores, exact_scores[np.searchsorted(cols, rec_ids)], rtol=1e-12, atol=0
        )
        assert list(rec_ids) == [
            col for _, col in sorted(zip(np.negative(rec_scores), rec_ids))
        ]
        hit_counts.update(np.array(rec_scores) >= np.sort(exact_scores)[-10])
    assert not recs_by_row and hit_counts[True] >= 0.9 * hit_counts.total()


def test_approx_similar_rows(spark, tables):
    ids, vectors = tables.stored_side("w")
    ids = ids[vectors.any(axis=1)]
    vectors = vectors[vectors.any(axis=1)]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbors_by_row = group_results_by_row(
        serving.approx_similar_rows(spark, tables.path), "neighbor_id", "cosine"
    )
    hit_counts = Counter()
    for row, unit_vector in zip(ids.tolist(), unit_vectors):
        exact_cosines = np.where(ids == row, -np.inf, unit_vectors @ unit_vector)
        neighbor_ids, neighbor_cosines = zip(*neighbors_by_row.pop(row))
        assert len(set(neighbor_ids)) == len(neighbor_ids) == 5
        assert np.allclose(
            neighbor_cosines,
            exact_cosines[np.searchsorted(ids, neighbor_ids)],
            rtol=0,
            atol=1e-12,
        )
        hit_counts.update(
            np.array(neighbor_cosines) >= np.partition(exact_cosines, -5)[-5] - 1e-9
        )
    assert not neighbors_by_row and hit_counts[True] >= 0.9 * hit_counts.total()


def load_saved_models(tables):
    """Return each model file's vectors, keyed by ``(side, id)`` and zero-padded to a common length."""
    vectors_by_file = defaultdict(lambda: defaultdict(lambda: np.zeros(20)))
    for name, side, vector_id, factor, value in tables.rows(
        f"WITH {inputs_sql.FILE_VALUES} FROM file_values"
    ):
        vectors_by_file[side, name][side, vector_id][factor] = value or 0.0
    return vectors_by_file


def test_align_saved_model(spark, tables):
    saved = load_saved_models(tables)
    source_vectors = {
        key: x[:10]
        for key, x in (saved["w", "w.csv"] | saved["h", "h.csv"]).items()
        if x[:10].any()
    }
    anchors = [
        key
        for key in source_vectors
        if key in tables.stored and tables.stored[key].any()
    ]
    x, y = (
        np.array([vectors[key] for key in anchors])
        for vectors in (source_vectors, tables.stored)
    )
    min_squared_error = (
        np.square(x).sum()
        + np.square(y).sum()
        - 2 * np.linalg.svd(x.T @ y, compute_uv=False).sum()
    )
    result = {
        (side, i): rest
        for side, i, *rest in as_tuples(files.align_saved_model(spark, tables.path))
    }
    assert (
        result.keys() == source_vectors.keys()
        and [key for key in source_vectors if result[key][1] is not None] == anchors
    )
    aligned, distances = (
        np.array([result[key][field] for key in anchors]) for field in (0, 1)
    )
    assert np.allclose(distances, np.linalg.norm(aligned - y, axis=1))
    assert np.square(distances).sum() == pytest.approx(min_squared_error)
    before = np.array(list(source_vectors.values()))
    after = np.array([result[key][0] for key in source_vectors])
    assert np.allclose(after @ after[:50].T, before @ before[:50].T)


def test_blend_saved_models(spark, tables):
    saved = load_saved_models(tables)
    observed = tables.observed()
    file_pairs = {
        name: re.sub(r"W(_\d+\.csv)$", r"H\1", name)
        for side, name in saved
        if side == "w"
    }
    file_pairs["w.csv"] = "h.csv"
    models = {
        w: saved["w", w] | saved["h", h]
        for w, h in file_pairs.items()
        if w != h and ("h", h) in saved
    }
    predictions = np.array(
        [
            [serial.predict(model, row, col) for model in models.values()]
            for row, col, _ in observed
        ]
    )
    ratings = np.array(observed)[:, 2]
    is_holdout = np.array([(row + col) % 5 == 0 for row, col, _ in observed])
    train = predictions[~is_holdout]
    weights = np.linalg.solve(
        train.T @ train + 0.1 * np.eye(len(models)), train.T @ ratings[~is_holdout]
    )
    *model_rmses, blend_rmse = np.sqrt(
        np.square(np.c_[predictions, predictions @ weights].T - ratings)[
            :, is_holdout
        ].mean(axis=1)
    )
    expected = [(*row, blend_rmse) for row in zip(models, weights, model_rmses)]
    assert_same_rows(files.blend_saved_models(spark, tables.path), expected, 1e-7)


def test_compress_model_rank(spark, tables, tmp_path):
    rows, cols, ratings = map(np.array, zip(*tables.observed()))
    dense_factors = []
    for side, rated_ids in (("w", rows), ("h", cols)):
        ids, vectors = tables.stored_side(side)
        dense_factors.append(np.zeros((max(ids.max(), rated_ids.max()) + 1, 10)))
        dense_factors[-1][ids[ids >= 0]] = vectors[ids >= 0]
    u, singular_values, vt = np.linalg.svd(
        dense_factors[0] @ dense_factors[1].T, full_matrices=False
    )
    approximations = {k: u[:, :k] * singular_values[:k] @ vt[:k] for k in range(1, 11)}
    rmse_by_rank = {
        k: float(np.sqrt(np.square(ratings - matrix[rows, cols]).mean()))
        for k, matrix in approximations.items()
    }
    expected_rank = min(
        k for k in rmse_by_rank if rmse_by_rank[k] <= 1.01 * rmse_by_rank[10]
    )
    report_df = files.compress_model_rank(spark, tables.path, str(tmp_path))
    assert_same_rows(
        report_df, [(k, rmse_by_rank[k], k == expected_rank) for k in rmse_by_rank]
    )
    texts = (
        "".join(part.read_text() for part in sorted(tmp_path.glob(f"{side}.csv/part*")))
        for side in "wh"
    )
    w, h = (np.loadtxt(text.splitlines(), delimiter=",", ndmin=2) for text in texts)
    assert len(h) == expected_rank and np.allclose(
        w @ h, approximations[expected_rank], rtol=1e-3, atol=1e-2
    )


@pytest.mark.parametrize("bundle_size", [3, 1000])
def test_explanations(spark, tables, bundle_size):
    ratings_by_row, expected = defaultdict(list), []
    for row, col, rating in tables.observed():
        if ("h", col) in tables.stored:
            ratings_by_row[row].append((col, rating, tables.stored["h", col]))
    for request_id, row, col in tables.rows(
        "SELECT DISTINCT request_id, row_id, col_id FROM cell_requests"
    ):
        if row in ratings_by_row and ("h", col) in tables.stored and col >= 0:
            regularized_gram, contributions = (
                0.1 * np.eye(10)
                + sum(np.outer(h, h) for _, _, h in ratings_by_row[row]),
                Counter(),
            )
            solution = np.linalg.solve(regularized_gram, tables.stored["h", col])
            for rated_col, rating, h in ratings_by_row[row]:
                contributions[rated_col] += float(rating * solution @ h)
            top_cols = sorted(
                contributions,
                key=lambda rated_col: (-round(contributions[rated_col], 6), rated_col),
            )[:3]
            expected += [
                (
                    request_id,
                    position,
                    rated_col,
                    contributions[rated_col],
                    contributions.total(),
                )
                for position, rated_col in enumerate(top_cols, 1)
            ]
    inputs = read_table(spark, tables.path, "cell_requests"), load_observed_ratings(
        spark, tables.path
    )
    assert_same_rows(
        explain(*inputs, stored_side(spark, tables.path, "h"), 10, 0.1, 3, bundle_size),
        expected,
        1e-7,
    )


@pytest.mark.parametrize(
    ("job", "unneeded"),
    [
        (serving.similar_columns, "row_factors"),
        (serving.approx_similar_rows, "col_factors"),
        (serving.co_rated_columns, "row_factors"),
        (serving.explain_requested_cells, "row_factors"),
        (training.factorize_implicit_feedback, "row_factors"),
        (factors.cluster_row_factors, "col_factors"),
        (files.write_row_factors, "col_factors"),
        (files.write_col_factors, "row_factors"),
    ],
)
def test_job_runs_without_unused_factor_table(spark, awkward, tmp_path, job, unneeded):
    data_dir = shutil.copytree(
        awkward.path, tmp_path / "data", ignore=shutil.ignore_patterns(f"{unneeded}*")
    )
    assert not job(spark, str(data_dir)).isEmpty()


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (matrix.matrix_components, []),
        (matrix.dense_core, []),
        (matrix.approx_matrix_growth, []),
        (matrix.approx_heavy_ids, []),
        (
            matrix.leading_singular_values,
            [(position, 0.0, 0.0) for position in range(1, 11)],
        ),
        (factors.model_spectrum, [(position, 0.0, None) for position in range(1, 11)]),
        (factors.cluster_row_factors, []),
        (evaluation.approx_residual_quantiles, []),
        (evaluation.sampled_loss_estimate, [(0, 0, None, None)]),
        (serving.approx_recommendations, []),
        (serving.approx_similar_rows, []),
        (serving.explain_requested_cells, []),
        (files.align_saved_model, []),
        (files.blend_saved_models, []),
        (
            files.compress_model_rank,
            [(rank, None, rank == 10) for rank in range(1, 11)],
        ),
    ],
)
def test_job_handles_empty_input(spark, empty, job, expected):
    assert_same_rows(job(spark, empty.path), expected)
