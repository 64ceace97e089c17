"""Tests for capacity-constrained column allocation, compared with a sequential greedy baseline."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from factorframe.jobs.serving import allocate_limited_columns
from factorframe.search import allocation
from factorframe.search.allocation import MarketSize, allocate, suitor_matching
from tests.support.frames import create_model, create_ratings_df, inject_failure_at_call
from tests.support.tables import as_tuples, assert_same_rows


def rank_candidates(w: dict, h: dict, rated_cells) -> list[tuple]:
    """Return ``(row, column, score)`` for unrated cells with a positive score, in descending score order."""
    scored = (
        (row, col, float(sum(w[row] * h[col])))
        for row in w
        for col in h
        if (row, col) not in rated_cells
    )
    return sorted(
        (pair for pair in scored if pair[2] > 0), key=lambda pair: (-pair[2], *pair)
    )


def allocate_greedily(candidates, per_row: int, per_column: int) -> list[tuple]:
    row_counts = Counter()
    col_counts = Counter()
    allocated = []
    for row, col, score in candidates:
        if row_counts[row] < per_row and col_counts[col] < per_column:
            row_counts[row] += 1
            col_counts[col] += 1
            allocated.append((row, col, score))
    return allocated


@pytest.mark.parametrize("seed", range(20))
def test_suitor_matching_equals_greedy_with_many_ties(seed):
    rng = np.random.default_rng(seed)
    w, h = (rng.integers(-1, 3, (count, 2)).astype(float) for count in (30, 12))
    excluded = defaultdict(list, {row: rng.choice(12, 3).tolist() for row in range(20)})
    candidates = rank_candidates(
        dict(enumerate(w)),
        dict(enumerate(h)),
        {(row, col) for row in excluded for col in excluded[row]},
    )
    actual = suitor_matching(w, h, np.full(30, 2), np.full(12, 1 + seed % 7), excluded)
    assert_same_rows(
        actual.tolist(),
        [pair[:2] for pair in allocate_greedily(candidates, 2, 1 + seed % 7)],
    )


def test_displaced_rows_rarely_rescan_all_columns(monkeypatch):
    rng = np.random.default_rng(0)
    w, h = (1 + rng.normal(0, 0.6, (count, 4)) for count in (200, 1200))
    shortlist_calls = inject_failure_at_call(monkeypatch, allocation, "_shortlist", 0)
    actual = suitor_matching(w, h, np.full(200, 3), np.full(1200, 1), defaultdict(list))
    expected = allocate_greedily(
        rank_candidates(dict(enumerate(w)), dict(enumerate(h)), ()), 3, 1
    )
    assert_same_rows(actual.tolist(), [pair[:2] for pair in expected])
    assert len(shortlist_calls) < 2 * len(w)


def test_partitioned_allocation_is_maximal_and_close_to_greedy_score(
    spark, large_table_plans
):
    rng = np.random.default_rng(0)
    w, h = (1 + rng.normal(0, 0.6, (count, 4)) for count in (900, 300))
    # Edge cases: a third of the rows are identical, some have no positive score, some score positively on only
    # one column, and one pair has an outlier score.
    w[:300], w[300:320], w[320:400], h[0], w[400], h[1] = w[0], 0, -1, -1, 30, 30
    w, h = dict(enumerate(w)), dict(enumerate(h))
    rated_cells = set(map(tuple, rng.integers(0, 300, (999, 2)).tolist()))
    rated_cells |= {(row, 2) for row in w} | {(500, col) for col in h}
    ratings_df = create_ratings_df(spark, [(*cell, 1.0) for cell in rated_cells] * 2)
    actual = as_tuples(
        allocate(
            ratings_df,
            create_model(spark, w, h),
            3,
            18,
            MarketSize(rows=150, columns=200),
        )
    )
    candidates = rank_candidates(w, h, rated_cells)
    assert (
        len(set(actual)) == len(actual)
        and set(actual) <= set(candidates)
        and candidates[0] in actual
    )
    assert allocate_greedily([*actual, *set(candidates) - set(actual)], 3, 18) == actual
    assert sum(pair[2] for pair in actual) >= 0.97 * sum(
        pair[2] for pair in allocate_greedily(candidates, 3, 18)
    )


def test_allocation_job_matches_greedy_on_small_matrix(spark, tables, tmp_path):
    w, h = (
        {
            i: vector
            for (vector_side, i), vector in tables.stored.items()
            if vector_side == side and i >= 0
        }
        for side in "wh"
    )
    candidates = rank_candidates(w, h, {cell[:2] for cell in tables.observed()})
    allocate_limited_columns(spark, tables.path, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "allocation")),
        allocate_greedily(candidates, 3, -(-6 * len(w) // len(h))),
    )


def test_allocation_is_empty_without_vectors_and_requires_positive_limits(spark, empty):
    assert allocate_limited_columns(spark, empty.path).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        allocate_limited_columns(spark, empty.path, per_column=0)
