"""Tests for top-k search, using a much finer-grained index than the default to exercise pruning and sharding."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorframe.jobs import serving_sql
from factorframe.jobs.inputs import load_observed_ratings, load_stored_model
from factorframe.plans.workspace import small_table
from factorframe.search import co_rating
from factorframe.search.co_rating import (
    co_rated_columns,
    pair_lists,
    find_jaccard_neighbors,
)
from factorframe.search.cones import normalize_vectors
from factorframe.search.inner_product import InnerProductSearch
from factorframe.search.levels import Layout, build_index
from factorframe.search.matches import Ranking, build_tree
from factorframe.search.neighbors import recommend, similar_vectors
from tests.support.frames import (
    create_factors_df,
    create_model,
    create_ratings_df,
    inject_failure_at_call,
)
from tests.support.tables import as_tuples, assert_same_rows

FINE_GRAINED_LAYOUT = Layout(targets_per_task=15, fan_out=8, leaf_size=2)


def test_recommendations_are_exact_across_many_cones(spark, tables):
    result_df = recommend(
        load_observed_ratings(spark, tables.path),
        load_stored_model(spark, tables.path),
        10,
        layout=FINE_GRAINED_LAYOUT,
    )
    assert_same_rows(result_df, tables.arrow(serving_sql.TOP_RECOMMENDATIONS))


def test_similar_vectors_are_exact_across_many_cones(spark, tables):
    result_df = similar_vectors(
        load_stored_model(spark, tables.path).h, 10, 10, layout=FINE_GRAINED_LAYOUT
    )
    assert_same_rows(result_df, tables.arrow(serving_sql.SIMILAR_COLUMNS))


@pytest.mark.parametrize("recall", [None, 0.5])
def test_recommend_returns_all_candidates_when_fewer_than_k(spark, recall):
    col_factors = dict(
        enumerate(np.random.default_rng(0).integers(-9, 9, (40, 2)).astype(float))
    )
    model = create_model(
        spark, {0: [1.0, 2.0], 1: [1.0, 0.0], 2: [0.0, 0.0], 3: [0.0, 0.0]}, col_factors
    )
    ratings = [
        (row, col, 1.0)
        for row, num_rated in ((0, 38), (1, 40), (2, 20), (3, 1))
        for col in range(num_rated)
    ]
    result_df = recommend(
        create_ratings_df(spark, ratings), model, 3, recall, layout=FINE_GRAINED_LAYOUT
    ).select("row_id", "col_id")
    assert_same_rows(
        result_df, [(0, 38), (0, 39), (2, 20), (2, 21), (2, 22), (3, 1), (3, 2), (3, 3)]
    )


def test_cone_upper_bounds_hold_and_prune_most_cones():
    def get_member_indices(tree):
        return (
            tree
            if isinstance(tree, np.ndarray)
            else np.concatenate(list(map(get_member_indices, tree[1])))
        )

    rng = np.random.default_rng(1)
    targets = rng.normal(size=(3000, 3))
    queries = rng.normal(size=(200, 3))
    targets[:5] = 0
    cone_index, cones = build_tree(
        targets, np.arange(3000), np.arange(3000), leaf_size=50
    )
    bounds = cone_index.best_possible(*normalize_vectors(queries))
    scores = queries @ targets.T
    assert all(
        (scores[:, get_member_indices(cone)].T <= bound).all()
        for cone, bound in zip(cones, bounds.T)
    )
    assert (bounds >= np.sort(scores)[:, [-10]]).mean() < 0.25


def test_index_adds_levels_until_only_duplicates_require_sharding(spark):
    vectors = np.random.default_rng(3).normal(size=(3000, 3))
    vectors[:150] = vectors[0]
    index = build_index(
        create_factors_df(spark, dict(enumerate(vectors))),
        3,
        Layout(targets_per_task=100, fan_out=4),
    )
    assert len(index.levels) >= 3 and index.shards.filter("shards > 1").count() == 1
    assert (
        index.members.groupBy("node", "shard").count().filter("count > 120").isEmpty()
    )


def test_search_cost_is_sublinear_and_lower_when_approximate(spark):
    def count_scored_pairs(num_targets, recall):
        targets_df = create_factors_df(
            spark, dict(enumerate(unit_vectors[:num_targets]))
        )
        excluded_df = small_table(spark, [], "id bigint, target bigint")
        index = InnerProductSearch(
            targets_df, 5, Ranking(5), excluded_df, Layout(10_000)
        )
        assert (
            index.search(
                create_factors_df(spark, dict(enumerate(unit_vectors[-500:]))), recall
            ).count()
            == 2500
        )
        return index.pairs_scored.value

    unit_vectors = normalize_vectors(np.random.default_rng(4).normal(size=(64_500, 5)))[
        0
    ]
    small_cost = count_scored_pairs(2_000, None)
    large_cost = count_scored_pairs(64_000, None)
    approximate_cost = count_scored_pairs(64_000, 0.95)
    assert large_cost < 2 * small_cost and approximate_cost < 0.7 * large_cost


def test_approximate_search_reaches_target_recall(spark):
    vectors_df = create_factors_df(
        spark, dict(enumerate(np.random.default_rng(2).normal(size=(3000, 8))))
    )
    exact, approximate = (
        set(
            as_tuples(
                similar_vectors(vectors_df, 8, 5, recall, Layout(400, 16, 16)).select(
                    "id", "neighbor_id"
                )
            )
        )
        for recall in (None, 0.9)
    )
    assert (
        len(approximate) == len(exact)
        and 0.88 <= len(approximate & exact) / len(exact) < 1
    )


def test_co_rating_is_exact_across_many_bands(spark, tables):
    ratings_df = load_observed_ratings(spark, tables.path)
    model = load_stored_model(spark, tables.path)
    result_df = co_rated_columns(
        ratings_df, model.h, 10, 10, 3, counts_per_tile=len(tables.observed()) // 10
    )
    assert_same_rows(result_df, tables.arrow(serving_sql.CO_RATED_COLUMNS))


def test_jaccard_counts_dense_rows_without_enumerating_their_pairs(spark):
    dense_rows_df = spark.range(400_000).selectExpr(
        "id % 2 AS row_id", "id div 2 AS col_id"
    )
    cells_df = dense_rows_df.unionByName(
        create_ratings_df(spark, [(2, 5, 1.0), (2, 150_000, 1.0)]).select(
            "row_id", "col_id"
        )
    )
    assert_same_rows(
        find_jaccard_neighbors(cells_df, 3, 10),
        [(5, 150_000, 3, 1.0), (150_000, 5, 3, 1.0)],
    )


def test_co_rating_distributes_dense_rows_and_keeps_top_k_per_column_and_tile(
    spark, monkeypatch
):
    monkeypatch.setattr(co_rating, "CODES_PER_SHARE", 100)
    pair_lists_calls = inject_failure_at_call(monkeypatch, co_rating, "pair_lists", 0)
    rated_mask = np.random.default_rng(0).random((30, 600)) < 0.1
    rated_mask[:5] = True
    ratings_df = create_ratings_df(
        spark, [(row, col, 1.0) for row, col in np.argwhere(rated_mask).tolist()]
    )
    cooccurrence = rated_mask.T.astype(int) @ rated_mask
    jaccard = cooccurrence / (
        np.add.outer(*[cooccurrence.diagonal()] * 2) - cooccurrence
    ) - np.eye(600)
    neighbors = np.argsort(-jaccard, axis=1, kind="stable")[:, :10].tolist()
    expected = [
        (c, rank, n, int(cooccurrence[c, n]))
        for c in range(600)
        for rank, n in enumerate(neighbors[c], 1)
    ]
    result_df = co_rated_columns(ratings_df, create_factors_df(spark, {}), 2, 10, 3)
    assert_same_rows(
        result_df.select("col_id", "place", "neighbor_id", "n_common"), expected
    )

    lists_df, splits = pair_lists_calls[0]
    assert (
        find_jaccard_neighbors(ratings_df, 3, 10).count()
        == 600 * 10 * lists_df.select("band").distinct().count()
    )
    task_counts_df = (
        pair_lists(lists_df, splits)
        .select("row_id", F.spark_partition_id())
        .distinct()
        .groupBy("row_id")
        .count()
    )
    assert task_counts_df.filter("row_id < 5 AND count > 2").count() == 3
