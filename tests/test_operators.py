"""Edge-case and stress tests for operators."""

import random

import numpy as np
import pytest

from factorframe.jobs import matrix_sql
from factorframe.jobs.evaluation import sampled_loss_estimate
from factorframe.jobs.inputs import load_observed_ratings
from factorframe.operators import estimates
from factorframe.operators.blocks import block_load_profile
from factorframe.operators.connectivity import components, k_core
from factorframe.operators.factors import upsert_factors
from factorframe.operators.segments import segment_vectors
from factorframe.operators.spectrum import leading_singular_values, model_spectrum
from factorframe.plans.workspace import small_table
from factorframe.training.online import step_rows
from factorframe.training.settings import Settings
from tests.support import serial
from tests.support.frames import (
    create_factors_df,
    create_model,
    get_plan_nodes,
    create_ratings_df,
    inject_failure_at_call,
)
from tests.support.made_up import SMALL_H, SMALL_W
from tests.support.tables import as_tuples, assert_same_rows


def test_connected_components_handles_long_chains_across_tasks(
    spark, large_table_plans
):
    rng = random.Random(0)
    row_ids = rng.sample(range(400), 400)
    col_ids = rng.sample(range(400), 400)
    ratings = [
        (row_ids[edge // 2], col_ids[(edge + 1) // 2], 1.0)
        for edge in range(790)
        if edge not in (3, 5, 500)
    ]
    result_df = components(
        create_ratings_df(spark, ratings).repartition(6), links_per_task=120
    )
    assert_same_rows(result_df, serial.find_connected_components(ratings))


def test_k_core_handles_cascading_removals(spark):
    core = [(row, col, 1.0) for row in (0, 1) for col in (0, 1)]
    chain = [(1 + (edge + 1) // 2, 2 + edge // 2, 1.0) for edge in range(300)]
    assert_same_rows(
        k_core(create_ratings_df(spark, core + chain), 2), serial.find_k_core(core, 2)
    )


def test_block_load_profile_supports_more_than_64_strata(spark, awkward):
    expected = awkward.arrow(
        matrix_sql.BLOCK_LOAD_PROFILE.replace("[2, 3, 8, 32]", "[1, 64, 130]")
    )
    assert_same_rows(
        block_load_profile(load_observed_ratings(spark, awkward.path), [1, 64, 130]),
        expected,
    )


def test_singular_values_beyond_the_rank_are_zero(spark):
    ratings_df = create_ratings_df(
        spark, [(0, 0, 5.0), (0, 1, 1.0), (1, 2, 3.001), (2, 3, 2.999)]
    )
    values = [
        row.singular_value for row in leading_singular_values(ratings_df, 5).collect()
    ]
    assert values == pytest.approx([8**0.5, 0.001, 0.001, 0, 0], abs=2e-6)
    model = create_model(spark, {0: [1.0, 2.0], 1: [2.0, 4.0]}, {0: [1.0, 0.0]})
    assert_same_rows(model_spectrum(model), [(1, 5**0.5, 1.0), (2, 0.0, 0.0)])


def test_singular_values_match_numpy_on_flat_spectrum_with_planted_block(spark):
    rng = np.random.default_rng(0)
    dense = np.where(
        rng.random((1500, 1500)) < 0.01, rng.choice([-1.0, 1.0], (1500, 1500)), np.nan
    )
    dense[:30, :30] = 0.3
    ratings = [
        (row, col, dense[row, col])
        for row, col in np.argwhere(~np.isnan(dense)).tolist()
    ]
    expected = np.linalg.svd(
        np.nan_to_num(dense - np.nanmean(dense)), compute_uv=False
    )[:10]
    actual = leading_singular_values(create_ratings_df(spark, ratings), 10).collect()
    assert [row.singular_value for row in actual] == pytest.approx(expected, rel=0.03)


def test_segment_count_is_capped_at_distinct_vector_count(spark):
    vectors_df = create_factors_df(
        spark, {i: [0.1 * (i % 3), -0.0 if i % 2 else 0.0] for i in range(30)}
    )
    members_df, segments_df = segment_vectors(vectors_df, 2, 8)
    assert_same_rows(members_df, [(i, i % 3, 0.0) for i in range(30)])
    assert_same_rows(segments_df.select("segment", "size"), [(0, 10), (1, 10), (2, 10)])


def test_rare_outliers_form_separate_segments(spark):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(20_000, 2)))) | {
        77: [1e4, 0.0],
        9000: [0.0, -1e4],
    }
    _, segments_df = segment_vectors(create_factors_df(spark, vectors), 2, 3)
    assert_same_rows(
        segments_df.select("segment", "size"), [(0, 19_998), (77, 1), (9000, 1)]
    )


def test_sample_is_independent_of_partitioning(spark, awkward):
    ratings_df = load_observed_ratings(spark, awkward.path, "_metadata.row_index")
    (sample_df, n_obs), (repartitioned_sample_df, _) = (
        estimates.draw_sample(df, ["row_index"], 0.3, 1)
        for df in (ratings_df, ratings_df.repartition(7))
    )
    assert_same_rows(sample_df, repartitioned_sample_df)
    assert n_obs == len(awkward.observed())


def test_sampling_and_counting_use_single_scan_without_shuffle(
    spark, awkward, monkeypatch
):
    materialize_calls = inject_failure_at_call(monkeypatch, estimates, "materialize", 0)
    estimate_df = sampled_loss_estimate(spark, awkward.path)
    assert not [
        node for node in get_plan_nodes(materialize_calls[0][0]) if "Exchange" in node
    ]
    assert not [path for path in estimate_df.inputFiles() if "ratings" in path]


def test_incremental_refresh_reuses_stored_sketches_for_old_months(
    spark, awkward, tmp_path
):
    ratings_df = load_observed_ratings(spark, awkward.path, "received_at")
    estimates.refresh_sketches(
        ratings_df.filter("received_at < timestamp'2024-02-10 00:00:00Z'"),
        str(tmp_path),
    )
    without_january_df = ratings_df.filter(
        "received_at >= timestamp'2024-02-01 00:00:00Z'"
    )
    sketches_df = estimates.refresh_sketches(without_january_df, str(tmp_path))
    assert_same_rows(
        estimates.matrix_growth(sketches_df),
        estimates.matrix_growth(estimates.monthly_sketches(ratings_df)),
    )


def test_chunked_updates_of_skewed_row_match_unchunked_updates(
    spark, large_table_plans
):
    ratings_df = create_ratings_df(
        spark, [(int(n % 9 == 0), n % 4, float(n % 5)) for n in range(200)]
    )
    row_state_df = small_table(
        spark,
        [(0, [0.5, 1.0], 40)],
        "row_id bigint, features array<double>, n_steps bigint",
    )
    unchunked, chunked = (
        as_tuples(
            step_rows(
                ratings_df,
                row_state_df,
                create_factors_df(spark, SMALL_H),
                Settings(rank=2),
                ["rating_id"],
                chunk_size,
            )
        )
        for chunk_size in (1000, 7)
    )
    assert_same_rows(chunked, unchunked)


def test_upsert_factors_rejects_rank_mismatch(spark):
    with pytest.raises(ValueError, match="rank"):
        upsert_factors(
            create_model(spark, SMALL_W, SMALL_H),
            create_model(spark, {0: [1.0]}, {0: [1.0]}),
        )
