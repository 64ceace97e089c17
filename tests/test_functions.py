"""Tests for column expressions."""

import datetime as dt
import math
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorframe.functions.dates import is_on_or_after_utc_day, utc_day, utc_month
from factorframe.functions.draws import gaussian_vector
from factorframe.functions.text import (
    parse_decimal_field,
    format_four_decimals_sql,
    format_plain_decimal,
)
from factorframe.functions.vectors import MAX_UNROLLED_RANK, dot, is_valid_vector
from factorframe.operators.factors import unit_vectors
from factorframe.plans.workspace import small_table
from tests.support.frames import create_factors_df
from tests.support.made_up import INVALID_VECTORS
from tests.support.tables import as_tuples, assert_same_rows


def generate_edge_case_floats() -> list[float]:
    rng = np.random.default_rng(3)
    near_ties = (np.r_[0:300, rng.integers(0, 10**9, 300)] + 0.5) / 10_000
    magnitudes = [
        *near_ties,
        *np.nextafter(near_ties, 0),
        *np.nextafter(near_ties, math.inf),
        *np.arange(200) / 32,
        *10 ** rng.uniform(-8, 22, 500),
        *(
            0.99995,
            0.999951,
            9.99999,
            5e-324,
            2.0**53,
            1e18,
            2.0**63,
            1e23,
            1.5e300,
            sys.float_info.max,
        ),
    ]
    return [sign * float(value) for value in magnitudes for sign in (1, -1)]


@pytest.mark.parametrize(
    "wrapper",
    ["{}", "transform(array(value), value -> {})[0]"],
    ids=["compiled", "interpreted"],
)
def test_four_decimal_format_matches_printf(spark, wrapper):
    numbers_df = small_table(
        spark, [(value,) for value in generate_edge_case_floats()], "value double"
    ).repartition(2)
    formatted = as_tuples(
        numbers_df.selectExpr(
            "value", wrapper.format(format_four_decimals_sql("value"))
        )
    )
    assert [text for _, text in formatted] == [f"{value:.4f}" for value, _ in formatted]


def test_plain_decimal_format_round_trips(spark):
    numbers_df = small_table(
        spark,
        [(value,) for value in [*generate_edge_case_floats(), 100.0, 1e7]],
        "value double",
    )
    assert all(
        a == b
        for a, b in as_tuples(
            numbers_df.select(
                "value", parse_decimal_field(format_plain_decimal("value"))
            )
        )
    )


def test_only_complete_finite_vectors_are_valid(spark):
    vectors_df = create_factors_df(
        spark, dict(enumerate([[0.0] * 10, [-1e308] * 10, *INVALID_VECTORS]))
    )
    assert_same_rows(
        vectors_df.select("id", is_valid_vector("features", 10)),
        [(i, i < 2) for i in range(vectors_df.count())],
    )


@pytest.mark.parametrize("rank", [1, MAX_UNROLLED_RANK, MAX_UNROLLED_RANK + 1])
def test_dot_product_of_short_and_long_vectors(spark, rank):
    vectors_df = create_factors_df(spark, {0: [0.5] * rank, 1: None})
    assert_same_rows(
        vectors_df.select("id", dot("features", "features", rank)),
        [(0, rank / 4), (1, None)],
    )


def test_unit_vectors_handles_extreme_magnitudes(spark):
    vectors_df = create_factors_df(
        spark, {0: [3e-200, -4e-200], 1: [3e200, -4e200], 2: [0.0, -0.0]}
    )
    assert_same_rows(unit_vectors(vectors_df, 2), [(0, [0.6, -0.8]), (1, [0.6, -0.8])])


def test_gaussian_samples_have_expected_moments(spark):
    samples_df = spark.range(2000).select(
        F.explode(gaussian_vector("'w'", "id", 10, 7, 0.01)).alias("x")
    )
    mean, stddev, kurtosis = samples_df.agg(
        F.avg("x"), F.stddev("x"), F.kurtosis("x")
    ).first()
    assert (
        abs(mean) < 3e-4
        and stddev == pytest.approx(0.01, rel=0.02)
        and abs(kurtosis) < 0.15
    )


def test_day_and_month_boundaries_use_utc(spark):
    midnight = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    timestamps = [midnight - dt.timedelta(microseconds=1), midnight]
    timestamps_df = small_table(spark, [(ts,) for ts in timestamps], "at timestamp")
    result_df = timestamps_df.select(
        utc_day("at"), utc_month("at"), ~is_on_or_after_utc_day("at", midnight.date())
    )
    assert_same_rows(
        result_df,
        [(ts.date(), ts.date().replace(day=1), ts.year == 1969) for ts in timestamps],
    )
