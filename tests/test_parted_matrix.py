"""Tests for PartitionedMatrix, which lets least squares aggregate and solve each ID's equations alongside its cells."""

import pytest
from pyspark.sql import functions as F

from factorframe.plans import parts
from factorframe.plans.workspace import materialize
from tests.support.frames import generate_random_ratings
from tests.support.tables import assert_same_rows

pytestmark = pytest.mark.usefixtures("large_table_plans")


@pytest.fixture
def observed(spark):
    return generate_random_ratings(spark, 50_000, 10_000, 1000)


@pytest.mark.parametrize("mask_bits", [64, 2], ids=["by_mask", "by_join"])
def test_row_then_column_sums_match_plain_joins_with_hot_keys_on_both_axes(
    spark, monkeypatch, mask_bits
):
    monkeypatch.setattr(parts, "MASK_BITS", mask_bits)
    id_exprs = (
        "if(id % 3 = 0, 5, id div 4) AS row_id",
        "if(id % 3 = 1, 7, id % 4001) AS col_id",
    )
    cells_df = spark.range(12_000).selectExpr(*id_exprs).distinct()
    sum_expr = F.sum("x").alias("x")
    col_values_df = spark.range(3000).selectExpr("id", "id + 1 AS x")
    row_sums_df = (
        cells_df.join(col_values_df.toDF("col_id", "x"), "col_id", "left")
        .groupBy("row_id")
        .agg(sum_expr)
    )
    with parts.PartitionedMatrix(cells_df) as matrix:
        grouped_by_col = matrix.gather(
            "h", materialize(matrix.gather("w", col_values_df).agg(sum_expr))
        )
        assert grouped_by_col.spread is not None
        assert_same_rows(
            grouped_by_col.agg(sum_expr).select("id", "x"),
            cells_df.join(row_sums_df, "row_id").groupBy("col_id").agg(sum_expr),
        )
