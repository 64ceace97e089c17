"""Tests for scoring against a model that is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from factorframe.model import Model
from factorframe.operators.scoring import with_vectors
from factorframe.plans import joins
from tests.support.frames import get_plan_nodes
from tests.support.tables import assert_same_rows


@pytest.fixture
def model(spark):
    w, h = (
        spark.range(count).selectExpr("id", "array(double(id), 1D) AS features")
        for count in (900, 200)
    )
    return Model(w, h, 2)


@pytest.fixture
def cells(spark):
    """Return skewed cells: half share one hot key, and some of the rest have a null id or no matching vector."""
    id_exprs = (
        "if(id % 2 = 0, 7, nullif(id % 997, 1)) AS row_id",
        "if(id % 2 = 0, 3, nullif(id % 211, 2)) AS col_id",
    )
    return spark.range(0, 12_000, numPartitions=16).selectExpr("id", *id_exprs)


def test_cells_are_shuffled_before_either_vector_join(cells, model, large_table_plans):
    operators = [node.split()[0] for node in get_plan_nodes(with_vectors(cells, model))]
    operators = [
        operator for operator in operators if operator.endswith(("Join", "Exchange"))
    ]
    assert operators == ["ShuffledHashJoin"] * 2 + ["Exchange"] * 3


def test_grid_join_distributes_hot_key_and_matches_plain_joins(
    cells, model, large_table_plans, monkeypatch
):
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_PART", 15_000)
    joined_df = with_vectors(cells, model)
    expected_df = cells.join(model.keyed("w", "w"), "row_id", "left").join(
        model.keyed("h", "h"), "col_id", "left"
    )
    assert joined_df.columns == expected_df.columns
    assert_same_rows(
        *(
            df.selectExpr("id", "row_id", "col_id", "w[0]", "h[0]")
            for df in (joined_df, expected_df)
        )
    )
    partition_sizes = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) < 3000
