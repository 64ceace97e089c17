"""Tests for correctness and skew handling in the shared query plan utilities."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorframe.filesystem import ManagedDirectory
from factorframe.jobs import evaluation, matrix
from factorframe.plans import running
from factorframe.plans.arrays import triangular_factor
from factorframe.plans.concurrency import run_concurrently
from factorframe.plans.joins import lookup_join
from factorframe.plans.workspace import (
    Checkpoints,
    materialize,
    scratch_scope,
    shared_folder,
    small_table,
)
from tests.support.frames import create_factors_df, get_plan_nodes
from tests.support.tables import assert_same_rows


def get_max_task_share(df) -> float:
    partition_sizes = [
        size
        for _, size in df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share one hot key and some keys are null."""
    return spark.range(0, 40_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 7, nullif(id % 1000, 1)) AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, large_table_plans, how):
    lookup_df = spark.range(900).selectExpr("id AS key", "id * id AS square")
    assert_same_rows(
        lookup_join(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot", ["key", "nullif(key, 7)"])
def test_lookup_join_distributes_hot_key_even_if_null(
    spark, skewed, large_table_plans, hot
):
    facts_df = skewed.selectExpr(f"{hot} AS key")
    lookup_df = spark.range(900).toDF("key")
    assert get_max_task_share(facts_df.join(lookup_df, "key", "left")) > 0.5
    assert get_max_task_share(lookup_join(facts_df, lookup_df, "key")) < 0.25


def test_lookup_table_is_broadcast_only_within_threshold(spark, skewed):
    def is_broadcast(num_rows: int) -> bool:
        joined_df = lookup_join(skewed, spark.range(num_rows).toDF("key"), "key")
        return not any(
            node.startswith("SortMergeJoin") for node in get_plan_nodes(joined_df)
        )

    assert is_broadcast(1000) and not is_broadcast(10**9)


def test_duplicates_get_consecutive_row_numbers_without_skew(
    spark, skewed, large_table_plans, monkeypatch
):
    monkeypatch.setattr(running, "COPIES_PER_RUN", 300)
    numbered_df = running.number_rows_with_duplicates(
        skewed.fillna(-1), [], ["key"], "place"
    )
    keys = sorted(key for (key,) in skewed.fillna(-1).collect())
    assert_same_rows(
        numbered_df, [(key, row_number) for row_number, key in enumerate(keys)]
    )
    assert get_max_task_share(numbered_df) < 0.25


def test_running_max_propagates_across_all_null_ranges(spark, large_table_plans):
    df = spark.range(3000).selectExpr(
        "int(id >= 2900) AS part", "id", "if(id IN (5, 2000), id, NULL) AS value"
    )
    result_df = running.running_max(df, ["part"], ["id"], "value", "best").select(
        "id", "best"
    )
    assert_same_rows(
        result_df,
        [
            (i, None if not 5 <= i < 2900 else 5 if i < 2000 else 2000)
            for i in range(3000)
        ],
    )


def test_triangular_factor_preserves_small_singular_values(spark):
    rng = np.random.default_rng(0)
    left = np.linalg.qr(rng.normal(size=(200, 3)))[0]
    right = np.linalg.qr(rng.normal(size=(3, 3)))[0]
    vectors_df = create_factors_df(
        spark, dict(enumerate(left * [1.0, 1e-5, 1e-10] @ right))
    ).repartition(4)
    singular_values = np.linalg.svd(
        triangular_factor(vectors_df, "features", 3), compute_uv=False
    )
    assert singular_values == pytest.approx([1.0, 1e-5, 1e-10], rel=1e-4)


@pytest.mark.parametrize(
    "job",
    [matrix.axis_degrees, evaluation.predict_ratings, evaluation.reconstruction_error],
)
def test_scoring_prunes_columns_pushes_down_filters_and_stays_in_jvm(
    spark, sample, job
):
    nodes = get_plan_nodes(job(spark, sample.path))
    (scan,) = [
        node for node in nodes if node.startswith("FileScan") and "rating#" in node
    ]
    assert "received_at" not in scan and "PushedFilters: [IsNotNull(row_id)" in scan
    assert not [
        node
        for node in nodes
        if "Python" in node or "Arrow" in node or "NestedLoop" in node
    ]


def test_intermediate_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    def all_exist(paths):
        return all(Path(path.removeprefix("file:")).exists() for path in paths)

    df = small_table(spark, [(1,)], "a int")
    checkpoints = Checkpoints()
    unscoped_files = materialize(df).inputFiles()
    with scratch_scope():
        older_files, newer_files = (checkpoints.save(df).inputFiles() for _ in range(2))
        (thread_files,) = run_concurrently(spark, lambda: materialize(df).inputFiles())
        assert all_exist(newer_files) and not all_exist(older_files)
    assert (
        all_exist(unscoped_files)
        and not all_exist(newer_files)
        and not all_exist(thread_files)
    )
    assert spark.conf.get("spark.checkpoint.dir") in unscoped_files[0]


def test_managed_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedDirectory(spark, str(tmp_path))


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
