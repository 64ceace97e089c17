"""Tests for versioned and incremental outputs, and for rerunning jobs against them."""

import pytest
from pyspark.sql import functions as F

from factorframe.jobs import factors, matrix, matrix_sql, training
from factorframe.jobs.inputs import load_stored_model
from factorframe.model import Model
from factorframe.operators.factors import apply_updates
from factorframe.operators.serving import publish_if_better
from factorframe.plans.workspace import small_table
from factorframe.sources import cell_store
from factorframe.sources.batch_folders import START, BatchFolders
from factorframe.sources.cell_store import CellStore
from factorframe.sources.registry import ModelRegistry
from factorframe.sources.tables import read_table
from factorframe.sources.versions import Versions
from factorframe.training.grid import TrainingGrid
from tests.support.frames import (
    Stopped,
    create_model,
    create_ratings_df,
    inject_failure_at_call,
)
from tests.support.tables import assert_same_rows


def test_version_is_visible_only_after_commit(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    with versions.writing() as committed_version:
        committed_version.note["made"] = "first"
    with pytest.raises(Stopped), versions.writing() as aborted_version:
        spark.range(1).write.parquet(aborted_version.path)
        raise Stopped
    assert versions.note(versions.latest()) == {"made": "first"}
    assert versions.next_label() not in versions.attempted()


TOTALS_SCHEMA = "key int, total bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def test_batch_writes_are_idempotent_and_compaction_limits_folders_read(
    spark, tmp_path
):
    table = BatchFolders(spark, str(tmp_path), TOTALS_SCHEMA, add_up, fold_every=3)
    for batch_id in [START, *range(11), 10, 0, START]:
        table.add(
            batch_id, small_table(spark, [(batch_id % 2, batch_id)], TOTALS_SCHEMA)
        )
        assert len(table.folders()) <= 4
    assert_same_rows(table.read(), [(0, 30), (1, 24)])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "last_batch=8",
        "batch_id=9",
        "batch_id=10",
    }
    assert_same_rows(table.unfolded(before=10), [(0, 20), (1, 15), (1, 9)])
    assert_same_rows(
        BatchFolders(spark, str(tmp_path), TOTALS_SCHEMA, add_up, fold_every=1).read(),
        table.read(),
    )
    assert_same_rows(
        add_up(spark.read.parquet(str(tmp_path / "batches"))), table.read()
    )
    file_names = {path.name for path in tmp_path.rglob("[!.]*") if path.is_file()}
    assert all(name == "_SUCCESS" or name.endswith(".parquet") for name in file_names)


@pytest.mark.parametrize("folder", ["batches/batch_id=2", "totals/last_batch=1"])
def test_uncommitted_folder_is_ignored_and_overwritten(spark, tmp_path, folder):
    table = BatchFolders(spark, str(tmp_path), TOTALS_SCHEMA, add_up, fold_every=2)
    for batch_id in range(2):
        table.add(batch_id, small_table(spark, [(0, 1)], TOTALS_SCHEMA))
    writer = small_table(spark, [(0, 100)], TOTALS_SCHEMA).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        str(tmp_path / folder)
    )
    assert_same_rows(table.read(), [(0, 2)])
    table.add(2, small_table(spark, [(0, 1)], TOTALS_SCHEMA))
    assert_same_rows(table.read(), [(0, 3)])
    with pytest.raises(ValueError, match="batch_id=3 is missing"):
        table.add(4, table.read())


def test_publishes_only_better_candidate_and_retains_previous_versions(spark, tmp_path):
    ratings_df = create_ratings_df(spark, [(0, 0, 4.0)])
    registry = ModelRegistry(spark, str(tmp_path))
    first_version = registry.add(create_model(spark, {0: [1.0]}, {0: [2.0]}))
    registry.release(first_version)
    assert (
        not publish_if_better(
            ratings_df, registry, create_model(spark, {0: [1.0]}, {0: [6.0]})
        )
        .first()
        .published
    )
    assert registry.live_version() == first_version
    assert (
        publish_if_better(
            ratings_df, registry, create_model(spark, {0: [2.0]}, {0: [1.5]})
        )
        .first()
        .published
    )
    assert_same_rows(registry.live().vectors(), [("w", 0, [2.0]), ("h", 0, [1.5])])
    assert_same_rows(
        registry.get(first_version).vectors(), [("w", 0, [1.0]), ("h", 0, [2.0])]
    )


def test_merging_factor_updates_is_idempotent(spark, awkward, tmp_path):
    factors.merge_factor_updates(spark, awkward.path, str(tmp_path))
    merged_model = load_stored_model(spark, str(tmp_path))
    remerged_model = Model.from_vectors(
        apply_updates(merged_model, read_table(spark, awkward.path, "factor_updates")),
        merged_model.rank,
    )
    assert_same_rows(remerged_model.vectors(), merged_model.vectors(), tolerance=0)
    reasons_df = (
        spark.read.parquet(str(tmp_path / "quarantine")).select("reason").distinct()
    )
    assert_same_rows(reasons_df, [("bad_side",), ("bad_id",), ("bad_vector",)])


def test_block_partitions_are_independently_readable_and_disjoint_within_stratum(
    spark, awkward, tmp_path
):
    strata_df = matrix.stratify_ratings(spark, awkward.path, str(tmp_path))
    block_df = spark.read.parquet(
        str(tmp_path / "strata" / "stratum=1" / "row_block=1")
    )
    assert_same_rows(
        block_df,
        strata_df.filter("stratum = 1 AND row_block = 1").select(*block_df.columns),
    )
    for id_col in ("row_id", "col_id"):
        assert (
            strata_df.groupBy("stratum", id_col)
            .agg(F.count_distinct("row_block").alias("n"))
            .filter("n > 1")
            .isEmpty()
        )


def test_batches_replayed_after_failure_are_applied_exactly_once(
    spark, awkward, tmp_path, monkeypatch
):
    inject_failure_at_call(monkeypatch, BatchFolders, "add", 5)
    with pytest.raises(Stopped):
        matrix.upsert_rating_cells(spark, awkward.path, str(tmp_path))
    cells_df = matrix.upsert_rating_cells(spark, awkward.path, str(tmp_path))
    assert_same_rows(cells_df, awkward.arrow(matrix_sql.UPSERT_RATING_CELLS))
    n_rejected = awkward.arrow(matrix_sql.MATRIX_STATS)["n_rejected"][0].as_py()
    assert CellStore(spark, str(tmp_path)).quarantine.read().count() == n_rejected


def test_upsert_scans_ratings_once_for_all_months(
    spark, awkward, tmp_path, monkeypatch
):
    write_calls = inject_failure_at_call(monkeypatch, cell_store, "_write_by_month", 0)
    add_calls = inject_failure_at_call(monkeypatch, BatchFolders, "add", 0)
    matrix.upsert_rating_cells(spark, awkward.path, str(tmp_path))
    assert len(write_calls) == 1 and len(add_calls) >= 6
    assert not [
        path
        for _, _, batch_df in add_calls
        for path in batch_df.inputFiles()
        if awkward.path in path
    ]


def test_parameter_sweep_isolates_failures_and_retries_only_failed_config(
    spark, awkward, tmp_path, monkeypatch
):
    train_calls = inject_failure_at_call(monkeypatch, TrainingGrid, "train", 1)
    assert (
        not training.parameter_sweep(spark, awkward.path, str(tmp_path))
        .filter("status = 'failed'")
        .isEmpty()
    )
    assert len(train_calls) == 3
    assert (
        training.parameter_sweep(spark, awkward.path, str(tmp_path))
        .filter("status = 'ok'")
        .count()
        == 3
    )
    assert len(train_calls) == 4 and train_calls[3][2] == train_calls[0][2]
