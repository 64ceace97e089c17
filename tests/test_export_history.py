"""Tests for overwriting a model export with active readers, recovering an interrupted export, and rolling back."""

import itertools
from pathlib import Path

import pytest

from factorframe import filesystem
from factorframe.cli import main
from factorframe.operators.matrix import Shape
from factorframe.sources import model_export
from tests.support.frames import (
    Stopped,
    create_factors_df,
    create_model,
    inject_failure_at_call,
)


@pytest.fixture
def paths(tmp_path):
    return str(tmp_path / "w.csv"), str(tmp_path / "h.csv")


def export(spark, paths, value):
    """Export a 1x1 model with ``value`` in W and ``-value`` in H."""
    model_export.export_model(
        create_model(spark, {0: [float(value)]}, {0: [-float(value)]}),
        Shape(1, 1, 1),
        *paths,
    )


def read_exported_values(paths):
    """Read the W and H values without Spark, returning None for a missing path."""
    return tuple(
        (
            float("".join(part.read_text() for part in Path(path).glob("[!.]*")))
            if Path(path).exists()
            else None
        )
        for path in paths
    )


def history(spark, paths):
    return [
        (entry.number, entry.is_live)
        for entry in model_export.list_exports(spark, *paths)
    ]


@pytest.mark.parametrize("side", [0, 1])
def test_reader_with_stale_file_listing_fails_after_overwrite(spark, paths, side):
    export(spark, paths, 1)
    stale_df = spark.read.text(paths[side])
    export(spark, paths, 2)
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        stale_df.collect()


def test_restores_any_version_and_preserves_history(spark, tmp_path):
    paths = str(tmp_path / "w [1].csv"), f"{tmp_path}/elsewhere/h.csv/"
    assert history(spark, paths) == []
    for value in (1, 2, 3):
        export(spark, paths, value)
    for version in (0, 0, 2, 1):
        assert model_export.restore_export(spark, *paths, version).is_live
        assert read_exported_values(paths) == (version + 1, -version - 1)
        assert history(spark, paths) == [(i, i == version) for i in range(3)]
    export(spark, paths, 4)
    assert history(spark, paths) == [(0, False), (1, False), (2, False), (3, True)]


@pytest.mark.parametrize("rename_no", [2, 3, 4, 5])
def test_interrupted_export_rolls_forward_or_back_without_rewrite(
    spark, paths, monkeypatch, rename_no
):
    export(spark, paths, 1)
    inject_failure_at_call(monkeypatch, filesystem, "rename", rename_no)
    with pytest.raises(Stopped):
        export(spark, paths, 2)
    restore_cases = [(None, (2, -2)), (0, (1, -1))]
    for version, expected in (
        restore_cases if rename_no % 2 else reversed(restore_cases)
    ):
        model_export.restore_export(spark, *paths, version)
        assert read_exported_values(paths) == expected


def test_restore_interrupted_at_any_rename_never_mixes_versions(
    spark, paths, monkeypatch
):
    export(spark, paths, 1)
    export(spark, paths, 2)
    for rename_no in itertools.count(1):
        with monkeypatch.context() as patch:
            inject_failure_at_call(patch, filesystem, "rename", rename_no)
            try:
                model_export.restore_export(spark, *paths, 0)
                break
            except Stopped:
                w, h = read_exported_values(paths)
        assert None in (w, h) or w == -h
        model_export.restore_export(spark, *paths)
        assert read_exported_values(paths) == (2, -2)
    assert (rename_no, read_exported_values(paths)) == (5, (1, -1))


def test_partial_export_is_not_listed_or_restorable(spark, paths, monkeypatch):
    export(spark, paths, 1)
    for module, name, call_no in (
        (model_export, "_write_columns", 1),
        (filesystem, "touch", 2),
    ):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            inject_failure_at_call(patch, module, name, call_no)
            export(spark, paths, 2)
        assert history(spark, paths) == [(0, True)]
    with pytest.raises(FileNotFoundError):
        model_export.restore_export(spark, *paths, 1)
    assert read_exported_values(paths) == (1, -1)


def test_files_from_different_runs_are_not_listed_as_export(spark, paths):
    other_paths = tuple(f"{path}.other" for path in paths)
    export(spark, paths, 1)
    export(spark, other_paths, 2)
    assert (
        history(spark, (paths[0], other_paths[1])) == history(spark, paths[::-1]) == []
    )
    model_export.write_factors(
        create_factors_df(spark, {0: [9.0]}), paths[0], "w", 1, 1
    )
    assert history(spark, paths) == [(0, False)]
    model_export.restore_export(spark, *paths)
    assert read_exported_values(paths) == (1, -1)


def test_restore_does_not_overwrite_unrelated_files(spark, paths):
    export(spark, paths, 1)
    export(spark, paths, 2)
    Path(paths[1], "notes.txt").write_text("")
    with pytest.raises(FileExistsError):
        model_export.restore_export(spark, *paths, 0)
    assert read_exported_values(paths) == (2, -2)


def test_cli_scores_and_restores_exports(spark, paths, tmp_path, capsys):
    def run_command(*args):
        main(args)
        rows = [
            row for row in capsys.readouterr().out.splitlines() if row.startswith("|")
        ]
        return [row.replace("|", " ").split() for row in rows]

    with pytest.raises(SystemExit, match="no complete export"):
        run_command("restore", *paths)
    export(spark, paths, 1)
    export(spark, paths, 2)
    (tmp_path / "v.csv").write_text("1,1,1\n")
    assert run_command("exports", *paths, "--ratings", str(tmp_path / "v.csv")) == [
        ["export", "is_live", "n_obs", "n_cells", "mse", "rmse"],
        ["0", "false", "1", "1", "4.0", "2.0"],
        ["1", "true", "1", "1", "25.0", "5.0"],
    ]
    assert (
        run_command("restore", *paths, "--export", "0")[1:]
        == run_command("exports", *paths)[1:]
        == [["0", "true"], ["1", "false"]]
    )
    assert read_exported_values(paths) == (1, -1)
