"""End-to-end tests for the CLI workflows, using plain text files."""

import pytest
from factorframe.cli import main
from factorframe.model import Model
from factorframe.sources.model_export import are_complete
from factorframe.training.grid import TrainingGrid
from factorframe.training.settings import Settings
from tests.support import serial
from tests.support.frames import Stopped, inject_failure_at_call
from tests.support.made_up import SMALL_RATINGS

W_TEXT = "1.0000,2.0000\n1.0000,1.0000\n0.0000,0.0000\n2.0000,0.5000\n0.5000,1.0000\n"
H_TEXT = "1.0000,1.0000,0.0000,2.0000\n2.0000,0.0000,0.0000,1.0000\n"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the sample data directory and returns the printed rows."""
    (tmp_path / "v.csv").write_text(
        "".join(
            f"{row + 1},{col + 1},{rating:g}\n" for row, col, rating in SMALL_RATINGS
        )
    )
    (tmp_path / "W_0.csv").write_text(W_TEXT)
    (tmp_path / "H_0.csv").write_text(H_TEXT)

    def run_command(command: str) -> list[dict]:
        main(command.replace("@", f"{tmp_path}/").split())
        table = [
            row.strip("|").split("|")
            for row in capsys.readouterr().out.splitlines()
            if row.startswith("|")
        ]
        return [
            {name.strip(): cell.strip() for name, cell in zip(table[0], row)}
            for row in table[1:]
        ]

    return run_command


def test_score(run):
    assert run("score @v.csv @W_0.csv @H_0.csv")[0]["mse"] == "1.6875"


def test_score_reports_unparseable_values_and_rank_mismatch(run, tmp_path, caplog):
    (tmp_path / "narrow.csv").write_text("1,nan,0,2\n")
    run("score @v.csv @W_0.csv @narrow.csv --work-dir @work")
    assert (
        "1 unreadable" in caplog.text and "W has rank 2 but H has rank 1" in caplog.text
    )
    (report_file,) = tmp_path.glob("work/model_report/*/files/*.csv")
    assert report_file.read_text().count("false") == 2


def test_curve(run, tmp_path):
    (tmp_path / "W_1.csv").write_text("0,0\n")
    (tmp_path / "H_1.csv").write_text(H_TEXT)
    assert [row["mse"] for row in run("curve @ @v.csv --work-dir @work")] == [
        "1.6875",
        "12.125",
    ]
    (curve_file,) = tmp_path.glob("work/curves/*/*/*.csv")
    assert curve_file.read_text() == "epoch,error\n0,1.6875\n1,12.125\n"


def test_train_then_score_equals_validate(run):
    settings = Settings(2, 3, 4, 0.5, 0.1)
    model = serial.train(
        serial.initialize_model(SMALL_RATINGS, 2), SMALL_RATINGS, settings
    )
    history = run("train 2 3 4 0.5 0.1 @v.csv @w.csv @h.csv --track-loss")
    assert float(history[-1]["loss"]) == pytest.approx(
        serial.loss(model, SMALL_RATINGS)
    )
    expected = pytest.approx(
        serial.compute_summed_mse(
            serial.round_to_export_precision(model), SMALL_RATINGS
        )
    )
    assert float(run("score @v.csv @w.csv @h.csv")[0]["mse"]) == expected
    assert (
        float(run("validate 2 3 4 0.5 0.1 @v.csv @w.csv @h.csv")[0]["mse"]) == expected
    )


def test_snapshots_are_written_resumed_in_place_and_scored(run):
    history = run(
        "train 2 2 2 0.5 0.1 @v.csv @w.csv @h.csv --track-loss --snapshots @series/"
    )
    history += run("resume 2 1 0.5 0.1 @v.csv @series/ @series/")
    curve = [float(row["mse"]) ** 0.5 for row in run("curve @series/ @v.csv")]
    assert curve == pytest.approx([float(row["rmse"]) for row in history], abs=1e-3)


def test_resume_in_place_rejects_stale_snapshots(run, tmp_path):
    (tmp_path / "W_2.csv").write_text(W_TEXT)
    (tmp_path / "H_2.csv").write_text(H_TEXT)
    with pytest.raises(SystemExit, match="stale"):
        run("resume 2 1 0.5 0.1 @v.csv @ @")


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("train 0 2 1 0.6 0.1 @v.csv @w.csv @h.csv", "rank must be"),
        ("train 2 2 1 0.6 0.1 @W_0.csv @w.csv @h.csv", "no well-formed line"),
        (
            "validate 2 1 12 0 0.1 @v.csv @w.csv @h.csv",
            "nothing was scored.*not finite",
        ),
        ("train 2 2 1 0.6 0.1 @v.csv @w.csv @H_0.csv", "plain file"),
        ("train 2 2 1 0.6 0.1 @v.csv @w.csv @h.csv --save-every 0", "at least 1"),
        ("score @v.csv @w.csv @h.csv", "no complete model file"),
    ],
)
def test_failed_run_reports_error_and_exports_no_model(
    spark, run, tmp_path, line, message
):
    with pytest.raises(SystemExit, match=message):
        run(line)
    assert not are_complete(spark, str(tmp_path / "w.csv"), str(tmp_path / "h.csv"))


def test_ingest_and_import(spark, run, tmp_path):
    assert run("ingest @v.csv @store") == [{"status": "ok", "count": "8"}]
    run("import h @H_0.csv @table")
    assert spark.read.parquet(str(tmp_path / "table")).filter(
        "col_id = 3"
    ).first().features == [2.0, 1.0]


def test_balanced_training_then_align(spark, run, awkward, tmp_path):
    assert [
        row["epoch"]
        for row in run(f"balanced 3 2 0.6 0.1 {awkward.path} @w.csv @h.csv")
    ] == ["0", "1"]
    (summary,) = run(f"align @w.csv @h.csv {awkward.path} @aligned")
    assert (
        Model.load(spark, str(tmp_path / "aligned"), 10).vectors().count()
        == int(summary["n_vectors"])
        > 0
    )


def test_checkpointing_every_epoch_logs_loss_during_training(run, monkeypatch, caplog):
    inject_failure_at_call(monkeypatch, TrainingGrid, "train", 4)
    with pytest.raises(Stopped):
        run("train 2 2 4 0.5 0.1 @v.csv @w.csv @h.csv --track-loss --save-every 1")
    assert "epoch 0: loss" in caplog.text and "epoch 1: loss" in caplog.text


def test_allocate_and_purge_accept_limit_arguments(spark, run, awkward, tmp_path):
    (summary,) = run(f"allocate 1 2 {awkward.path} @shares")
    col_counts_df = (
        spark.read.parquet(str(tmp_path / "shares" / "allocation"))
        .groupBy("col_id")
        .count()
    )
    assert (
        summary["n_pairs"] == summary["n_rows"]
        and max(row["count"] for row in col_counts_df.collect()) == 2
    )
    assert {row["side"] for row in run(f"purge 1 {awkward.path} @purged")} == {"w", "h"}


def test_job_by_name(run, awkward):
    assert run(f"job matrix_stats {awkward.path}")[0]["n_obs"] == str(
        len(awkward.observed())
    )
