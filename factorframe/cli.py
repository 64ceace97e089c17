"""Command-line interface for running file-based workflows and built-in jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from factorframe import workflows
from factorframe.jobs import (
    evaluation,
    factors,
    files,
    matrix,
    serving,
    streams,
    training,
)
from factorframe.jobs.inputs import (
    EVENT_ORDER,
    STORED_RANK,
    load_observed_ratings,
    load_stored_model,
)
from factorframe.model import AXIS, SIDES
from factorframe.plans.workspace import materialize, output_folder, small_table
from factorframe.sources.model_export import list_exports, restore_export
from factorframe.sources.model_files import ModelFiles, read_factors
from factorframe.sources.rating_files import RatingStore, parse_lines, read_lines
from factorframe.sources.snapshots import read_series
from factorframe.training.settings import Diverged, InvalidSettings, Settings

# A job's result may be as large as its input, so only a preview is shown unless it is written with --result.
PREVIEW_ROWS = 100
HANDLED_EXCEPTIONS = (
    InvalidSettings,
    Diverged,
    OSError,
    workflows.NoObservations,
    workflows.TrainingFailed,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (training, files, matrix, factors, evaluation, serving, streams)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}


def _get_training_args(args: argparse.Namespace) -> tuple[Settings, str, str, str, str]:
    settings = Settings(
        args.rank, args.blocks, args.epochs, args.beta, args.penalty, args.seed
    )
    return (
        settings,
        args.v,
        args.w,
        args.h,
        args.work_dir or f"{args.w.rstrip('/')}.work",
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Factorize rating files and export W and H."""
    report_options = {
        "track_loss": args.track_loss,
        "snapshot_prefix": args.snapshots,
        "save_every": args.save_every,
    }
    return workflows.train_to_files(
        spark, *_get_training_args(args), **report_options
    ).history


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, export, and score the exported files."""
    return workflows.train_and_validate(spark, *_get_training_args(args))


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score saved W and H files against rating files."""
    return workflows.evaluate_saved(
        spark, args.v, args.w, args.h, output_folder(spark, args.work_dir)
    )


def _exports_to_df(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    rows = [
        (export.number, export.is_live)
        for export in list_exports(spark, args.w, args.h)
    ]
    return small_table(spark, rows, workflows.EXPORTS_SCHEMA)


def _exports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the models exported to the W and H paths, and score them if ratings are given."""
    if args.ratings is None:
        return _exports_to_df(spark, args)
    return workflows.score_exports(
        spark, args.ratings, args.w, args.h, output_folder(spark, args.work_dir)
    )


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Complete an interrupted export, or roll back to an earlier one."""
    restore_export(spark, args.w, args.h, args.export)
    return _exports_to_df(spark, args)


def _curve(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score every saved epoch in a snapshot series."""
    series = read_series(spark, args.prefix)
    return workflows.score_series(
        spark, args.v, series, output_folder(spark, args.work_dir)
    ).orderBy("epoch")


def _resume(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Resume training from the last complete snapshot in a series."""
    return workflows.resume_series(
        spark,
        args.v,
        read_series(spark, args.prefix),
        args.prefix,
        args.out_prefix,
        output_folder(spark, args.work_dir),
        epochs=args.epochs,
        num_blocks=args.blocks,
        beta=args.beta,
        penalty=args.penalty,
    )


def _balanced(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a data directory's stored model on load-balanced id ranges, and export W and H."""
    settings = Settings(STORED_RANK, args.blocks, args.epochs, args.beta, args.penalty)
    observed_df = load_observed_ratings(spark, args.data_dir)
    stored_model = load_stored_model(spark, args.data_dir)
    return workflows.train_balanced(
        observed_df, settings, stored_model, EVENT_ORDER, args.w, args.h
    )[0].history


def _align(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Align saved W and H files to the factor space of a data directory's stored model."""
    model_files = ModelFiles.read_pair(spark, args.w, args.h)
    aligned_df = workflows.align_files(
        model_files, load_stored_model(spark, args.data_dir), args.model_dir
    )
    return aligned_df.selectExpr(
        "count(*) AS n_vectors",
        "count(distance) AS n_anchors",
        "avg(distance) AS mean_distance",
    )


def _allocate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Allocate matrix columns to rows, subject to per-row and per-column capacity limits."""
    allocation_df = serving.allocate_limited_columns(
        spark, args.data_dir, args.folder, args.per_row, args.per_column
    )
    return allocation_df.selectExpr(
        "count(*) AS n_pairs", "count(DISTINCT row_id) AS n_rows", "sum(score) AS total"
    )


def _purge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a data directory without its inactive raters, and refit the columns that they rated."""
    changes_df = factors.purge_inactive_rows(
        spark, args.data_dir, args.folder, args.days
    )
    return changes_df.groupBy("side").agg({"id": "count", "n_removed": "sum"})


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest new rating files into a typed table and quarantine invalid lines."""
    parsed_df = materialize(parse_lines(read_lines(spark, args.v)))
    RatingStore(spark, args.store).ingest(parsed_df)
    return parsed_df.groupBy("status").count()


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a W or H file to a Parquet table of factor vectors."""
    read_factors(spark, args.file, args.side).withColumnRenamed(
        "id", AXIS[args.side]
    ).write.parquet(args.table)


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in job on a data directory."""
    job = JOBS[args.name]
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, args.data_dir, args.out_dir)
        if accepts_out_dir
        else job(spark, args.data_dir)
    )
    if args.result is None:
        result_df.show(PREVIEW_ROWS, truncate=False)
    else:
        result_df.write.parquet(args.result)


ARGUMENTS = {
    "rank": {"type": int, "help": "values per vector"},
    "blocks": {
        "type": int,
        "help": "blocks per axis, which is the number of tasks that train at once",
    },
    "epochs": {"type": int, "help": "passes over the ratings"},
    "beta": {"type": float, "help": "decay of the step size"},
    "penalty": {"type": float, "help": "weight lambda of the squared vector lengths"},
    "v": {"help": "a rating file, a folder of them, or a .parquet line archive"},
    "w": {"help": "the W file"},
    "h": {"help": "the H file"},
    "prefix": {
        "help": "the path prefix of <prefix>W_<epoch>.csv and <prefix>H_<epoch>.csv"
    },
    "out_prefix": {"help": "the path prefix for the new snapshots"},
    "store": {"help": "the folder of the ratings table"},
    "side": {"choices": SIDES, "help": "which matrix the file holds"},
    "file": {"help": "the model file"},
    "table": {"help": "where to write the table"},
    "name": {"choices": sorted(JOBS), "metavar": "name", "help": "one of: %(choices)s"},
    "data_dir": {"help": "the folder of the input tables"},
    "model_dir": {"help": "where to write the two factor tables"},
    "per_row": {"type": int, "help": "the most columns that a row gets"},
    "per_column": {"type": int, "help": "the most rows that get a column"},
    "days": {
        "type": int,
        "help": "the retention period, counted back from the last rating received",
    },
    "folder": {"help": "a new folder for the output"},
    "--seed": {
        "type": int,
        "default": Settings.seed,
        "help": "seed of the start vectors",
    },
    "--track-loss": {
        "action": "store_true",
        "help": "report loss and RMSE after every epoch",
    },
    "--save-every": {
        "type": int,
        "metavar": "EPOCHS",
        "help": "save progress and log the losses this often",
    },
    "--snapshots": {
        "metavar": "PREFIX",
        "help": "also export every epoch's model under this path prefix",
    },
    "--ratings": {"metavar": "V", "help": "rating files to score every export against"},
    "--export": {
        "type": int,
        "metavar": "NUMBER",
        "help": "the export to put in place; by default the newest",
    },
    "--work-dir": {"help": "where quarantined lines, progress and reports go"},
    "--out-dir": {"help": "where the job writes its outputs"},
    "--result": {
        "help": "write the result here as Parquet instead of showing a preview"
    },
}
TRAINING_ARGS = "rank blocks epochs beta penalty v w h --seed --work-dir"
COMMANDS = {
    "train": (_train, f"{TRAINING_ARGS} --track-loss --save-every --snapshots"),
    "validate": (_validate, TRAINING_ARGS),
    "score": (_score, "v w h --work-dir"),
    "exports": (_exports, "w h --ratings --work-dir"),
    "restore": (_restore, "w h --export"),
    "curve": (_curve, "prefix v --work-dir"),
    "resume": (_resume, "blocks epochs beta penalty v prefix out_prefix --work-dir"),
    "balanced": (_balanced, "blocks epochs beta penalty data_dir w h"),
    "align": (_align, "w h data_dir model_dir"),
    "allocate": (_allocate, "per_row per_column data_dir folder"),
    "purge": (_purge, "days data_dir folder"),
    "ingest": (_ingest, "v store"),
    "import": (_import, "side file table"),
    "job": (_job, "name data_dir --out-dir --result"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="factorframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command")
    for name, (handler, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Cluster configuration comes from ``spark-submit``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("factorframe").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"factorframe {args.command}").config(
        "spark.ui.enabled", "false"
    )
    try:
        result_df = args.run(
            SparkSession.getActiveSession() or builder.getOrCreate(), args
        )
    except HANDLED_EXCEPTIONS as exc:
        raise SystemExit(f"factorframe {args.command}: {exc}") from exc
    if result_df is not None:
        result_df.show(result_df.count(), truncate=False)
