"""Export a model as dense, headerless CSV with four decimal places.

The W file has one line per row id and the H file one line per factor. Ids without a vector are zero-filled. Each file
is a directory of part files containing whole lines, which any text reader can consume in name order.

Output is staged under ``<path>.versions``. The old directories are then archived there, and only after that are the
new ones renamed into place. If a run is interrupted at any point, readers therefore see the old model, the new model
or a missing path. This requires a file system with atomic directory renames, such as HDFS. Part file names are unique
across exports, so a reader that listed the old parts fails rather than reading new ones.

A model's two directories share a label, stored as the name of an empty marker file. It pairs them regardless of
location, so ``restore_export`` can complete an interrupted export or roll back to an earlier one using only renames.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe import filesystem
from factorframe.filesystem import create_in_task, rename_in_task
from factorframe.functions.text import format_four_decimals_sql
from factorframe.model import SIDES, Model
from factorframe.operators.factors import densify_factors
from factorframe.operators.matrix import Shape
from factorframe.plans.concurrency import map_concurrently
from factorframe.sources.versions import PREFIX, Versions

VALUES_PER_PIECE = 1_000_000
# Spark pads part numbers to five digits, so at most this many part files sort correctly by name.
MOST_PARTS = 100_000
LABEL_FILE = "_EXPORT"


class Export(NamedTuple):
    """A complete model export. Later exports have higher numbers, and a live export is published at both paths."""

    number: int
    is_live: bool
    w_folder: str
    h_folder: str


def to_export_precision(vector_col: str) -> Column:
    """Round a vector to the values it would have after being exported and read back."""
    return F.expr(
        f"transform({vector_col}, value -> try_cast({format_four_decimals_sql('value')} AS double) + 0D)"
    )


def _write_rows(
    dense: DataFrame, folder: str, size: int, rank: int, values_per_piece: int
) -> None:
    lines_per_part = max(values_per_piece // rank, size // MOST_PARTS + 1)
    line_sql = f"array_join(transform(features, value -> {format_four_decimals_sql('value')}), ',')"
    lines = dense.selectExpr(
        f"int(id div {lines_per_part}) AS part", "id", f"{line_sql} AS line"
    )
    partitioned = lines.repartitionById(max(size - 1, 0) // lines_per_part + 1, "part")
    partitioned.sortWithinPartitions("id").select("line").write.option(
        "maxRecordsPerFile", 0
    ).text(folder)


def _write_columns(
    dense: DataFrame, folder: str, size: int, rank: int, values_per_piece: int
) -> None:
    """Write one single-line part file per factor.

    Each line is formatted in parallel pieces that are streamed to the file, so no task holds a whole line in memory.
    """
    folder_uri = filesystem.get_qualified_uri(dense.sparkSession, folder)
    write_id = uuid.uuid4().hex

    def write_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece for batch in batches for piece in batch.to_pylist())
        for factor, line_pieces in itertools.groupby(
            pieces, lambda piece: piece["factor"]
        ):
            # Readers skip hidden files, so they never see partial output from a failed task attempt.
            temp_name = f".attempt-{uuid.uuid4().hex}"
            with create_in_task(folder_uri, temp_name) as stream:
                for piece in line_pieces:
                    stream.write(
                        piece["text"].encode()
                        + (b"\n" if piece["last_id"] == size - 1 else b",")
                    )
            rename_in_task(folder_uri, temp_name, f"part-{factor:010d}-{write_id}.txt")
            yield pa.record_batch({"factor": [factor]})

    values = dense.select("id", F.posexplode("features").alias("factor", "value"))
    fields = values.withColumn("field", F.expr(format_four_decimals_sql("value")))
    pieces = fields.groupBy(
        "factor", F.expr(f"id div {values_per_piece} AS piece")
    ).agg(
        F.max("id").alias("last_id"),
        F.expr(
            "array_join(sort_array(collect_list(struct(id, field))).field, ',') AS text"
        ),
    )
    sorted_pieces = pieces.repartitionById(rank, "factor").sortWithinPartitions("piece")
    sorted_pieces.mapInArrow(write_lines, "factor bigint").collect()
    filesystem.write_text_atomic(dense.sparkSession, f"{folder}/_SUCCESS", "")


def validate_export_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if a path is duplicated or contains anything but a previous export, so unrelated data is never moved."""
    if len(
        {filesystem.get_qualified_uri(spark, path).rstrip("/") for path in paths}
    ) < len(paths):
        raise FileExistsError(f"W and H cannot both be exported to {paths[0]}")
    for path in paths:
        if filesystem.is_file(spark, path):
            raise FileExistsError(
                f"{path} is a plain file, but an export is a folder; choose another path"
            )
        n_visible, n_parts = (
            filesystem.count(spark, f"{filesystem.literal(path)}/{prefix}*")
            for prefix in ("[^._]", "part-")
        )
        if n_visible > n_parts:
            raise FileExistsError(
                f"{path} holds more than the parts of an export; choose another path"
            )


def _write_draft(
    factors: DataFrame,
    path: str,
    side: str,
    size: int,
    rank: int,
    values_per_piece: int,
) -> str:
    staging_dir = f"{path.rstrip('/')}.versions/draft-{uuid.uuid4().hex}"
    write_fn = {"w": _write_rows, "h": _write_columns}[side]
    write_fn(
        densify_factors(factors, size, rank), staging_dir, size, rank, values_per_piece
    )
    return staging_dir


def _publish(spark: SparkSession, drafts: Mapping[str, str]) -> None:
    """Move each staged directory to its output path. All old outputs are archived before any new one is published."""
    for path in drafts:
        if filesystem.exists(spark, path):
            archive = Versions(spark, f"{path.rstrip('/')}.versions")
            filesystem.rename(
                spark, path, f"{archive.root}/{PREFIX}{archive.next_label()}"
            )
    for path, folder in drafts.items():
        filesystem.rename(spark, folder, path)


def _folders_by_label(
    spark: SparkSession, path: str, side: str
) -> dict[tuple[int, str], str]:
    """Map each ``(number, token)`` label to its live, archived or staged directory for one side of the model."""
    escaped_path = filesystem.literal(path.rstrip("/"))
    marker_glob = f"{LABEL_FILE}-{side}-*"

    def parse_label(file: str) -> tuple[int, str]:
        _, number, token = file.rsplit("-", 2)
        return int(number), token

    inactive_dirs = {
        parse_label(file): file.rsplit("/", 1)[0]
        for file in filesystem.glob(spark, f"{escaped_path}.versions/*/{marker_glob}")
    }
    return inactive_dirs | {
        parse_label(file): path
        for file in filesystem.glob(spark, f"{escaped_path}/{marker_glob}")
    }


def write_factors(
    factors: DataFrame,
    path: str,
    side: str,
    size: int,
    rank: int,
    values_per_piece: int = VALUES_PER_PIECE,
) -> None:
    """Export the vectors for ids below ``size`` as a W or H file. ``values_per_piece`` does not affect the text."""
    validate_export_paths(factors.sparkSession, path)
    _publish(
        factors.sparkSession,
        {path: _write_draft(factors, path, side, size, rank, values_per_piece)},
    )


def export_model(model: Model, shape: Shape, w_path: str, h_path: str) -> None:
    """Export W and H. Neither path changes until both are written, and old and new files are never live together."""
    spark = model.w.sparkSession
    paths = {"w": w_path, "h": h_path}
    validate_export_paths(spark, w_path, h_path)

    def stage_side(side: str) -> str:
        return _write_draft(
            model.side(side),
            paths[side],
            side,
            shape.size(side),
            model.rank,
            VALUES_PER_PIECE,
        )

    staging_dirs = dict(zip(SIDES, map_concurrently(spark, stage_side, SIDES)))
    existing_numbers = (
        number
        for side in SIDES
        for number, _ in _folders_by_label(spark, paths[side], side)
    )
    label = f"{max(existing_numbers, default=-1) + 1}-{uuid.uuid4().hex}"
    for side in SIDES:
        filesystem.touch(spark, f"{staging_dirs[side]}/{LABEL_FILE}-{side}-{label}")
    _publish(spark, {paths[side]: staging_dirs[side] for side in SIDES})


def list_exports(spark: SparkSession, w_path: str, h_path: str) -> list[Export]:
    """List the exports to these paths whose W and H directories are both complete and still exist, oldest first."""
    w_dirs = _folders_by_label(spark, w_path, "w")
    h_dirs = _folders_by_label(spark, h_path, "h")
    pairs = (
        (label[0], (w_dirs[label], h_dirs[label]))
        for label in sorted(w_dirs.keys() & h_dirs.keys())
    )
    return [
        Export(number, folders == (w_path, h_path), *folders)
        for number, folders in pairs
    ]


def restore_export(
    spark: SparkSession, w_path: str, h_path: str, number: int | None = None
) -> Export:
    """Publish an export from ``list_exports``. Defaults to the latest, which completes an interrupted export.

    The replaced export is archived, and an interruption is as safe as during an export. As with an export, there must
    be no concurrent writers to these paths.
    """
    exports = [
        export
        for export in list_exports(spark, w_path, h_path)
        if number in (None, export.number)
    ]
    if not exports:
        description = "export" if number is None else f"export {number}"
        raise FileNotFoundError(f"{w_path} and {h_path} have no complete {description}")
    validate_export_paths(spark, w_path, h_path)
    selected = exports[-1]
    source_dirs = {w_path: selected.w_folder, h_path: selected.h_folder}
    _publish(
        spark, {path: folder for path, folder in source_dirs.items() if folder != path}
    )
    return Export(selected.number, True, w_path, h_path)


def are_complete(spark: SparkSession, *paths: str) -> bool:
    """Return whether all the given model files exist and none is still being written by a Spark job."""
    return all(
        filesystem.exists(spark, path)
        and not filesystem.exists(spark, f"{path}/_temporary")
        for path in paths
    )
