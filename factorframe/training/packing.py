"""Partition stratified observations into tiles and compute each vector's route through them.

* A *tile* is a whole block if that fits in one task, and otherwise a range of ``tile_size`` consecutive visits in it.
  A task holds one tile and only the vectors it references, so its memory is bounded regardless of block size or
  skew. A vector is transferred once per tile that references it, so blocks are split only when necessary.
* A *piece* is a contiguous range of a tile. Pieces are sorted and packed in parallel, and trained sequentially.
* A *turn* trains one tile of every block of a stratum in parallel. A stratum whose blocks each fit in one tile
  takes one turn; a stratum with an oversized block takes more. The tile size never changes the result.
* With many small blocks, a tile is a square *block group* of adjacent blocks, which its task trains in stratum order.
  Every vector's blocks are still processed in the same order, but it is transferred once per group, not per block.
* A *stop* is a tile that references a given vector.

A vector's ``key`` is its id for a row, and the bitwise complement of its id for a column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorframe import filesystem
from factorframe.operators.blocks import number_visits, select_stratum, visit_order
from factorframe.plans.bundles import apply_to_groups
from factorframe.plans.joins import lookup_join
from factorframe.plans.workspace import (
    materialize,
    save_and_measure,
    scratch_scope,
    write_table,
)
from factorframe.training.tiles import (
    BLOCK_NO,
    STOPS_SCHEMA,
    TILE_SCHEMA,
    list_stops,
    pack_piece,
    pack_routes,
)

VISITS_PER_PIECE = 250_000
DRAWS_PER_PIECE = 32
VISITS_PER_FILE = 1_000_000
# Blocks are grouped until a turn has this many visits per vector, subject to the minimum task count below.
VISITS_WORTH_A_TRIP = 2
FEWEST_TASKS = 4
TILE = ["turn", "task"]

TileCounts = dict[int, dict[int, int]]


@dataclass(frozen=True)
class Packing:
    """Metadata for stored tiles. Its size scales with the number of blocks, not the number of observations.

    Attributes:
        folder: the root directory of the tiles, with those of turn t in the partition ``turn=t``.
        turns_per_stratum: the turn numbers reserved per stratum. Stratum s starts at ``s * turns_per_stratum``.
        turns_per_epoch: the number of turns in an epoch, including empty ones.
        square_side: the number of blocks along each side of a tile. Above 1, a stratum is a diagonal of block groups.
        tile_counts: for each non-empty stratum, a mapping from tile count to the number of blocks with that count.
        first_stops: ``(key, turn, block)`` of each vector's first stop in an epoch.
    """

    folder: str
    turns_per_stratum: int
    turns_per_epoch: int
    square_side: int
    tile_counts: TileCounts
    first_stops: DataFrame

    def width(self, turn_no: int) -> int:
        """Return the number of tasks, numbered from 0, that may have a tile in this turn."""
        stratum, tile_no = divmod(turn_no, self.turns_per_stratum)
        return sum(
            n_blocks
            for n_tiles, n_blocks in self.tile_counts.get(stratum, {}).items()
            if n_tiles > tile_no
        )

    def turns(self) -> Iterator[int]:
        """Yield the non-empty turns of an epoch in order."""
        for stratum, counts in sorted(self.tile_counts.items()):
            yield from range(
                stratum * self.turns_per_stratum,
                stratum * self.turns_per_stratum + max(counts),
            )


def _assign_block_groups(strata: DataFrame, num_blocks: int, side: int) -> DataFrame:
    """Relabel the observations by block group, keeping the original block as ``BLOCK_NO``.

    A group on the main diagonal contains both the first and the last strata, so one half runs at the start of an epoch
    and the other at the end.
    """
    col_block = f"pmod(row_block - stratum, {num_blocks})"
    n_groups = math.ceil(num_blocks / side)
    row_group = f"(row_block div {side})"
    col_group = f"({col_block} div {side})"
    stratum = f"if({row_group} = {col_group} AND row_block < {col_block}, {n_groups}, pmod({row_group} - {col_group}, {n_groups}))"
    labels = (
        f"int({stratum}) AS diagonal",
        f"int({row_group}) AS down",
        f"stratum * {num_blocks}L + row_block AS {BLOCK_NO}",
    )
    labeled = strata.selectExpr("*", *labels).drop("stratum", "row_block")
    return labeled.withColumnsRenamed({"diagonal": "stratum", "down": "row_block"})


def _measure_blocks(
    strata: DataFrame, n_obs: int, tile_size: int, whole_size: int
) -> tuple[DataFrame | None, int]:
    """Return each block's ``tiles`` and ``task`` (None if no block is split), and an upper bound on block size.

    The blocks with the most tiles get a stratum's lowest task numbers, so its later turns need only those tasks.
    """
    if n_obs <= tile_size:
        return None, max(n_obs, 1)
    # The approximate count is accurate to a few percent and only affects how a block is split.
    vector_count = "approx_count_distinct(row_id) + approx_count_distinct(col_id)"
    fits_one_tile = f"count(*) <= {whole_size} AND {vector_count} <= {2 * tile_size}"
    n_tiles = F.expr(f"if({fits_one_tile}, 1, (count(*) - 1) div {tile_size} + 1)")
    sizes = strata.groupBy("stratum", "row_block").agg(
        F.count("*").alias("count"), n_tiles.alias("tiles")
    )
    task = (
        F.row_number().over(
            Window.partitionBy("stratum").orderBy(F.desc("tiles"), "row_block")
        )
        - 1
    )
    sizes, metrics = save_and_measure(
        sizes.withColumn("task", task), fullest=F.max("count"), tiles=F.max("tiles")
    )
    return sizes.drop("count") if metrics["tiles"] > 1 else None, metrics["fullest"]


def _number_split_block_visits(
    strata: DataFrame, sizes: DataFrame | None, order: Sequence[str]
) -> tuple[DataFrame, TileCounts]:
    """Add ``task`` and ``visit_no`` (0 in single-tile blocks). Also return tile counts, empty if no block is split."""
    join_keys = ["stratum", "row_block"]
    tile_counts = {}
    if sizes is None:
        return (
            strata.selectExpr("*", "0L AS visit_no").withColumnRenamed(
                "row_block", "task"
            ),
            tile_counts,
        )
    for stratum, n_tiles, n_blocks in (
        sizes.groupBy("stratum", "tiles").count().collect()
    ):
        tile_counts.setdefault(stratum, {})[n_tiles] = n_blocks
    split_df, unsplit_df = (
        lookup_join(strata, sizes.filter(cond), join_keys, "inner")
        for cond in ("tiles > 1", "tiles = 1")
    )
    numbered = materialize(number_visits(split_df, order)).unionByName(
        unsplit_df.selectExpr("*", "0L AS visit_no")
    )
    return numbered.drop("row_block", "tiles"), tile_counts


def _assign_pieces(visits: DataFrame, order: Sequence[str], fullest: int) -> DataFrame:
    """Add ``piece``, which increases in visit order within a tile, and ``share``, which salts a piece of duplicates.

    Piece boundaries are visits sampled by a hash of their values, so they are independent of partitioning. A visit
    with roughly enough duplicates to fill a piece is also a boundary. Duplicates of a boundary are interchangeable
    and form their own piece.
    """
    if fullest <= VISITS_PER_PIECE:
        return visits.selectExpr("*", "0 AS piece", "0 AS share")
    visit = F.struct(*order)
    stride = max(VISITS_PER_PIECE // DRAWS_PER_PIECE, 1)
    flagged = visits.select(
        *TILE, visit.alias("visit"), (F.xxhash64(*order) % stride == 0).alias("drawn")
    )
    sample = (
        flagged.filter(F.col("drawn") | (F.rand(0) < 1 / stride))
        .groupBy(*flagged.columns)
        .count()
    )
    boundaries, metrics = save_and_measure(
        sample.withColumn(
            "draw_no",
            F.count_if("drawn").over(Window.partitionBy(*TILE).orderBy("visit")),
        )
        .filter(
            f"drawn AND draw_no % {DRAWS_PER_PIECE} = 0 OR count >= {DRAWS_PER_PIECE}"
        )
        .groupBy(*TILE)
        .agg(F.sort_array(F.collect_list("visit")).alias("_cuts")),
        most=F.max(F.size("_cuts")),
    )
    # Binary search for the number of boundaries before each visit.
    df = visits.join(F.broadcast(boundaries), TILE, "left").withColumn(
        "_before", F.lit(0)
    )
    position = F.col("_before")
    for level in reversed(range((metrics["most"] or 0).bit_length())):
        is_after_boundary = F.get("_cuts", position + (2**level - 1)) < visit
        df = df.withColumn(
            "_before", position + F.when(is_after_boundary, 2**level).otherwise(0)
        )
    df = df.withColumn(
        "piece", 2 * position + F.get("_cuts", position).eqNullSafe(visit).cast("int")
    )
    return df.select(
        *visits.columns,
        "piece",
        (F.col("piece") % 2 * F.spark_partition_id()).alias("share"),
    )


def _build_vector_routes(
    pieces: DataFrame, turns_per_epoch: int, excluded: DataFrame | None
) -> DataFrame:
    """Return one row per tile and vector, with the vector's degree and the turns to ``wait`` until its ``next_block``.

    The ``excluded`` observations contribute only to the degrees. A vector has at most one stop per turn, so the window
    partitions stay small even for the most frequent id.
    """
    stops = (
        pieces.select(*TILE, "touched")
        .groupBy(*TILE)
        .applyInArrow(list_stops, STOPS_SCHEMA)
    )
    if excluded is not None:
        excluded_counts = (
            excluded.selectExpr("explode(array(row_id, ~col_id)) AS key")
            .groupBy("key")
            .count()
        )
        stops = stops.unionByName(excluded_counts, allowMissingColumns=True)
    stops = stops.withColumn(
        "degree", F.sum("count").over(Window.partitionBy("key"))
    ).filter("turn IS NOT NULL")
    route_window = "OVER (PARTITION BY key ORDER BY turn)"
    return stops.selectExpr(
        "turn",
        "task",
        "key",
        "degree",
        f"coalesce(lead(turn) {route_window}, first(turn) {route_window} + {turns_per_epoch}) - turn AS wait",
        f"coalesce(lead(task) {route_window}, first(task) {route_window}) AS next_block",
        f"lead(turn) {route_window} IS NULL AS ends_epoch",
    )


def _pack_routes(
    _: tuple[pa.Scalar, ...], stops: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield from pack_routes(pa.Table.from_batches(stops)).to_batches()


def pack_strata(
    strata: DataFrame,
    folder: str,
    *,
    n_obs: int,
    n_vectors: int,
    num_blocks: int,
    order: Sequence[str],
    tile_size: int,
    whole_size: int,
    only_stratum: int | None,
) -> Packing:
    """Write the tiles of all strata, or of ``only_stratum`` if given, to ``folder``.

    A block is not split if it has at most ``whole_size`` observations and no more vectors than ``tile_size``
    observations could reference.
    """
    order = visit_order(order)
    with scratch_scope():
        projected = strata.select("stratum", "row_block", *order)
        task_lower_bounds = (
            n_vectors // (2 * tile_size) + 1,
            math.isqrt(n_obs // whole_size) + 1,
        )
        n_tasks = max(
            FEWEST_TASKS,
            n_obs // (VISITS_WORTH_A_TRIP * max(n_vectors, 1)),
            *task_lower_bounds,
        )
        side = max(num_blocks // n_tasks, 1) if only_stratum is None else 1
        while True:
            grouped = (
                _assign_block_groups(projected, num_blocks, side)
                if side > 1
                else projected
            )
            block_sizes, max_block_size = _measure_blocks(
                grouped, n_obs, tile_size, whole_size
            )
            if block_sizes is None or side == 1:
                break
            side = 2 * side // 3
        n_tasks, order = math.ceil(num_blocks / side), (
            [BLOCK_NO, *order] if side > 1 else order
        )
        numbered, tile_counts = _number_split_block_visits(grouped, block_sizes, order)
        turns_per_stratum = max(map(max, tile_counts.values()), default=1)
        turns_per_epoch = turns_per_stratum * n_tasks + (side > 1)
        turn = F.expr(f"int(stratum * {turns_per_stratum} + visit_no div {tile_size})")
        visits, excluded = numbered.withColumn("turn", turn), None
        if only_stratum is not None:
            visits, excluded = select_stratum(visits, only_stratum), projected.filter(
                F.col("stratum") != only_stratum
            )
            tile_counts = {
                stratum: tiles
                for stratum, tiles in tile_counts.items()
                if stratum == only_stratum
            }

        def write_tiles(df: DataFrame) -> None:
            # These rows are very large, so limit the records per file to keep the reader's batches small.
            writer = df.write.option(
                "maxRecordsPerFile",
                VISITS_PER_FILE // min(max_block_size, VISITS_PER_PIECE),
            )
            writer.mode("append").partitionBy("turn").parquet(f"{folder}/tiles")

        def pack(
            _: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield from pack_piece(pa.Table.from_batches(batches), order).to_batches()

        piece_visits = _assign_pieces(
            visits.select(*TILE, *order), order, max_block_size
        )
        n_pieces = n_tasks**2 + n_obs // VISITS_PER_PIECE
        write_tiles(
            apply_to_groups(
                piece_visits, [*TILE, "piece", "share"], pack, TILE_SCHEMA, n_pieces
            )
        )
        pieces = strata.sparkSession.read.schema(TILE_SCHEMA).parquet(f"{folder}/tiles")
        stops = write_table(
            _build_vector_routes(pieces, turns_per_epoch, excluded), f"{folder}/stops"
        )
        write_tiles(
            apply_to_groups(
                stops, TILE, _pack_routes, TILE_SCHEMA, n_tasks * turns_per_epoch
            )
        )
    if not tile_counts:
        partition_paths = filesystem.glob(
            strata.sparkSession, f"{filesystem.literal(folder)}/tiles/turn=*"
        )
        tile_counts = {
            int(path.rsplit("=", 1)[1]): {1: n_tasks} for path in partition_paths
        }
    # Routes wrap around: a vector's last stop in an epoch points to its first stop in the next.
    first_stops = stops.filter("ends_epoch").selectExpr(
        "key", f"turn + wait - {turns_per_epoch}", "next_block"
    )
    first_stops = first_stops.toDF("key", "turn", "block")
    return Packing(
        f"{folder}/tiles",
        turns_per_stratum,
        turns_per_epoch,
        side,
        tile_counts,
        first_stops,
    )
