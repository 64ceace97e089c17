"""Tiled pairwise comparison of rows within groups that may be too large for a single task."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.plans.joins import lookup_join
from factorframe.plans.workspace import materialize, num_shuffle_partitions

TILES_PER_BATCH = 64


def assign_tiles(
    df: DataFrame, group_col: str, subgroup_col: str, weight: Column, block_size: int
) -> DataFrame:
    """Assign each row a ``_block`` and replicate it to every tile, or block pair ``(_low, _high)``, with that block.

    Groups whose total weight exceeds ``block_size`` are split into blocks by a hash of ``node``. A block can be paired
    with itself. Rows with the same non-null ``subgroup_col`` value do not need to be compared. If a group's largest
    subgroup by weight fills a block, it gets dedicated blocks that are paired only with the remaining blocks, so its
    cost is linear rather than quadratic in its size.
    """
    subgroup_weights = df.groupBy(group_col, F.col(subgroup_col).alias("part")).agg(
        F.sum(weight).alias("weight")
    )
    largest_subgroup = F.expr(
        f"max(if(part IS NULL OR weight < {block_size}, NULL, struct(weight, part))) AS heaviest"
    )
    group_weights = subgroup_weights.groupBy(group_col).agg(
        F.sum("weight").alias("total"), largest_subgroup
    )
    oversized_groups = group_weights.filter(F.col("total") > block_size).selectExpr(
        group_col,
        "heaviest.part AS _main",
        f"ceil(coalesce(heaviest.weight, 0) / {block_size}) AS _main_blocks",
        f"ceil((total - coalesce(heaviest.weight, 0)) / {block_size}) AS _other_blocks",
    )
    is_main = F.col(subgroup_col) == F.col("_main")
    node_hash = F.xxhash64("node")
    main_blocks = F.coalesce("_main_blocks", F.lit(0))
    other_blocks = F.coalesce("_other_blocks", F.lit(1))
    block = F.when(is_main, other_blocks + F.pmod(node_hash, main_blocks)).otherwise(
        F.pmod(node_hash, other_blocks)
    )
    partner_block = F.explode(
        F.sequence(
            F.lit(0), other_blocks + F.when(is_main, 0).otherwise(main_blocks) - 1
        )
    )
    tiled_df = lookup_join(df, materialize(oversized_groups), group_col).filter(
        other_blocks > 0
    )
    tiled_df = tiled_df.select(
        *df.columns, block.alias("_block"), partner_block.alias("_partner")
    )
    return tiled_df.withColumns(
        {
            "_low": F.least("_block", "_partner"),
            "_high": F.greatest("_block", "_partner"),
        }
    )


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a table for each run of two or more consecutive rows with the same ``_tile``."""

    def split_by_tile(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
        tile_ids = batch["_tile"].to_numpy()
        for start, stop in itertools.pairwise(
            [0, *(np.flatnonzero(np.diff(tile_ids)) + 1).tolist(), len(tile_ids)]
        ):
            yield tile_ids[start], batch.slice(start, stop - start)

    for _, group in itertools.groupby(
        itertools.chain.from_iterable(map(split_by_tile, filter(len, batches))),
        itemgetter(0),
    ):
        tile_batches = [tile_batch for _, tile_batch in group]
        if sum(map(len, tile_batches)) > 1:
            yield pa.Table.from_batches(tile_batches).combine_chunks()


def compare_tiles(
    tiled_df: DataFrame,
    group_cols: Sequence[str],
    compare: Callable[[pa.Table, slice, slice], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``compare(table, left, right)`` on every tile that has a pair of rows to compare.

    Row pairs are only materialized inside that call. The slices locate the two blocks in the table and are equal when
    a block is compared with itself. Most tiles are tiny, so they are sorted and sent to Python in shared Arrow batches.
    A task buffers only the batches needed for the current tile.
    """

    def iter_tile_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for table in _tiles(batches):
            low = table["_low"][0].as_py()
            high = table["_high"][0].as_py()
            split_index = int(
                np.searchsorted(table["_block"].to_numpy(), low, side="right")
            )
            if low == high or 0 < split_index < len(table):
                yield compare(
                    table,
                    slice(0, split_index),
                    slice(0 if low == high else split_index, len(table)),
                )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = filter(len, iter_tile_results(batches))
        while tables := list(itertools.islice(results, TILES_PER_BATCH)):
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    # Set the partition count explicitly: Spark coalesces partitions by size, but a tile's cost grows faster than that.
    tile_keys = [*group_cols, "_low", "_high"]
    sorted_df = tiled_df.repartition(
        num_shuffle_partitions(tiled_df.sparkSession), *tile_keys
    ).sortWithinPartitions(*tile_keys, "_block")
    return sorted_df.withColumn("_tile", F.xxhash64(*tile_keys)).mapInArrow(
        compare_partition, schema
    )
