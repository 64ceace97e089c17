"""Partition the matrix into a grid of blocks and group the blocks into conflict-free strata.

A *stratum* is a wrapped diagonal of the grid. Its blocks share no rows or columns, so they can be
trained in parallel. The number of blocks is part of a model's definition and never depends on the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from factorframe.model import AXIS, SIDES
from factorframe.operators.matrix import (
    Shape,
    explode_sides,
    degrees,
    measure_shape,
    split_sides,
)
from factorframe.plans.joins import lookup_join_both_axes
from factorframe.plans.running import number_rows_with_duplicates, running_sum
from factorframe.plans.workspace import materialize, small_table


def _with_block_columns(
    observed: DataFrame, row_block_sql: str, col_block_sql: str, num_blocks: int
) -> DataFrame:
    with_blocks = observed.selectExpr(
        "*", f"int({row_block_sql}) AS row_block", f"int({col_block_sql}) AS col_block"
    )
    return with_blocks.selectExpr(
        "*", f"pmod(row_block - col_block, {num_blocks}) AS stratum"
    )


def _range_block_sql(id_col: str, size: int, num_blocks: int | str) -> str:
    """Build the SQL expression for ``id_col div ceil(size / num_blocks)``."""
    return f"int({id_col} div ({max(size - 1, 0)}L div {num_blocks} + 1))"


def _validate_num_blocks(num_blocks: int) -> None:
    if num_blocks < 1:
        raise ValueError(f"the number of blocks must be at least 1, not {num_blocks}")


def stratify(
    observed: DataFrame, num_blocks: int, shape: Shape | None = None
) -> DataFrame:
    """Add ``row_block``, ``col_block`` and ``stratum`` for a grid of equal-width id ranges.

    The width is rounded up, so the last blocks may be empty.
    """
    _validate_num_blocks(num_blocks)
    shape = shape or measure_shape(observed)
    row_block_sql, col_block_sql = (
        _range_block_sql(AXIS[side], shape.size(side), num_blocks) for side in SIDES
    )
    return _with_block_columns(observed, row_block_sql, col_block_sql, num_blocks)


def stratify_at_random(observed: DataFrame, num_blocks: int, seed: int) -> DataFrame:
    """Like ``stratify``, but assign ids to blocks by a seeded hash to reduce skew from dense id ranges."""
    _validate_num_blocks(num_blocks)
    row_block_sql, col_block_sql = (
        f"pmod(xxhash64({seed}, '{axis}', {axis}), {num_blocks})"
        for axis in ("row_id", "col_id")
    )
    return _with_block_columns(observed, row_block_sql, col_block_sql, num_blocks)


def select_stratum(strata: DataFrame, stratum: int) -> DataFrame:
    """Return the observations in the given stratum."""
    return strata.filter(F.col("stratum") == stratum)


def visit_order(order_cols: Sequence[str]) -> list[str]:
    """Return the sort columns for a block's observations. Rows that tie on all of them are interchangeable."""
    return list(dict.fromkeys([*order_cols, "row_id", "col_id", "rating"]))


def number_visits(strata: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``visit_no``, each observation's row number within its block, without sorting a block in a single task."""
    return number_rows_with_duplicates(
        strata, ["stratum", "row_block"], visit_order(order_cols), "visit_no"
    )


def _vectors_per_block(
    stratified: DataFrame, shape: Shape, candidates: list[int]
) -> DataFrame:
    """Return one row per candidate, block and id in that block. Expects a ``stratum_<n>`` column per candidate.

    Each id's strata are aggregated into bitmasks, so a single shuffle of one row per id covers all candidates.
    """
    bitmask_exprs = [
        f"struct({n} AS num_blocks, {offset} AS first,"
        f" bit_or(if(stratum_{n} div 64 = {offset // 64}, shiftleft(1L, stratum_{n} % 64), 0L)) AS bits)"
        for n in candidates
        for offset in range(0, n, 64)
    ]
    by_id = explode_sides(stratified, *(f"stratum_{n}" for n in candidates)).groupBy(
        "side", "id"
    )
    id_strata = (
        by_id.agg(F.expr(f"array({', '.join(bitmask_exprs)})").alias("words"))
        .selectExpr("side", "id", "inline_outer(words)")
        .selectExpr(
            "*",
            "explode(sequence(first, least(first + 64, num_blocks) - 1)) AS stratum",
        )
        .filter("getbit(bits, stratum - first) = 1")
    )
    w_block_sql, h_block_sql = (
        _range_block_sql("id", shape.size(side), "num_blocks") for side in SIDES
    )
    row_block_sql = (
        f"if(side = 'w', {w_block_sql}, pmod({h_block_sql} + stratum, num_blocks))"
    )
    return id_strata.selectExpr(
        "num_blocks", "stratum", f"{row_block_sql} AS row_block"
    )


def block_load_profile(observed: DataFrame, candidates: Sequence[int]) -> DataFrame:
    """Compute the load and skew of every stratum for each candidate number of blocks.

    ``max_block_obs`` determines a stratum's runtime and ``max_block_vectors`` how much of the model it transfers.
    ``imbalance`` is 1 if all of the stratum's blocks have the same number of observations.
    """
    for num_blocks in candidates:
        _validate_num_blocks(num_blocks)
    candidates = sorted(set(candidates))
    shape = measure_shape(observed)
    stratified = observed.select("row_id", "col_id")
    for n in candidates:
        renames = {"stratum": f"stratum_{n}", "row_block": f"row_block_{n}"}
        stratified = (
            stratify(stratified, n, shape).drop("col_block").withColumnsRenamed(renames)
        )
    block_keys = ["num_blocks", "stratum", "row_block"]
    unpivot_sql = f"stack({len(candidates)}, {', '.join(f'{n}, stratum_{n}, row_block_{n}' for n in candidates)})"
    obs_counts = stratified.groupBy(*stratified.columns[2:]).count()
    obs_counts = obs_counts.selectExpr(unpivot_sql, "count", "0L").toDF(
        *block_keys, "n_obs", "n_vectors"
    )
    block_loads = (
        obs_counts.union(
            _vectors_per_block(stratified, shape, candidates).selectExpr(
                "*", "0L", "1L"
            )
        )
        .groupBy(*block_keys)
        .agg(F.sum("n_obs").alias("n_obs"), F.sum("n_vectors").alias("n_vectors"))
        .drop("row_block")
    )
    zero_rows = [
        (num_blocks, stratum, 0, 0)
        for num_blocks in candidates
        for stratum in range(num_blocks)
    ]
    return (
        block_loads.unionByName(
            small_table(observed.sparkSession, zero_rows, block_loads.schema)
        )
        .groupBy("num_blocks", "stratum")
        .agg(
            F.sum("n_obs").alias("n_obs"),
            F.count_if(F.col("n_obs") > 0).cast("int").alias("blocks_used"),
            F.max("n_obs").alias("max_block_obs"),
            F.max("n_vectors").alias("max_block_vectors"),
        )
        .withColumn(
            "imbalance", F.expr("try_divide(max_block_obs * num_blocks, n_obs)")
        )
    )


def balanced_blocks(observed: DataFrame, num_blocks: int) -> DataFrame:
    """Range-partition ids into blocks with similar observation counts and return ``(side, id, degree, block)``.

    An id is never split across blocks, so block numbers may be skipped after an id with a very high degree.
    """
    _validate_num_blocks(num_blocks)
    n_obs = observed.count()
    cumulative = running_sum(degrees(observed), ["side"], ["id"], "degree", "through")
    block_sql = f"int({num_blocks} * (through - degree) div {max(n_obs, 1)}) AS block"
    return cumulative.selectExpr("side", "id", "degree", block_sql)


def _block_search_sql(ranges: Sequence[Row], id_col: str) -> str:
    """Build a SQL binary search over sorted ranges for the ``block`` of the last one with ``first_id <= id_col``."""
    if len(ranges) == 1:
        return str(ranges[0].block)
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    return f"if({id_col} < {upper[0].first_id}L, {_block_search_sql(lower, id_col)}, {_block_search_sql(upper, id_col)})"


def stratify_by_table(
    observed: DataFrame, blocks: DataFrame, num_blocks: int
) -> DataFrame:
    """Like ``stratify``, but look up blocks in a ``(side, id, block)`` table that must cover all observed ids.

    If the blocks are disjoint id ranges, only their bounds are used and the observations are not shuffled.
    Otherwise, the table is joined and the result is materialized.
    """
    bounds = blocks.groupBy("side", "block").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    sorted_ranges = sorted(bounds.collect(), key=lambda id_range: id_range.first_id)
    row_ranges, col_ranges = (
        [id_range for id_range in sorted_ranges if id_range.side == side]
        for side in SIDES
    )
    if all(
        ranges and all(a.last_id < b.first_id for a, b in pairwise(ranges))
        for ranges in (row_ranges, col_ranges)
    ):
        return _with_block_columns(
            observed,
            _block_search_sql(row_ranges, "row_id"),
            _block_search_sql(col_ranges, "col_id"),
            num_blocks,
        )
    joined = materialize(
        lookup_join_both_axes(
            observed, *split_sides(blocks, "block", ("of_row", "of_col"))
        )
    )
    return _with_block_columns(joined, "of_row", "of_col", num_blocks).drop(
        "of_row", "of_col"
    )


def balanced_block_ranges(observed: DataFrame, num_blocks: int) -> DataFrame:
    """Return the id range, id count and observation count of each block from ``balanced_blocks``."""
    by_block = balanced_blocks(observed, num_blocks).groupBy("side", "block")
    return by_block.agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count("*").alias("n_ids"),
        F.sum("degree").alias("n_obs"),
    )
