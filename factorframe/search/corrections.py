"""Correct a model's predictions using its residuals on similar columns (Bell and Koren, ICDM 2007).

Two columns are similar if the model's errors have the same direction on the rows that rated both. As in ``co_rating``,
columns are hash-partitioned into bands and each rater emits one list per band, so cell pairs exist only inside the task
for a *tile* (a pair of bands). A first pass over a tile computes its similarities, and a second uses them to select
neighbors. Both run in the same task, so the lists are shuffled only once.

A similarity requires two raters, so the heaviest rater is only added to pairs that other raters have formed. Each cell
scans the shorter of its row's cells and its column's similar columns. This avoids quadratic cost for a row that rated
every column.
"""

from __future__ import annotations

import itertools
import math
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorframe.plans.bundles import apply_to_groups, batches_to_tables
from factorframe.plans.workspace import materialize, num_shuffle_partitions
from factorframe.search.co_rating import CODES_PER_SHARE, pair_lists
from factorframe.search.matches import Ranking

PAIRS_PER_TILE = 1_000_000
COLUMNS_PER_BAND = 100_000
LIST_BYTES_AT_ONCE = 1 << 20
# Maximum tile size buffered in memory between the two passes. Larger tiles spill to a temporary file.
LIST_BYTES_IN_MEMORY = 128 << 20
# Similarities are compared at this precision so that summation order does not affect tie-breaking.
SIMILARITY_DECIMALS = 9
TILE = ["band", "other_band"]
SUMS = ["n", "product", "own_squares", "other_squares"]


@dataclass(frozen=True)
class Neighborhood:
    """Parameters of the neighborhood correction.

    Attributes:
        count: maximum number of neighbor cells used to correct a prediction.
        shrinkage: a similarity from n shared raters is scaled by ``(n - 1) / (n - 1 + shrinkage)``.
        damping: added to the sum of the neighbors' similarities, which shrinks the correction toward zero.
    """

    count: int = 20
    shrinkage: float = 100
    damping: float = 0.1


class _Cells(NamedTuple):
    """A flattened subset of the cells in a list column, ordered by list index and then by column id."""

    lists: np.ndarray
    columns: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray, known: bool = True) -> _Cells:
        """Extract the cells with a known error, or the query cells (null error) if ``known`` is false."""
        columns, errors = lists.flatten().flatten()
        mask = errors.is_valid().to_numpy(zero_copy_only=False) == known
        list_idx = np.repeat(np.arange(len(lists)), lists.value_lengths())
        return cls(
            list_idx[mask],
            columns.to_numpy()[mask],
            errors.fill_null(0).to_numpy()[mask],
        )


def _find_runs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and run length of each value in the sorted ``keys``."""
    starts = np.searchsorted(keys, values)
    return starts, np.searchsorted(keys, values, side="right") - starts


def _expand_runs(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and absolute position of every element in the runs."""
    runs = np.repeat(np.arange(len(sizes)), sizes)
    return runs, np.arange(len(runs)) + (starts - np.cumsum(sizes) + sizes)[runs]


def _rebatch_and_spill(
    batches: Iterator[pa.RecordBatch], file: BinaryIO
) -> Iterator[pa.RecordBatch]:
    """Yield a tile's rows in evenly sized batches while writing them to ``file`` as an Arrow stream."""
    first = next(batches)
    with pa.ipc.new_stream(file, first.schema) as writer:
        for table in batches_to_tables(
            itertools.chain([first], batches), LIST_BYTES_AT_ONCE
        ):
            writer.write_table(table)
            yield from table.to_batches()


def _similarities(
    batches: Iterator[pa.RecordBatch], heaviest_id: int, shrinkage: float
) -> pa.Table:
    """Return ``(own, other, similarity)`` for a tile's similar columns. Memory scales with the distinct pair count."""

    def build_terms(
        left_ids: np.ndarray,
        right_ids: np.ndarray,
        left_error: np.ndarray,
        right_error: np.ndarray,
    ) -> pa.Table:
        terms = (
            np.ones(len(left_ids)),
            left_error * right_error,
            left_error**2,
            right_error**2,
        )
        return pa.table(
            [left_ids, right_ids, *terms], names=["own", "other", *SUMS]
        ).filter(left_ids != right_ids)

    def merge_sums(parts: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(parts).group_by(["own", "other"], use_threads=False)
        return grouped.aggregate([(name, "sum") for name in SUMS]).rename_columns(
            ["own", "other", *SUMS]
        )

    partials, heaviest_batch = [], None
    for batch in batches:
        is_heaviest = batch["row_id"].to_numpy() == heaviest_id
        heaviest_batch = (
            batch.filter(is_heaviest) if is_heaviest.any() else heaviest_batch
        )
        left, right = (
            _Cells.of(batch[name].filter(~is_heaviest))
            for name in ("cells", "other_cells")
        )
        i, j = _expand_runs(*_find_runs(right.lists, left.lists))
        partials.append(
            build_terms(
                left.columns[i], right.columns[j], left.errors[i], right.errors[j]
            )
        )
        if sum(map(len, partials[1:])) > PAIRS_PER_TILE:
            partials = [merge_sums(partials)]
    totals = merge_sums(partials)
    if heaviest_batch is not None:
        left = _Cells.of(heaviest_batch["cells"])
        right = _Cells.of(heaviest_batch["other_cells"])
        (i, in_left), (j, in_right) = _find_runs(
            left.columns, totals["own"]
        ), _find_runs(right.columns, totals["other"])
        i = i[in_left * in_right > 0]
        j = j[in_left * in_right > 0]
        totals = merge_sums(
            [
                totals,
                build_terms(
                    left.columns[i], right.columns[j], left.errors[i], right.errors[j]
                ),
            ]
        )
    n, product, left_squares, right_squares = (totals[name].to_numpy() for name in SUMS)
    with np.errstate(all="ignore"):
        similarity = (
            (n - 1)
            / (n - 1 + shrinkage)
            * product
            / np.sqrt(left_squares * right_squares)
        )
    is_similar = np.isfinite(similarity) & (similarity > 0)
    return (
        totals.select(["own", "other"])
        .append_column("similarity", pa.array(similarity))
        .filter(is_similar)
    )


def _top_neighbor_cells(
    row_ids: np.ndarray,
    queries: _Cells,
    known: _Cells,
    similar: pa.Table,
    ranking: Ranking,
) -> pa.Table:
    """Return each query cell's top known cells from the same list, ranked using ``(own, other, similarity)``."""
    similar = similar.sort_by("own")
    row_runs = _find_runs(known.lists, queries.lists)
    col_runs = _find_runs(similar["own"].to_numpy(), queries.columns)
    row_is_shorter = row_runs[1] <= col_runs[1]
    row_queries, known_idx = _expand_runs(row_runs[0], row_runs[1] * row_is_shorter)
    col_queries, pair_idx = _expand_runs(col_runs[0], col_runs[1] * ~row_is_shorter)
    cell = np.append(row_queries, col_queries)
    other = np.append(known.columns[known_idx], similar["other"].to_numpy()[pair_idx])
    pairs = pa.table(
        {
            "cell": cell,
            "list": queries.lists[cell],
            "own": queries.columns[cell],
            "other": other,
        }
    )
    pairs = pairs.join(similar, ["own", "other"], join_type="inner", use_threads=False)
    errors = pa.table(list(known), names=["list", "other", "error"])
    pairs = pairs.join(errors, ["list", "other"], join_type="inner", use_threads=False)
    top_k = pairs.take(
        ranking.winners(
            *(pairs[name].to_numpy() for name in ("cell", "other", "similarity"))
        )
    )
    rounded = top_k["similarity"].to_numpy().round(ranking.decimals)
    arrays = (
        row_ids[top_k["list"].to_numpy()],
        top_k["own"],
        top_k["other"],
        top_k["similarity"],
        rounded,
        top_k["error"],
    )
    return pa.table(
        list(arrays),
        names=["row_id", "col_id", "neighbor_id", "similarity", "rounded", "error"],
    )


def _pair_band_lists(
    cells: DataFrame, pairs_per_tile: int
) -> tuple[DataFrame, int, int]:
    """Return all pairs of each rater's band lists, the id of the heaviest rater, and the number of tiles."""
    raters = materialize(cells.groupBy("row_id").count())
    heaviest_id, max_count = raters.agg(
        F.expr("max_by(row_id, struct(count, row_id))"), F.max("count")
    ).first()
    (n_pairs,) = (
        raters.filter(F.col("row_id") != F.lit(heaviest_id))
        .agg(F.sum(F.pow("count", 2)))
        .first()
    )
    target_tiles = max(
        (n_pairs or 0) / pairs_per_tile, 2 * num_shuffle_partitions(cells.sparkSession)
    )
    n_bands = math.ceil(
        max(math.sqrt(target_tiles), (max_count or 0) / COLUMNS_PER_BAND)
    )
    banded = cells.groupBy(
        "row_id", F.pmod(F.xxhash64("col_id"), F.lit(n_bands)).alias("band")
    )
    lists = materialize(
        banded.agg(
            F.sort_array(F.collect_list(F.struct("col_id", "error"))).alias("cells")
        )
    )
    n_salts_expr = f"least(ceil(count * least(count, {n_bands}) / {CODES_PER_SHARE}), {n_bands}) AS shares"
    paired = pair_lists(
        lists,
        materialize(raters.selectExpr("row_id", n_salts_expr).filter("shares > 1")),
    )
    return paired.drop("share"), heaviest_id, n_bands * (n_bands + 1) // 2


def corrections(
    cells: DataFrame,
    neighborhood: Neighborhood = Neighborhood(),
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Return ``(row_id, col_id, n_neighbors, correction)`` for each query cell that has at least one neighbor.

    ``cells`` must be materialized, distinct ``(row_id, col_id, error)`` rows. Query cells have a null error, so their
    ratings cannot leak into the result. The similarity of two columns is the shrunk cosine of their errors over their
    shared rows. A cell's neighbors are the known cells in its row with the highest positive similarity, with ties broken
    by smaller column id. Its correction is the damped, similarity-weighted mean of their errors.
    """
    paired, heaviest_id, n_tiles = _pair_band_lists(cells, pairs_per_tile)
    ranking = Ranking(neighborhood.count, SIMILARITY_DECIMALS)

    def select_neighbors(
        tile: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with tempfile.SpooledTemporaryFile(LIST_BYTES_IN_MEMORY) as spill_file:
            similar = _similarities(
                _rebatch_and_spill(batches, spill_file),
                heaviest_id,
                neighborhood.shrinkage,
            )
            directions = similar.sort_by("own"), similar.rename_columns(
                ["other", "own", "similarity"]
            ).sort_by("own")
            spill_file.seek(0)
            for batch in pa.ipc.open_stream(spill_file) if len(similar) else ():
                sides = [("cells", "other_cells"), ("other_cells", "cells")][
                    : 1 if tile[0] == tile[1] else 2
                ]
                for (query_col, known_col), similarities in zip(sides, directions):
                    queries, known = _Cells.of(
                        batch[query_col], known=False
                    ), _Cells.of(batch[known_col])
                    yield from _top_neighbor_cells(
                        batch["row_id"].to_numpy(),
                        queries,
                        known,
                        similarities,
                        ranking,
                    ).to_batches()

    schema = "row_id bigint, col_id bigint, neighbor_id bigint, similarity double, rounded double, error double"
    row_number = F.row_number().over(
        Window.partitionBy("row_id", "col_id").orderBy(F.desc("rounded"), "neighbor_id")
    )
    candidates = apply_to_groups(paired, TILE, select_neighbors, schema, n_tiles)
    top_k = candidates.withColumn("place", row_number).filter(
        F.col("place") <= ranking.count
    )
    correction = F.try_divide(
        F.expr("sum(similarity * error)"), neighborhood.damping + F.sum("similarity")
    )
    return top_k.groupBy("row_id", "col_id").agg(
        F.expr("int(count(*)) AS n_neighbors"), correction.alias("correction")
    )
