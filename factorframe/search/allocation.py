"""Allocate capacity-limited columns to rows so that the total predicted rating is high.

Greedy allocation takes pairs in descending score order while both sides have capacity. Repeatedly proposing to each
row's top columns does not scale, because most rows prefer the same few columns and a round fills only those. Instead,
rows are hash-partitioned into *markets* of bounded size, each with an even share of the column capacity. Each market is
solved greedily and independently with the b-Suitor algorithm (Khan et al., SISC 2016). Only vectors and rated cells are
shuffled, never candidate pairs.

A market may not contain the columns a row is still eligible for, so market rounds alternate with exact searches over
all available columns until no pair remains. The first search also assigns the top-scoring pairs before any market round.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.model import AXIS, SIDES, Model
from factorframe.plans.arrays import to_matrix
from factorframe.plans.joins import lookup_join
from factorframe.plans.running import number_rows
from factorframe.plans.workspace import materialize, save_and_measure, small_table
from factorframe.search.neighbors import recommend

PAIRS = "row_id bigint, col_id bigint, score double"
# Approximate number of candidates kept per row. The score cutoff is chosen from the maxima of ``SEARCH_LANES`` groups.
SHORTLIST = 48
SEARCH_LANES = 512
ROWS_PER_SEARCH = 16


@dataclass(frozen=True)
class MarketSize:
    """Approximate maximum rows and columns per task. A single market yields the exact greedy allocation."""

    rows: int = 8_000
    columns: int = 48_000


def _shortlist(
    vector: np.ndarray,
    h: np.ndarray,
    bounds: np.ndarray,
    thresholds: np.ndarray,
    wins_tie: Callable[[np.ndarray], np.ndarray],
) -> list[tuple[float, int]]:
    """Return ``(score, column)`` for the top columns that would accept a row, in ascending score order.

    ``bounds`` holds an upper bound on the score of each such column, and 0 for excluded columns. Matrix products may
    round identical vectors differently, so the final scores are summed sequentially.
    """
    initial_cutoff = np.partition(
        bounds.reshape(-1, SEARCH_LANES).max(axis=0), -SHORTLIST
    )[-SHORTLIST]
    for cutoff in (initial_cutoff, 0.0):
        columns = np.flatnonzero(bounds >= cutoff if cutoff > 0 else bounds > 0)
        scores = (vector * h[columns]).cumsum(axis=1)[:, -1]
        required = thresholds[columns]
        eligible = np.flatnonzero(
            (scores >= cutoff)
            & ((scores > required) | (scores == required) & wins_tie(columns))
        )
        if len(eligible):
            break
    top_idx = eligible[
        np.argsort(-scores[eligible], kind="stable")[: 2 * SHORTLIST][::-1]
    ]
    return list(zip(scores[top_idx].tolist(), columns[top_idx].tolist()))


def suitor_matching(
    w: np.ndarray,
    h: np.ndarray,
    row_capacity: np.ndarray,
    col_capacity: np.ndarray,
    excluded: dict[int, list[int]],
) -> np.ndarray:
    """Return the ``(row, column)`` indices of the greedy allocation, breaking ties by lower row, then lower column.

    Each row proposes to the best column that would accept it. A full column evicts its lowest-scoring suitor, which
    proposes again. The result is independent of proposal order, but high-norm rows go first as they are rarely evicted.

    Rejections are permanent, so a row scans all columns only to build a shortlist, and rescans only when that
    shortlist is exhausted.
    """
    suitors: list[list[tuple[float, int]]] = [[] for _ in h]
    h_transposed = np.pad(h.T, [(0, 0), (0, -len(h) % SEARCH_LANES)]).copy()
    thresholds = np.where(np.arange(h_transposed.shape[1]) < len(h), 0.0, np.inf)
    worst_suitor = np.full(len(h), -1)
    tolerance = 1e-12 * np.abs(w) @ np.abs(h).max(axis=0, initial=0)
    remaining, shortlists = row_capacity.tolist(), {}
    # Rows that need a new shortlist, stored as an ordered set and popped from the end.
    pending = dict.fromkeys(
        np.argsort(-np.abs(w).sum(axis=1), kind="stable").tolist()[::-1]
    )
    while pending and len(h):
        proposers = [
            pending.popitem()[0] for _ in range(min(ROWS_PER_SEARCH, len(pending)))
        ]
        for row, bounds in zip(proposers, w[proposers] @ h_transposed):
            bounds += tolerance[row]
            bounds *= bounds >= thresholds
            bounds[excluded[row]] = 0
            shortlists[row] = _shortlist(
                w[row],
                h,
                bounds,
                thresholds,
                lambda columns, row=row: worst_suitor[columns] > row,
            )
        proposers = [row for row in reversed(proposers) if shortlists[row]]
        while proposers:
            row = proposers.pop()
            while remaining[row] and shortlists[row]:
                score, column = shortlists[row].pop()
                if (score, -row) > (thresholds[column], -worst_suitor[column]):
                    heap = suitors[column]
                    remaining[row] -= 1
                    excluded[row].append(column)
                    heapq.heappush(heap, (score, -row))
                    if len(heap) > col_capacity[column]:
                        proposers.append(-heapq.heappop(heap)[1])
                        remaining[proposers[-1]] += 1
                    if len(heap) == col_capacity[column]:
                        thresholds[column], worst_suitor[column] = (
                            heap[0][0],
                            -heap[0][1],
                        )
            if remaining[row]:
                pending[row] = None
    return np.array(
        [(-row, column) for column, heap in enumerate(suitors) for _, row in heap], int
    ).reshape(-1, 2)


def _allocate_market(rank: int, members: pa.Table, rated: pa.Table) -> pa.Table:
    rows, columns = (
        members.filter(pc.equal(members["side"], side)).sort_by("id") for side in SIDES
    )
    row_ids = rows["id"].to_numpy()
    col_ids = columns["id"].to_numpy()
    excluded = defaultdict(list)
    for row, column in zip(
        np.searchsorted(row_ids, rated["row_id"]),
        np.searchsorted(col_ids, rated["col_id"]),
    ):
        excluded[row].append(column)
    w = to_matrix(rows["features"], rank)
    h = to_matrix(columns["features"], rank)
    row_idx, col_idx = suitor_matching(
        w,
        h,
        rows["room"].to_numpy().clip(max=len(h)),
        columns["room"].to_numpy(),
        excluded,
    ).T
    scores = sum((w[row_idx] * h[col_idx]).T)
    return pa.table(
        {"row_id": row_ids[row_idx], "col_id": col_ids[col_idx], "score": scores}
    ).filter(scores > 0)


def _allocate_markets(
    rows: DataFrame,
    columns: DataFrame,
    excluded: DataFrame,
    rank: int,
    n_markets: int,
    max_splits: int,
    seed: int,
) -> DataFrame:
    """Allocate within ``n_markets`` markets, splitting each column's capacity evenly across at most ``max_splits``."""
    bucket_expr = f"pmod(xxhash64(id, {seed}), {n_markets})"
    row_members = rows.selectExpr(
        "'w' AS side", "id", "features", "room", f"int({bucket_expr}) AS market"
    )
    col_splits = columns.selectExpr("*", f"least(room, {max_splits}) AS lots")
    col_splits = col_splits.selectExpr("*", "explode(sequence(1, lots)) AS lot")
    capacity = "(room + lot - 1) div lots AS room"
    market = f"int(({bucket_expr} + lot) % {n_markets}) AS market"
    members = materialize(
        row_members.union(
            col_splits.selectExpr("'h' AS side", "id", "features", capacity, market)
        )
    )
    row_markets, col_markets = (
        members.filter(f"side = '{side}'").selectExpr(f"id AS {AXIS[side]}", "market")
        for side in SIDES
    )
    rated = lookup_join(excluded, row_markets, "row_id", "inner")
    rated = lookup_join(
        rated, col_markets, "col_id", "semi", also_on=["market"], skewed_like=excluded
    )
    grouped = (
        df.repartitionById(n_markets, "market").groupBy("market")
        for df in (members, materialize(rated))
    )
    return (
        next(grouped)
        .cogroup(next(grouped))
        .applyInArrow(lambda group, cells: _allocate_market(rank, group, cells), PAIRS)
    )


def _propose_matches(
    rows: DataFrame, columns: DataFrame, excluded: DataFrame, rank: int, per_row: int
) -> DataFrame:
    """Propose each row's top available columns, up to its capacity, and flag the proposals each column can accept."""
    model = Model(rows.drop("room"), columns.drop("room"), rank)
    candidates = recommend(excluded, model, per_row).join(
        rows.selectExpr("id AS row_id", "room"), "row_id"
    )
    proposals = materialize(
        candidates.filter("place <= room AND score > 0").selectExpr(
            "row_id", "col_id", "-score AS loss"
        )
    )
    ranked = number_rows(proposals, ["col_id"], ["loss", "row_id"], "ahead")
    with_capacity = lookup_join(
        ranked,
        columns.selectExpr("id AS col_id", "room"),
        "col_id",
        skewed_like=proposals,
    )
    return with_capacity.selectExpr(
        "row_id", "col_id", "-loss AS score", "ahead < room AS accepted"
    )


def allocate(
    observed: DataFrame,
    model: Model,
    per_row: int,
    per_column: int,
    market_size: MarketSize = MarketSize(),
) -> DataFrame:
    """Return ``(row_id, col_id, score)`` for distinct unrated cells with a positive prediction, within both limits.

    The allocation is maximal (no further such cell can be added) and deterministic. With multiple markets, each row
    sees only a sample of the column capacity, so the total score approximates the greedy total but may not equal it.
    """
    if min(per_row, per_column) < 1:
        raise ValueError(
            f"both limits must be at least 1, not {per_row} and {per_column}"
        )
    excluded = materialize(observed.select("row_id", "col_id").distinct())
    allocations = [small_table(observed.sparkSession, [], PAIRS)]
    limits = dict(zip(SIDES, (per_row, per_column)))
    vectors = {
        side: model.side(side).withColumn("room", F.lit(limits[side]).cast("bigint"))
        for side in SIDES
    }
    for step in itertools.count():
        counts = {}
        for side in SIDES:
            used = allocations[-1].groupBy(F.col(AXIS[side]).alias("id")).count()
            remaining = (
                vectors[side]
                .join(used, "id", "left")
                .selectExpr("id", "features", "room - nvl(count, 0) AS room")
            )
            vectors[side], counts[side] = save_and_measure(
                remaining.filter("room > 0"), n=F.count("*")
            )
        n_rows = counts["w"]["n"]
        n_columns = counts["h"]["n"]
        if not n_rows or not n_columns:
            break
        n_markets = math.ceil(
            max(n_rows / market_size.rows, n_columns / market_size.columns)
        )
        if n_markets == 1 or step % 2:
            max_splits = min(n_markets, n_markets * market_size.columns // n_columns)
            allocations.append(
                materialize(
                    _allocate_markets(
                        *vectors.values(),
                        excluded,
                        model.rank,
                        n_markets,
                        max_splits,
                        step,
                    )
                )
            )
            if n_markets == 1:
                break
        else:
            proposals = _propose_matches(
                *vectors.values(), excluded, model.rank, per_row
            )
            proposals, rejected = save_and_measure(
                proposals, best=F.expr("max(if(accepted, NULL, score))")
            )
            # Proposals scoring above the best rejected one form an exact prefix of the greedy allocation.
            cutoff = 0.0 if step else rejected["best"] or 0.0
            allocations.append(
                proposals.filter(F.col("accepted") & (F.col("score") > cutoff)).drop(
                    "accepted"
                )
            )
            if rejected["best"] is None:
                break
            vectors["w"] = vectors["w"].join(
                proposals.selectExpr("row_id AS id"), "id", "semi"
            )
        excluded = excluded.union(allocations[-1].drop("score"))
    return reduce(DataFrame.union, allocations)
