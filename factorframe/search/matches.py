"""Executor-side steps of a top-k search: searching one shard of the targets, and merging match lists."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorframe.plans.arrays import to_matrix
from factorframe.search.cones import (
    SAMPLE_PER_CONE,
    ConeDirectory,
    assign_to_cones,
    normalize_vectors,
    fit_cone_axes,
)

LISTS_SCHEMA = "query bigint, targets array<bigint>, scores array<double>"
CONES_PER_BRANCH = 32
SCORES_PER_BATCH = 1 << 19

# A leaf is an array of target indices; a branch is a cone directory plus one subtree per cone.
Tree = np.ndarray | tuple[ConeDirectory, list["Tree"]]


@dataclass(frozen=True)
class Ranking:
    """Keep the top ``count`` matches by score, rounded to ``decimals`` if given. Ties go to the smaller target id."""

    count: int
    decimals: int | None = None

    def margin(self, max_score: np.ndarray) -> np.ndarray:
        """Return the tolerance within which a lower computed score may still tie with or outrank another."""
        return 1e-12 * max_score + (
            0.0 if self.decimals is None else 10.0**-self.decimals
        )

    def winners(
        self, queries: np.ndarray, targets: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return the indices of each query's top matches, ordered by query and then by descending score."""
        order = np.lexsort(
            (
                targets,
                -(scores if self.decimals is None else np.round(scores, self.decimals)),
                queries,
            )
        )
        return order[
            np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
            < self.count
        ]

    def lists(
        self, queries: np.ndarray, targets: np.ndarray, scores: np.ndarray
    ) -> pa.Table:
        """Return one row per query with its top targets and their scores."""
        order = self.winners(queries, targets, scores)
        query_ids, starts = np.unique(queries[order], return_index=True)
        offsets = np.append(starts, len(order)).astype(np.int32)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values[order])
            for values in (targets, scores)
        )
        return pa.table([query_ids, *list_arrays], names=["query", "targets", "scores"])


def build_tree(
    vectors: np.ndarray, ids: np.ndarray, indices: np.ndarray, leaf_size: int
) -> Tree:
    """Recursively split the vectors at ``indices`` into cones, down to leaves of about ``leaf_size``."""
    n_cones = min(math.ceil(len(indices) / leaf_size), CONES_PER_BRANCH)
    if n_cones <= 2:
        return indices
    axes, tiers = fit_cone_axes(
        vectors[indices[:: math.ceil(len(indices) / (SAMPLE_PER_CONE * n_cones))]],
        n_cones,
    )
    assignments, cosines, norms = assign_to_cones(vectors[indices], axes, tiers)
    nonempty_cones, sizes = np.unique(assignments, return_counts=True)
    # Duplicate vectors cannot be split, so stop if nearly all vectors fall into one cone.
    if sizes.max() > 0.95 * len(indices):
        return indices
    cone_masks = [assignments == cone for cone in nonempty_cones]
    stats = [
        (
            norms[mask].min(),
            norms[mask].max(),
            cosines[mask].min(),
            cosines[mask].mean(),
        )
        for mask in cone_masks
    ]
    min_ids = np.array([ids[indices[mask]].min() for mask in cone_masks])
    directory = ConeDirectory(
        axes[nonempty_cones], tiers[nonempty_cones], *np.transpose(stats), min_ids
    )
    return directory, [
        build_tree(vectors, ids, indices[mask], leaf_size) for mask in cone_masks
    ]


class ShardSearch:
    """Top-k search of queries ``(query, features, floor, reach, excluded)`` against the targets of one shard.

    At each branch a query first searches its most promising cone, which raises its score threshold (``floor``). Cones
    whose upper bound is below that threshold are then pruned. Queries at a leaf are scored as one matrix product.
    """

    def __init__(
        self, queries: pa.Table, targets: pa.Table, rank: int, ranking: Ranking
    ):
        targets = targets.sort_by("id")
        excluded = queries["excluded"].combine_chunks()
        self._ranking = ranking
        self._names = queries["query"].to_numpy()
        self._ids = targets["id"].to_numpy()
        self._stored = to_matrix(targets["features"], rank)
        self._queries = to_matrix(queries["features"], rank)
        self._reach = queries["reach"].to_numpy()
        self._units, self._lengths = normalize_vectors(self._queries)
        self._margins = ranking.margin(
            self._lengths[:, 0] * normalize_vectors(self._stored)[1].max()
        )
        self._best = np.repeat(
            queries["floor"].to_numpy()[:, None], ranking.count, axis=1
        )
        excluded_keys = pc.list_parent_indices(excluded).to_numpy() * len(self._ids)
        excluded_keys = excluded_keys + np.searchsorted(
            self._ids, excluded.flatten().to_numpy()
        )
        self._barred = np.append(
            np.sort(excluded_keys), len(self._names) * len(self._ids)
        )
        self._finalists = [np.empty((2, 0), np.int64)]
        self._n_finalists = 0
        self.n_scored = 0

    def run(self, leaf_size: int) -> pa.Table:
        """Return each query's top targets, omitting those that are excluded or score below its ``floor``."""
        tree = build_tree(self._stored, self._ids, np.arange(len(self._ids)), leaf_size)
        self._enter(tree, np.arange(len(self._names)))
        query_idx, target_idx, scores = self._settle()
        return self._ranking.lists(
            self._names[query_idx], self._ids[target_idx], scores
        )

    def _bar(self, query_idx: np.ndarray) -> np.ndarray:
        return np.maximum(
            self._best[query_idx, 0] - self._margins[query_idx], np.finfo(float).min
        )

    def _enter(self, tree: Tree, query_idx: np.ndarray) -> None:
        if isinstance(tree, np.ndarray):
            batch_size = SCORES_PER_BATCH // len(tree) + 1
            for start in range(0, len(query_idx), batch_size):
                self._score(tree, query_idx[start : start + batch_size])
        elif len(query_idx):
            directory, subtrees = tree
            start = directory.most_promising(
                self._units[query_idx], self._lengths[query_idx]
            )
            upper_bounds = directory.best_possible(
                self._units[query_idx],
                self._lengths[query_idx],
                self._reach[query_idx, None],
            )
            for is_first_pass in (True, False):
                for cone_idx, subtree in enumerate(subtrees):
                    self._enter(
                        subtree,
                        query_idx[
                            ((start == cone_idx) == is_first_pass)
                            & (upper_bounds[:, cone_idx] >= self._bar(query_idx))
                        ],
                    )

    def _score(self, target_idx: np.ndarray, query_idx: np.ndarray) -> None:
        scores = self._queries[query_idx] @ self._stored[target_idx].T
        scores[self._lengths[query_idx, 0] == 0] = -self._ids[target_idx].astype(float)
        self.n_scored += scores.size
        has_candidates = scores.max(axis=1) >= self._bar(query_idx)
        query_idx = query_idx[has_candidates]
        scores = scores[has_candidates]
        rows, cols = np.nonzero(scores >= self._bar(query_idx)[:, None])
        pair_keys = query_idx[rows] * len(self._ids) + target_idx[cols]
        is_excluded = (
            self._barred[np.searchsorted(self._barred, pair_keys)] == pair_keys
        )
        scores[rows[is_excluded], cols[is_excluded]] = -np.inf
        self._best[query_idx] = np.partition(
            np.hstack([scores, self._best[query_idx]]), len(target_idx), axis=1
        )[:, len(target_idx) :]
        meets_threshold = scores[rows, cols] >= self._bar(query_idx)[rows]
        self._finalists.append(
            np.stack(
                [query_idx[rows[meets_threshold]], target_idx[cols[meets_threshold]]]
            )
        )
        self._n_finalists += meets_threshold.sum()
        # Prune the candidate buffer, which ties could otherwise grow without bound.
        if self._n_finalists > 4 * self._best.size + SCORES_PER_BATCH:
            self._finalists, self._n_finalists = [np.stack(self._settle()[:2])], 0

    def _settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, target indices and scores of the top matches so far.

        Matrix products may round differently for identical vectors, so scores are recomputed by summing in order.
        """
        query_idx, target_idx = np.hstack(self._finalists)
        scores = sum((self._queries[query_idx] * self._stored[target_idx]).T)
        candidates = np.flatnonzero(
            (scores >= self._bar(query_idx)) | (self._lengths[query_idx, 0] == 0)
        )
        top_k = candidates[
            self._ranking.winners(
                query_idx[candidates], target_idx[candidates], scores[candidates]
            )
        ]
        return query_idx[top_k], target_idx[top_k], scores[top_k]


def merge_lists(match_lists: pa.Table, ranking: Ranking) -> pa.Table:
    """Merge each query's match lists into a single top-k list."""
    targets = match_lists["targets"].combine_chunks()
    scores = match_lists["scores"].combine_chunks()
    queries = np.repeat(match_lists["query"].to_numpy(), targets.value_lengths())
    return ranking.lists(
        queries, targets.flatten().to_numpy(), scores.flatten().to_numpy()
    )
