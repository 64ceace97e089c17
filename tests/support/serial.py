"""Single-machine reference implementations of the learning algorithms, processing one observation at a time.

A model is a dict from ``(side, id)`` to a vector, and observations are ``(row, col, rating)`` in processing order.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np


def degrees(observations) -> Counter:
    return Counter(
        key for row, col, _ in observations for key in (("w", row), ("h", col))
    )


def initialize_model(observations, rank: int, seed: int = 42) -> dict:
    def sample_uniform(*parts) -> float:
        return (
            int(
                hashlib.md5(":".join(map(str, (seed, *parts))).encode()).hexdigest()[
                    :8
                ],
                16,
            )
            + 0.5
        ) / 2**32

    def sample_gaussian(*parts) -> float:
        return (
            0.01
            * math.sqrt(-2 * math.log(sample_uniform(*parts, "a")))
            * math.cos(2 * math.pi * sample_uniform(*parts, "b"))
        )

    return {
        key: np.array([sample_gaussian(*key, factor) for factor in range(rank)])
        for key in degrees(observations)
    }


def restrict_to_observed(model: dict, observations, rank: int = 10) -> dict:
    """Return the vectors of the observed ids, using zero vectors for ids missing from the model."""
    return {key: model.get(key, np.zeros(rank)) for key in degrees(observations)}


def group_by_block(observations, num_blocks: int) -> dict:
    """Group observations by ``(stratum, row block)``."""
    height, width = (
        -(-(max(cell[axis] for cell in observations) + 1) // num_blocks)
        for axis in (0, 1)
    )
    blocks = defaultdict(list)
    for row, col, rating in observations:
        blocks[(row // height - col // width) % num_blocks, row // height].append(
            (row, col, rating)
        )
    return blocks


def run_epoch(
    model: dict, observations, settings, epoch: int, blocks: dict | None = None
) -> dict:
    """Run one SGD epoch, optionally limited to the given blocks, and return the updated model."""
    model = model | restrict_to_observed(model, observations, settings.rank)
    degree = degrees(observations)
    n_observations = len(observations)
    for (stratum, _), block_ratings in sorted(
        (blocks or group_by_block(observations, settings.num_blocks)).items()
    ):
        for position, (row, col, rating) in enumerate(block_ratings):
            step = (
                epoch * n_observations
                + n_observations * stratum // settings.num_blocks
                + position
            )
            step_size = settings.step_size or (100 + step) ** -settings.beta
            w, h = model["w", row], model["h", col]
            error = rating - w @ h
            for key, vector, other_vector in ((("w", row), w, h), (("h", col), h, w)):
                updated = vector + 2 * step_size * (
                    error * other_vector - settings.penalty * vector / degree[key]
                )
                model[key] = np.maximum(updated, 0) if settings.nonnegative else updated
    return model


def train(model: dict, observations, settings) -> dict:
    for epoch in range(settings.epochs):
        model = run_epoch(model, observations, settings, epoch)
    return model


def predict(model: dict, row: int, col: int) -> float:
    return (
        float(model["w", row] @ model["h", col])
        if ("w", row) in model and ("h", col) in model
        else 0.0
    )


def loss(model: dict, observations) -> float:
    return float(
        np.square(
            [rating - predict(model, row, col) for row, col, rating in observations]
        ).sum()
    )


def rmse(model: dict, observations) -> float:
    return math.sqrt(loss(model, observations) / len(observations))


def compute_summed_mse(model: dict, observations) -> float:
    """Compute the mean squared error after replacing each rating with the sum of its cell's ratings."""
    sums = Counter()
    for row, col, rating in observations:
        sums[row, col] += rating
    return loss(
        model, [(row, col, sums[row, col]) for row, col, _ in observations]
    ) / len(observations)


def round_to_export_precision(model: dict) -> dict:
    return {
        key: np.array([float(f"{value:.4f}") for value in vector])
        for key, vector in model.items()
    }


def values(model: dict) -> list[tuple]:
    """Flatten the model into ``(side, id, factor, value)`` rows."""
    return [
        (*key, factor, float(value))
        for key, vector in model.items()
        for factor, value in enumerate(vector)
    ]


def solve_least_squares(
    model: dict, observations, side: str, penalty: float = 0.1, rank: int = 10
) -> dict:
    """Solve regularized least squares for each observed id on one side, holding the other side fixed."""
    fixed_vectors = defaultdict(list)
    ratings = defaultdict(list)
    for row, col, rating in observations:
        target_key, fixed_key = (("w", row), ("h", col))[:: 1 if side == "w" else -1]
        fixed_vectors[target_key].append(model.get(fixed_key, np.zeros(rank)))
        ratings[target_key].append(rating)
    regularizer = math.sqrt(penalty) * np.eye(rank)
    return {
        key: np.linalg.lstsq(
            np.vstack([fixed_vectors[key], regularizer]),
            [*ratings[key], *[0] * rank],
            rcond=None,
        )[0]
        for key in fixed_vectors
    }


def find_connected_components(observations) -> list[tuple]:
    """Return ``(side, id, min row id, row count, column count)`` for each id's component, using BFS."""
    adjacency = defaultdict(set)
    for row, col, _ in observations:
        adjacency["w", row].add(("h", col))
        adjacency["h", col].add(("w", row))
    result = []
    while adjacency:
        component = frontier = {next(iter(adjacency))}
        while frontier:
            frontier = set().union(*map(adjacency.pop, frontier)) - component
            component = component | frontier
        row_ids = [node for side, node in component if side == "w"]
        stats = (min(row_ids), len(row_ids), len(component) - len(row_ids))
        result += [(*key, *stats) for key in component]
    return result


def find_k_core(observations, min_degree: int) -> list[tuple]:
    """Return ``(side, id, degree)`` for each node in the k-core, counting only edges within the core."""
    cells = {(row, col, None) for row, col, _ in observations}
    while min((degree := degrees(cells)).values(), default=min_degree) < min_degree:
        cells = {
            cell
            for cell in cells
            if min(degree["w", cell[0]], degree["h", cell[1]]) >= min_degree
        }
    return [(*key, count) for key, count in degree.items()]
