"""Vectorized SGD updates that produce the same result as sequential execution.

Each step depends on the result of the previous one, which no Spark aggregate can express. Two properties avoid
a loop over individual observations:

* Steps that share neither a row nor a column commute, so they are batched into a *wave* of a few array operations.
* A high-degree vector, or *hub*, would still need one wave per step. However, over a *run* of steps with distinct
  neighbors the hub follows a linear recurrence, so one small triangular system gives all its intermediate values.
  Short runs in the same wave share a system, which makes additional hubs cheap. A long run of small steps needs no
  system: a few prefix-sum iterations converge to machine precision.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import deque

import numpy as np

# Maximum run length for one linear system. Large inputs allow longer runs, up to MAX_RUN_FRACTION of all steps.
MAX_RUN_LENGTH = 48
MAX_RUN_FRACTION = 1 / 256
# Sized so that the vectors of one batch stay in the CPU cache.
STEPS_PER_BATCH = 1024
MAX_HUBS = 32
# Approximate cost of solving a wave's runs, measured in waves: a fixed cost plus a cost per step.
WAVES_PER_SYSTEM = 3
WAVES_PER_HUB_STEP = 0.08
STRICT_LOWER_MASK = np.tri(2 * MAX_RUN_LENGTH, k=-1)
# If no coupling coefficient exceeds the k-th threshold, the error after k iterations is below machine precision.
CONVERGENCE_THRESHOLDS = [
    (2.0**-54 / math.comb(MAX_RUN_LENGTH, k)) ** (1 / k) for k in range(1, 13)
]
# Equivalent thresholds for the coupling strength of a whole run after k prefix-sum iterations.
SERIES_TRUNCATION_THRESHOLDS = [
    (2.0**-54 * math.factorial(k)) ** (1 / k) for k in range(1, 17)
]


def _max_run_length(pairs: np.ndarray) -> int:
    return max(MAX_RUN_LENGTH, int(len(pairs) * MAX_RUN_FRACTION))


def _choose_hubs(pairs: np.ndarray) -> np.ndarray:
    """Select the highest-degree vectors as hubs, trading off fewer waves against a higher cost per hub step."""
    degrees = np.bincount(pairs.ravel())
    candidates = np.argsort(-degrees, kind="stable")[: MAX_HUBS + 1]
    wave_counts = np.maximum(degrees[candidates[1:]], degrees.max() / MAX_RUN_LENGTH)
    costs = (
        wave_counts * (1 + WAVES_PER_SYSTEM)
        + WAVES_PER_HUB_STEP * degrees[candidates[:-1]].cumsum()
    )
    return candidates[: 1 + np.argmin(costs)]


def plan_waves(pairs: np.ndarray) -> dict[str, np.ndarray]:
    """Schedule steps, given in visit order as pairs of vector indices, into waves with the hub runs last in each.

    Returns the sorted ``pairs`` with the hub in the second column, their visit ``positions``, the ``wave_ends``, and
    the ``run_ends`` and ``run_lengths`` of the runs with more than one step.
    """
    hubs = _choose_hubs(pairs)
    hub_priority = np.zeros(pairs.max() + 1, int)
    hub_priority[hubs] = np.arange(len(hubs), 0, -1)
    pairs = np.where(
        hub_priority[pairs[:, :1]] > hub_priority[pairs[:, 1:]], pairs[:, ::-1], pairs
    )
    # Per vector: the first wave after its latest step, and the remaining capacity of that step's run.
    next_wave = [0] * len(hub_priority)
    capacity = [0] * len(hub_priority)
    waves = []
    max_capacity = np.where(hub_priority > 0, _max_run_length(pairs) - 1, 0).tolist()
    for left, right in zip(pairs[:, 0].tolist(), pairs[:, 1].tolist()):
        if capacity[right] and next_wave[left] < next_wave[right]:
            wave = next_wave[right] - 1
            capacity[right] -= 1
        else:
            wave = max(next_wave[left], next_wave[right])
            capacity[right] = max_capacity[right]
        capacity[left] = 0
        next_wave[left] = next_wave[right] = wave + 1
        waves.append(wave)
    groups = np.array(waves) * (MAX_HUBS + 1) + hub_priority[pairs[:, 1]]
    positions = np.argsort(groups, kind="stable")
    groups, lengths = np.unique(groups, return_counts=True)
    is_run = (groups % (MAX_HUBS + 1) > 0) & (lengths > 1)
    plan = {
        "pairs": pairs[positions],
        "positions": positions,
        "wave_ends": np.cumsum(np.bincount(waves)),
        "run_ends": np.cumsum(lengths)[is_run],
        "run_lengths": lengths[is_run],
    }
    return {name: values.astype(np.int32) for name, values in plan.items()}


def _solve_runs(
    runs: np.ndarray,
    run_starts: np.ndarray,
    ratings: np.ndarray,
    gains: np.ndarray,
    cum_decay: np.ndarray,
) -> bool:
    """Overwrite ``runs[:, 1]`` with the hub's value before each step. ``run_starts`` maps steps to their run's start.

    A step is ``hub = decay * hub + rate * (rating - neighbor @ hub) * neighbor``. Up to the cumulative decay, the hub
    is its initial value plus a linear combination of earlier neighbors, with each coefficient linear in earlier ones.
    Returns False without modifying ``runs`` if steps overshoot, as that would make the system ill-conditioned.
    """
    neighbors = np.ascontiguousarray(runs[:, 0])
    hubs = runs[:, 1]
    size = len(runs)
    causal_mask = (
        STRICT_LOWER_MASK[:size] - STRICT_LOWER_MASK.take(run_starts, axis=0)
    )[:, :size]
    coupling = (neighbors * gains[:, None]).dot(neighbors.T)
    coupling *= causal_mask
    max_coupling = np.abs(coupling).max()
    if not max_coupling < 1:
        return False
    coeffs = rhs = gains * (ratings / cum_decay - np.vecdot(neighbors, hubs))
    if max_coupling <= CONVERGENCE_THRESHOLDS[-1]:
        for _ in range(bisect_left(CONVERGENCE_THRESHOLDS, max_coupling)):
            coeffs = rhs - coupling.dot(coeffs)
    else:
        coupling.flat[:: size + 1] = 1.0
        coeffs = np.linalg.solve(coupling, rhs)
    hubs[:] = cum_decay[:, None] * (hubs + causal_mask @ (coeffs[:, None] * neighbors))
    return True


def _solve_runs_sequentially(
    runs: np.ndarray,
    run_starts: np.ndarray,
    ratings: np.ndarray,
    rates: np.ndarray,
    decays: np.ndarray,
    floor: float,
) -> None:
    """Sequential fallback for ``_solve_runs`` that clips values to a minimum of ``floor``."""
    neighbors, hubs = runs[:, 0], runs[:, 1]
    for step in np.flatnonzero(run_starts[1:] == run_starts[:-1]).tolist():
        hub, neighbor = hubs[step], neighbors[step]
        scaled_residual = rates[step] * (ratings[step] - neighbor @ hub)
        np.maximum(
            decays[step] * hub + scaled_residual * neighbor, floor, out=hubs[step + 1]
        )


def _solve_long_run(
    run: np.ndarray, ratings: np.ndarray, rates: np.ndarray, decays: np.ndarray
) -> None:
    """Variant of ``_solve_runs`` for a single run of any length, using fixed-point iteration.

    The hub's values are a prefix sum of its updates, which depend only weakly on those values. After k iterations the
    error is scaled by ``coupling_strength^k / k!``. If the coupling or decay is too strong, the run is solved in chunks.
    """
    neighbors = run[:, 0].T.copy()
    gains = rates / decays
    cum_decay = np.cumprod(np.append(1.0, decays[:-1]))
    coupling_strength = gains @ np.einsum("ij,ij->j", neighbors, neighbors)
    if coupling_strength <= SERIES_TRUNCATION_THRESHOLDS[-1] and cum_decay[-1] > 0.5:
        hubs = run[:, 1].T.copy()
        targets = ratings / cum_decay
        updates = hubs.copy()
        for _ in range(
            bisect_left(SERIES_TRUNCATION_THRESHOLDS, coupling_strength) + 1
        ):
            coeffs = gains * (targets - np.einsum("ij,ij->j", neighbors, hubs))
            np.multiply(neighbors[:, :-1], coeffs[:-1], out=updates[:, 1:])
            updates.cumsum(axis=1, out=hubs)
        run[:, 1] = (hubs * cum_decay).T
        return
    # Adjacent chunks overlap by one step to propagate the hub's value.
    for start in range(0, len(run) - 1, MAX_RUN_LENGTH - 1):
        steps = slice(start, start + MAX_RUN_LENGTH)
        run[steps, 1] = run[start, 1]
        chunk_args = run[steps], np.zeros(len(decays[steps]), np.intp), ratings[steps]
        if not _solve_runs(
            *chunk_args, gains[steps], decays[steps].cumprod() / decays[steps]
        ):
            _solve_runs_sequentially(*chunk_args, rates[steps], decays[steps], -np.inf)


def _group_runs_into_systems(
    plan: dict[str, np.ndarray], decays: np.ndarray
) -> tuple[deque[slice], np.ndarray, np.ndarray]:
    """Return the slice of steps for each linear system, plus each step's run start and prior cumulative decay."""
    ends = plan["run_ends"].astype(np.intp)
    lengths = plan["run_lengths"].astype(np.intp)
    starts = ends - lengths
    run_starts = np.arange(len(decays))
    cum_decay = np.ones(len(decays))
    is_long = lengths > MAX_RUN_LENGTH
    for start, end in zip(starts[is_long].tolist(), ends[is_long].tolist()):
        run_starts[start:end] = start
    for offset in range(1, lengths[~is_long].max(initial=0)):
        steps = starts[(lengths > offset) & ~is_long] + offset
        run_starts[steps], cum_decay[steps] = (
            steps - offset,
            cum_decay[steps - 1] * decays[steps - 1],
        )
    # Short runs share a system if they start in the same MAX_RUN_LENGTH window, counted from their wave's first run.
    waves = np.searchsorted(plan["wave_ends"], ends)
    system_ids = (
        starts - (starts - starts[np.searchsorted(waves, waves)]) % MAX_RUN_LENGTH
    )
    _, first_runs, n_runs = np.unique(
        np.where(is_long, starts, system_ids), return_index=True, return_counts=True
    )
    return (
        deque(
            map(
                slice,
                starts[first_runs].tolist(),
                ends[first_runs + n_runs - 1].tolist(),
            )
        ),
        run_starts,
        cum_decay,
    )


def _split_waves(wave_ends: np.ndarray, systems: deque[slice]) -> list[int]:
    """Return batch end offsets: the wave ends, plus split points in large waves that never fall inside a system."""
    split_points = np.arange(STEPS_PER_BATCH, int(wave_ends[-1]), STEPS_PER_BATCH)
    bounds = [bound for steps in systems for bound in (steps.start, steps.stop)]
    return np.union1d(
        wave_ends, split_points[np.searchsorted(bounds, split_points) % 2 == 0]
    ).tolist()


def apply_sgd_steps(
    vectors: np.ndarray,
    plan: dict[str, np.ndarray],
    ratings: np.ndarray,
    step_sizes: np.ndarray | float,
    penalties: np.ndarray,
    nonnegative: bool,
) -> None:
    """Apply the planned SGD steps in place to ``vectors``, which must be contiguous.

    ``penalties`` holds each vector's regularization penalty per observation.

    With step size s and residual e, a step scales each of its two vectors by the decay ``1 - 2 * s * penalty`` and
    adds ``2 * s * e`` times the previous value of the other.
    """
    pairs = np.ascontiguousarray(plan["pairs"].T, np.intp)
    rank = vectors.shape[1]
    rates = np.broadcast_to(2.0 * step_sizes, ratings.shape)
    decays = 1.0 - rates * penalties.take(pairs)
    hub_decays = decays[1]
    # Writing a vector as a single void-dtype item is twice as fast as writing its elements.
    void_view = vectors.view(f"V{vectors[0].nbytes}")
    (systems, run_starts, cum_decay), floor = _group_runs_into_systems(
        plan, hub_decays
    ), (0.0 if nonnegative else -np.inf)
    # Clipping is nonlinear, and dividing by small decay factors would lose precision.
    in_run = run_starts[1:] == run_starts[:-1]
    is_linear = (
        not nonnegative
        and (hub_decays[:-1][in_run] > 0.5).all()
        and (hub_decays[1:][in_run] > 0.5).all()
    )
    gains = rates / np.maximum(hub_decays, 0.5)
    batch_ends = _split_waves(plan["wave_ends"], systems)
    for start, end in zip([0, *batch_ends], batch_ends):
        batch = slice(start, end)
        vector_indices = pairs[:, batch].copy()
        old = vectors.take(vector_indices, axis=0)
        while systems and systems[0].stop <= end:
            steps = systems.popleft()
            runs = old[:, steps.start - start : steps.stop - start].swapaxes(0, 1)
            solver_args = runs, run_starts[steps] - steps.start, ratings[steps]
            if is_linear and steps.stop - run_starts[steps.stop - 1] > MAX_RUN_LENGTH:
                _solve_long_run(runs, ratings[steps], rates[steps], hub_decays[steps])
            elif not (
                is_linear and _solve_runs(*solver_args, gains[steps], cum_decay[steps])
            ):
                _solve_runs_sequentially(
                    *solver_args, rates[steps], hub_decays[steps], floor
                )
        scaled_residuals = (
            ratings[batch] - np.einsum("ij,ij->i", old[0], old[1])
        ) * rates[batch]
        # Repeating a factor is faster than broadcasting it along a short axis.
        new = decays[:, batch].repeat(rank).reshape(old.shape)
        new *= old
        old *= scaled_residuals.repeat(rank).reshape(-1, rank)
        new += old[::-1]
        # A hub's index repeats within a run; the last write wins.
        void_view.put(
            vector_indices,
            (np.maximum(new, 0.0) if nonnegative else new).view(void_view.dtype),
        )
