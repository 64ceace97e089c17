"""Executor-side training functions that serialize a tile's pieces and routing table, and run one turn on a tile."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorframe.plans.bundles import compress, decompress
from factorframe.training.settings import Settings
from factorframe.training.steps import STEPS_PER_BATCH, apply_sgd_steps, plan_waves

TILE_SCHEMA = "turn int, task int, piece int, touched binary, packed binary"
STOPS_SCHEMA = "turn int, task int, key bigint, count bigint"
PARCEL_SCHEMA = (
    "task int, due bigint, block int, keys array<bigint>, features array<double>"
)
# In a multi-block tile, this column holds ``stratum * num_blocks + row_block``.
BLOCK_NO = "_block_no"
VECTORS_PER_PARCEL = 2048
VALUES_PER_BATCH = 1 << 20

# Sentinel piece number for the row that holds a tile's routing table.
ROUTES = -1

# Sentinel ``due`` value for a tile's partial loss: ``block`` holds the epoch and the first feature holds the loss.
LOSS_REPORT = 2**63 - 1


@dataclass(frozen=True)
class Turn:
    """Context shared by all tasks in one turn (a round of tiles trained in parallel).

    Attributes:
        now: the index of this turn.
        following: the index of the next turn in the same job, or None if the vectors are persisted after this one.
        first_step: the step number of each tile's first observation, or of the epoch's first if tiles are squares.
        n_obs: the number of observations in the full matrix.
        waiting_tasks: the tasks that hold vectors that are idle during a turn.
        measured_epoch: the epoch whose final loss is computed during this turn, if any.
        measures_result: whether that epoch ends with this turn, rather than before it.
    """

    now: int
    following: int | None
    first_step: int
    n_obs: int
    waiting_tasks: range
    measured_epoch: int | None
    measures_result: bool


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast to the smallest dtype that represents the values exactly. Integers must be nonnegative."""
    if values.dtype.kind != "f":
        return values.astype(np.min_scalar_type(values.max(initial=0)))
    with np.errstate(all="ignore"):
        candidates = (values.astype(dtype) for dtype in (np.float16, np.float32))
        return next(
            (
                candidate
                for candidate in candidates
                if np.array_equal(candidate, values)
            ),
            values,
        )


def _to_bytes(arrays: dict[str, np.ndarray]) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **{name: _downcast(values) for name, values in arrays.items()})
    return compress(buffer.getvalue())


def _to_arrays(packed: pa.BinaryScalar) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(decompress(packed.as_py()))))


def _unpack_key_counts(packed: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray]:
    """Decode a piece's delta-encoded keys, in ascending order, and the observation count for each key."""
    arrays = _to_arrays(packed)
    return (arrays["gaps"].cumsum(dtype=np.uint64) + arrays["first"]).view(
        np.int64
    ), arrays["counts"]


def _tile_row(
    table: pa.Table, piece: int, key_counts: bytes, packed: bytes
) -> pa.Table:
    columns = {
        "piece": pa.array([piece], pa.int32()),
        "touched": [key_counts],
        "packed": [packed],
    }
    return pa.table({name: table[name][:1] for name in ("turn", "task")} | columns)


def pack_piece(observed: pa.Table, order: Sequence[str]) -> pa.Table:
    """Serialize a piece's observations into one row. Vectors are referenced by index into the piece's sorted keys."""
    observed = observed.combine_chunks().sort_by(
        [(name, "ascending") for name in order], null_placement="at_start"
    )
    key_pairs = np.column_stack(
        [observed["row_id"].to_numpy(), ~observed["col_id"].to_numpy()]
    ).astype(np.int64)
    keys, pairs, counts = np.unique(
        key_pairs.ravel(), return_inverse=True, return_counts=True
    )
    plan = plan_waves(pairs.reshape(-1, 2))
    plan["ratings"] = observed["rating"].to_numpy().astype(float)[plan["positions"]]
    blocks = (
        observed[BLOCK_NO].to_numpy()
        if BLOCK_NO in order
        else np.zeros(len(observed), int)
    )
    plan["blocks"], plan["block_sizes"] = np.unique(blocks, return_counts=True)
    # Unsigned subtraction wraps around, so delta encoding is exact across the full int64 range.
    keys = keys.view(np.uint64)
    key_counts = {
        "first": keys[:1],
        "gaps": np.diff(keys, prepend=keys[:1]),
        "counts": counts,
    }
    return _tile_row(
        observed, observed["piece"][0].as_py(), _to_bytes(key_counts), _to_bytes(plan)
    )


def list_stops(pieces: pa.Table) -> pa.Table:
    """Return one row per vector referenced by a tile's pieces, with its observation ``count`` across those pieces."""
    keys, counts = map(np.concatenate, zip(*map(_unpack_key_counts, pieces["touched"])))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    columns = {
        name: pa.repeat(pieces[name][0], len(group_starts)) for name in ("turn", "task")
    }
    columns |= {
        "key": keys[group_starts],
        "count": np.add.reduceat(counts, group_starts, dtype=np.int64),
    }
    return pa.Table.from_batches(pa.table(columns).to_batches(VALUES_PER_BATCH))


def pack_routes(routing_table: pa.Table) -> pa.Table:
    """Serialize the routing metadata of a tile's vectors into one row, in ascending key order."""
    order = np.argsort(routing_table["key"].to_numpy())
    routes = {
        name: routing_table[name].to_numpy()[order]
        for name in ("degree", "wait", "next_block", "ends_epoch")
    }
    return _tile_row(routing_table, ROUTES, b"", _to_bytes(routes))


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _unpack_parcels(parcels: pa.Table, row_indices: np.ndarray) -> np.ndarray:
    """Unpack the vectors into one matrix, writing the n-th input vector to row ``row_indices[n]``."""
    width = len(parcels["features"][0]) // len(parcels["keys"][0])
    values = np.empty((len(row_indices), width))
    offset = 0
    for chunk in parcels["features"].chunks:
        chunk_vectors = chunk.flatten().to_numpy().reshape(-1, width)
        values[row_indices[offset : offset + len(chunk_vectors)]] = chunk_vectors
        offset += len(chunk_vectors)
    return values


def _pack_parcels(
    keys: np.ndarray,
    values: np.ndarray,
    due: np.ndarray,
    blocks: np.ndarray,
    turn: Turn,
) -> pa.Table:
    """Batch adjacent vectors with the same destination into parcels, so the shuffle moves fewer, larger rows."""
    parcel_size = 1 if turn.following is None else VECTORS_PER_PARCEL
    is_start = np.arange(len(keys)) % parcel_size == 0
    is_start[1:] |= (due[1:] != due[:-1]) | (blocks[1:] != blocks[:-1])
    starts = np.flatnonzero(is_start)
    offsets = np.append(starts, len(keys)).astype(np.int32)
    # Seed from the data so that partition assignment is deterministic across task retries.
    rng = np.random.default_rng([len(keys), int(keys[0]) % 2**32])
    waiting_tasks = rng.integers(
        turn.waiting_tasks.start, turn.waiting_tasks.stop, len(starts)
    )
    parcels = pa.table(
        {
            "task": np.where(
                due[starts] == turn.following, blocks[starts], waiting_tasks
            ).astype(np.int32),
            "due": due[starts],
            "block": blocks[starts].astype(np.int32),
            "keys": pa.ListArray.from_arrays(offsets, keys),
            "features": pa.ListArray.from_arrays(
                offsets * values.shape[1], values.ravel()
            ),
        }
    )
    return pa.Table.from_batches(
        parcels.to_batches(VALUES_PER_BATCH // (parcel_size * values.shape[1]) + 1)
    )


def _iter_piece_plans(
    tile: pa.Table, keys: np.ndarray, row_indices: np.ndarray
) -> Iterator[dict[str, np.ndarray]]:
    """Yield each piece's plan in order, reindexed so that the n-th smallest key maps to row ``row_indices[n]``."""
    for row in np.argsort(tile["piece"].to_numpy())[1:].tolist():
        plan, (piece_keys, _) = _to_arrays(tile["packed"][row]), _unpack_key_counts(
            tile["touched"][row]
        )
        plan["pairs"] = row_indices.take(np.searchsorted(keys, piece_keys)).take(
            plan["pairs"]
        )
        yield plan | {"ratings": plan["ratings"].astype(float)}


def _compute_loss(vectors: np.ndarray, plans: Iterator[dict[str, np.ndarray]]) -> float:
    loss = 0.0
    for plan in plans:
        for start in range(0, len(plan["pairs"]), STEPS_PER_BATCH):
            steps = slice(start, start + STEPS_PER_BATCH)
            with np.errstate(all="ignore"):
                errors = plan["ratings"][steps] - np.einsum(
                    "ij,ij->i", *vectors.take(plan["pairs"][steps].T, axis=0)
                )
                loss += errors @ errors
    return loss


def _step_numbers(
    plan: dict[str, np.ndarray], step_counts: Counter, settings: Settings, turn: Turn
) -> np.ndarray:
    """Return a piece's step numbers in visit order and update the per-block totals in ``step_counts``."""
    numbers = []
    for block, size in zip(plan["blocks"].tolist(), plan["block_sizes"].tolist()):
        start = (
            turn.first_step
            + settings.first_step(turn.n_obs, 0, block // settings.num_blocks)
            + step_counts[block]
        )
        numbers.append(np.arange(size, dtype=float) + start)
        step_counts[block] += size
    return np.concatenate(numbers)


def measure_tile(parcels: pa.Table, tile: pa.Table) -> pa.Table:
    """Compute a tile's squared-error ``loss``. ``parcels`` must contain the tile's vectors and may include others."""
    if tile.num_rows == 0:
        return pa.table({"loss": [0.0]})
    keys = pc.list_flatten(parcels["keys"]).to_numpy()
    key_order = np.argsort(keys, kind="stable")
    vectors = _unpack_parcels(parcels, np.arange(len(keys)))
    return pa.table(
        {
            "loss": [
                _compute_loss(
                    vectors, _iter_piece_plans(tile, keys[key_order], key_order)
                )
            ]
        }
    )


def run_turn(
    parcels: pa.Table, tile: pa.Table, settings: Settings, turn: Turn
) -> pa.Table:
    """Train on one tile and route each vector to the next tile that needs it. An empty tile passes vectors through.

    The vectors are copied once, directly into output order, and the tile is deserialized one piece at a time.

    An epoch's final vectors are the output of its last turn and the input to the next epoch's first, so those two
    turns can compute its loss. If an epoch has intermediate turns, each vector also carries a snapshot of its value
    at the end of the previous epoch.
    """
    is_due = parcels["due"].to_numpy() == turn.now
    if tile.num_rows and not is_due.all():
        idle_parcels = run_turn(parcels.filter(~is_due), tile[:0], settings, turn)
        return pa.concat_tables(
            [run_turn(parcels.filter(is_due), tile, settings, turn), idle_parcels]
        )
    keys = pc.list_flatten(parcels["keys"]).to_numpy()
    key_order = np.argsort(keys, kind="stable")
    keys = keys[key_order]
    if tile.num_rows == 0:
        sizes = pc.list_value_length(parcels["keys"]).to_numpy()
        due, blocks = (
            np.repeat(parcels[name].to_numpy(), sizes)[key_order]
            for name in ("due", "block")
        )
    else:
        routes = _to_arrays(tile["packed"][int(tile["piece"].to_numpy().argmin())])
        due = routes["wait"].astype(np.int64) + turn.now
        blocks = routes["next_block"]
    out_order = np.lexsort((blocks, due))
    due = due[out_order]
    blocks = blocks[out_order]
    values = _unpack_parcels(parcels, _invert_permutation(key_order[out_order]))
    if tile.num_rows == 0:
        return _pack_parcels(keys[out_order], values, due, blocks, turn)

    # In this view, a vector's snapshot (if any) is the row after its current value.
    vectors = values.reshape(-1, settings.rank)
    n_versions = values.shape[1] // settings.rank
    row_indices = _invert_permutation(out_order) * n_versions
    penalties = (float(settings.penalty) / routes["degree"][out_order]).repeat(
        n_versions
    )
    if turn.measured_epoch is not None and not turn.measures_result:
        loss = _compute_loss(
            vectors, _iter_piece_plans(tile, keys, row_indices + n_versions - 1)
        )
    step_counts = Counter()
    with np.errstate(all="ignore"):
        for plan in _iter_piece_plans(tile, keys, row_indices):
            step_sizes = settings.size_of_step(
                _step_numbers(plan, step_counts, settings, turn).take(plan["positions"])
            )
            apply_sgd_steps(
                vectors,
                plan,
                plan["ratings"],
                step_sizes,
                penalties,
                settings.nonnegative,
            )
    if turn.measured_epoch is None:
        return _pack_parcels(keys[out_order], values, due, blocks, turn)
    if turn.measures_result:
        loss = _compute_loss(vectors, _iter_piece_plans(tile, keys, row_indices))
    if n_versions > 1:
        epoch_end_rows = row_indices[routes["ends_epoch"].astype(bool)]
        vectors[epoch_end_rows + 1] = vectors[epoch_end_rows]
    report = (
        keys[:1],
        np.full_like(values[:1], loss),
        np.array([LOSS_REPORT]),
        np.array([turn.measured_epoch]),
    )
    return pa.concat_tables(
        [
            _pack_parcels(keys[out_order], values, due, blocks, turn),
            _pack_parcels(*report, turn),
        ]
    )
