"""Training with partition-local row vectors, so that only the column vectors are shuffled between turns.

If no block is split, all tiles of a row belong to one task. A cogroup still shuffles the row's vector on every turn,
because Spark does not know the output partitioning of a Python function. A pair RDD preserves its partitioner, and
a union of co-partitioned RDDs combines matching partitions without a shuffle.

Each record is ``(task, (due, content))``. It holds either a serialized vector batch (a *parcel*) with its next task
and turn, or a piece of a tile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from factorframe.plans.bundles import BYTES_PER_CHUNK, batches_to_tables
from factorframe.training.settings import Settings
from factorframe.training.tiles import PARCEL_SCHEMA, Turn, run_turn

PARCEL = pa.schema(
    {
        "task": pa.int32(),
        "due": pa.int64(),
        "block": pa.int32(),
        "keys": pa.list_(pa.int64()),
        "features": pa.list_(pa.float64()),
    }
)
# Sentinel value of ``due`` that marks a record as a tile piece.
PIECE = -1

Record = tuple[int, tuple[int, bytes | dict]]


def _partition_records(records: RDD, n_tasks: int) -> RDD:
    # Partitioners compare equal only if they use the same function object.
    return records.partitionBy(n_tasks, int)


def _to_records(parcels: pa.Table) -> Iterator[Record]:
    for batch in parcels.to_batches(1):
        yield batch["block"][0].as_py(), (
            batch["due"][0].as_py(),
            batch.serialize().to_pybytes(),
        )


def _to_parcel(content: bytes) -> pa.RecordBatch:
    return pa.ipc.read_record_batch(content, PARCEL)


def _repack_parcels(
    parcels: Iterable[pa.RecordBatch], settings: Settings, turn: Turn
) -> Iterator[pa.Table]:
    """Regroup the vectors into large batches, or into one row per vector if there is no next turn."""
    return (
        run_turn(chunk, pa.table({}), settings, turn)
        for chunk in batches_to_tables(parcels, BYTES_PER_CHUNK)
    )


def _run_partition_turn(
    settings: Settings, turn: Turn, n_tasks: int, here: int, records: Iterable[Record]
) -> Iterator[Record]:
    """Train on the tile in partition ``here``.

    Batches for later turns pass through without being deserialized. Records sent to other partitions are dropped.
    """
    pieces, vector_batches = [], []
    for task, (due, content) in records:
        if task % n_tasks != here:
            continue
        if due == PIECE:
            pieces.append(pa.RecordBatch.from_pylist([content]))
        elif due == turn.now:
            vector_batches.append(_to_parcel(content))
        else:
            yield task, (due, content)
    if pieces:
        yield from _to_records(
            run_turn(
                pa.Table.from_batches(vector_batches),
                pa.Table.from_batches(pieces),
                settings,
                turn,
            )
        )


def _outgoing_records(
    n_tasks: int, here: int, records: Iterable[Record]
) -> Iterator[Record]:
    return (record for record in records if record[0] % n_tasks != here)


def partition_and_cache_tiles(tiles: DataFrame, n_tasks: int) -> RDD:
    """Convert a turn's tiles to records, partition them by task and cache them."""
    pieces = _partition_records(
        tiles.rdd.map(lambda row: (row.task, row.asDict())), n_tasks
    )
    return pieces.mapValues(lambda piece: (PIECE, piece)).persist(
        StorageLevel.MEMORY_AND_DISK
    )


@contextmanager
def train_in_place(
    parcels: DataFrame, leg: Sequence[tuple[Turn, RDD]], settings: Settings
) -> Iterator[DataFrame]:
    """Run the turns in ``leg`` and yield the trained vectors, one per row. Save them inside the ``with`` block.

    Each turn is paired with its tiles from ``partition_and_cache_tiles``. The results of at most two turns are cached
    at a time. Lost partitions are recomputed from the leg's shuffle files.
    """
    n_tasks = leg[0][1].getNumPartitions()
    last_turn = replace(leg[-1][0], following=None)
    turns = [replace(turn, following=turn.now + 1) for turn, _ in leg]

    def serialize_vectors(
        vectors: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for vector_batches in _repack_parcels(vectors, settings, turns[0]):
            for task, (due, content) in _to_records(vector_batches):
                yield pa.record_batch(
                    {"task": [task], "due": [due], "content": [content]}
                )

    def deserialize_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector_batches = (
            _to_parcel(content.as_py())
            for batch in batches
            for content in batch["content"]
        )
        for vectors in _repack_parcels(vector_batches, settings, last_turn):
            yield from vectors.to_batches()

    records = parcels.mapInArrow(
        serialize_vectors, "task bigint, due bigint, content binary"
    ).rdd
    state = _partition_records(
        records.map(lambda row: (row.task, (row.due, row.content))), n_tasks
    )
    cached = []
    try:
        for turn, (_, tiles) in zip(turns, leg):
            state = state.union(tiles).mapPartitionsWithIndex(
                partial(_run_partition_turn, settings, turn, n_tasks), True
            )
            if turn.now != last_turn.now:
                cached.append(state.persist(StorageLevel.MEMORY_AND_DISK))
                shuffled = _partition_records(
                    state.mapPartitionsWithIndex(partial(_outgoing_records, n_tasks)),
                    n_tasks,
                )
                # Materialize this turn so that the previous one can be unpersisted.
                shuffled.count()
                if len(cached) > 1:
                    cached.pop(0).unpersist()
                state = state.union(shuffled)
        trained = parcels.sparkSession.createDataFrame(
            state.values(), "due bigint, content binary"
        )
        yield trained.mapInArrow(deserialize_vectors, PARCEL_SCHEMA)
    finally:
        for rdd in cached:
            rdd.unpersist()
