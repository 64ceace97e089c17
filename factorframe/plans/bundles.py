"""Reduce shuffle size by packing narrow rows into compressed Arrow batches (bundles).

Spark's shuffle format uses eight bytes per value plus a header per array, and is compressed in row order. When a task
has many rows per group, a columnar format takes a fraction of the bytes and leaves far fewer rows to sort.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

BYTES_PER_CHUNK = 32 << 20
ROWS_PER_BUNDLE = 10_000
# Above this many groups, bundles have too few rows to amortize their header overhead.
MAX_GROUPS = 10_000

GroupFunction = Callable[
    [tuple[pa.Scalar, ...], Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


def compress(raw: bytes) -> bytes:
    """Compress numeric data with zstd, byte-shuffling it first because bytes of equal significance are similar."""
    byte_planes = np.frombuffer(raw + bytes(-len(raw) % 8), np.uint8).reshape(-1, 8).T
    return len(raw).to_bytes(8, "little") + pa.compress(
        byte_planes.tobytes(), "zstd", asbytes=True
    )


def decompress(payload: bytes) -> pa.Buffer:
    """Restore the original bytes from the output of ``compress``."""
    size = int.from_bytes(payload[:8], "little")
    byte_planes = np.frombuffer(
        pa.decompress(payload[8:], size + -size % 8, "zstd"), np.uint8
    ).reshape(8, -1)
    return pa.py_buffer(np.stack(byte_planes, axis=1).ravel()[:size])


def batches_to_tables(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Concatenate record batches into non-empty tables of roughly ``target_bytes`` each."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def apply_to_groups(
    df: DataFrame, keys: Sequence[str], func: GroupFunction, schema: str, n_groups: int
) -> DataFrame:
    """Compute ``df.groupBy(*keys).applyInArrow(func, schema)``, bundling rows to reduce shuffle size.

    Bundling is skipped if ``n_groups``, the estimated group count, exceeds ``MAX_GROUPS``.
    Keys must be non-null integers. Other columns must be numeric, or arrays and structs of numeric types.
    """
    if n_groups > MAX_GROUPS:
        return df.groupBy(*keys).applyInArrow(func, schema)
    arrow_schema = to_arrow_schema(df.schema)

    def pack_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_to_tables(batches, BYTES_PER_CHUNK):
            (batch,) = table.take(
                np.lexsort([table[key].to_numpy() for key in keys])
            ).to_batches()
            is_bundle_start = np.arange(len(batch)) % ROWS_PER_BUNDLE == 0
            for key in keys:
                is_bundle_start[1:] |= np.diff(batch[key].to_numpy()) != 0
            offsets = np.flatnonzero(is_bundle_start).tolist()
            slices = (
                batch[start:end]
                for start, end in zip(offsets, [*offsets[1:], len(batch)])
            )
            payloads = pa.array(
                [
                    compress(batch_slice.serialize().to_pybytes())
                    for batch_slice in slices
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                {key: batch[key].take(offsets) for key in keys} | {"_bundle": payloads}
            )

    def unpack_and_apply(
        key: tuple[pa.Scalar, ...], bundles: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        payloads = (bundle.as_py() for batch in bundles for bundle in batch["_bundle"])
        yield from func(
            key,
            (
                pa.ipc.read_record_batch(decompress(payload), arrow_schema)
                for payload in payloads
            ),
        )

    bundle_schema = StructType(
        [*(df.schema[key] for key in keys), StructField("_bundle", BinaryType())]
    )
    return (
        df.mapInArrow(pack_bundles, bundle_schema)
        .groupBy(*keys)
        .applyInArrow(unpack_and_apply, schema)
    )
