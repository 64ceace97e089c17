"""Helpers for applying vectorized NumPy and Arrow functions to a text column in chunks of a few megabytes."""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Sequence
from typing import Iterator, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from factorframe.llm.expressions import to_valid_utf8
from factorframe.plans.workspace import register_cleanup

WHITESPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 2 << 20
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

ChunkFunction = Callable[[pa.Array], pa.Array]
Prepared = TypeVar("Prepared")


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split an array into evenly sized chunks of about ``chunk_bytes`` each, without splitting any text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    split_points = np.linspace(
        0, offsets[-1], max(round(offsets[-1] / chunk_bytes), 1), endpoint=False
    )
    for start, stop in itertools.pairwise(
        sorted({*np.searchsorted(offsets, split_points).tolist(), len(texts)})
    ):
        yield texts[start:stop]
        pa.default_memory_pool().release_unused()


def broadcast_worker_initializer(
    initializer: Callable[[], Prepared],
) -> Callable[[], Prepared]:
    """Broadcast ``initializer``, which must be of bounded size, and return a function tasks call to get its result.

    The initializer runs once per Python worker, so lookup tables and caches in its result are reused across tasks.

    Transferring Spark's default batch of 10,000 texts to Python uses hundreds of megabytes of off-heap memory, so the
    Arrow batch size is capped at ``CHUNK_BYTES`` unless the session already sets a limit. Spark reads this setting at
    execution time, so both it and the broadcast stay in place until the enclosing ``scratch_scope`` exits.
    """
    spark = SparkSession.active()
    if spark.conf.get(MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_CONF, str(CHUNK_BYTES))
        register_cleanup(lambda: spark.conf.unset(MAX_BATCH_BYTES_CONF))
    broadcast_state = spark.sparkContext.broadcast(
        {"prepare": cloudpickle.dumps(initializer)}
    )
    register_cleanup(broadcast_state.unpersist)

    def get_or_initialize() -> Prepared:
        worker_state = broadcast_state.value
        if "result" not in worker_state:
            worker_state["result"] = pickle.loads(worker_state["prepare"])()
        return worker_state["result"]

    return get_or_initialize


def map_texts(
    text: Column | str,
    initializer: Callable[[], ChunkFunction],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute one value per text on null-free chunks, using a function that ``initializer`` builds once per worker."""
    get_chunk_fn = broadcast_worker_initializer(initializer)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(get_chunk_fn(), chunks(batch, chunk_bytes))

    # Marked nondeterministic only to stop the optimizer from duplicating this expensive UDF in filters.
    return F.arrow_udf(run, return_type).asNondeterministic()(to_valid_utf8(text))


class WordBatch(NamedTuple):
    """Dictionary-encoded words for a chunk of texts. Text ``i`` contains the words ``bounds[i]:bounds[i + 1]``."""

    distinct: pa.LargeStringArray
    codes: np.ndarray
    bounds: np.ndarray
    # The concatenated texts (each followed by a space), text start offsets, and word start and end offsets, in bytes.
    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> WordBatch:
    """Split texts on ASCII ``separators``, which must include the space, and dictionary-encode the words."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([*encoded, b""])
    is_word_byte = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    segment_offsets = np.append(
        np.flatnonzero(np.diff(is_word_byte, prepend=False)), len(data)
    )
    segments = pa.LargeStringArray.from_buffers(
        len(segment_offsets) - 1, pa.py_buffer(segment_offsets), pa.py_buffer(data)
    )
    words = segments.take(np.arange(0, len(segments), 2)).dictionary_encode()
    text_starts = sizes_to_offsets([len(text) + 1 for text in encoded])
    starts = segment_offsets[:-1:2]
    ends = segment_offsets[1::2]
    bounds = np.searchsorted(segment_offsets, text_starts) // 2
    return WordBatch(
        words.dictionary,
        words.indices.to_numpy(),
        bounds,
        np.frombuffer(data, np.uint8),
        text_starts,
        starts,
        ends,
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit unsigned integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def compute_bucket_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band of ``band_size`` consecutive 64-bit values in a row into a position-dependent bucket key."""
    num_rows, width = signatures.shape
    hashed = splitmix64_finalize(
        signatures.view(np.uint64)
        + splitmix64_finalize(np.arange(1, width + 1, dtype=np.uint64))
    )
    return (
        hashed.reshape(num_rows, width // band_size, band_size)
        .sum(axis=2)
        .view(np.int64)
    )
