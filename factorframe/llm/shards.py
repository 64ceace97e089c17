"""Store token ids in seekable zstandard files so readers can decompress individual documents.

Each shard uses the zstandard seekable format, so ``zstd -d`` decompresses it to the raw token ids. The layout is:

- one independent frame per document, containing token ids as 2- or 4-byte little-endian unsigned integers;
- a skippable frame containing that byte width, the number of leading null ids, and every ``doc_id`` as int64;
- the seek table: each frame's compressed size, uncompressed size and the low 32 bits of the XXH64 of its content.

A corpus is a directory of shards plus a ``manifest`` Parquet table, which Spark commits last. Readers only open files
listed in the manifest, so orphaned files from failed or retried tasks are never read.
"""

from __future__ import annotations

import itertools
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.filesystem import (
    create_in_task,
    literal,
    open_in_task,
    get_qualified_uri,
)
from factorframe.llm.batches import (
    CHUNK_BYTES,
    sizes_to_offsets,
    chunks,
    broadcast_worker_initializer,
)
from factorframe.llm.expressions import to_valid_utf8
from factorframe.llm.tokenizing import DocumentEncoder, read_definition
from factorframe.plans.running import running_sum
from factorframe.plans.workspace import num_shuffle_partitions

# Magic numbers and struct layouts for the seekable format and the document id frame.
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
DIRECTORY_MAGIC = 0x184D2A50
SKIPPABLE = "<II"
FOOTER = "<IBI"
DIRECTORY = "<III"
ENTRY_BYTES = 12

SHARD_BYTES = 256 << 20
SHARD_DOCUMENTS = 1 << 20
MANIFEST_SCHEMA = "file string, shard bigint, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"
CATALOG_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, file string, position bigint, n_bytes bigint, checksum bigint"


class CorruptShardError(ValueError):
    """Raised when a shard is truncated or fails checksum validation."""


def _compute_checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class Frame(NamedTuple):
    """A document's compressed token ids, with the size and checksum of the uncompressed data."""

    doc_id: int | None
    stored: bytes
    plain_bytes: int
    checksum: int


def _encode_frames(
    batches: Iterator[pa.RecordBatch],
    encoder: DocumentEncoder,
    byte_width: int,
    level: int,
) -> Iterator[Frame]:
    compressor = zstandard.ZstdCompressor(level)
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for token_ids, offsets in map(encoder, chunks(batch["text"])):
            for start, stop in itertools.pairwise(offsets):
                content = token_ids[start:stop].astype(f"<u{byte_width}").tobytes()
                yield Frame(
                    next(doc_ids),
                    compressor.compress(content),
                    len(content),
                    _compute_checksum(content),
                )


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(SKIPPABLE, magic, len(content)) + content


def _write_shard(
    stream: pa.NativeFile, frames: Iterator[Frame], byte_width: int, shard_bytes: int
) -> dict:
    """Write frames until the shard is full, append the document ids and seek table, and return manifest statistics."""
    doc_ids, entries, n_bytes = [], [], 0
    for frame in frames:
        n_bytes += stream.write(frame.stored)
        doc_ids.append(frame.doc_id)
        entries += len(frame.stored), frame.plain_bytes, frame.checksum
        if n_bytes >= shard_bytes or len(doc_ids) == SHARD_DOCUMENTS:
            break
    doc_id_bytes = np.array([doc_id or 0 for doc_id in doc_ids], "<i8").tobytes()
    header = struct.pack(
        DIRECTORY, byte_width, doc_ids.count(None), _compute_checksum(doc_id_bytes)
    )
    entries += (
        stream.write(_build_skippable_frame(DIRECTORY_MAGIC, header + doc_id_bytes)),
        0,
        _compute_checksum(b""),
    )
    footer = struct.pack(FOOTER, len(doc_ids) + 1, HAS_CHECKSUMS, FOOTER_MAGIC)
    stream.write(
        _build_skippable_frame(
            SEEK_TABLE_MAGIC, np.array(entries, "<u4").tobytes() + footer
        )
    )
    n_tokens = sum(entries[1::3]) // byte_width
    return {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_docs": len(doc_ids),
        "n_tokens": n_tokens,
    }


def write_shards(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
    level: int = 1,
) -> None:
    """Tokenize documents and write them to a new corpus at ``path``, sorted by ascending ``doc_id``.

    Each row becomes one document terminated by ``end_id``; null or empty text produces only ``end_id``. Null ids sort
    first, and duplicate ids are ordered by a hash of the text. Empty input produces a corpus with no shards.
    Each document is a single frame regardless of length. Extra columns are ignored, whatever their names.
    ``path`` must be accessible to PyArrow on the executors and must not already contain a corpus.
    """
    corpus_uri = get_qualified_uri(documents.sparkSession, path)
    get_encoder = broadcast_worker_initializer(
        partial(DocumentEncoder, read_definition(tokenizer_path), end_id)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        byte_width = 2 if get_encoder().largest_id < 1 << 16 else 4
        frames = _encode_frames(batches, get_encoder(), byte_width, level)
        for shard_index, first_frame in enumerate(frames):
            filename = f"tokens-{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex[:12]}.zst"
            with create_in_task(corpus_uri, filename) as stream:
                stats = _write_shard(
                    stream,
                    itertools.chain([first_frame], frames),
                    byte_width,
                    shard_bytes,
                )
            fields = {"shard": partition_id << 32 | shard_index, **stats}
            yield pa.record_batch(
                {
                    "file": [filename],
                    **{key: pa.array([n], pa.int64()) for key, n in fields.items()},
                }
            )

    # Sort before tokenizing; otherwise sampling the range partition bounds would tokenize everything a second time.
    sorted_df = documents.select(F.col("doc_id").cast("bigint"), "text").orderBy(
        "doc_id", F.xxhash64("text")
    )
    sorted_df.withColumn("text", to_valid_utf8("text")).mapInArrow(
        write_partition, MANIFEST_SCHEMA
    ).write.parquet(f"{path}/manifest")


def _read_tables(
    file: pa.NativeFile, filename: str
) -> tuple[pa.Array, int, np.ndarray]:
    """Read the document ids, token id byte width and per-document seek table entries from the end of a shard."""
    footer_bytes = struct.calcsize(FOOTER)
    header_bytes = struct.calcsize(SKIPPABLE)
    table_end = file.size() - footer_bytes
    n_frames, _, magic = struct.unpack(
        FOOTER, file.read_at(footer_bytes, max(table_end, 0)).rjust(footer_bytes)
    )
    table_start = table_end - n_frames * ENTRY_BYTES
    if magic != FOOTER_MAGIC or table_start < header_bytes:
        raise CorruptShardError(f"{filename} does not end in a seek table")
    entries = (
        np.frombuffer(file.read_at(table_end - table_start, table_start), "<u4")
        .reshape(-1, 3)
        .astype(np.int64)
    )
    if entries[:, 0].sum() != table_start - header_bytes:
        raise CorruptShardError(f"the seek table of {filename} does not match its size")
    directory = file.read_at(entries[-1, 0], entries[:-1, 0].sum())
    byte_width, n_null_ids, checksum = struct.unpack_from(
        DIRECTORY, directory, header_bytes
    )
    doc_id_bytes = directory[header_bytes + struct.calcsize(DIRECTORY) :]
    if _compute_checksum(doc_id_bytes) != checksum:
        raise CorruptShardError(
            f"the document ids of {filename} do not match their checksum"
        )
    doc_ids = np.frombuffer(doc_id_bytes, "<i8")
    return (
        pa.array(doc_ids, mask=np.arange(len(doc_ids)) < n_null_ids),
        byte_width,
        entries[:-1],
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's location as a ``CATALOG_SCHEMA`` row, reading only shard metadata.

    ``start`` is the document's token offset within the corpus.
    """
    corpus_uri = get_qualified_uri(spark, path)

    def list_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with open_in_task(corpus_uri, shard["file"]) as file:
                doc_ids, byte_width, entries = _read_tables(file, shard["file"])
            n_bytes = entries[:, 0]
            n_tokens = entries[:, 1] // byte_width
            columns = {
                "doc_id": doc_ids,
                "start": shard["through"]
                - shard["n_tokens"]
                + sizes_to_offsets(n_tokens)[:-1],
                "n_tokens": n_tokens,
                "file": pa.repeat(shard["file"], len(doc_ids)),
                "position": sizes_to_offsets(n_bytes)[:-1],
                "n_bytes": n_bytes,
                "checksum": entries[:, 2],
            }
            yield from pa.table(columns).to_batches(1 << 16)

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{literal(path)}/manifest")
    shards = running_sum(manifest, [], ["shard"], "n_tokens", "through")
    return shards.repartition(num_shuffle_partitions(spark), "shard").mapInArrow(
        list_frames, CATALOG_SCHEMA
    )


def _read_frame(
    file: pa.NativeFile, entry: dict, decompressor: zstandard.ZstdDecompressor
) -> bytes:
    error_message = (
        f"the frame of document {entry['doc_id']} in {entry['file']} is damaged"
    )
    try:
        content = decompressor.decompress(
            file.read_at(entry["n_bytes"], entry["position"])
        )
    except zstandard.ZstdError as error:
        raise CorruptShardError(error_message) from error
    if _compute_checksum(content) != entry["checksum"]:
        raise CorruptShardError(error_message)
    return (
        np.frombuffer(content, f"<u{len(content) // entry['n_tokens']}")
        .astype("<u4")
        .tobytes()
    )


def read_shards(
    spark: SparkSession, path: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, tokens)`` per document, optionally filtered to the ids in ``doc_ids``.

    ``tokens`` contains little-endian unsigned 32-bit token ids. Only the frames of the returned documents are read,
    and each is verified against its checksum. Null, unknown and duplicate ``doc_id`` values in the filter add no rows.
    """
    corpus_uri = get_qualified_uri(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in batches:
            row_offset = 0
            for (filename, _), entries in itertools.groupby(
                batch.to_pylist(), lambda row: (row["file"], row["stretch"])
            ):
                with open_in_task(corpus_uri, filename) as file:
                    tokens = pa.array(
                        [_read_frame(file, entry, decompressor) for entry in entries],
                        pa.binary(),
                    )
                metadata = batch.slice(row_offset, len(tokens)).select(
                    ["doc_id", "start", "n_tokens"]
                )
                yield metadata.append_column("tokens", tokens)
                row_offset += len(tokens)

    catalog = read_catalog(spark, path)
    if doc_ids is not None:
        catalog = catalog.join(doc_ids.select("doc_id").distinct(), "doc_id", "semi")
    chunked_df = catalog.withColumn("stretch", F.expr(f"start * 4 div {CHUNK_BYTES}"))
    sorted_df = chunked_df.repartition(
        num_shuffle_partitions(spark), "stretch"
    ).sortWithinPartitions("start")
    return sorted_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, tokens binary"
    )
