"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., ICML 2024). Each superstep then

1. range-sorts the pending pieces and the gaps (remaining capacity) of the open sequences together, largest first;
2. opens new sequences according to a lower bound on how many the pending pieces need;
3. sweeps the sorted rows, matching each piece to its successor: the smallest free gap that is at least as large;
4. assigns contiguous offsets, by rank, to the pieces matched to the same gap, and updates the gap.

The sweep is equivalent to bracket matching, with gaps as opening brackets and pieces as closing brackets. A row's
nesting depth is computed from its rank and the counts of the preceding sizes, and a piece matches the previous row at
the same depth, so no task needs more than its own range partition or a single depth.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from factorframe.filesystem import open_in_task, get_qualified_uri
from factorframe.llm.batches import (
    sizes_to_offsets,
    map_texts,
    offsets_to_parent_indices,
    to_list_array,
    to_struct_array,
)
from factorframe.llm.tokenizing import DocumentEncoder, read_definition
from factorframe.plans.workspace import (
    materialize,
    scratch_folder,
    num_shuffle_partitions,
    small_table,
    write_table,
)

PIECES_SCHEMA = "array<struct<start: bigint, length: bigint, tokens: binary>>"
SEQUENCES_PER_TASK = 1 << 16
PIECES_PER_BATCH = 256


class _DocumentSplitter:
    """Tokenizes texts and splits them into pieces."""

    def __init__(self, definition: str, end_id: int, capacity: int):
        self._encode = DocumentEncoder(definition, end_id)
        self._capacity = capacity

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        token_ids, doc_offsets = self._encode(texts)
        piece_offsets = sizes_to_offsets(-(-np.diff(doc_offsets) // self._capacity))
        doc_indices = offsets_to_parent_indices(piece_offsets)
        starts = (
            np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        ) * self._capacity
        bounds = np.append(doc_offsets[doc_indices] + starts, len(token_ids))
        tokens = pa.array(
            [
                token_ids[start:stop].tobytes()
                for start, stop in itertools.pairwise(bounds)
            ],
            pa.binary(),
        )
        return to_list_array(
            to_struct_array(start=starts, length=np.diff(bounds), tokens=tokens),
            piece_offsets,
        )


def split_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, tokens)``, where ``tokens`` holds little-endian unsigned 32-bit integers.
    Only the last piece of a document can be shorter than ``capacity``. A null or empty text yields one piece
    containing only ``end_id``. Rows with a null or duplicate ``doc_id`` are treated like any other document.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    pieces = map_texts(
        "text",
        partial(_DocumentSplitter, read_definition(tokenizer_path), end_id, capacity),
        PIECES_SCHEMA,
    )
    return documents.select(
        "doc_id", F.posexplode(pieces).alias("piece", "cut")
    ).select("doc_id", "piece", "cut.*")


def min_sequences_needed(
    pending_by_size: dict[int, int], gaps_by_size: dict[int, int], capacity: int
) -> int:
    """Return a lower bound on the number of new sequences needed, given counts of pending pieces and gaps by size.

    For every size, the pieces of at least that size must fit both by total length and by count.
    """
    sizes, counts = np.array([*pending_by_size.items(), (0, 0)]).T
    gap_sizes, gap_counts = np.array([*gaps_by_size.items(), (0, 0)]).T
    lower_bound = 0
    for size in pending_by_size:
        excess_tokens = (sizes * counts)[sizes >= size].sum() - (
            gap_sizes * gap_counts
        )[gap_sizes >= size].sum()
        excess_pieces = counts[sizes >= size].sum() - gap_sizes // size @ gap_counts
        lower_bound = max(
            lower_bound,
            -(-excess_tokens // capacity),
            -(-excess_pieces // (capacity // size)),
        )
    return int(lower_bound)


def compute_slots_by_size(
    gaps: dict[int, int], pending: dict[int, int]
) -> dict[int, int]:
    """Return how many pieces a gap of each size accepts in one superstep.

    This is the number guaranteed to fit, capped according to the number of pending pieces, and always at least one.
    """
    max_length = max(pending)
    n_pending = sum(pending.values())
    max_slots = {size: size // max_length for size in gaps}
    limit = 1
    while (
        limit < max(max_slots.values())
        and sum(min(max_slots[size], limit) * gaps[size] for size in gaps) < n_pending
    ):
        limit *= 2
    return {size: max(1, min(max_slots[size], limit)) for size in gaps}


def _range_sort(state: DataFrame) -> DataFrame:
    """Materialize the rows in sweep order. ``place`` values are consecutive within each ``range`` partition.

    A row is a gap if ``piece`` is null, a pending piece if ``sequence_id`` is null, and a placed piece otherwise.
    """
    order = [
        F.col("offset").isNotNull(),
        F.desc("size"),
        F.col("sequence_id").asc_nulls_last(),
        "key",
        "copy",
    ]
    sorted_df = state.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )


def _with_depths(
    state: DataFrame, runs: Sequence[Row], slots: dict[int, int], depth: int
) -> DataFrame:
    """Return one row per pending piece and per gap slot, with its nesting depth in a sweep starting at ``depth``."""
    run_starts = []
    for run in runs:
        step = slots[run["size"]] if run["is_gap"] else -1
        run_starts.append(
            (run["range"], run["size"], run["is_gap"], run["first"], depth, step)
        )
        depth += step * run["rows"]
    schema = "range int, size bigint, is_gap boolean, first bigint, first_depth bigint, step bigint"
    df = state.join(
        F.broadcast(small_table(state.sparkSession, run_starts, schema)),
        ["range", "size", "is_gap"],
    )
    df = df.withColumn("slot", F.expr("explode(sequence(0, greatest(step, 1) - 1))"))
    return df.withColumn(
        "depth",
        F.expr("first_depth + (place - first) * step + if(is_gap, slot + 1, 0)"),
    )


def _match_pieces_to_gaps(
    depths: DataFrame, capacity: int, min_length: int
) -> DataFrame:
    """Match pending pieces to gaps and return the state for the next superstep.

    The windows are bounded: sizes decrease within a depth, so a depth has at most two rows per size, and a gap has at
    most one row per token.
    """
    depth_window = Window.partitionBy("depth").orderBy(F.desc("size"), F.desc("is_gap"))

    def get_gap_column(name: str) -> Column:
        return F.when(F.col("is_gap"), F.col(name)).otherwise(
            F.lag(name).over(depth_window)
        )

    matched = depths.withColumns(
        {"sequence_id": get_gap_column("sequence_id"), "gap": get_gap_column("size")}
    ).filter("slot = 0")
    gap_window = Window.partitionBy(
        "sequence_id", F.when(F.isnull("sequence_id"), F.col("depth"))
    )
    # The gap row sorts last, so its running total includes every piece assigned to it.
    running_window = gap_window.orderBy("is_gap", F.desc("depth")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    allocated = matched.withColumn(
        "left", F.col("gap") - F.sum(F.expr("if(is_gap, 0, size)")).over(running_window)
    )
    return allocated.filter(f"NOT is_gap OR `left` >= {min_length}").selectExpr(
        "if(is_gap, `left`, size) AS size",
        "sequence_id",
        f"if(is_gap, NULL, {capacity} - `left` - size) AS offset",
        "key",
        "copy",
        "piece",
    )


def pack(pieces: DataFrame, capacity: int, handle: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, replacing any existing columns with those names.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row is placed exactly once, including
    duplicates, and ties in length are broken by a content hash. The result is therefore independent of input order
    and partitioning. Empty input returns no rows. A length that is null or not between 1 and ``capacity`` raises an
    error. All columns are shuffled in every superstep, so wide columns are best joined back afterwards.
    ``handle`` names a key column for that purpose, which is excluded from the hash and does not affect placement.
    Only one count per size and range partition is collected to the driver.
    """
    spark, piece = pieces.sparkSession, F.struct("*")
    length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("bigint")
    )
    null_bigint = F.lit(None).cast("bigint")
    state = pieces.drop("sequence_id", "offset").select(
        length.otherwise(
            F.raise_error(f"every length must be from 1 to {capacity}")
        ).alias("size"),
        null_bigint.alias("sequence_id"),
        null_bigint.alias("offset"),
        F.xxhash64(piece.dropFields(handle) if handle else piece).alias("key"),
        F.monotonically_increasing_id().alias("copy"),
        piece.alias("piece"),
    )
    state = materialize(state)
    placed_dfs = []
    n_sequences = 0
    while True:
        state = _range_sort(state)
        placed_dfs.append(
            state.filter("offset IS NOT NULL").select(
                "piece.*", "sequence_id", "offset"
            )
        )
        state = state.filter("offset IS NULL").withColumn(
            "is_gap", F.col("sequence_id").isNotNull()
        )
        runs = state.groupBy("range", "size", "is_gap").agg(
            F.min("place").alias("first"), F.count("*").alias("rows")
        )
        runs = sorted(runs.collect(), key=lambda run: run["first"])
        pending_by_size, gaps_by_size = {}, {}
        for run in runs:
            counts = gaps_by_size if run["is_gap"] else pending_by_size
            counts[run["size"]] = counts.get(run["size"], 0) + run["rows"]
        if not pending_by_size:
            return reduce(DataFrame.union, placed_dfs)

        n_new = min_sequences_needed(pending_by_size, gaps_by_size, capacity)
        slots = compute_slots_by_size(
            {**gaps_by_size, capacity: n_new}, pending_by_size
        )
        n_slots = n_new * slots[capacity]
        new_slots = spark.range(
            0,
            n_slots,
            1,
            min(n_slots // SEQUENCES_PER_TASK + 1, num_shuffle_partitions(spark)),
        ).selectExpr(
            f"{capacity}L AS size",
            "true AS is_gap",
            f"{n_sequences} + id div {slots[capacity]} AS sequence_id",
            f"id % {slots[capacity]} AS slot",
            "id + 1 AS depth",
        )
        depths = _with_depths(state, runs, slots, n_slots).unionByName(
            new_slots, allowMissingColumns=True
        )
        state = _match_pieces_to_gaps(depths, capacity, min(pending_by_size))
        n_sequences = n_sequences + n_new


def _read_stored_tokens(folder: str, file_name: str) -> Iterator[bytes]:
    with open_in_task(folder, file_name) as file:
        parquet_file = pq.ParquetFile(file, buffer_size=1 << 20, pre_buffer=False)
        for batch in parquet_file.iter_batches(
            PIECES_PER_BATCH, columns=["tokens"], use_threads=False
        ):
            yield from batch["tokens"].to_pylist()


def pack_with_tokens(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack the pieces as ``pack`` does, but stage ``tokens`` in storage to avoid shuffling them.

    Each file's placements go to a single task, sorted by row index, and the tokens are reattached as the file is read.
    The shared folder must therefore be on a file system accessible to PyArrow. Other columns are preserved regardless
    of their names.
    """
    spark = pieces.sparkSession
    path = f"{scratch_folder(spark).path}/pieces"
    location_col = "_" * (1 + max(map(len, pieces.columns)))
    staged = write_table(pieces, path)
    folder = get_qualified_uri(spark, path)

    def add_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_file, token_iter = None, iter(())
        for batch in batches:
            for chunk in (
                batch.slice(start, PIECES_PER_BATCH)
                for start in range(0, len(batch), PIECES_PER_BATCH)
            ):
                chunk_tokens = []
                for name in chunk["file_name"].to_pylist():
                    if name != current_file:
                        current_file = name
                        token_iter = _read_stored_tokens(folder, name)
                    chunk_tokens.append(next(token_iter))
                yield chunk.append_column("tokens", pa.array(chunk_tokens, pa.binary()))

    metadata = staged.metadataColumn("_metadata")
    indexed = staged.withColumn(
        location_col,
        F.struct(*(metadata[name].alias(name) for name in ("file_name", "row_index"))),
    )
    placements = pack(indexed.drop("tokens"), capacity, handle=location_col)
    placements = placements.select(
        f"{location_col}.*", F.struct("*").dropFields(location_col).alias("piece")
    )
    by_file = placements.repartition(
        num_shuffle_partitions(spark), "file_name"
    ).sortWithinPartitions("file_name", "row_index")
    output_schema = placements.withColumn("tokens", F.lit(None).cast("binary")).schema
    return by_file.mapInArrow(add_tokens, output_schema).select("piece.*", "tokens")


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Concatenate placed pieces' ``tokens`` into sequences, returning ``(sequence_id, tokens, doc_ids, offsets)``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.tokens", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("tokens"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
