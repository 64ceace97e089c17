"""Compute exact token counts without encoding, by running a compiled transducer over text chunks in parallel.

A chunk's token count depends on its entry state, and therefore on all preceding text. Each chunk is run from every
state that is consistent with the characters just before it. This produces a *state map* from entry state to exit state
and tokens emitted. Map composition is associative, so a parallel prefix scan finds each chunk's actual entry state and
running count in a logarithmic number of steps (Ladner and Fischer, JACM 1980; Mytkowicz, Musuvathi and Schulte,
ASPLOS 2014). In prose, nearly all maps have one entry. Inside a long run such as ``=====`` they have several.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from functools import lru_cache, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from factorframe.llm.batches import sizes_to_offsets, map_texts
from factorframe.llm.expressions import to_valid_utf8
from factorframe.llm.transducer import (
    COUNT_BITS,
    COUNT_MASK,
    ZERO_COUNT_DELTA,
    Transducer,
    compile_transducer,
)

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
STATE_BITS = 32
STATE_MASK = (1 << STATE_BITS) - 1
NARROWING_BATCH_SIZE = 256


class ChunkingSettings(NamedTuple):
    """Settings for splitting text into chunks. They do not affect the token counts.

    Attributes:
        chars: Chunk length in characters.
        look_behind: Number of preceding characters used to narrow a chunk's entry states. Between 2 and ``chars``.
        at_once: Number of chunks processed per batch, which bounds memory use regardless of text length.
    """

    chars: int = 256
    look_behind: int = 32
    at_once: int = 2048


def prefix_scan(
    successors: np.ndarray, counts: np.ndarray, first_entry: int, n_chunks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the state map entry that each chunk actually uses and the number of tokens emitted before the chunk.

    Entry ``i`` of the concatenated maps emits ``counts[i]`` tokens and leads to entry ``successors[i]``. Each step
    composes the maps to span twice as many chunks, doubling the number of resolved chunks.
    """
    path = np.array([first_entry])
    prefix_counts = np.zeros(1, np.int64)
    while len(path) < n_chunks:
        path, prefix_counts = np.append(path, successors[path]), np.append(
            prefix_counts, prefix_counts + counts[path]
        )
        successors, counts = successors[successors], counts + counts[successors]
    return path[:n_chunks], prefix_counts[:n_chunks]


class TokenCounter:
    """Counts tokens per text, prepending ``prefix`` to each non-empty text."""

    def __init__(
        self,
        transducer: Transducer,
        prefix: str = "",
        chunking: ChunkingSettings = ChunkingSettings(),
    ):
        self._transducer = transducer
        self._prefix = prefix
        self._chunking = chunking
        self._ranges: dict[tuple[int, int], np.ndarray] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.count(texts.to_pylist()))

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's token count. Texts are scanned as one stream, resetting the transducer for each text."""
        texts = [text and self._prefix + text for text in texts]
        stream = "".join(texts)
        offsets = sizes_to_offsets(list(map(len, texts)))
        stride = self._chunking.chars * self._chunking.at_once
        state = 0
        total = 0
        cumulative_counts = np.zeros(len(offsets), np.int64)
        for start in range(0, len(stream), stride):
            stop = min(start + stride, len(stream))
            batch_slice = slice(*np.searchsorted(offsets, [start, stop + 1]))
            positions = np.append(offsets[batch_slice], stop) - start
            counts, state = self._scan(
                stream[start - 1] + stream[start:stop], positions[:-1], positions, state
            )
            cumulative_counts[batch_slice], total = (
                total + counts[:-1],
                total + counts[-1],
            )
        return np.diff(cumulative_counts)

    def _scan(
        self, text: str, resets: np.ndarray, positions: np.ndarray, state: int
    ) -> tuple[np.ndarray, int]:
        """Scan ``text[1:]`` from ``state`` and return the cumulative counts at ``positions`` and the final state."""
        chunk_size = self._chunking.chars
        table = self._transducer.table
        symbols, columns, mergeable = self._chunks(text, resets)
        entries = self._entries(symbols, columns, mergeable, state)
        chunk_ids = entries >> STATE_BITS
        states = (entries & STATE_MASK).astype(np.int32)
        deltas = np.empty((chunk_size, len(entries)), np.int8)
        for step, (column, is_mergeable) in enumerate(
            zip(columns[chunk_ids].T.copy(), mergeable[chunk_ids].T.copy())
        ):
            transitions = table.take(states * is_mergeable + column)
            states, deltas[step] = (
                transitions >> COUNT_BITS,
                (transitions & COUNT_MASK) - ZERO_COUNT_DELTA,
            )
        successors = np.searchsorted(
            entries, (chunk_ids + 1) << STATE_BITS | states
        ).clip(max=len(entries) - 1)
        path, prefix_counts = prefix_scan(
            successors, deltas.sum(axis=0, dtype=np.int64), 0, len(columns)
        )
        target_chunks = np.maximum(positions - 1, 0) // chunk_size
        partial_deltas = deltas[:, path[target_chunks]] * (
            np.arange(chunk_size)[:, None] < positions - target_chunks * chunk_size
        )
        return prefix_counts[target_chunks] + partial_deltas.sum(
            axis=0, dtype=np.int64
        ), int(states[path[-1]])

    def _chunks(
        self, text: str, resets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's symbols, their transition table columns, and whether each can merge with the previous."""
        transducer = self._transducer
        chunk_size = self._chunking.chars
        padded = text + "\0" * (-(len(text) - 1) % chunk_size)
        symbols = transducer.symbols.take(
            np.frombuffer(padded.encode("utf-32-le"), "<i4")
        )
        columns = transducer.columns.take(
            symbols[:-1] * len(transducer.columns) + symbols[1:]
        )
        columns[resets[resets < len(columns)]] = -1
        arrays = symbols[1:], np.where(columns < 0, symbols[1:], columns), columns >= 0
        return tuple(array.reshape(-1, chunk_size) for array in arrays)

    def _entries(
        self,
        symbols: np.ndarray,
        columns: np.ndarray,
        mergeable: np.ndarray,
        state: int,
    ) -> np.ndarray:
        """Return all candidate entry states as sorted ``(chunk, state)`` pairs, each packed into one integer."""
        table = self._transducer.table
        look_behind = np.s_[:-1, -self._chunking.look_behind :]
        symbols, columns, mergeable = (
            symbols[look_behind],
            columns[look_behind],
            mergeable[look_behind],
        )
        has_reset = np.logical_or.accumulate(~mergeable, axis=1)
        states = np.zeros(len(columns), np.int32)
        for column, is_mergeable in zip(
            (columns * has_reset).T, (mergeable & has_reset).T
        ):
            states = table.take(states * is_mergeable + column) >> COUNT_BITS
        resolved = np.flatnonzero(has_reset[:, -1])
        ambiguous = np.flatnonzero(~has_reset[:, -1])
        pairs = [resolved << STATE_BITS | states[resolved]]
        for start in range(0, len(ambiguous), NARROWING_BATCH_SIZE):
            batch = ambiguous[start : start + NARROWING_BATCH_SIZE]
            candidates = np.concatenate(
                [
                    i << STATE_BITS | self._range(symbols[i, 0], columns[i, 1])
                    for i in batch
                ]
            )
            for column in columns.T[2:]:
                next_states = (
                    table.take(
                        (candidates & STATE_MASK) + column[candidates >> STATE_BITS]
                    )
                    >> COUNT_BITS
                )
                candidates = np.sort(candidates & ~STATE_MASK | next_states)
                candidates = candidates[np.diff(candidates, prepend=-1) > 0]
            pairs.append(candidates)
        return np.append(state, np.sort(np.concatenate(pairs)) + (1 << STATE_BITS))

    def _range(self, symbol: int, column: int) -> np.ndarray:
        """Return all states reachable by text ending in the two characters given by ``symbol`` and ``column``."""
        if (symbol, column) not in self._ranges:
            targets = (
                self._transducer.table[self._transducer.reached_by[symbol] + column]
                >> COUNT_BITS
            )
            self._ranges[symbol, column] = np.unique(targets).astype(np.int64)
        return self._ranges[symbol, column]


@lru_cache(maxsize=2)
def compile_model(model: bytes) -> tuple[Transducer, str]:
    """Compile a serialized SentencePiece model, returning its transducer and the prefix it prepends to each text.

    The model must use byte-pair encoding (BPE) with byte fallback and normalize nothing but spaces. The transducer is
    validated against SentencePiece on the shuffled vocabulary, so other models are rejected rather than miscounted.
    """
    processor = SentencePieceProcessor(model_proto=model)
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    regular_ids = [
        piece_id
        for piece_id in range(processor.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    ranks = {
        processor.id_to_piece(piece_id): -processor.get_score(piece_id)
        for piece_id in regular_ids
    }
    prefix = processor.normalize("a")[:-1]
    unicode_sample = "".join(map(chr, [32, 32, *range(0xD800), 0xFB01, 0x1D400, 32]))
    if processor.normalize(unicode_sample) != prefix + unicode_sample.replace(
        " ", SPACE_MARKER
    ):
        raise ValueError(
            "the model normalizes its input, which a counting transducer does not do"
        )
    transducer = compile_transducer(ranks)
    transducer.symbols[ord(" ")] = transducer.symbols[ord(SPACE_MARKER)]
    pieces = random.Random(0).sample(list(ranks), len(ranks))
    samples = [
        unicode_sample,
        *("".join(pieces[start : start + 100]) for start in range(0, len(pieces), 100)),
    ]
    if TokenCounter(transducer, prefix).count(samples).tolist() != list(
        map(len, processor.encode(samples, num_threads=1))
    ):
        raise ValueError("the model is no byte-pair model with byte fallback")
    return transducer, prefix


def token_count(
    text: Column | str, model_path: str, chunking: ChunkingSettings = ChunkingSettings()
) -> Column:
    """Return a column of SentencePiece token counts, excluding BOS and EOS. Null and empty texts count as zero.

    The model is read and compiled on the driver. Tasks receive the transducer, whose size depends only on the
    vocabulary. As in SentencePiece, strings such as ``<s>`` are treated as ordinary text.
    """
    return map_texts(
        text,
        partial(TokenCounter, *compile_model(Path(model_path).read_bytes()), chunking),
        "bigint",
    )


def count_tokens(documents: DataFrame, model_path: str, limit: int) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, over_limit)`` for every row, including duplicates and null ids.

    ``n_bytes`` is the UTF-8 length, and ``over_limit`` is true when ``n_tokens`` is strictly greater than ``limit``.
    Null text is treated as empty, and long text is never truncated. Extra columns are ignored, whatever their names,
    and empty input returns no rows. No shuffle is required.
    """
    n_bytes = F.octet_length(to_valid_utf8("text")).cast("bigint").alias("n_bytes")
    counts_df = documents.select(
        "doc_id", n_bytes, token_count("text", model_path).alias("n_tokens")
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)
