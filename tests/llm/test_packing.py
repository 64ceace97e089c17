import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException

from factorframe.llm import jobs
from factorframe.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack,
    pack_with_tokens,
)
from factorframe.plans.workspace import small_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    create_documents_df,
    generate_text,
    shuffle_writes,
    add_conflicting_columns,
)


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_get_sequence_lengths(rows, capacity):
    """Return the chunk lengths of each sequence, asserting that chunks are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id]) <= capacity - row.length
        sequences[row.sequence_id].append(row.length)
    assert sorted(sequences) == list(range(len(sequences)))
    return sorted(sequences.values())


def create_chunks_df(spark, lengths):
    return add_conflicting_columns(
        small_table(spark, enumerate(lengths), "doc_id bigint, length bigint")
    )


def reference_chunks(rows, tokenize, capacity):
    for doc_id, text in rows:
        ids = np.array([*tokenize(text), 0], "<u4")
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            yield doc_id, start // capacity, start, len(chunk), chunk.tobytes()


def test_assigns_each_chunk_to_best_fit_bin(spark):
    packed_rows = pack(create_chunks_df(spark, [60, 70, 80, 19, 29, 39]), 100).collect()
    assert validate_and_get_sequence_lengths(packed_rows, 100) == [
        [60, 39],
        [70, 29],
        [80, 19],
    ]


@pytest.mark.parametrize(
    "choices", [range(1, 101), [1] * 20 + [55], [34]], ids=["even", "tiny", "equal"]
)
def test_sequence_count_is_close_to_serial_best_fit(spark, large_table_plans, choices):
    lengths = random.Random(0).choices(choices, k=3_000)
    packed_rows = pack(create_chunks_df(spark, lengths), 100).collect()
    assert sorted((row.doc_id, row.length) for row in packed_rows) == list(
        enumerate(lengths)
    )
    assert len(
        validate_and_get_sequence_lengths(packed_rows, 100)
    ) <= 1.01 * count_best_fit_bins(lengths, 100)


def test_packing_is_independent_of_partitioning(spark):
    chunks_df = create_chunks_df(spark, random.Random(1).choices(range(20, 70), k=200))
    assert to_sorted_tuples(pack(chunks_df, 100)) == to_sorted_tuples(
        pack(chunks_df.repartition(5), 100)
    )


def test_edge_case_rows_round_trip_through_sequences(
    spark, tokenizer_path, library_ids
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 30_000)),
        (2, "a " * 63),
        (3, "a " * 64),
    ]
    packed_df = pack(
        split_into_pieces(create_documents_df(spark, rows), tokenizer_path, 0, 64), 64
    )
    assert to_sorted_tuples(
        packed_df.drop("sequence_id", "offset")
    ) == to_sorted_tuples(reference_chunks(rows, library_ids, 64))
    sequences = {
        row.sequence_id: row.tokens for row in assemble_sequences(packed_df).collect()
    }
    assert len(validate_and_get_sequence_lengths(packed_df.collect(), 64)) == len(
        sequences
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.tokens)
        for row in packed_df.collect()
    )


def test_handles_empty_tables_and_rejects_invalid_lengths(spark, tokenizer_path):
    assert (
        pack(
            split_into_pieces(create_documents_df(spark, []), tokenizer_path, 0, 64), 64
        ).collect()
        == []
    )
    for length in (None, 0, 101):
        with pytest.raises(PySparkException, match="from 1 to 100"):
            pack(create_chunks_df(spark, [length]), 100)


def test_job_packs_every_token(spark, corpus_dir, texts, library_ids):
    packed_rows = jobs.best_fit_packing(spark, corpus_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(texts.items(), library_ids, 2048)
    ]
    assert to_sorted_tuples(row[:5] for row in packed_rows) == to_sorted_tuples(
        expected
    )
    assert len(
        validate_and_get_sequence_lengths(packed_rows, 2048)
    ) <= 1.01 * count_best_fit_bins([row.length for row in packed_rows], 2048)


def test_packing_preserves_chunk_tokens_without_shuffling_them(spark):
    rng = random.Random(0)
    rows = [(n % 7, -n, 1 + n % 3, rng.randbytes(20_000)) for n in range(700)]
    chunks_df = add_conflicting_columns(
        small_table(
            spark, rows, "_row bigint, _metadata bigint, length bigint, tokens binary"
        )
    )
    with shuffle_writes(spark) as shuffle_metrics:
        packed_rows = pack_with_tokens(chunks_df.coalesce(2), 3).collect()
    assert to_sorted_tuples(
        (*row[:3], bytes(row.tokens)) for row in packed_rows
    ) == to_sorted_tuples(rows)
    assert {row["odd.name"] for row in packed_rows} == {"clash"} and shuffle_metrics[
        "bytes"
    ] < len(rows) * 20_000 / 10
