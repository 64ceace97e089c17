"""Tests for periodic run detection. The repetitive texts in this file are synthetic."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorframe.llm import jobs
from factorframe.llm.periodic_runs import collapse_runs, find_runs
from factorframe.llm.suffixes import build_lcp_array, build_suffix_array
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    collect_by_id,
    create_documents_df,
    generate_text,
)
from tests.support.frames import get_plan_nodes

BLOCKS = st.lists(
    st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 12)),
    max_size=6,
)
REPETITIVE_SEQUENCES = st.builds(
    lambda blocks, n: [w for unit, k in blocks for w in unit * k] * n,
    BLOCKS,
    st.integers(1, 3),
)


def find_run_tuples(words, min_words=12):
    return list(map(tuple, find_runs(np.array([*words, -1]), min_words).tolist()))


@given(REPETITIVE_SEQUENCES)
def test_suffix_and_lcp_arrays_match_brute_force(words):
    symbols = [*words, -1]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    lcp_lengths = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_suffix_array(np.array(symbols)).tolist() == suffix_array
    assert build_lcp_array(np.array(symbols), np.array(suffix_array)).tolist() == [
        0,
        *lcp_lengths,
    ]


@settings(max_examples=300)
@given(REPETITIVE_SEQUENCES, st.sampled_from([2, 5, 12]))
def test_find_runs_matches_brute_force(words, min_words):
    assert find_run_tuples(words, min_words) == plain.runs_of(words, min_words)


def test_finds_nested_runs_in_highly_repetitive_sequences():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    for words in (
        fibonacci,
        [n.bit_count() % 2 for n in range(2048)],
        random.Random(0).choices([0, 1], k=3000),
    ):
        assert find_run_tuples(words) == plain.runs_of(words) != []


def test_long_runs_and_many_left_contexts_avoid_quadratic_time():
    n = 100_000
    assert find_run_tuples([0] * n + [1] + [0] * n) == [(0, n, 1), (n + 1, n, 1)]
    assert (
        find_run_tuples(
            [word for line in range(30_000) for word in (10 + line, *range(8))]
        )
        == []
    )


def test_collapse_runs_returns_runs_longest_run_and_collapsed_text(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "x " * 11),
        (2, "x\t" * 12),
        (3, "a b " * 6 + "stop " + "é 😀\n" * 12),
        (4, "A b c d e f a b c d e f"),
        (5, f"{generate_text(0, 30)} " + ("la " * 13 + "end ") * 3),
        (6, "x " * 6),
        (7, "x " * 6),
    ]
    result_df = collapse_runs(create_documents_df(spark, rows).coalesce(1))
    expected = [
        (n, words, plain.runs_of(words))
        for n, text in rows
        for words in [plain.split_words(text)]
    ]
    actual = [
        (row.doc_id, row.n_words, list(map(tuple, row.runs)), row.collapsed)
        for row in result_df.collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (n, len(words), runs, plain.collapsed(words, runs))
        for n, words, runs in expected
    )
    longest_runs = {
        n: row.longest for n, row in collect_by_id(result_df).items() if row.longest
    }
    assert longest_runs == {2: (0, 12, 1), 3: (0, 12, 2), 5: (30, 42, 14)}
    assert not [node for node in get_plan_nodes(result_df) if "Exchange" in node]
    assert collapse_runs(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        collapse_runs(create_documents_df(spark, []), least_words=1)


def test_long_text_is_searched_without_truncation(spark):
    repeated_text = generate_text(1, 150_000)
    (row,) = collapse_runs(
        create_documents_df(spark, [(1, f"start {repeated_text} {repeated_text}")])
    ).collect()
    assert (
        row.runs == [(1, 300_000, 150_000)]
        and row.collapsed == f"start {repeated_text}"
    )


def test_job_matches_brute_force(spark, corpus_dir, texts):
    expected = [
        plain.runs_report(doc_id, plain.split_words(text))
        for doc_id, text in texts.items()
    ]
    assert to_sorted_tuples(jobs.periodic_runs(spark, corpus_dir)) == to_sorted_tuples(
        expected
    ) and any(row[1] for row in expected)
