"""Token counting tests. The vocabularies and garbled texts in this file are synthetic."""

import math
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from factorframe.llm import jobs
from factorframe.llm.token_counts import (
    ChunkingSettings,
    TokenCounter,
    compile_model,
    count_tokens,
    prefix_scan,
)
from factorframe.llm.tokenizing import resolve_tokenizer_path
from factorframe.llm.transducer import compile_transducer
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    create_documents_df,
    generate_text,
)
from tests.support.frames import get_plan_nodes

CHUNKING_CONFIGS = [
    ChunkingSettings(),
    ChunkingSettings(chars=2, look_behind=2, at_once=50),
    ChunkingSettings(chars=7, look_behind=3, at_once=3),
]


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE, tokenizer_dir)


@pytest.fixture(scope="module")
def compiled(model_path):
    return compile_model(Path(model_path).read_bytes())


@pytest.fixture(scope="module")
def library_count(model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    return lambda text: len(processor.encode(text or ""))


def merge_greedily(text, ranks):
    tokens = list(text)
    while True:
        merges = [
            (ranks.get(left + right, math.inf), i)
            for i, (left, right) in enumerate(zip(tokens, tokens[1:]))
        ]
        best_rank, i = min(merges, default=(math.inf, 0))
        if best_rank == math.inf:
            return tokens
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]


@pytest.mark.parametrize("seed", range(12))
def test_counts_match_greedy_bpe_for_random_vocabularies(seed):
    rng = random.Random(seed)
    ranks = dict.fromkeys("abc", 0)
    max_rank = (0, 3, 10, 40)[seed % 4]
    for step in range(40):
        left, right = merge_greedily(rng.choices("abc", [1 + seed, 1, 1], k=40), ranks)[
            :2
        ]
        if len(left + right) <= 8:
            ranks[left + right] = min(step, max_rank)
    texts = [
        "".join(rng.choices("abcé", [10 + 10 * seed, 10, 10, 1], k=length))
        for length in range(90)
    ]
    expected = [len(merge_greedily(text, ranks)) + text.count("é") for text in texts]
    assert (
        TokenCounter(compile_transducer(ranks), "", CHUNKING_CONFIGS[seed % 3])
        .count(texts)
        .tolist()
        == expected
    )


def test_rejects_vocabulary_with_invalid_merge_order():
    with pytest.raises(ValueError, match="ranks before"):
        compile_transducer({"a": 0, "b": 0, "c": 0, "abc": 1, "ab": 2})


@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 2), st.integers(-3, 9)), min_size=3, max_size=3
        ),
        min_size=1,
    )
)
def test_prefix_scan_matches_sequential_transitions(transitions):
    next_states = np.array(
        [
            3 * min(i + 1, len(transitions) - 1) + state
            for i, table in enumerate(transitions)
            for state, _ in table
        ]
    )
    emitted, state, total, expected = np.array(transitions)[..., 1].ravel(), 1, 0, []
    for i, table in enumerate(transitions):
        expected.append((3 * i + state, total))
        state, total = table[state][0], total + table[state][1]
    assert (
        list(zip(*prefix_scan(next_states, emitted, 1, len(transitions)))) == expected
    )


@pytest.mark.parametrize("chunking", CHUNKING_CONFIGS)
def test_counts_match_sentencepiece_regardless_of_chunking(
    compiled, library_count, chunking
):
    fragments = [
        *" \n\t=-.aeinst▁é中😀\x00\U0010ffff",
        "    ",
        "<s>",
        "</s>",
        "<0x41>",
        "tion",
        "при",
        "12",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(200)]
    texts += [
        unit * n + suffix
        for unit in (" ", "=", "a", "in")
        for n in (*range(35), 700)
        for suffix in ("", "t")
    ]
    assert TokenCounter(*compiled, chunking).count(texts).tolist() == list(
        map(library_count, texts)
    )


def test_handles_edge_case_rows_and_long_texts(spark, model_path, library_count):
    dna_sequence = "".join(random.Random(0).choices("acgt", k=200_000))
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(0, 200_000)),
        (2, " " * 600_001 + "a"),
        (3, dna_sequence),
        (4, "a a a"),
        (5, "a a a a"),
    ]
    result = count_tokens(create_documents_df(spark, rows), model_path, limit=3)
    counts = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (*row, row[2] > 3) for row in counts
    )
    assert not [node for node in get_plan_nodes(result) if "Exchange" in node]
    assert (
        count_tokens(create_documents_df(spark, []), model_path, limit=3).collect()
        == []
    )


def test_job_matches_sentencepiece(spark, corpus_dir, texts, library_count):
    counts = [
        (doc_id, len(text.encode()), library_count(text))
        for doc_id, text in texts.items()
    ]
    assert to_sorted_tuples(jobs.token_counts(spark, corpus_dir)) == to_sorted_tuples(
        (*row, row[2] > 4096) for row in counts
    )
