import hashlib
import json
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from factorframe.llm import bpe, jobs, tokenizing
from factorframe.llm.tokenizing import (
    DocumentEncoder,
    WordCache,
    read_definition,
    resolve_tokenizer_path,
)
from factorframe.plans.workspace import small_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    create_documents_df,
    generate_text,
)

EDGE_CASE_STRINGS = [
    *" \t\n\v\f\r\x1c\x85\xa0\u2003\u0301\u030cJΣİßé漢😀1'.",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "</w>",
    "aaa",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4), max_size=12
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def definition_path(request, tokenizer_dir):
    return resolve_tokenizer_path(request.param, tokenizer_dir)


@settings(max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=25),
    st.lists(st.text("ab", max_size=30)),
)
def test_prefix_encoder_matches_reference_bpe_for_any_merge_table(merge_indices, words):
    vocabulary, merges = {"a": 0, "b": 1}, []
    for left, right in merge_indices:
        pair = tuple(
            list(vocabulary)[index % len(vocabulary)] for index in (left, right)
        )
        if "".join(pair) not in vocabulary and len("".join(pair)) < 12:
            vocabulary["".join(pair)] = len(vocabulary)
            merges.append(pair)
    encoder = bpe.PrefixEncoder(vocabulary, merges)
    reference = models.BPE(vocabulary, merges)
    for word in [*words, *vocabulary]:
        assert encoder.encode(word) == [token.id for token in reference.tokenize(word)]


def test_encoders_match_reference_tokenizer_for_any_text(definition_path):
    definition = read_definition(definition_path)
    reference = Tokenizer.from_file(definition_path)
    prefix_encoder = bpe._build_encoder(definition)
    document_encoder = DocumentEncoder(definition, end_id=2)

    @settings(max_examples=400)
    @given(st.lists(TEXTS, min_size=1, max_size=4))
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert prefix_encoder(pa.array(texts)).to_pylist() == expected
        assert document_encoder(pa.array(texts))[0].tolist() == [
            token for ids in expected for token in (*ids, 2)
        ]

    assert_matches_reference()


def test_concatenated_encoding_matches_per_word_encoding(tokenizer_path, library_ids):
    assert tokenizing.is_byte_level(read_definition(tokenizer_path))
    encode = tokenizing.ConcatenatedWordEncoder(Tokenizer.from_file(tokenizer_path))
    # In the first case, one word is dropped and another is split in two, so the word count is unchanged.
    cases = [
        ["\xa0", "ab", "c\u2003de"],
        ["İ", "\u0307x", "e\u0301", "<|ENDOFTEXT|>", "</w>"],
        ["a<|endoftext|>b"],
    ]
    for words in [
        *cases,
        [],
        [
            f"A{chr(code_point)}b"
            for code_point in (*range(0x21, 0x3100), *range(0xE000, 0x20000, 13))
        ],
    ]:
        assert encode(words).to_pylist() == list(map(library_ids, words))


def test_encoder_matches_reference_when_pre_tokenizer_adds_or_drops_bytes(
    tokenizer_path,
):
    prefix_space_config, letters_only_config = (
        json.loads(read_definition(tokenizer_path)) for _ in range(2)
    )
    prefix_space_config["pre_tokenizer"]["pretokenizers"][1]["add_prefix_space"] = True
    letters_only_config["pre_tokenizer"]["pretokenizers"][0]["pattern"] = {
        "Regex": "[a-z]+"
    }
    texts = ["one, 22 three", "three 22", "one,"]
    for definition in map(json.dumps, (prefix_space_config, letters_only_config)):
        expected = [
            token
            for text in texts
            for token in (*Tokenizer.from_str(definition).encode(text).ids, 2)
        ]
        assert DocumentEncoder(definition, 2)(pa.array(texts))[0].tolist() == expected


def test_full_cache_does_not_change_token_ids(tokenizer_path, library_ids):
    cache = WordCache(
        partial(tokenizing._encode_each, Tokenizer.from_file(tokenizer_path)),
        cache_bytes=4_000,
    )
    for seed in range(20):
        assert cache(pa.array([generate_text(seed), ""])).to_pylist() == [
            library_ids(generate_text(seed)),
            [],
        ]
    assert cache._known.nbytes < 12_000


def test_encode_and_decode_handle_edge_cases_and_long_words(spark, definition_path):
    reference = Tokenizer.from_file(definition_path)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "ab" * 100_000),
        (2, generate_text(2, 50_000)),
        (3, "It's<|endoftext|>OVER…"),
    ]
    expected_ids = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    encoded_df = bpe.encode(
        create_documents_df(spark, rows).coalesce(1), definition_path
    )
    assert to_sorted_tuples(encoded_df) == to_sorted_tuples(expected_ids)
    expected_texts = [
        (doc_id, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected_ids
    ]
    assert to_sorted_tuples(
        bpe.decode(encoded_df, definition_path)
    ) == to_sorted_tuples(expected_texts)
    assert (
        bpe.round_trip(create_documents_df(spark, []), definition_path).collect() == []
    )


def test_null_and_unknown_ids_are_skipped(spark, tokenizer_path):
    encoded_df = small_table(
        spark,
        [(1, None), (2, [0, None, -1, 10**6, 1]), (3, [])],
        "doc_id bigint, ids array<int>",
    )
    assert to_sorted_tuples(bpe.decode(encoded_df.coalesce(1), tokenizer_path)) == [
        (1, ""),
        (2, '! "'),
        (3, ""),
    ]


def test_rejects_unsupported_tokenizer(tokenizer_path):
    definition = json.loads(read_definition(tokenizer_path))
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.parse_definition(json.dumps(definition))


def test_job_matches_reference_tokenizer(
    spark, corpus_dir, texts, tokenizer_path, library_ids
):
    reference = Tokenizer.from_file(tokenizer_path)

    def compute_count_and_digests(ids):
        payloads = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(text.encode()).hexdigest() for text in payloads
        )

    expected = [
        (doc_id, *compute_count_and_digests(library_ids(text)))
        for doc_id, text in texts.items()
    ]
    assert to_sorted_tuples(jobs.bpe_round_trip(spark, corpus_dir)) == to_sorted_tuples(
        expected
    )
