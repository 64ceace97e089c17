"""Corpus tokenization with word-level caching, since nearly every word in a corpus is a repeat."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from factorframe.llm.batches import (
    WHITESPACE,
    ChunkFunction,
    sizes_to_offsets,
    split_words,
    to_list_array,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())
CACHE_BYTES = 64 << 20
STRINGS_PER_CALL = 512
WORDS_PER_STRING = 128
UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
# Normalizers that map a whitespace-free word to a single whitespace-free word.
WORD_PRESERVING_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

BatchEncodeFunction = Callable[[list[str]], pa.ListArray]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer definition in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """Read a tokenizer's JSON definition. This runs on the driver, so executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordCache:
    """Encodes texts word by word, using a size-bounded cache to avoid re-encoding repeated words."""

    def __init__(
        self, encode_batch: BatchEncodeFunction, cache_bytes: int = CACHE_BYTES
    ):
        self._encode_each = encode_batch
        self._cache_bytes = cache_bytes
        self._known = pa.table(
            {
                "word": pa.array([], pa.large_string()),
                "ids": pa.array([], TOKEN_IDS_TYPE),
            }
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        word_indices = pc.index_in(self._known["word"], words.distinct)
        cache_hits = word_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words.distinct)), cache_hits)
        new_words = words.distinct.take(cache_misses)
        new_ids = self._encode_each(new_words.to_pylist())
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        if self._known.nbytes > self._cache_bytes:
            # Frequent words tend to appear early, so evict the newer half of the cache.
            self._known = self._known[: len(self._known) // 2].combine_chunks()
        if len(cache_misses):
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new_words, "ids": new_ids})]
            )
        row_indices = np.empty(len(ids), np.int32)
        row_indices[np.concatenate([cache_hits, cache_misses])] = np.arange(len(ids))
        ids_per_word = ids.take(row_indices[words.codes])
        return to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[words.bounds]
        )


def drops_whitespace(tokenizer: Tokenizer) -> bool:
    """Return whether ASCII whitespace is only a separator, so encoding a text word by word gives the same ids."""
    separators = [*WHITESPACE.decode(), "  "]
    words = [
        "Of",
        "the",
        ".",
        ".",
        "7",
        "7",
        "'",
        "s",
        "e",
        "\N{COMBINING ACUTE ACCENT}",
    ]
    expected_ids = [
        token
        for word in words
        for token in tokenizer.encode(word, add_special_tokens=False).ids
    ]
    joined_ids = (
        tokenizer.encode(sep.join(["", *words, ""]), add_special_tokens=False).ids
        for sep in separators
    )
    added_token_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return all(ids == expected_ids for ids in joined_ids) and not set(
        added_token_chars
    ) & set(separators)


def build_text_encoder(
    tokenizer: Tokenizer, encode_batch: BatchEncodeFunction
) -> ChunkFunction:
    """Wrap ``encode_batch`` to encode Arrow text arrays, using a ``WordCache`` when it gives identical results."""
    return (
        WordCache(encode_batch)
        if drops_whitespace(tokenizer)
        else lambda texts: encode_batch(texts.to_pylist())
    )


def _encode_each(tokenizer: Tokenizer, strings: list[str]) -> pa.ListArray:
    ids, sizes = [], []
    for start in range(0, len(strings), STRINGS_PER_CALL):
        batch = strings[start : start + STRINGS_PER_CALL]
        encoded = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoded.ids
        sizes += np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(batch)
        ).tolist()
    return to_list_array(np.array(ids, np.int32), sizes_to_offsets(sizes))


def is_byte_level(definition: str) -> bool:
    """Return whether a word's tokens contain only its normalized bytes, with one character per byte."""
    config = json.loads(definition)
    model = config["model"]
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    *leading_steps, last_step = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(
            step in WORD_PRESERVING_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and all(step["type"] == "Split" for step in leading_steps)
        and last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and "merges" in model
        and not any(map(model.get, UNSUPPORTED_OPTIONS))
        and not any(token["normalized"] for token in config["added_tokens"])
    )


class ConcatenatedWordEncoder:
    """Encodes many words as one string, which is about twice as fast, then splits the ids by word length in bytes.

    Requires a byte-level tokenizer that drops whitespace. Falls back to per-word encoding when lengths cannot identify
    word boundaries: near added tokens, non-ASCII whitespace, and bytes that the tokenizer drops.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._after_normalizing = Tokenizer(tokenizer.model)
        self._after_normalizing.pre_tokenizer = tokenizer.pre_tokenizer
        added_token_patterns = (
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._find_special = re.compile(
            "|".join([r"[^\S ]", *added_token_patterns])
        ).search
        vocabulary = tokenizer.get_vocab()
        end_of_word = tokenizer.model.end_of_word_suffix or ""
        self._n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._n_bytes[list(vocabulary.values())] = [
            len(token.removesuffix(end_of_word)) for token in vocabulary
        ]

    def __call__(self, words: list[str]) -> pa.ListArray:
        groups = (
            words[start : start + WORDS_PER_STRING]
            for start in range(0, len(words), WORDS_PER_STRING)
        )
        return pa.concat_arrays(
            [pa.array([], TOKEN_IDS_TYPE), *map(self._encode_group, groups)]
        )

    def _encode_group(self, words: list[str]) -> pa.ListArray:
        joined = " ".join(words)
        if not self._find_special(joined):
            text = self._tokenizer.normalizer.normalize_str(joined)
            ids = np.array(
                self._after_normalizing.encode_batch_fast([text])[0].ids, np.int32
            )
            token_offsets = sizes_to_offsets(self._n_bytes[ids])
            word_offsets = sizes_to_offsets(list(map(len, text.encode().split(b" "))))
            if (
                len(word_offsets) == len(words) + 1
                and token_offsets[-1] == word_offsets[-1]
            ):
                return to_list_array(ids, np.searchsorted(token_offsets, word_offsets))
        return _encode_each(self._tokenizer, words)


class DocumentEncoder:
    """Encodes texts with the tokenizers library, without adding special tokens, and appends ``end_id`` to each."""

    def __init__(self, definition: str, end_id: int):
        tokenizer = load_tokenizer(definition)
        can_concat = drops_whitespace(tokenizer) and is_byte_level(definition)
        self._encode = build_text_encoder(
            tokenizer,
            (
                ConcatenatedWordEncoder(tokenizer)
                if can_concat
                else partial(_encode_each, tokenizer)
            ),
        )
        self._end_id = end_id
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids as little-endian unsigned 32-bit integers, and the offsets of each text."""
        ids = self._encode(texts)
        offsets = ids.offsets.to_numpy().astype(np.int64)
        terminated_ids = np.insert(
            ids.values.to_numpy().astype("<u4"), offsets[1:], self._end_id
        )
        return terminated_ids, offsets + np.arange(len(offsets))
