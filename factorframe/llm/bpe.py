"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and the corresponding decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: encoding the pair's
text on its own yields the same two tokens (Berglund and van der Merwe, NCMA 2023). Every prefix of a word therefore
has a unique last token: the one that ends there and is compatible with the last token of the preceding prefix. An
automaton lists the tokens that are suffixes of each prefix, so encoding time is linear in the word length.

Normalization and pre-tokenization follow the tokenizer definition and are delegated to the tokenizers library, as is
any decoder that the definition specifies.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache, partial
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.llm.batches import (
    ChunkFunction,
    sizes_to_offsets,
    map_texts,
    to_list_array,
    to_struct_array,
)
from factorframe.llm.tokenizing import (
    TOKEN_IDS_TYPE,
    UNSUPPORTED_OPTIONS,
    load_tokenizer,
    read_definition,
    build_text_encoder,
)

UNSUPPORTED_FLAGS = ("single_word", "lstrip", "rstrip")
MAX_CACHE_ENTRIES = 1 << 17


def parse_definition(definition: str) -> dict:
    """Parse a JSON tokenizer definition, raising ``ValueError`` unless it describes a plain BPE model."""
    config = json.loads(definition)
    model = config["model"]
    added_tokens = config["added_tokens"]
    flags = (
        [*UNSUPPORTED_FLAGS, "normalized"]
        if config["normalizer"]
        else UNSUPPORTED_FLAGS
    )
    unsupported = [name for name in UNSUPPORTED_OPTIONS if model.get(name)]
    unsupported += [
        name for name in flags if any(token[name] for token in added_tokens)
    ]
    if "merges" not in model or unsupported:
        raise ValueError(
            f"not a plain byte-pair encoding: {', '.join(unsupported) or model.get('type')}"
        )
    return config


class PrefixEncoder:
    """BPE encoder for single words. A symbol is an unmerged token: a character with an optional end-of-word suffix."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[tuple[str, str]],
        end_of_word: str = "",
    ):
        self._vocabulary = vocabulary
        self._end_of_word = end_of_word
        self._rank = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        merged_tokens = {vocabulary[left + right] for left, right in merges}
        token_symbols = {
            token: (token,)
            for token in vocabulary.values()
            if token not in merged_tokens
        }
        # Maps each token whose text encodes back to that token to (merge rank, left token, right token).
        self._origin = dict.fromkeys(token_symbols, (-1, None, None))
        for rank, (left_text, right_text) in enumerate(merges):
            left, right, token = (
                vocabulary[left_text],
                vocabulary[right_text],
                vocabulary[left_text + right_text],
            )
            if (
                left in token_symbols
                and right in token_symbols
                and self._stay_apart(left, right, rank)
            ):
                self._origin[token] = rank, left, right
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        self._token = {symbols: token for token, symbols in token_symbols.items()}
        self._prefixes = [
            (),
            *{
                symbols[:end]
                for symbols in self._token
                for end in range(1, len(symbols) + 1)
            },
        ]
        self._state = {prefix: state for state, prefix in enumerate(self._prefixes)}
        self._step = lru_cache(MAX_CACHE_ENTRIES)(self._transition)
        self._compatible = lru_cache(MAX_CACHE_ENTRIES)(
            partial(self._stay_apart, until=len(merges))
        )

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Return True if no merge with a rank below ``until`` crosses the boundary while the two tokens are built.

        Walks their merges in reverse order. When two merges have equal rank, the left one is applied first.
        """
        while self._rank.get((left, right), until) >= until:
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                left, until = inner_left, left_rank
            elif right_rank >= 0:
                right, until = inner_right, right_rank + 1
            else:
                return True
        return False

    def _transition(self, state: int, symbol: int) -> tuple[int, list[tuple[int, int]]]:
        """Return the next automaton state (the longest suffix that is a token prefix) and the tokens ending here."""
        symbols = (*self._prefixes[state], symbol)
        suffixes = [
            symbols[start:]
            for start in range(len(symbols))
            if symbols[start:] in self._state
        ]
        return self._state[suffixes[0]], [
            (self._token[suffix], len(suffix))
            for suffix in suffixes
            if suffix in self._token
        ]

    def encode(self, word: str) -> list[int]:
        """Return the token ids for one word, skipping out-of-vocabulary characters."""
        step, is_compatible = self._step, self._compatible
        state, last_tokens = 0, []
        for symbol in map(
            self._vocabulary.get,
            [*word[:-1], word[-1] + self._end_of_word] if word else [],
        ):
            if symbol is None:
                continue
            state, matches = step(state, symbol)
            for match in matches:
                token, length = match
                if length > len(last_tokens) or is_compatible(
                    last_tokens[-length][0], token
                ):
                    last_tokens.append(match)
                    break
        ids, end = [], len(last_tokens)
        while end:
            token, length = last_tokens[end - 1]
            ids.append(token)
            end -= length
        return ids[::-1]


def _build_encoder(definition: str) -> ChunkFunction:
    config = parse_definition(definition)
    tokenizer = load_tokenizer(definition)
    model = config["model"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    encode_word = PrefixEncoder(
        model["vocab"], merges, model.get("end_of_word_suffix") or ""
    ).encode
    added_token_ids = {
        token["content"]: token["id"] for token in config["added_tokens"]
    }
    added_token_pattern = (
        "|".join(map(re.escape, sorted(added_token_ids, key=len, reverse=True)))
        or "(?!)"
    )
    split_on_added_tokens = re.compile(f"({added_token_pattern})").split
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    pre_tokenizer = tokenizer.pre_tokenizer

    def encode_string(text: str) -> list[int]:
        ids = []
        for part in split_on_added_tokens(text):
            if part in added_token_ids:
                ids.append(added_token_ids[part])
            elif pre_tokenizer is None:
                ids += encode_word(normalize(part))
            else:
                for word, _ in pre_tokenizer.pre_tokenize_str(normalize(part)):
                    ids += encode_word(word)
        return ids

    return build_text_encoder(
        tokenizer,
        lambda strings: pa.array(list(map(encode_string, strings)), TOKEN_IDS_TYPE),
    )


def _build_decoder(definition: str) -> ChunkFunction:
    tokenizer = load_tokenizer(definition)
    num_ids = max(tokenizer.get_vocab().values()) + 1
    decoder = tokenizer.decoder
    id_to_token = pa.array(
        [*map(tokenizer.id_to_token, range(num_ids)), None], pa.string()
    )

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(num_ids).to_numpy()
        tokens = id_to_token.take(np.where((ids >= 0) & (ids < num_ids), ids, num_ids))
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        unknown_indices = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        token_lists = to_list_array(
            tokens.drop_null(), offsets - np.searchsorted(unknown_indices, offsets)
        )
        if decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [decoder.decode(token_list) for token_list in token_lists.to_pylist()],
            pa.string(),
        )

    return decode_lists


def _build_round_trip_fn(definition: str) -> ChunkFunction:
    encode_texts = _build_encoder(definition)
    decode_lists = _build_decoder(definition)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = encode_texts(texts)
        return to_struct_array(ids=ids, decoded=decode_lists(ids))

    return encode_and_decode


def _load_validated_definition(path: str) -> str:
    definition = read_definition(path)
    parse_definition(definition)
    return definition


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize documents and return ``(doc_id, ids)`` for every row, including duplicates and null document ids.

    Token ids match those of the tokenizers library without added special tokens, truncation or padding. A special token
    that appears in the text is encoded as its id. Null or empty text produces an empty list.
    """
    ids = map_texts(
        "text",
        partial(_build_encoder, _load_validated_definition(tokenizer_path)),
        "array<int>",
    )
    return documents.select("doc_id", ids.alias("ids"))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row to ``(doc_id, decoded)``, keeping special tokens in the output.

    Null and unknown token ids are skipped, and a null list decodes to an empty string. If the definition specifies no
    decoder, the tokens are joined with spaces.
    """
    definition = encoded.sparkSession.sparkContext.broadcast(
        _load_validated_definition(tokenizer_path)
    )

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_build_decoder(definition.value), batches)

    decoded = F.arrow_udf(run, "string")(F.col("ids").cast("array<bigint>"))
    return encoded.select("doc_id", decoded.alias("decoded"))


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in one pass, returning ``(doc_id, ids, decoded)`` to show the text a model receives.

    Every row is preserved, including duplicates and null document ids. Null or empty text produces no token ids. Text
    is never truncated, and merges of equal rank are applied leftmost first.
    Other columns are ignored regardless of their names, and empty input produces no rows.
    """
    initializer = partial(
        _build_round_trip_fn, _load_validated_definition(tokenizer_path)
    )
    result_struct = map_texts("text", initializer, "ids array<int>, decoded string")
    return documents.select("doc_id", result_struct.alias("both")).select(
        "doc_id", "both.*"
    )
