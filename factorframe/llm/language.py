"""Compression-based language identification.

Each language has a zstandard raw-content dictionary, which is simply a sample of its text. A text compresses best
with the dictionary of its own language, and the margin over the second-best dictionary measures confidence.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.llm.batches import map_texts, to_struct_array
from factorframe.llm.expressions import to_valid_utf8
from factorframe.llm.samples import sample_per_group

UNDETERMINED = "und"
PASSAGE_CHARS = 200
# With dictionaries this small, a longer segment would mostly match against itself rather than the dictionary.
SEGMENT_BYTES = 2048
# Very short texts would be stored uncompressed with every dictionary. Padding lets their matches affect the size.
PADDING = bytes(48)
COMPRESSION_LEVEL = 7


@dataclass(frozen=True)
class LanguageSettings:
    """Size limits for the training sample. Passages have at most ``PASSAGE_CHARS`` characters.

    Attributes:
        documents_per_language: maximum number of documents per language to sample passages from.
        passages_per_language: maximum number of passages per dictionary.
        passages_in_all: maximum number of passages across all dictionaries, split evenly among languages if reached.
    """

    documents_per_language: int = 2_000
    passages_per_language: int = 1_000
    passages_in_all: int = 200_000


def fit_dictionaries(
    documents: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from distinct passages, hash-sampled from a bounded sample of documents.

    Rows with a null id, a null language or no letters are ignored. Languages are ordered by descending passage count.
    """

    def sample_by_language(df: DataFrame, key: str, max_per_language: int) -> DataFrame:
        sampled = sample_per_group(
            df.select("lang", key).distinct(), "lang", key, max_per_language
        )
        return sampled.orderBy("place", "lang").limit(settings.passages_in_all)

    labelled = documents.filter("doc_id IS NOT NULL AND lang IS NOT NULL")
    labelled = labelled.select("doc_id", F.col("lang").cast("string"), "text")
    sampled_ids = F.broadcast(
        sample_by_language(labelled, "doc_id", settings.documents_per_language)
    )
    chunks = F.regexp_extract_all(
        to_valid_utf8("text"), F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0
    )
    passages = labelled.join(sampled_ids, ["doc_id", "lang"], "semi").withColumn(
        "passage", F.explode(chunks)
    )
    passages_with_letters = passages.filter(F.col("passage").rlike(r"\p{L}"))
    passages_by_lang: dict[str, list[str]] = {}
    for row in sample_by_language(
        passages_with_letters, "passage", settings.passages_per_language
    ).collect():
        passages_by_lang.setdefault(row["lang"], []).append(row["passage"])
    sorted_langs = sorted(
        passages_by_lang, key=lambda lang: (-len(passages_by_lang[lang]), lang)
    )
    return {
        lang: pc.utf8_lower(" ".join(passages_by_lang[lang])).as_py().encode()
        for lang in sorted_langs
    }


class _CompressionScorer:
    """Scores texts by their compressed size with each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self._names = pa.array([*dictionaries, UNDETERMINED], pa.string())
        self._compressors = []
        max_dict_size = max(map(len, dictionaries.values()), default=0)
        options = zstandard.ZstdCompressionParameters.from_level(
            COMPRESSION_LEVEL,
            source_size=SEGMENT_BYTES,
            dict_size=max_dict_size,
            min_match=4,
        )
        for content in dictionaries.values():
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=options)
            self._compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=options
                )
            )

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        encoded = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
        offsets = [
            (row, start)
            for row, text in enumerate(encoded)
            for start in range(0, len(text), SEGMENT_BYTES)
        ]
        segments = [
            b" " + encoded[row][start : start + SEGMENT_BYTES] + b" " + PADDING
            for row, start in offsets
        ]
        row_indices = np.array([row for row, _ in offsets], np.int64)
        # Two sentinel columns ensure best and second-best sizes exist even with fewer than two languages.
        sizes = np.full((len(texts), len(self._compressors) + 2), np.inf)
        for column, compressor in enumerate(self._compressors):
            sizes[:, column] = np.bincount(
                row_indices,
                [len(compressor.compress(segment)) for segment in segments],
                len(texts),
            )
        is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self._compressors)
        best, second_best = np.sort(sizes[is_scorable], axis=1)[:, :2].T
        margin = np.zeros(len(texts))
        # Sizes are rounded to whole bytes, so a one-byte difference is not significant.
        margin[is_scorable] = np.maximum(1 - (best + 1) / second_best, 0)
        lang_indices = np.where(
            is_scorable, sizes.argmin(axis=1), len(self._compressors)
        )
        return to_struct_array(lang=self._names.take(lang_indices), margin=margin)


def identify_languages(
    documents: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.02
) -> DataFrame:
    """Predict the language of every row, including rows with duplicate or null ids.

    Returns ``(doc_id, lang_pred, score, margin, rejected, lang_accepted)``.

    Each text is lowercased and compressed in segments, without truncation. ``lang_pred`` is the language with the
    smallest compressed size; ties go to the earlier dictionary. ``margin`` is the size reduction relative to the
    second-best language. Below ``least_margin`` the prediction is ``rejected`` and ``lang_accepted`` is ``und``.
    ``score`` increases with the margin from 0 towards 1, and is 0.5 at ``least_margin``.

    A text that is null or has no letters is ``und`` with a score of 0, as is every text when there are no dictionaries.
    Other columns are ignored regardless of name, and empty input produces an empty result.
    """
    if least_margin <= 0:
        raise ValueError("least_margin must be positive")
    prediction = map_texts(
        "text", partial(_CompressionScorer, dictionaries), "lang string, margin double"
    )
    margin = F.col("guess.margin")
    rejected = F.col("guess.margin") < least_margin
    return documents.select("doc_id", prediction.alias("guess")).select(
        "doc_id",
        F.col("guess.lang").alias("lang_pred"),
        (margin / (margin + least_margin)).alias("score"),
        margin,
        rejected.alias("rejected"),
        F.when(rejected, UNDETERMINED)
        .otherwise(F.col("guess.lang"))
        .alias("lang_accepted"),
    )
