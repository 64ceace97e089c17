"""Score document quality by k-nearest-neighbour voting over labelled documents in a latent semantic space.

Each text is represented as a bag of terms: hashed words, plus each word's shape, length and repetition. The last three
separate low-quality text from prose better than vocabulary does. The space is spanned by the leading singular vectors
of the labelled term-document matrix (Deerwester et al., JASIS 1990).
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.llm.batches import (
    hash_strings,
    map_texts,
    offsets_to_parent_indices,
    split_words,
)
from factorframe.llm.samples import sample_labelled_documents
from factorframe.plans.arrays import (
    multiply_by_matrix,
    to_matrix,
    to_vectors,
    triangular_factor,
)
from factorframe.plans.workspace import materialize

# A word's shape is the classes of its first and last bytes. Unlisted bytes are treated as lowercase letters.
BYTE_CLASSES = [
    "",
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()[]-",
    "#$%&*+/<=>@\\^_`{|}~",
]
SHAPES = len(BYTE_CLASSES) ** 2
LENGTHS = 12
REPEATS = 3
HASHED_WORDS = 448
TERMS = SHAPES + LENGTHS + REPEATS + HASHED_WORDS
WORD_WEIGHT = 0.5
SIMILARITIES_PER_BLOCK = 1 << 20
EXAMPLES_PER_TASK = 4096


@dataclass(frozen=True)
class KnnSettings:
    """k-NN settings: up to ``sample_size`` labelled vectors of dimension ``rank`` are broadcast; ``voters`` is k."""

    sample_size: int = 16_384
    rank: int = 32
    voters: int = 9


@dataclass(frozen=True)
class KnnQualityModel:
    """A fitted k-NN model: the latent ``basis``, and the unit ``vectors`` and ``labels`` of the training documents."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    voters: int


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the square roots of the relative term frequencies in each feature group.

    A text with no words gets a zero vector.
    """
    words = split_words(texts)
    text_indices = offsets_to_parent_indices(words.bounds)

    def count_terms(term_ids: np.ndarray, n_bins: int) -> np.ndarray:
        return np.bincount(
            text_indices * n_bins + term_ids, minlength=len(texts) * n_bins
        ).reshape(-1, n_bins)

    class_by_byte = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(BYTE_CLASSES):
        class_by_byte[list(chars.encode())] = class_id
    shapes = (
        class_by_byte[words.data[words.starts]] * len(BYTE_CLASSES)
        + class_by_byte[words.data[words.ends - 1]]
    )
    normalized_words = pc.utf8_lower(pc.ascii_trim(words.distinct, string.punctuation))
    lengths = np.minimum(pc.utf8_length(normalized_words).to_numpy(), LENGTHS - 1)
    hash_buckets = (hash_strings(normalized_words) % HASHED_WORDS).astype(np.int64)

    # Each word either repeats the previous word, completes a bigram seen earlier in the text, or does neither.
    same_text = text_indices[1:] == text_indices[:-1]
    same_word = words.codes[1:] == words.codes[:-1]
    vocab_size = max(len(words.distinct), 1)
    bigrams = np.sort(
        (
            (text_indices[1:] * vocab_size + words.codes[:-1]) * vocab_size
            + words.codes[1:]
        )[same_text & ~same_word]
    )
    n_bigram_repeats = np.bincount(
        bigrams[1:][bigrams[1:] == bigrams[:-1]] // vocab_size**2, minlength=len(texts)
    )
    n_word_repeats = np.bincount(
        text_indices[1:][same_text & same_word], minlength=len(texts)
    )
    repeat_counts = np.column_stack(
        [
            n_word_repeats,
            n_bigram_repeats,
            np.diff(words.bounds) - n_word_repeats - n_bigram_repeats,
        ]
    )

    style_counts = [
        count_terms(shapes, SHAPES),
        count_terms(lengths[words.codes], LENGTHS),
        repeat_counts,
    ]
    word_features = WORD_WEIGHT * _normalize_rows(
        np.sqrt(count_terms(hash_buckets[words.codes], HASHED_WORDS))
    )
    return np.hstack(
        [*(_normalize_rows(np.sqrt(counts)) for counts in style_counts), word_features]
    )


def fit_knn_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: KnnSettings = KnnSettings(),
) -> KnnQualityModel:
    """Fit a k-NN model on a bounded sample from ``sample_labelled_documents``, excluding texts with no words."""
    sample = sample_labelled_documents(
        documents, labels, label_col, settings.sample_size
    ).filter(F.col("text").rlike(r"\S"))
    term_vectors = map_texts(
        "text",
        lambda: lambda texts: to_vectors(compute_term_vectors(texts)),
        "array<double>",
    )
    examples = materialize(
        sample.select(
            F.xxhash64("text").alias("key"), "label", term_vectors.alias("terms")
        )
    )
    examples = examples.coalesce(settings.sample_size // EXAMPLES_PER_TASK + 1)
    _, singular_values, components = np.linalg.svd(
        triangular_factor(examples, "terms", TERMS)
    )
    basis = (components.T * (singular_values > 1e-8))[:, : settings.rank]
    embeddings = (
        examples.select(
            "key", "label", multiply_by_matrix("terms", basis).alias("vector")
        )
        .toArrow()
        .sort_by("key")
    )
    vectors = _normalize_rows(to_matrix(embeddings["vector"], basis.shape[1]))
    return KnnQualityModel(
        basis, vectors, embeddings["label"].to_numpy().astype(float), settings.voters
    )


def vote(electorate: KnnQualityModel, texts: pa.Array) -> pa.Array:
    """Compute k-NN quality scores for a batch of texts. See ``quality_score``."""
    term_vectors = compute_term_vectors(texts)
    embeddings = _normalize_rows(term_vectors @ electorate.basis)
    scores = np.where(term_vectors.any(axis=1), 0.5, 0.0)
    n_examples = len(electorate.labels)
    if not n_examples:
        return pa.array(scores)
    kth = max(n_examples - electorate.voters, 0)
    block_size = SIMILARITIES_PER_BLOCK // n_examples + 1
    for start in range(0, len(texts), block_size):
        similarities = embeddings[start : start + block_size] @ electorate.vectors.T
        min_similarity = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - 1e-12, 1e-12
        )
        rows, neighbours = np.divmod(
            np.flatnonzero(similarities >= min_similarity), n_examples
        )
        weights = similarities[rows, neighbours]
        total_weight = np.bincount(rows, weights, len(similarities))
        positive_weight = np.bincount(
            rows, weights * electorate.labels[neighbours], len(similarities)
        )
        np.divide(
            positive_weight,
            total_weight,
            out=scores[start : start + block_size],
            where=total_weight > 0,
        )
    # Matrix multiplication can give identical rows different floating-point error. Round so identical texts score
    # the same.
    return pa.array(scores.round(9))


def quality_score(text: Column | str, electorate: KnnQualityModel) -> Column:
    """Return the mean label of a text's nearest labelled neighbours, weighted by cosine similarity.

    Runs an exact search over all labelled vectors, one block of texts at a time. Ties with the k-th neighbour are
    included. A text that is null or has no words scores 0. A text with no positive similarity, for example when there
    are no labelled documents, scores 0.5.
    """
    return map_texts(text, lambda: partial(vote, electorate), "double")


def score_quality(documents: DataFrame, electorate: KnnQualityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, including duplicates and null ids. See ``quality_score``.

    Texts are never truncated. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    return documents.select("doc_id", quality_score("text", electorate).alias("score"))
