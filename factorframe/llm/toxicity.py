"""Toxicity scoring based on maximal-scoring segments.

Each word is scored by its log-odds of appearing in toxic versus clean text, estimated with Dirichlet priors. A
linear scan finds all maximal-scoring segments of a text (Ruzzo and Tompa, ISMB 1999). In clean text, the number of
segments scoring at least s is about ``K · words · exp(-λ s)`` (Karlin and Altschul, PNAS 1990 and 1993), which
gives a significance test for passages that accounts for document length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorframe.llm.batches import (
    WordBatch,
    sizes_to_offsets,
    map_texts,
    split_words,
    to_list_array,
    to_struct_array,
)
from factorframe.llm.expressions import bind_once
from factorframe.llm.minhash import SimilaritySettings, minhash_summary
from factorframe.llm.samples import sample_labelled_documents
from factorframe.plans.joins import lookup_join
from factorframe.plans.workspace import materialize, save_and_measure

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# A term is a stem of one of these lengths, or a whole word followed by a space.
STEM_LENGTHS = range(3, 9)
NEAR_DUPLICATE_SIMILARITY = SimilaritySettings(shingle_words=3, band_rows=3, miss=0.005)
NUM_FOLDS = 4
COUNT_COLUMNS = [
    f"{kind}_{fold}" for fold in range(NUM_FOLDS) for kind in ("clean", "toxic")
]
# Background words need a negative score; otherwise a single segment would span the whole text.
MIN_COST = 0.01
SEGMENTS_SCHEMA = "n_words bigint, segments array<struct<start: bigint, end: bigint, log_odds: double>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for fitting the toxicity model.

    Attributes:
        sample_size: maximum number of labelled training documents. This is the only limit on the lexicon size.
        prior_weight: pseudo-count of the Dirichlet prior.
        least_log_odds: minimum toxic-to-clean log-odds for a term.
        least_deviance: minimum likelihood-ratio statistic for a term to be significant.
        significance: E-value threshold. A segment is reported as a passage if clean text of the same length is
            expected to contain at most this many segments that score as high.
    """

    sample_size: int = 50_000
    prior_weight: float = 2.0
    least_log_odds: float = 2.5
    least_deviance: float = 20.0
    significance: float = 0.5


@dataclass(frozen=True)
class Lexicon:
    """Term scores. A word uses its longest matching term and falls back to the negative ``background`` score."""

    log_odds: dict[str, float]
    background: float


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the extreme-value parameters ``K``, ``λ`` of its clean-text scores, and a logistic calibration."""

    lexicon: Lexicon
    log_rate: float
    decay: float
    significance: float
    intercept: float
    slope: float


def maximal_segments(
    sum_before: Sequence[float], sum_after: Sequence[float]
) -> list[tuple[int, int, float]]:
    """Return ``(first, last, score)`` for each maximal segment, given the prefix sums around each positive score."""
    stack: list[tuple[int, int, int]] = []
    for last in range(len(sum_before)):
        first, prev = last, len(stack) - 1
        while True:
            # Each segment points to the nearest earlier one with a lower starting sum, which keeps the scan linear.
            while prev >= 0 and sum_before[stack[prev][0]] >= sum_before[first]:
                prev = stack[prev][2]
            if prev < 0 or sum_after[stack[prev][1]] >= sum_after[last]:
                break
            merge_from = prev
            first, _, prev = stack[merge_from]
            del stack[merge_from:]
        stack.append((first, last, prev))
    return [
        (first, last, sum_after[last] - sum_before[first]) for first, last, _ in stack
    ]


def _tokenize(texts: pa.Array) -> WordBatch:
    """Split texts into lowercase alphanumeric words, preserving code point offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return split_words(normalized, SEPARATORS)


def _tokenize_to_lists(texts: pa.Array) -> pa.ListArray:
    words = _tokenize(texts)
    return to_list_array(
        words.distinct.cast(pa.string()).take(words.codes), words.bounds
    )


class _SegmentScanner:
    """Finds the maximal-scoring segments in a batch of texts."""

    def __init__(self, lexicon: Lexicon):
        self._terms = pa.array(list(lexicon.log_odds), pa.string())
        self._log_odds = np.array([*lexicon.log_odds.values(), lexicon.background])

    def _score(self, words: pa.Array) -> np.ndarray:
        word_terms = pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
        terms = [
            word_terms,
            *(
                pc.utf8_slice_codeunits(word_terms, 0, length)
                for length in reversed(STEM_LENGTHS)
            ),
        ]
        indices = pc.index_in(pa.concat_arrays(terms), self._terms)
        longest_match = pc.coalesce(
            *(
                indices.slice(level * len(words), len(words))
                for level in range(len(terms))
            )
        )
        return self._log_odds[longest_match.fill_null(len(self._terms)).to_numpy()]

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = _tokenize(texts)
        scores = self._score(words.distinct)[words.codes]
        hits = np.flatnonzero(scores > 0)
        hit_offsets = np.searchsorted(hits, words.bounds)
        rows = []
        first_words = []
        last_words = []
        segment_scores = []
        for row in np.flatnonzero(np.diff(hit_offsets)):
            row_hits = hits[hit_offsets[row] : hit_offsets[row + 1]]
            cumsum = np.append(0, np.cumsum(scores[row_hits[0] : row_hits[-1] + 1]))
            sum_before = cumsum[row_hits - row_hits[0]].tolist()
            sum_after = cumsum[row_hits - row_hits[0] + 1].tolist()
            for first, last, score in maximal_segments(sum_before, sum_after):
                rows.append(row)
                first_words.append(row_hits[first])
                last_words.append(row_hits[last])
                segment_scores.append(score)
        continuation_bytes = np.flatnonzero(words.data >> 6 == 2)
        byte_offsets = np.array(
            [words.text_starts[rows], words.starts[first_words], words.ends[last_words]]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        segments = to_struct_array(
            start=start - text_start,
            end=end - text_start,
            log_odds=np.array(segment_scores, float),
        )
        segment_counts = np.bincount(np.array(rows, np.int64), minlength=len(texts))
        return to_struct_array(
            n_words=np.diff(words.bounds),
            segments=to_list_array(segments, sizes_to_offsets(segment_counts)),
        )


def _find_segments(text: Column | str, lexicon: Lexicon) -> Column:
    return map_texts(text, partial(_SegmentScanner, lexicon), SEGMENTS_SCHEMA)


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop texts that share an LSH bucket and a label with a lower-keyed text. Expects a materialized sample.

    Otherwise, many near-duplicates of one toxic text would make all of its rare words look toxic.
    """
    buckets = sample.select(
        "key",
        "label",
        F.explode(minhash_summary("text", NEAR_DUPLICATE_SIMILARITY)["buckets"]).alias(
            "bucket"
        ),
    )
    with_min_key = buckets.withColumn(
        "first", F.min("key").over(Window.partitionBy("label", "bucket"))
    )
    duplicate_keys = materialize(
        with_min_key.filter("key > first").select("key").distinct()
    )
    return sample.join(F.broadcast(duplicate_keys), "key", "anti")


def _training_folds(held_out_fold: int | None) -> list[int]:
    return [fold for fold in range(NUM_FOLDS) if fold != held_out_fold]


def _is_significant(
    folds: list[int], totals: np.ndarray, settings: ToxicitySettings
) -> Column:
    """Test whether a term's ``COUNT_COLUMNS`` in the given folds meet the deviance and log-odds thresholds."""
    toxic_rate = float(_smoothed_toxic_rate(totals[folds].sum(axis=0)))
    prior_weight = settings.prior_weight
    clean, toxic = (
        F.expr(" + ".join(f"{kind}_{fold}" for fold in folds))
        for kind in ("clean", "toxic")
    )

    def deviance_term(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (expected_rate * (clean + toxic)))
        ).otherwise(0)

    deviance = 2 * (
        deviance_term(clean, 1 - toxic_rate) + deviance_term(toxic, toxic_rate)
    )
    log_odds = F.log(
        (toxic / toxic_rate + prior_weight) / (clean / (1 - toxic_rate) + prior_weight)
    )
    return (deviance >= settings.least_deviance) & (log_odds >= settings.least_log_odds)


def _candidate_terms(
    sample: DataFrame, settings: ToxicitySettings
) -> tuple[pa.Table, np.ndarray]:
    """Return the candidate lexicon terms and the ``COUNT_COLUMNS`` totals over all words.

    Candidates are the terms that are significant in the full sample or with one fold held out, plus all words that
    match them. Each row has its ``COUNT_COLUMNS`` and the significance flags ``without_<fold>``.
    """
    sum_exprs = {name: F.sum(name).alias(name) for name in COUNT_COLUMNS}
    words = F.explode(
        F.array_distinct(map_texts("text", lambda: _tokenize_to_lists, "array<string>"))
    )
    word_counts = (
        sample.select(
            (2 * F.col("fold") + F.col("label")).alias("cell"), words.alias("word")
        )
        .groupBy(F.concat("word", F.lit(" ")).alias("word"))
        .agg(
            *(
                F.count_if(F.col("cell") == cell).alias(name)
                for cell, name in enumerate(COUNT_COLUMNS)
            )
        )
    )
    word_counts, metrics = save_and_measure(word_counts, **sum_exprs)
    totals = np.array([metrics[name] or 0 for name in COUNT_COLUMNS], float).reshape(
        NUM_FOLDS, 2
    )
    toxic_rate = float(_smoothed_toxic_rate(totals.sum(axis=0)))

    stems = F.array(
        "word", *(F.substring("word", 1, length) for length in STEM_LENGTHS)
    )
    word_terms = word_counts.withColumn("term", F.explode(F.array_distinct(stems)))
    flags = {
        f"without_{fold}": _is_significant(_training_folds(fold), totals, settings)
        for fold in (None, *range(NUM_FOLDS))
    }
    term_stats = word_terms.groupBy("term").agg(*sum_exprs.values()).withColumns(flags)
    significant = materialize(term_stats.filter(" OR ".join(flags)))
    matched_words = (
        lookup_join(word_terms, significant.select("term"), "term", "semi")
        .select("word", *COUNT_COLUMNS)
        .withColumns(flags)
    )
    return significant.union(matched_words).distinct().toArrow(), totals


def _smoothed_toxic_rate(totals: np.ndarray) -> float:
    return (totals[1] + 1) / (totals.sum() + 2)


def _estimate_lexicon(
    terms: list[str],
    is_significant: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    settings: ToxicitySettings,
) -> Lexicon:
    """Estimate a lexicon from ``(clean, toxic)`` counts.

    The prior is the sample-wide toxic rate or, for a word with a toxic stem, that stem's rate.
    """
    base_rate = _smoothed_toxic_rate(totals)
    prior_weight = settings.prior_weight
    term_counts = counts.sum(axis=1)
    toxic_counts = counts[:, 1]

    def to_log_odds(toxic_rate):
        return np.log(toxic_rate / (1 - toxic_rate) * (1 - base_rate) / base_rate)

    posterior = (toxic_counts + prior_weight * base_rate) / (term_counts + prior_weight)
    stem_rates = {terms[i]: posterior[i] for i in np.flatnonzero(is_significant)}

    term_rates = dict(stem_rates)
    covered_counts = np.zeros(2)
    for word, i in {
        term: i for i, term in enumerate(terms) if term.endswith(" ")
    }.items():
        priors = [
            stem_rates[word[:length]]
            for length in STEM_LENGTHS
            if length < len(word) and word[:length] in stem_rates
        ]
        if priors:
            term_rates[word] = (
                toxic_counts[i] + prior_weight * priors[-1] + base_rate
            ) / (term_counts[i] + prior_weight + 1)
        if word in term_rates:
            covered_counts += counts[i]
    uncovered_clean, uncovered_toxic = 1 - covered_counts / (totals + 1)
    background = min(math.log(uncovered_toxic / uncovered_clean), -MIN_COST)
    scores = to_log_odds(np.array(list(term_rates.values())))
    scores[scores < settings.least_log_odds] = background
    return Lexicon(dict(zip(term_rates, scores.tolist())), background)


def _fit_extreme_value_params(
    scores: np.ndarray, n_words: float, min_score: float, penalty: float
) -> tuple[float, float]:
    """Estimate ``ln K`` and ``λ`` from the upper half of the segment scores in clean text.

    One pseudo-observation each shrinks them towards the theoretical values for exact log-odds: ``λ = 1``, and a
    ``K`` on the order of the background word penalty.
    """
    threshold = float(np.median(scores)) if len(scores) else min_score
    # Clip the excess so that a mislabelled document cannot flatten the fitted distribution.
    excess = np.minimum(scores[scores >= threshold] - threshold, threshold)
    decay = (len(excess) + 1) / (math.fsum(excess) + 1)
    exceedance_rate = (len(excess) + 1) / (n_words + math.exp(min_score) / penalty)
    return math.log(exceedance_rate) + decay * threshold, decay


def _fit_logistic_calibration(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression on ``ln(1 + evidence)``, weakly regularized towards conservative default weights."""
    prior_mean, reg_param = np.array([-3.0, 2.0]), 0.5
    features = np.column_stack([np.ones(len(labels)), np.log1p(evidence)])
    # The curvature of the logistic loss is at most 1/4, so these steps never overshoot.
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + reg_param * np.eye(2))
    weights = prior_mean.copy()
    for _ in range(1000):
        residuals = labels - 1 / (1 + np.exp(-features @ weights))
        weights += inv_hessian_bound @ (
            features.T @ residuals - reg_param * (weights - prior_mean)
        )
    return float(weights[0]), float(weights[1])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a toxicity model on a bounded sample drawn by ``sample_labelled_documents``.

    Words are counted once per document, and near-duplicates are removed. Both calibration steps use out-of-fold
    scores. If the sample lacks clean or toxic examples, the lexicon is empty and no passages are reported.
    """
    sample = sample_labelled_documents(
        documents, labels, label_col, settings.sample_size
    )
    sample = _drop_near_duplicates(
        materialize(sample.withColumn("key", F.xxhash64("text")))
    )
    sample = sample.withColumn("fold", F.pmod("key", F.lit(NUM_FOLDS)))
    candidates, totals = _candidate_terms(sample, settings)
    terms = candidates["term"].to_pylist()
    counts = np.column_stack(
        [candidates[name].to_numpy() for name in COUNT_COLUMNS]
    ).reshape(-1, NUM_FOLDS, 2)

    def fit_lexicon(held_out_fold: int | None) -> Lexicon:
        folds = _training_folds(held_out_fold)
        is_significant = candidates[f"without_{held_out_fold}"].to_numpy()
        return _estimate_lexicon(
            terms,
            is_significant,
            counts[:, folds].sum(axis=1),
            totals[folds].sum(axis=0),
            settings,
        )

    def score_fold(fold: int) -> DataFrame:
        scan_result = _find_segments("text", fit_lexicon(fold)).alias("found")
        scored = sample.filter(F.col("fold") == fold).select(
            "label", "key", scan_result
        )
        return scored.select("key", "label", "found.n_words", "found.segments.log_odds")

    scored = (
        reduce(DataFrame.union, map(score_fold, range(NUM_FOLDS)))
        .toArrow()
        .sort_by("key")
    )
    is_toxic = scored["label"].to_numpy()
    n_words = scored["n_words"].to_numpy()
    scores_by_doc = scored["log_odds"].combine_chunks()
    scores = scores_by_doc.flatten().to_numpy()
    doc_indices = scores_by_doc.value_parent_indices().to_numpy()
    lexicon = fit_lexicon(None)
    log_rate, decay = _fit_extreme_value_params(
        scores[is_toxic[doc_indices] == 0],
        n_words[is_toxic == 0].sum(),
        settings.least_log_odds,
        -lexicon.background,
    )
    surprise = decay * scores - log_rate - np.log(n_words[doc_indices])
    evidence = np.bincount(
        doc_indices,
        surprise * (surprise >= -math.log(settings.significance)),
        len(scored),
    )
    return ToxicityModel(
        lexicon,
        log_rate,
        decay,
        settings.significance,
        *_fit_logistic_calibration(evidence, is_toxic),
    )


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Score a text column and return a struct of ``(score, evidence, passages)``.

    ``passages`` lists each significant segment as ``(start, end, log_odds, surprise)``, with end-exclusive code point
    offsets. ``surprise`` is the negative log of the E-value, the expected number of such segments in clean text of
    the same length. ``evidence`` is its sum over the passages, and ``score`` is the probability of a toxic label
    given that evidence.

    Null and empty texts have no passages and get the same score as any other text without passages. Texts are never
    truncated. Ties between nested segments go to the shortest, so equally scored neighbours remain separate passages.
    """

    def filter_significant(scan_result: Column) -> Column:
        def compute_surprise(segment: Column) -> Column:
            return (
                model.decay * segment["log_odds"]
                - model.log_rate
                - F.log(scan_result["n_words"])
            )

        scored = F.transform(
            scan_result["segments"],
            lambda segment: segment.withField("surprise", compute_surprise(segment)),
        )
        return F.filter(
            scored, lambda segment: segment["surprise"] >= -math.log(model.significance)
        )

    def build_result(passages: Column) -> Column:
        evidence = F.aggregate(
            passages["surprise"], F.lit(0.0), lambda acc, surprise: acc + surprise
        )
        score = 1 / (1 + F.exp(-(model.intercept + model.slope * F.log1p(evidence))))
        return F.struct(
            score.alias("score"), evidence.alias("evidence"), passages.alias("passages")
        )

    return bind_once(
        bind_once(_find_segments(text, model.lexicon), filter_significant), build_result
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, evidence, passages)`` for every row, including duplicates and null ids.

    Other columns are ignored regardless of their names, and an empty input returns no rows. See ``toxicity``.
    """
    return documents.select("doc_id", toxicity("text", model).alias("found")).select(
        "doc_id", "found.*"
    )
