import itertools
import math
import re
import statistics
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from factorframe.llm import jobs
from factorframe.llm.samples import sample_labelled_documents
from factorframe.llm.toxicity import (
    NUM_FOLDS,
    ToxicitySettings,
    fit_toxicity,
    maximal_segments,
    score_toxicity,
)
from factorframe.plans.workspace import small_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    collect_by_id,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up insults.
INSULTS = ["grubwit", "grubnose", "grubface", "snarg"]


@pytest.fixture(scope="module")
def model(spark):
    def build_text(n: int) -> str:
        return f"{generate_text(n, 60)} {' '.join(INSULTS[n % 3 :]) * (n % 8 == 0)} {generate_text(-n, 60)}"

    labels = [(n, int(n % 8 == 0)) for n in range(400)] + [
        (900, 0),
        (901, None),
        (None, 1),
        (903, 0),
        (903, 0),
        (7, 5),
    ]
    documents = create_documents_df(
        spark, [(n, build_text(n)) for n in range(400)] + EDGE_CASE_ROWS
    )
    return fit_toxicity(
        documents, add_conflicting_columns(small_table(spark, labels, LABELS_SCHEMA))
    )


def reference_maximal_segments(scores, start, stop):
    """Find maximal segments by taking the highest-scoring one (shortest on ties) and recursing on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a, b in itertools.combinations(range(start, stop + 1), 2)
    ]
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *reference_maximal_segments(scores, start, a),
            (a, b - 1, total),
            *reference_maximal_segments(scores, b, stop),
        ]
        if total > 0
        else []
    )


@given(st.lists(st.integers(-6, 5), max_size=30))
def test_finds_all_maximal_segments(scores):
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = maximal_segments(
        [sum(scores[:i]) for i in positive_indices],
        [sum(scores[: i + 1]) for i in positive_indices],
    )
    assert [
        (positive_indices[a], positive_indices[b], total) for a, b, total in segments
    ] == reference_maximal_segments(scores, 0, len(scores))


def extract_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def extract_terms(word):
    """Return the word's prefix stems, shortest first, followed by the whole-word term."""
    return [*(word[:length] for length in range(3, min(len(word), 8) + 1)), f"{word} "]


def reference_lexicon(examples, settings):
    """Fit ``(log-odds by term, background)`` on all terms in the ``(text, label)`` pairs, without pruning."""
    word_counts = [
        Counter(
            word
            for text, label in examples
            if label == target
            for word in set(extract_words(text))
        )
        for target in (0, 1)
    ]
    clean_counts, toxic_counts = (
        Counter(term for word in counts.elements() for term in extract_terms(word))
        for counts in word_counts
    )
    totals = [counts.total() for counts in word_counts]
    prior_weight = settings.prior_weight
    base_rate = (totals[1] + 1) / (sum(totals) + 2)

    def log_odds_ratio(toxic_rate):
        return math.log(toxic_rate / (1 - toxic_rate)) - math.log(
            base_rate / (1 - base_rate)
        )

    stem_posteriors = {}
    for term, frequency in (clean_counts + toxic_counts).items():
        class_stats = (
            (clean_counts[term], 1 - base_rate),
            (toxic_counts[term], base_rate),
        )
        deviance = 2 * sum(
            count * math.log(count / (frequency * rate))
            for count, rate in class_stats
            if count
        )
        posterior = (toxic_counts[term] + prior_weight * base_rate) / (
            frequency + prior_weight
        )
        if (
            deviance >= settings.least_deviance
            and log_odds_ratio(posterior) >= settings.least_log_odds
        ):
            stem_posteriors[term] = posterior
    posteriors = dict(stem_posteriors)
    for word, frequency in (word_counts[0] + word_counts[1]).items():
        if priors := [
            stem_posteriors[stem]
            for stem in extract_terms(word)[:-1]
            if stem in stem_posteriors
        ]:
            posteriors[f"{word} "] = (
                word_counts[1][word] + prior_weight * priors[-1] + base_rate
            ) / (frequency + prior_weight + 1)
    covered_counts = [
        sum(count for word, count in counts.items() if f"{word} " in posteriors)
        for counts in word_counts
    ]
    clean_oov_rate, toxic_oov_rate = (
        1 - covered / (total + 1) for covered, total in zip(covered_counts, totals)
    )
    background = min(math.log(toxic_oov_rate / clean_oov_rate), -0.01)
    toxic_terms = {
        term: log_odds_ratio(rate)
        for term, rate in posteriors.items()
        if log_odds_ratio(rate) >= settings.least_log_odds
    }
    return dict.fromkeys(posteriors, background) | toxic_terms, background


def reference_segment_scores(text, lexicon):
    log_odds, background = lexicon
    matches_per_word = (
        [log_odds[term] for term in extract_terms(word) if term in log_odds]
        for word in extract_words(text)
    )
    scores = [matches[-1] if matches else background for matches in matches_per_word]
    return [total for _, _, total in reference_maximal_segments(scores, 0, len(scores))]


def fit(spark, examples, settings):
    documents = create_documents_df(
        spark, [(n, text) for n, (text, _) in enumerate(examples)]
    )
    labels = small_table(
        spark, [(n, label) for n, (_, label) in enumerate(examples)], LABELS_SCHEMA
    )
    return documents, fit_toxicity(documents, labels, settings=settings)


def test_large_lexicon_matches_unpruned_reference(spark, large_table_plans):
    toxic = [(" ".join(f"grub{n}x{k}" for k in range(1500)), 1) for n in range(40)]
    clean = [(f"{generate_text(n, 3000)} grub{n % 5}x7", 0) for n in range(700)]
    _, model = fit(spark, toxic + clean, ToxicitySettings())
    log_odds, background = reference_lexicon(toxic + clean, ToxicitySettings())
    assert (
        len(log_odds) > 60_000
        and log_odds["grub1x7 "] == background < 0 < log_odds["grub1x8 "]
    )
    assert model.lexicon.log_odds == pytest.approx(
        log_odds
    ) and model.lexicon.background == pytest.approx(background)


def test_scores_match_reference_end_to_end(spark):
    def build_text(n):
        insults = INSULTS[n % 3 :] if n % 8 == 0 else [INSULTS[n % 4]] * (n % 37 == 1)
        return f"{generate_text(n, 12)} {' '.join(insults)} {generate_text(-n, 10)} {'snarg' * (n % 24 == 0)}"

    examples = [(build_text(n), int(n % 8 == 0)) for n in range(1, 300)]
    settings = ToxicitySettings()
    documents, model = fit(spark, examples, settings)
    fold_by_text = dict(
        documents.selectExpr("text", f"pmod(xxhash64(text), {NUM_FOLDS})").collect()
    )
    out_of_fold_lexicons = [
        reference_lexicon(
            [example for example in examples if fold_by_text[example[0]] != fold],
            settings,
        )
        for fold in range(NUM_FOLDS)
    ]
    full_lexicon = reference_lexicon(examples, settings)

    clean_texts = [text for text, label in examples if not label]
    clean_scores = [
        score
        for text in clean_texts
        for score in reference_segment_scores(
            text, out_of_fold_lexicons[fold_by_text[text]]
        )
    ]
    threshold = statistics.median(clean_scores)
    exceedances = [
        min(score - threshold, threshold)
        for score in clean_scores
        if score >= threshold
    ]
    decay = (len(exceedances) + 1) / (sum(exceedances) + 1)
    rate = (len(exceedances) + 1) / (
        len(extract_words(" ".join(clean_texts)))
        + math.exp(settings.least_log_odds) / -full_lexicon[1]
    )

    def compute_evidence(text, lexicon):
        scores = reference_segment_scores(text, lexicon)
        n_words = len(extract_words(text))
        e_values = [
            rate * n_words * math.exp(-decay * (score - threshold)) for score in scores
        ]
        return math.log1p(
            sum(
                -math.log(e_value)
                for e_value in e_values
                if e_value <= settings.significance
            )
        )

    def predict_probability(evidence):
        return 1 / (1 + math.exp(-intercept - slope * evidence))

    points, intercept, slope = (
        [
            (compute_evidence(text, out_of_fold_lexicons[fold_by_text[text]]), label)
            for text, label in examples
        ],
        0,
        0,
    )
    for _ in range(4000):
        errors = [(x, label - predict_probability(x)) for x, label in points]
        intercept += 0.01 * (sum(error for _, error in errors) - 0.5 * (intercept + 3))
        slope += 0.01 * (sum(x * error for x, error in errors) - 0.5 * (slope - 2))
    actual = collect_by_id(score_toxicity(documents, model))
    expected = [
        predict_probability(compute_evidence(text, full_lexicon))
        for text, _ in examples
    ]
    assert [actual[n].score for n in range(len(examples))] == pytest.approx(
        expected, abs=1e-4
    )
    assert len({round(score, 4) for score in expected}) > 5


def test_held_out_accuracy(spark, corpus_dir, corpus):
    true_labels = dict(corpus("SELECT doc_id, toxic FROM labels"))
    rows = [
        row
        for row in jobs.toxic_passages(spark, corpus_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        correct = [
            row.predicted == label for row in rows if true_labels[row.doc_id] == label
        ]
        assert sum(correct) >= min_recall * len(correct) > 0


def test_finds_all_passages_in_long_text_with_code_point_offsets(spark, model):
    passages = ["Grubwit—snarg", "SNARG, grubnose"]
    text = f"😀é {generate_text(1, 50_000)} “{passages[0]}” {generate_text(2, 50_000)} {passages[1]}"
    actual = collect_by_id(
        score_toxicity(
            create_documents_df(
                spark, [(0, "ü" * 9), (1, text), (2, generate_text(3, 100_000))]
            ),
            model,
        )
    )
    assert [
        text[passage.start : passage.end] for passage in actual[1].passages
    ] == passages
    assert actual[1].score > 0.9 and actual[2].score < 0.1


def test_unseen_word_is_scored_by_stem(spark, model):
    assert (
        score_toxicity(
            create_documents_df(spark, [(1, f"{generate_text(5, 30)} grubby grubs")]),
            model,
        )
        .first()
        .score
        > 0.5
    )


def test_handles_edge_case_rows(spark, model):
    rows = score_toxicity(create_documents_df(spark, EDGE_CASE_ROWS), model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 < row.score < 0.1 and not row.passages for row in rows
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_predicts_non_toxic_when_training_class_is_missing(spark, labels):
    documents = create_documents_df(spark, [(1, "snarg snarg")])
    model = fit_toxicity(
        documents.limit(len(labels)), small_table(spark, labels, LABELS_SCHEMA)
    )
    assert score_toxicity(documents, model).first().score < 0.5
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


def test_sample_is_bounded_and_deduplicated(spark):
    labels = small_table(spark, [(n, n % 2) for n in range(40)], LABELS_SCHEMA)
    documents = create_documents_df(spark, [(n % 40, f"text {n}") for n in range(120)])
    sample = to_sorted_tuples(sample_labelled_documents(documents, labels, "toxic", 10))
    assert len(sample) == 10 and sample == to_sorted_tuples(
        sample_labelled_documents(documents.repartition(5), labels, "toxic", 10)
    )
    duplicates = create_documents_df(spark, [(n, "same") for n in range(40)])
    assert to_sorted_tuples(
        sample_labelled_documents(duplicates, labels, "toxic", 99)
    ) == [("same", 1)]
