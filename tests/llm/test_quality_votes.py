import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from factorframe.llm import jobs, quality_votes
from factorframe.llm.quality_votes import (
    KnnQualityModel,
    fit_knn_model,
    score_quality,
    compute_term_vectors,
    vote,
)
from factorframe.plans.workspace import small_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed: int, n_words: int = 80) -> str:
    return generate_text(seed, n_words).replace(" ", "### ")


@pytest.fixture(scope="module")
def electorate(spark):
    documents = create_documents_df(
        spark,
        [
            (n, generate_text(n) if n % 3 else generate_low_quality_text(n))
            for n in range(90)
        ]
        + EDGE_CASE_ROWS,
    )
    labels = [(n, int(n % 3 > 0)) for n in range(90)] + [
        (900, 1),
        (902, 0),
        (903, None),
        (None, 0),
    ]
    return fit_knn_model(documents, small_table(spark, labels, LABELS_SCHEMA))


def test_held_out_accuracy(spark, corpus_dir, corpus):
    true_labels = dict(corpus("SELECT doc_id, quality FROM labels"))
    rows = [
        row
        for row in jobs.quality_classifier(spark, corpus_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    for label, min_recall in ((1, 0.98), (0, 0.75)):
        correct = [
            row.predicted == label for row in rows if true_labels[row.doc_id] == label
        ]
        assert sum(correct) >= min_recall * len(correct) > 0


def test_blockwise_voting_matches_brute_force_knn(electorate, monkeypatch):
    monkeypatch.setattr(quality_votes, "SIMILARITIES_PER_BLOCK", 200)
    texts = pa.array(
        [
            f"{generate_text(n, 60 - n)} {generate_low_quality_text(n, n)}"
            for n in range(1, 50)
        ]
    )
    expected = []
    for latent in compute_term_vectors(texts) @ electorate.basis:
        similarities = electorate.vectors @ latent / np.linalg.norm(latent)
        nearest = np.argsort(-similarities)[: electorate.voters]
        expected.append(
            np.average(electorate.labels[nearest], weights=similarities[nearest])
        )
    assert vote(electorate, texts).to_pylist() == pytest.approx(expected)
    assert min(expected) == 0 and max(expected) == 1


def reference_term_weights(text: str) -> dict:
    def get_char_class(char):
        return next(
            (members for members in quality_votes.BYTE_CLASSES if char in members), ""
        )

    words = text.split()
    counts = Counter()
    seen_bigrams = set()
    for prev_word, word in zip([None, *words], words):
        normalized = word.strip(string.punctuation).lower()
        repeat_type = (
            "doubled"
            if word == prev_word
            else "echo" if (prev_word, word) in seen_bigrams else "fresh"
        )
        shape = (get_char_class(word[0]), get_char_class(word[-1]))
        bucket = xxhash.xxh3_64_intdigest(normalized.encode()) % 448
        counts.update(
            [
                ("shape", shape),
                ("length", min(len(normalized), 11)),
                ("repeat", repeat_type),
                ("word", bucket),
            ]
        )
        seen_bigrams.add((prev_word, word))
    return {
        term: (count / len(words)) ** 0.5 / (2 if term[0] == "word" else 1)
        for term, count in counts.items()
    }


def test_scores_match_reference_end_to_end(spark, electorate):
    texts = [
        f"{generate_text(n, 60 - n)} {generate_low_quality_text(n, n)} {'So so, (12) so, (12) (12)!' * (n % 2)}"
        for n in range(1, 50)
    ]
    term_weights = [
        reference_term_weights(text)
        for text in [
            generate_text(n) if n % 3 else generate_low_quality_text(n)
            for n in range(90)
        ]
        + texts
    ]
    terms = list(set().union(*term_weights))
    matrix = np.array(
        [[weights.get(term, 0) for term in terms] for weights in term_weights]
    )
    labels = np.arange(90) % 3 > 0
    latent = matrix @ np.linalg.svd(matrix[:90], full_matrices=False)[2][:32].T
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)
    similarities = latent[90:] @ latent[:90].T
    expected = [
        np.average(labels[nearest], weights=row[nearest])
        for row, nearest in zip(similarities, np.argsort(-similarities)[:, :9])
    ]
    actual = collect_by_id(
        score_quality(create_documents_df(spark, enumerate(texts)), electorate)
    )
    assert [actual[n].score for n in range(len(texts))] == pytest.approx(
        expected, abs=1e-8
    )
    assert any(0 < score < 1 for score in expected)


def test_vote_includes_all_tied_neighbours(electorate):
    tied_model = KnnQualityModel(
        electorate.basis,
        electorate.vectors[[0] * 4],
        np.array([1.0, 0, 0, 0]),
        voters=1,
    )
    assert vote(tied_model, pa.array([generate_text(1)])).to_pylist() == pytest.approx(
        [0.25]
    )


def test_handles_edge_case_rows_and_long_texts(spark, electorate):
    long_rows = [
        (1, generate_text(1, 200_000)),
        (2, f"{generate_text(2, 3_000)} {generate_low_quality_text(2, 100_000)}"),
    ]
    scored_df = score_quality(
        create_documents_df(spark, EDGE_CASE_ROWS + long_rows), electorate
    )
    actual = collect_by_id(scored_df)
    assert len(electorate.labels) == 90 and scored_df.count() == len(EDGE_CASE_ROWS) + 2
    assert [actual[n].score for n in (900, 901, 902, 1, 2)] == [0, 0, 0, 1, 0]


def test_handles_empty_tables(spark, electorate):
    empty_model = fit_knn_model(
        create_documents_df(spark, []), small_table(spark, [], LABELS_SCHEMA)
    )
    assert dict(
        score_quality(
            create_documents_df(spark, [(1, "a"), (2, "")]), empty_model
        ).collect()
    ) == {1: 0.5, 2: 0}
    assert score_quality(create_documents_df(spark, []), electorate).collect() == []
