import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorframe.llm import crowds, embeddings, jobs, jobs_sql
from factorframe.llm.embeddings import LshScheme, codes, find_near_duplicate_vectors
from factorframe.plans.arrays import to_matrix, to_vectors
from factorframe.plans.workspace import small_table
from tests.llm.support import (
    to_sorted_tuples,
    find_connected_components,
    add_conflicting_columns,
)
from tests.support.frames import inject_failure_at_call

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def test_links_near_threshold_match_brute_force(spark, large_table_plans):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((30, 24))
    vectors = centroids[np.minimum(rng.integers(0, 45, 400), 29)] + rng.normal(
        0, 0.28, (400, 24)
    )
    dense_cluster = centroids[29] + rng.normal(0, 0.12, (300, 24))
    vectors = np.vstack(
        [
            vectors,
            dense_cluster,
            vectors[[0] * 200],
            dense_cluster[[0] * 9],
            3 * vectors[:5],
        ]
    )
    labels = rng.integers(0, 2, len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    root_by_id = find_connected_components(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )

    vectors_df = small_table(
        spark, zip(root_by_id, vectors.tolist(), labels.tolist()), SCHEMA
    )
    result_df = find_near_duplicate_vectors(
        add_conflicting_columns(vectors_df), 0.93, block_size=30
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (n, int(adjacency[n].sum()) - 1, root_by_id[n], root_by_id[n] == n)
        for n in root_by_id
    )


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [1 + rng.normal(0, 0.02, (6_000, 32)), rng.standard_normal((200, 32))]
    )
    compare_calls = inject_failure_at_call(monkeypatch, embeddings, "compare_tiles", 0)
    vectors_df = small_table(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())], SCHEMA
    )
    result_df = find_near_duplicate_vectors(vectors_df, 0.93, block_size=100)
    assert to_sorted_tuples(result_df.groupBy("n_links", "kept").count()) == [
        (0, True, 200),
        (5999, False, 5999),
        (5999, True, 1),
    ]
    assert sum(call[0].count() for call in compare_calls) < 1.5 * len(
        vectors
    ) * LshScheme(0.93, 1e-5).tables(4)


def test_only_candidate_vectors_are_shuffled_to_buckets(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((2_000, 64))
    vectors = np.vstack([vectors, vectors[:50] + rng.normal(0, 0.05, (50, 64))])
    compare_calls = inject_failure_at_call(monkeypatch, embeddings, "compare_tiles", 0)
    vectors_df = small_table(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())], SCHEMA
    )
    duplicates_df = find_near_duplicate_vectors(vectors_df, 0.93).filter("NOT kept")
    assert to_sorted_tuples(duplicates_df) == to_sorted_tuples(
        (2_000 + n, 1, n, False) for n in range(50)
    )
    prefilter_df, candidates_df = (call[0] for call in compare_calls)
    assert "vector" not in prefilter_df.columns and 100 <= candidates_df.count() < 300


def check_moderately_similar_vectors(spark, count: int, **options) -> None:
    """Check link counts for vectors with cosine similarity near 0.7, except for 40 pairs around the threshold."""
    rng = np.random.default_rng(5)
    vectors = 1 + rng.normal(0, 0.65, (count, 64))
    vectors[:40] = vectors[40:80] + rng.normal(0, 0.45, (40, 64))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_links = np.concatenate(
        [
            (batch @ unit_vectors.T >= 0.93).sum(axis=1) - 1
            for batch in np.array_split(unit_vectors, 32)
        ]
    )
    vectors_df = small_table(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())], SCHEMA
    )
    result_df = find_near_duplicate_vectors(vectors_df, 0.93, **options).select(
        "vec_id", "n_links"
    )
    assert (
        to_sorted_tuples(result_df) == to_sorted_tuples(enumerate(n_links.tolist()))
        and n_links.any()
    )


def test_moderately_similar_vectors_scale_subquadratically(spark, monkeypatch):
    compare_calls = inject_failure_at_call(monkeypatch, embeddings, "compare_tiles", 0)
    for count in (4_000, 16_000):
        check_moderately_similar_vectors(spark, count)
    n_codes_small, _, n_codes_large, n_vectors_large = row_counts = [
        call[0].count() for call in compare_calls
    ]
    assert (
        n_codes_large < 8 * n_codes_small and n_vectors_large < count / 10
    ), row_counts


def test_oversized_buckets_are_rehashed_without_double_counting_links(
    spark, monkeypatch
):
    rehash_calls = inject_failure_at_call(monkeypatch, crowds, "with_buckets", 0)
    check_moderately_similar_vectors(spark, 1_200, block_size=8)
    assert (
        rehash_calls[0][0].filter(f"length > {embeddings.FEWEST_HASHES}").count()
        == 1_200
    )


def generate_pairs_with_cosine(
    cosine: float, count: int, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(dim).standard_normal((count, dim, 2))
    )[0].transpose(2, 0, 1)
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize(
    ("length", "told_apart"), [(2, 0.85), (64, 0.9), (256, 0.85), (1024, 0.7)]
)
def test_code_prefilter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs(
    length, told_apart
):
    def compute_code_distances(cosine):
        left, right = (
            to_matrix(codes(to_vectors(side)), width)
            for side in generate_pairs_with_cosine(cosine, 3000, length)
        )
        return np.sqrt(((left.astype(float) - right) ** 2).mean(axis=1))

    width = min(length, embeddings.CODE_BYTES)
    assert (
        compute_code_distances(0.93).max()
        <= LshScheme(0.93, 1e-5).code_gap(width)
        < compute_code_distances(told_apart).min()
    )


@pytest.mark.parametrize("population", [100, 10**8])
def test_lsh_maintains_recall_and_limits_collisions_at_scale(spark, population):
    def find_collisions(cosine):
        left_keys, right_keys = (
            lsh.keys(to_vectors(side), n_hashes)
            for side in generate_pairs_with_cosine(cosine, 1000, 64)
        )
        return left_keys == right_keys

    lsh = LshScheme(0.93, 0.01)
    (n_hashes,) = spark.range(1).select(lsh.first_hashes(F.lit(population))).first()
    assert find_collisions(0.93).any(axis=1).mean() >= 0.97
    assert find_collisions(0).mean() * population < 5_000


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    unlinked_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    unlinked_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    linked_rows = [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (32, [1.0, 1.0], 1),
        (32, [1.0, 1.0], 1),
    ]
    expected = [(n, 0, n, True) for n, _, _ in unlinked_rows] + [
        (n, 2, 30, n == 30) for n, _, _ in linked_rows
    ]
    assert to_sorted_tuples(
        find_near_duplicate_vectors(
            small_table(spark, unlinked_rows + linked_rows, SCHEMA), 0.93
        )
    ) == to_sorted_tuples(expected)


def test_empty_table(spark):
    assert (
        find_near_duplicate_vectors(small_table(spark, [], SCHEMA), 0.93).collect()
        == []
    )


def test_job_matches_sql_reference(spark, corpus_dir, corpus):
    assert to_sorted_tuples(
        jobs.embedding_dedup(spark, corpus_dir)
    ) == to_sorted_tuples(corpus(jobs_sql.EMBEDDING_DEDUP))
