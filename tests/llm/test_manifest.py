"""Tests for Merkle manifests. All rows and row changes are synthetic."""

import pytest
from pyspark.sql import functions as F

from factorframe.llm import jobs
from factorframe.llm.manifest import Manifest, compute_root_from_proof, write_manifest
from factorframe.plans.workspace import small_table
from tests.llm import plain
from tests.llm.support import EDGE_CASE_ROWS, to_sorted_tuples, add_conflicting_columns

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
# Sizes just below and above a full tree level. The last two names sort differently in UTF-8 and in UTF-16.
SOURCE_SIZES = {None: 2, "": 1, "Z": 3, "a": 4, "hot": 28, "\uffff": 9, "😀": 10}
ROWS = [
    *(
        (1000 * source_index - 7 * n, source, "aa", n, f"é {n}")
        for source_index, source in enumerate(SOURCE_SIZES, 1)
        for n in range(SOURCE_SIZES[source])
    ),
    *((doc_id, "odd", None, None, text) for doc_id, text in EDGE_CASE_ROWS),
    *[(903, "odd", None, None, "again")] * 7,
    (-5, "odd", "-", -1, "long " * 500_000),
    (None, None, None, None, None),
]


def create_corpus_df(spark, rows):
    return add_conflicting_columns(small_table(spark, rows, SCHEMA))


def collect_manifest_rows(df):
    return to_sorted_tuples(
        (*row[:4], row.proof and list(map(tuple, row.proof)), *row[5:])
        for row in df.collect()
    )


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "manifest")
    write_manifest(create_corpus_df(spark, ROWS), path, fanout=3)
    return Manifest(spark, path)


def test_proofs_match_reference_tree_and_reproduce_root(manifest):
    expected = plain.build_manifest(ROWS, fanout=3)
    proofs_df = manifest.proofs().withColumn(
        "holds", compute_root_from_proof("leaf", "proof") == F.col("root")
    )
    assert collect_manifest_rows(proofs_df) == to_sorted_tuples(
        (row[0], *rest, True) for row, *rest in expected
    )
    source_subroots = [(row[1], subroot) for row, _, subroot, _, _ in expected]
    assert to_sorted_tuples(manifest.subroots()) == to_sorted_tuples(
        {(pair[0], source_subroots.count(pair), pair[1]) for pair in source_subroots}
    )


def test_detects_changed_unknown_and_missing_rows(spark, manifest, large_table_plans):
    changes = {
        1000: (1000, "moved", "aa", 0, "é 0"),
        900: (900, "odd", None, None, ""),
        2000: None,
    }
    unknown_rows = [(77, "hot", "aa", 0, "new"), (None, "odd", None, None, "other")]
    current_rows = [
        row
        for original_row in ROWS
        if (row := changes.get(original_row[0], original_row))
    ] + unknown_rows
    expected = [
        (
            row[0],
            leaf,
            subroot,
            root,
            proof,
            plain.compute_merkle_root(plain.leaf_of(current_row), proof),
            current_row == row,
        )
        for row, leaf, subroot, root, proof in plain.build_manifest(ROWS, fanout=3)
        if (current_row := changes.get(row[0], row))
    ]
    expected += [
        (row[0], None, None, manifest.root, None, None, False) for row in unknown_rows
    ]
    assert collect_manifest_rows(
        manifest.verify(create_corpus_df(spark, current_rows))
    ) == to_sorted_tuples(expected)
    assert to_sorted_tuples(
        manifest.missing(create_corpus_df(spark, current_rows)).select("doc_id")
    ) == to_sorted_tuples(zip(changes))


def test_diff_reports_added_removed_and_changed_ids(spark, manifest, tmp_path, request):
    changes = {
        1000: (1000, "moved", "aa", 0, "é 0"),
        900: (900, "odd", None, None, ""),
        2000: None,
    }
    rows = [
        row
        for original_row in ROWS
        if (row := changes.get(original_row[0], original_row))
    ]
    rows += [
        (77, "hot", "aa", 0, "new"),
        (None, "odd", None, None, "other"),
        (903, "odd", None, None, "again"),
    ]
    new_manifest = write_manifest(create_corpus_df(spark, rows), str(tmp_path))
    request.getfixturevalue("large_table_plans")
    changed = [("odd", doc_id, "changed") for doc_id in (900, 903, None)]
    added_or_removed = [
        (None, 1000, "removed"),
        ("moved", 1000, "added"),
        ("", 2000, "removed"),
        ("hot", 77, "added"),
    ]
    assert to_sorted_tuples(new_manifest.changes_since(manifest)) == to_sorted_tuples(
        changed + added_or_removed
    )
    assert manifest.changes_since(manifest).isEmpty()


def test_diff_accepts_empty_manifest_and_rejects_mismatched_fields(
    spark, manifest, tmp_path
):
    empty_manifest = write_manifest(
        create_corpus_df(spark, []), str(tmp_path / "empty")
    )
    assert to_sorted_tuples(manifest.changes_since(empty_manifest)) == to_sorted_tuples(
        {(row[1], row[0], "added") for row in ROWS}
    )
    with pytest.raises(ValueError, match="different fields"):
        manifest.changes_since(
            write_manifest(
                create_corpus_df(spark, []), str(tmp_path / "texts"), ["text"]
            )
        )


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_table(spark, tmp_path):
    single_row_df = create_corpus_df(spark, ROWS[:1])
    leaf = plain.leaf_of(ROWS[0])
    assert to_sorted_tuples(jobs.build_audit_report(single_row_df, single_row_df)) == [
        (1000, leaf, leaf, leaf, plain.sha256(), leaf, True)
    ]
    empty_manifest = write_manifest(create_corpus_df(spark, []), str(tmp_path))
    assert empty_manifest.root is None and to_sorted_tuples(
        empty_manifest.verify(single_row_df)
    ) == [(1000, *[None] * 5, False)]


def test_job_matches_reference_tree(spark, corpus_dir, corpus, large_table_plans):
    expected = plain.run_audit(
        corpus("SELECT doc_id, source, lang, n_chars, text FROM documents")
    )
    assert to_sorted_tuples(
        jobs.merkle_manifest(spark, corpus_dir)
    ) == to_sorted_tuples(expected)
