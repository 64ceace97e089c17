import zlib

import numpy as np
import pytest

import corpus_pipeline
from factorframe.llm import jobs, packing
from factorframe.plans.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    collect_by_id,
    create_documents_df,
    generate_text,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def run_stages(spark, df, corpus_dir):
    results = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        results[name] = df = materialize(stage(spark, df, corpus_dir))
    return results


@pytest.fixture(scope="module")
def clean_texts(corpus):
    rows = corpus("""SELECT DISTINCT text FROM documents JOIN labels USING (doc_id)
        WHERE quality = 1 AND toxic = 0 AND lang = 'en' AND n_chars > 2000 AND NOT regexp_matches(text, '[0-9@]')
        ORDER BY md5(text)""")
    return [text for (text,) in rows]


def test_each_stage_handles_its_target_case(
    spark, corpus_dir, clean_texts, library_ids
):
    a, b, c, d = clean_texts[:4]
    # The toxic words, low-quality text and email address are synthetic.
    rows = [
        (1, a),
        (2, f"{b} idiot moron"),
        (3, c.replace(" ", "### ")),
        (4, f"{a} too"),
        (5, f"{d} jo@example.org"),
    ]
    documents_df = create_documents_df(spark, [*rows, (1, a), (6, None)])
    *stage_dfs, packed_df = run_stages(spark, documents_df, corpus_dir).values()
    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs)
    ids_by_stage = [sorted(row.doc_id for row in df.collect()) for df in stage_dfs]
    assert ids_by_stage == [[1, 1, 3, 4, 5, 6], [1, 1, 4, 5], [1, 5], [1, 5]]
    expected_texts = {1: a, 5: f"{d} [EMAIL]"}
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(stage_dfs[-1]).items()
    } == expected_texts
    n_tokens = {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in expected_texts.items()
    }
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == n_tokens


@pytest.mark.parametrize(
    "name, n_rows", list(zip(dict(corpus_pipeline.PIPELINE_STAGES), [7, 3, 6, 7, 7]))
)
def test_each_stage_handles_edge_case_rows_and_empty_tables(
    spark, corpus_dir, clean_texts, name, n_rows
):
    clean_text = clean_texts[0]
    rows = [
        *EDGE_CASE_ROWS[:3],
        (None, clean_text),
        (903, clean_text),
        (903, clean_text),
        (None, None),
    ]
    stage = dict(corpus_pipeline.PIPELINE_STAGES)[name]
    assert (
        len(stage(spark, create_documents_df(spark, rows), corpus_dir).collect())
        == n_rows
    )
    assert stage(spark, create_documents_df(spark, []), corpus_dir).collect() == []


def test_long_text_is_not_truncated(spark, corpus_dir, clean_texts, library_ids):
    text = "\n".join(clean_texts)
    *_, sanitized_df, packed_df = run_stages(
        spark, create_documents_df(spark, [(1, text)]), corpus_dir
    ).values()
    assert sanitized_df.first().text == text and len(text) > 200_000
    assert sum(row.length for row in packed_df.collect()) == len(library_ids(text)) + 1


def test_packed_chunks_contain_expected_tokens(
    spark, corpus_dir, library_ids, large_table_plans
):
    rows = [
        *EDGE_CASE_ROWS,
        (None, "no id"),
        (None, "nor this"),
        (903, "other"),
        (1, generate_text(1, 3000)),
    ]
    documents_df = create_documents_df(spark, rows)
    capacity = jobs.SEQUENCE_TOKENS
    expected = []
    for doc_id, text in rows:
        ids = [*library_ids(text), jobs.SEQUENCE_EOS_ID]
        expected += [
            (doc_id, start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        ]
    packed_df = corpus_pipeline.pack_sequences(spark, documents_df, corpus_dir)
    actual = [
        (row.doc_id, row.start, np.frombuffer(row.tokens, "<u4").tolist())
        for row in packed_df.collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert to_sorted_tuples(packed_df.drop("tokens")) == to_sorted_tuples(
        jobs.build_packing_plan(documents_df.repartition(3))
    )


def test_sequences_can_be_assembled_from_pipeline_output_alone(spark, corpus_dir):
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    chunks = packed_df.collect()
    sequences = collect_by_id(packing.assemble_sequences(packed_df))
    assert (
        sum(len(row.tokens) for row in sequences.values())
        == 4 * sum(chunk.length for chunk in chunks)
        > 0
    )
    for chunk in chunks:
        tokens = sequences[chunk.sequence_id].tokens[
            4 * chunk.offset : 4 * (chunk.offset + chunk.length)
        ]
        assert zlib.crc32(tokens) == chunk.ids_crc32


def test_run_packs_only_clean_documents(spark, corpus_dir, corpus):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
    }
    deduplicated_ids = {
        row.doc_id
        for row in jobs.minhash_dedup(spark, corpus_dir).filter("kept").collect()
    }
    for is_clean, min_recall in ((True, 0.97), (False, 0.85)):
        labelled_rows = corpus(
            f"SELECT doc_id FROM labels WHERE (quality = 1 AND toxic = 0) = {is_clean}"
        )
        is_correct = [
            (doc_id in packed_ids) == is_clean
            for (doc_id,) in labelled_rows
            if doc_id in deduplicated_ids
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)
