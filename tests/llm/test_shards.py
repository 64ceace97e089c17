import shutil
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from factorframe.llm import jobs
from factorframe.llm.__main__ import main
from factorframe.llm.shards import read_catalog, read_shards, write_shards
from factorframe.plans.workspace import small_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    collect_by_id,
    create_documents_df,
    generate_text,
)

ROWS = [
    (None, "no id"),
    (-5, generate_text(0, 100_000)),
    *((n, generate_text(n)) for n in range(40)),
]
ROWS += [row for row in EDGE_CASE_ROWS if row[0]]


def reference_token_records(rows, library_ids, end_id):
    offset = 0
    for doc_id, text in rows:
        token_ids = [*library_ids(text), end_id]
        yield doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes()
        offset += len(token_ids)


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory, tokenizer_path):
    path = tmp_path_factory.mktemp("shards") / "a corpus"
    write_shards(
        create_documents_df(spark, ROWS[::-1]),
        str(path),
        tokenizer_path,
        end_id=2,
        shard_bytes=4_000,
    )
    return path


def test_round_trip_returns_all_rows_with_ordered_offsets(spark, written, library_ids):
    assert to_sorted_tuples(read_shards(spark, str(written))) == to_sorted_tuples(
        reference_token_records(ROWS, library_ids, 2)
    )


def test_standard_zstd_reader_returns_raw_token_ids(written, library_ids):
    files = sorted(written.glob("*.zst"))
    compressed = b"".join(file.read_bytes() for file in files)
    reader = zstandard.ZstdDecompressor().stream_reader(
        compressed, read_across_frames=True
    )
    assert len(files) > 3
    assert np.frombuffer(reader.read(), "<u2").tolist() == [
        token_id for _, text in ROWS for token_id in (*library_ids(text), 2)
    ]


def test_reads_only_requested_frames_and_detects_corruption(
    spark, written, tmp_path, library_ids
):
    path = str(shutil.copytree(written, tmp_path / "copy"))
    entry = collect_by_id(read_catalog(spark, path))[7]
    shard = tmp_path / "copy" / entry.file
    # Simulate a corrupted frame and an orphan file left by a failed task.
    content = bytearray(shard.read_bytes())
    content[entry.position + entry.n_bytes // 2] ^= 1
    shard.write_bytes(content)
    (tmp_path / "copy" / "tokens-000000-0000-stray.zst").write_bytes(content[:99])

    requested_ids = small_table(
        spark, [(6,), (8,), (8,), (77,), (None,)], "doc_id bigint"
    )
    expected = [
        row for row in reference_token_records(ROWS, library_ids, 2) if row[0] in (6, 8)
    ]
    assert to_sorted_tuples(read_shards(spark, path, requested_ids)) == expected
    with pytest.raises(PythonException, match="document 7 .* is damaged"):
        read_shards(spark, path).collect()
    shard.write_bytes(content[:-3])
    with pytest.raises(PythonException, match="does not end in a seek table"):
        read_catalog(spark, path).collect()


def test_32_bit_token_ids_round_trip_across_tasks(
    spark, large_table_plans, tmp_path, tokenizer_path, library_ids
):
    write_shards(
        create_documents_df(spark, ROWS[2:]),
        str(tmp_path),
        tokenizer_path,
        end_id=70_000,
    )
    assert to_sorted_tuples(read_shards(spark, str(tmp_path))) == to_sorted_tuples(
        reference_token_records(ROWS[2:], library_ids, 70_000)
    )


def test_empty_corpus_is_readable_and_not_overwritten(spark, tmp_path, tokenizer_path):
    write_shards(
        create_documents_df(spark, []), str(tmp_path), tokenizer_path, end_id=2
    )
    assert read_shards(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(
            create_documents_df(spark, ROWS), str(tmp_path), tokenizer_path, end_id=2
        )


def test_job_matches_reference_tokenizer(spark, corpus_dir, texts, library_ids):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in reference_token_records(texts.items(), library_ids, 2)
    ]
    assert to_sorted_tuples(jobs.token_shards(spark, corpus_dir)) == to_sorted_tuples(
        expected
    )


def test_cli_writes_shards_and_report(spark, tmp_path):
    create_documents_df(spark, EDGE_CASE_ROWS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["token_shards", str(tmp_path), f"{tmp_path}/out"])
    report = spark.read.parquet(f"{tmp_path}/out/result").drop("ids_crc32")
    assert (
        to_sorted_tuples(report)
        == to_sorted_tuples(read_shards(spark, f"{tmp_path}/out/tokens").drop("tokens"))
        != []
    )
