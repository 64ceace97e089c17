"""Fixtures for the sample corpus and the tokenizer."""

import os

import duckdb
import pytest
from tokenizers import Tokenizer

from factorframe.llm import jobs
from factorframe.llm.tokenizing import resolve_tokenizer_path
from factorframe.sources.tables import table_path


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    """Directory of the smallest sample dataset with enough labels to evaluate a classifier."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    conn = duckdb.connect()
    for name in ("documents", "labels", "embeddings"):
        conn.read_parquet(table_path(corpus_dir, name)).create_view(name)
    return lambda sql: conn.sql(sql).fetchall()


@pytest.fixture(scope="session")
def texts(corpus):
    return dict(
        corpus("SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id")
    )


@pytest.fixture(scope="session")
def tokenizer_dir():
    """Directory of tokenizer files. Skips dependent tests if it is not configured."""
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def tokenizer_path(tokenizer_dir):
    return resolve_tokenizer_path(jobs.TOKENIZER_FILE, tokenizer_dir)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
