"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns. The two classifiers are trained on the labelled documents in ``sf_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.llm import jobs
from factorframe.llm.minhash import drop_near_duplicates
from factorframe.llm.pii import sanitize
from factorframe.llm.quality_votes import quality_score
from factorframe.llm.toxicity import toxicity
from factorframe.plans.workspace import (
    scratch_folder,
    scratch_scope,
    repartition_for_parsing,
    write_table,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher.

    Each row is scored independently on its full text, so duplicate rows get the same result. Null and empty texts
    are kept. All columns pass through unchanged regardless of name, and empty input produces empty output.
    """
    return repartition_for_parsing(docs).filter(
        toxicity("text", jobs.train_toxicity_model(spark, sf_dir)).score
        < jobs.TOXICITY_THRESHOLD
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score strictly below 0.3.

    Each row is scored independently on its full text, so duplicate rows get the same result. Null and empty texts
    are dropped. All columns pass through unchanged regardless of name, and empty input produces empty output.
    """
    return repartition_for_parsing(docs).filter(
        quality_score("text", jobs.train_quality_model(spark, sf_dir))
        >= jobs.QUALITY_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id from each near-duplicate group.

    Near-duplicates have at least 80% similarity over the 5-word shingles of their full text. Rows with a null id or no
    words are always kept. All columns pass through unchanged regardless of name, and empty input produces empty output.
    """
    return drop_near_duplicates(repartition_for_parsing(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, and recompute ``n_chars`` if present.

    All rows are kept, including duplicates, and null and empty texts are unchanged. The full text is scanned, and
    overlapping matches are replaced once. Other columns pass through regardless of name, and empty input produces
    empty output.
    """
    masked_df = sanitize(repartition_for_parsing(docs))
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else masked_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its tokens and its position in the packed sequences.

    Only texts longer than a sequence are split. A null or empty text yields a chunk containing only the end token.
    Duplicate rows are packed separately, and ties between chunks of equal length are broken by hash. Other columns are
    ignored regardless of name, and empty input produces empty output.
    The result contains everything ``packing.assemble_sequences`` needs to build one row per sequence.
    """
    return jobs.build_packed_pieces(repartition_for_parsing(docs))


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_low_quality),
    ("minhash_dedup", drop_copies),
    ("personal_data", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared scratch directory."""
    docs = jobs.read(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark)
    previous_stage_name = None
    for name, stage in PIPELINE_STAGES:
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir.path}/{name}")
        if previous_stage_name:
            scratch_dir.remove_part(previous_stage_name)
        previous_stage_name = name
    return docs
