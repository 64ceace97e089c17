"""Predefined corpus jobs. Each applies one operator to a full table in a data directory and returns per-row results.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding, label). Classifiers are trained on a deterministic split of the labels, with the
rest held out for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.llm import bpe, language, packing, pii, quality_votes, shards, toxicity
from factorframe.llm.embeddings import find_near_duplicate_vectors
from factorframe.llm.manifest import write_manifest
from factorframe.llm.minhash import SimilaritySettings, find_near_duplicates
from factorframe.llm.periodic_runs import collapse_runs
from factorframe.llm.quality_rules import check_quality
from factorframe.llm.token_counts import count_tokens
from factorframe.llm.tokenizing import resolve_tokenizer_path
from factorframe.plans.workspace import scratch_folder, repartition_for_parsing
from factorframe.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
NEAR_DUPLICATE_SIMILARITY = SimilaritySettings(shingle_words=3, percent=85)
MIN_COSINE_SIMILARITY = 0.93
SHARD_EOS_ID = 2
SEQUENCE_EOS_ID = 0
SEQUENCE_TOKENS = 2048


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(read(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )


def _is_in_fold(num_folds: int, fold: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def _with_predictions(
    scored: DataFrame, threshold: float, *extra_columns: Column
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _is_in_fold(5, 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_columns,
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the 20% holdout set."""
    labels = read(spark, data_dir, "labels").filter(~_is_in_fold(5, 0))
    return toxicity.fit_toxicity(read(spark, data_dir, "documents"), labels)


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> quality_votes.KnnQualityModel:
    """Train the quality model on the labelled documents, excluding the 20% holdout set."""
    labels = read(spark, data_dir, "labels").filter(~_is_in_fold(5, 0))
    return quality_votes.fit_knn_model(read(spark, data_dir, "documents"), labels)


def _build_pieces_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None
) -> DataFrame:
    pieces = packing.split_into_pieces(
        documents,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        SEQUENCE_EOS_ID,
        SEQUENCE_TOKENS,
    )
    return pieces.withColumn("ids_crc32", F.crc32("tokens"))


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return every document piece with its token id checksum and its position in a packed sequence."""
    return packing.pack(
        _build_pieces_with_checksums(documents, tokenizer_dir).drop("tokens"),
        SEQUENCE_TOKENS,
    )


def build_packed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``build_packing_plan`` output plus each piece's ``tokens``, for ``packing.assemble_sequences``."""
    return packing.pack_with_tokens(
        _build_pieces_with_checksums(documents, tokenizer_dir), SEQUENCE_TOKENS
    )


def build_audit_report(
    reference_docs: DataFrame, docs_to_verify: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Write a manifest for ``reference_docs`` and verify each document in ``docs_to_verify`` against it.

    Without ``out_dir``, the manifest is written to a scratch directory that is removed when the application exits.
    """
    manifest = write_manifest(
        reference_docs,
        f"{out_dir or scratch_folder(reference_docs.sparkSession).path}/manifest",
    )
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step["before"], step["after"])), ""
    )
    return manifest.verify(docs_to_verify).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def build_periodic_runs_report(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of all runs and of the collapsed text."""
    run_lines_expr = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n')"
    return collapse_runs(documents).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length div longest.period AS exponent_milli",
        f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using compression dictionaries fitted on two thirds of the documents."""
    dictionaries = language.fit_dictionaries(
        read(spark, data_dir, "documents").filter(~_is_in_fold(3, 1))
    )
    predictions = language.identify_languages(
        _load_texts(spark, data_dir), dictionaries
    )
    return predictions.select(
        "doc_id", _is_in_fold(3, 1).alias("held_out"), *predictions.columns[1:]
    )


def toxic_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, and list its significant passages as ``start:end``."""
    scored = toxicity.score_toxicity(
        _load_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    spans = F.transform(
        "passages", lambda passage: F.concat_ws(":", passage["start"], passage["end"])
    )
    return _with_predictions(
        scored, TOXICITY_THRESHOLD, F.array_join(spans, ",").alias("passages")
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as seekable token shards, then read them back to report each document's offset and checksum.

    Without ``out_dir``, the shards are written to a scratch directory that is removed when the application exits.
    """
    path = f"{out_dir or scratch_folder(spark).path}/tokens"
    documents = read(spark, data_dir, "documents")
    shards.write_shards(
        documents,
        path,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        SHARD_EOS_ID,
    )
    return shards.read_shards(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingle sets are at least 85% similar, and keep the first in each cluster."""
    return find_near_duplicates(_load_texts(spark, data_dir), NEAR_DUPLICATE_SIMILARITY)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of both results."""
    return bpe.round_trip(
        _load_texts(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against the quality rules."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return check_quality(_load_texts(spark, data_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII entities, and list them and the terms that reveal them as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    entity_names = [entity_type.name for entity_type in pii.ENTITY_TYPES]
    return pii.find_personal_data(_load_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in entity_names
        ),
        F.sha2(format_spans(filter_spans(*entity_names)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, splitting only documents that exceed that length."""
    return build_packing_plan(_load_texts(spark, data_dir), tokenizer_dir)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by k-nearest-neighbour voting over the labelled documents."""
    scored = quality_votes.score_quality(
        _load_texts(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return _with_predictions(scored, QUALITY_THRESHOLD)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label by cosine similarity, and keep the first in each cluster."""
    return find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), MIN_COSINE_SIMILARITY
    )


def merkle_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the Merkle manifest of the corpus, then read it back and verify every document against it."""
    documents = read(spark, data_dir, "documents")
    return build_audit_report(documents, documents, out_dir)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, and flag documents over the 4,096-token context length."""
    return count_tokens(
        _load_texts(spark, data_dir),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
        CONTEXT_TOKENS,
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutively repeated text that span at least twelve words in each document."""
    return build_periodic_runs_report(_load_texts(spark, data_dir))
