"""Bounded samples for fitting classifiers. Sampling is hash-based, so results do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorframe.functions.draws import uniform
from factorframe.llm.expressions import to_valid_utf8
from factorframe.plans.joins import lookup_join
from factorframe.plans.workspace import materialize


def sample_per_group(
    df: DataFrame, group_col: str, key_col: str, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows per group by key hash, adding each row's rank as ``place``.

    Keys must be unique within a group. Each group is first downsampled to about twice the sample size, so the window
    never has to sort a large group in full.
    """
    df = materialize(df)
    random_value = uniform(0, key_col)
    with_counts = lookup_join(df, materialize(df.groupBy(group_col).count()), group_col)
    downsampled = with_counts.filter(
        random_value * F.col("count") < 2 * sample_size + 100
    ).drop("count")
    ranked = downsampled.withColumn(
        "place",
        F.row_number().over(
            Window.partitionBy(group_col).orderBy(random_value, key_col)
        ),
    )
    return ranked.filter(F.col("place") <= sample_size)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Return ``(text, label)`` for at most ``sample_size`` labelled ids.

    Labels that are not 0 or 1, or that have no matching document, are ignored. Texts are deduplicated, and conflicting
    labels resolve to 1. If an id has several texts, the first in sort order is used.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).try_cast("int").alias("label")
    )
    valid_labels = (
        valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = sample_per_group(
        valid_labels.withColumn("all", F.lit(0)), "all", "doc_id", sample_size
    ).select("doc_id", "label")
    texts = documents.select("doc_id", to_valid_utf8("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return deduplicated.groupBy("text").agg(F.max("label").alias("label"))
