"""Incremental, exactly-once ingestion of a growing table into an inbox directory."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe import filesystem
from factorframe.plans.concurrency import run_concurrently
from factorframe.plans.joins import lookup_join
from factorframe.plans.workspace import save_and_measure, scratch_scope
from factorframe.sources.versions import sequence_label


def deliver_new_rows(
    df: DataFrame,
    key_col: str,
    inbox_dir: str,
    write_fn: Callable[[DataFrame, str], None],
) -> str:
    """Write any rows whose ``key_col`` has not been ingested yet as a new increment, using ``write_fn(df, path)``.

    An increment's rows and keys are committed atomically. Returns a glob pattern matching all increments so far, whose
    paths sort by name in order of arrival.
    """
    spark = df.sparkSession
    committed_glob = f"{filesystem.literal(inbox_dir)}/arrived/*"
    committed_paths = filesystem.glob(spark, committed_glob)
    with scratch_scope():
        if committed_paths:
            existing_keys = spark.read.schema(df.select(key_col).schema).parquet(
                f"{committed_glob}/keys"
            )
            df, metrics = save_and_measure(
                lookup_join(df, existing_keys, key_col, "anti"), count=F.count("*")
            )
        if not committed_paths or metrics["count"]:
            staging_dir = f"{inbox_dir}/drafts/{uuid.uuid4().hex}"
            new_keys = df.select(key_col).distinct()
            run_concurrently(
                spark,
                lambda: write_fn(df, f"{staging_dir}/rows"),
                lambda: new_keys.write.parquet(f"{staging_dir}/keys"),
            )
            filesystem.rename(
                spark,
                staging_dir,
                f"{inbox_dir}/arrived/{sequence_label(len(committed_paths))}",
            )
    return f"{committed_glob}/rows"
