"""Read text files in parallel while preserving the position of each record.

Position is significant in these files: it defines the processing order of a rating and the id of a vector.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from factorframe.plans.joins import lookup_join, with_size_stats
from factorframe.plans.workspace import materialize

BYTE_ORDER_MARK = "\ufeff"
COMPRESSED_FILE = r"\.(gz|gzip|bz2|deflate|snappy|lz4|zst|zstd)$"


def scan_text(
    reader: DataFrameReader | DataStreamReader, path: str, separator: str = "\n"
) -> DataFrame:
    """Read the records of a text file, directory or glob pattern, with their source file and split metadata.

    The separator is explicit because Spark would otherwise also end a line at a lone carriage return.
    """
    return reader.text(path, lineSep=separator).selectExpr(
        "_metadata.file_path AS source",
        "_metadata.file_size AS source_bytes",
        "_metadata.file_block_start AS split_start",
        "value AS text",
    )


def number_records(scan: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Number the records of ``scan_text`` from 0 within each ``group_cols`` group, across files in name order.

    Returns ``(*group_cols, source, record_no, text, ends_source)``. Records are counted within their split, and
    only one summary row per split is sorted, so the records themselves need no shuffle.
    """
    records = materialize(scan.withColumn("seen", F.monotonically_increasing_id()))
    split_keys = [*group_cols, "source", "split_start"]
    splits = records.groupBy(*split_keys, "source_bytes").agg(
        F.count("*").alias("n_records"),
        F.min("seen").alias("first_seen"),
        F.sum(F.octet_length("text") + 1).alias("n_bytes"),
    )
    offset_window = Window.partitionBy(*group_cols).orderBy("source", "split_start")
    splits = splits.withColumn(
        "first_no", F.sum("n_records").over(offset_window) - F.col("n_records")
    )
    source_window = Window.partitionBy(*group_cols, "source")
    # The line reader silently drops a byte-order mark (BOM). Detect it as a three-byte difference from the file
    # size (two if the last record has no separator) and restore it so that the text matches the original file.
    bom_stripped = (F.col("source_bytes") - F.sum("n_bytes").over(source_window)).isin(
        2, 3
    )
    offsets = splits.select(
        *split_keys,
        "first_seen",
        "first_no",
        F.max(F.expr("first_no + n_records - 1")).over(source_window).alias("last_no"),
        (
            bom_stripped
            & ~F.col("source").rlike(COMPRESSED_FILE)
            & (F.col("split_start") == 0)
        ).alias("lost_mark"),
    )
    text_with_bom = F.when(
        F.expr("lost_mark AND seen = first_seen"),
        F.concat(F.lit(BYTE_ORDER_MARK), "text"),
    )
    record_no = F.expr("first_no + seen - first_seen")
    return lookup_join(records, with_size_stats(offsets), split_keys).select(
        *group_cols,
        "source",
        record_no.alias("record_no"),
        text_with_bom.otherwise(F.col("text")).alias("text"),
        (record_no == F.col("last_no")).alias("ends_source"),
    )
