"""Backfill streaming jobs by replaying stored rows unchanged.

Each call appends only the rows added since the previous call to the stream source in ``folder``, so a restarted
job sees the files it has already processed, followed by the new data.
"""

from __future__ import annotations

import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe import filesystem
from factorframe.plans.workspace import CODEC
from factorframe.sources.inbox import deliver_new_rows

ROWS_PER_FILE = 4_000_000


def replay_in_order(
    events: DataFrame,
    event_id: str,
    sort_cols: Sequence[str],
    folder: str,
    n_batches: int,
) -> DataFrame:
    """Replay the events as a stream of about ``n_batches`` micro-batches over consecutive ``sort_cols`` ranges."""
    spark = events.sparkSession

    def write(df: DataFrame, path: str) -> None:
        # The input partition id is the last sort key, so that even a long run of duplicates can be split.
        with_partition_id = df.withColumn("_input", F.spark_partition_id())
        partitioned = with_partition_id.repartitionByRange(
            max(n_batches, df.count() // ROWS_PER_FILE), *sort_cols, "_input"
        )
        partitioned.drop("_input").write.parquet(path, compression=CODEC)

    source_path = deliver_new_rows(events, event_id, folder, write)
    part_files = filesystem.glob(spark, f"{source_path}/part-*")
    # The file source reads the oldest files first.
    for mtime_seconds, part_file in enumerate(
        part_files, int(time.time()) - len(part_files)
    ):
        filesystem.set_modification_time(spark, part_file, 1000 * mtime_seconds)
    files_per_batch = max(math.ceil(len(part_files) / n_batches), 1)
    return (
        spark.readStream.schema(events.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path)
    )


def restore_text_files(lines: DataFrame, folder: str) -> str:
    """Write archived lines back to text files. Return a glob matching one ``file_name=<name>`` partition per file.

    Files with more than ``ROWS_PER_FILE`` lines are split into parts, so that no task has to write a whole file.
    """

    def write(df: DataFrame, path: str) -> None:
        partitioned = df.repartition(
            "file_name", F.expr(f"line_id div {ROWS_PER_FILE}")
        )
        sorted_lines = partitioned.sortWithinPartitions("file_name", "line_id").select(
            "file_name", "line"
        )
        sorted_lines.write.partitionBy("file_name").text(path)

    return f"{deliver_new_rows(lines, 'line_id', folder, write)}/file_name=*"
