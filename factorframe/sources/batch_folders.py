"""Append-only Parquet tables partitioned by batch id.

Batch ``n`` is stored in ``<root>/batches/batch_id=<n>``, so ``spark.read.parquet("<root>/batches")`` returns all rows
ever appended. A retried batch uses Spark's ``_SUCCESS`` marker to detect which tables it has already written.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from factorframe import filesystem
from factorframe.plans.workspace import CODEC, small_table

# Batch id of a table's initial rows, which precede its first batch.
START = -1
COMPACTION_INTERVAL = 32

Transform = Callable[[DataFrame], DataFrame]


class BatchFolders:
    """A table with idempotent batch appends. Batch ids are consecutive from 0 and arrive in order from a single writer.

    Tables that their job reads back supply a ``merge_fn``, which merges rows by key and must accept its own output.
    Every ``fold_every`` batches, the table is compacted into a snapshot at ``<root>/totals/last_batch=<n>``. Reads scan
    only the latest snapshot and subsequent batches, so the owner may clean up all older directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        merge_fn: Transform | None = None,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        self._spark = spark
        self._batches = f"{root}/batches/batch_id="
        self._totals = f"{root}/totals/last_batch="
        self._empty = small_table(spark, [], schema)
        self._fold = merge_fn
        self._fold_every = fold_every

    def __contains__(self, batch_id: int) -> bool:
        return (
            self._is_written(f"{self._batches}{batch_id}")
            or max(batch_id, 0) <= self._last_folded()
        )

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch, unless this batch id is already committed."""
        if batch_id in self:
            return
        if batch_id > 0 and batch_id - 1 not in self:
            raise ValueError(
                f"{self._batches}{batch_id - 1} is missing, so batch {batch_id} cannot follow it"
            )
        if self._fold and batch_id > self._last_folded() + self._fold_every:
            self._write(self.read(), f"{self._totals}{batch_id - 1}")
        self._write(df, f"{self._batches}{batch_id}")

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Read the current contents. ``key_filter`` selects the keys of interest before their rows are merged."""
        df = key_filter(self.unfolded()) if key_filter else self.unfolded()
        return self._fold(df) if self._fold else df

    def batch(self, batch_id: int) -> DataFrame:
        """Read a batch that was just appended."""
        return self._spark.read.schema(self._empty.schema).parquet(
            filesystem.literal(f"{self._batches}{batch_id}")
        )

    def unfolded(self, before: int | None = None) -> DataFrame:
        """Read the rows stored in ``folders`` without merging them."""
        paths = list(map(filesystem.literal, self.folders(before)))
        return (
            self._spark.read.schema(self._empty.schema).parquet(*paths)
            if paths
            else self._empty
        )

    def folders(self, before: int | None = None) -> list[str]:
        """List the paths to read. ``before`` excludes the current batch, which an earlier attempt may have written."""
        last_compacted = self._last_folded()
        base_path = f"{self._batches if last_compacted == START else self._totals}{last_compacted}"
        batch_ids = (
            itertools.count(last_compacted + 1)
            if before is None
            else range(last_compacted + 1, before)
        )
        batch_paths = itertools.takewhile(
            self._is_written, (f"{self._batches}{batch_id}" for batch_id in batch_ids)
        )
        return [*filter(self._is_written, [base_path]), *batch_paths]

    def _last_folded(self) -> int:
        success_markers = filesystem.glob(
            self._spark, f"{filesystem.literal(self._totals)}*/_SUCCESS"
        )
        return max(
            (int(path.split("/")[-2].split("=")[1]) for path in success_markers),
            default=START,
        )

    def _is_written(self, path: str) -> bool:
        return filesystem.exists(self._spark, f"{path}/_SUCCESS")

    def _write(self, df: DataFrame, path: str) -> None:
        """Write ``df``, first moving any output of an interrupted attempt to ``<root>/unfinished`` for inspection."""
        if filesystem.exists(self._spark, path):
            root, _, name = path.rsplit("/", 2)
            filesystem.rename(
                self._spark, path, f"{root}/unfinished/{name}.{uuid.uuid4().hex}"
            )
        df.to(self._empty.schema).write.parquet(path, compression=CODEC)
        if not self._is_written(path):
            raise OSError(
                f"{path} has no _SUCCESS file; the output committer must be allowed to write one"
            )
