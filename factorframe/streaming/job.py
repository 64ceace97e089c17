"""Base class and event deduplication for streaming jobs.

Spark may replay a micro-batch after a restart. Every job therefore writes to ``BatchFolders``, whose writes are
idempotent per batch, and computes a batch's rows only from that batch and earlier ones.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factorframe.plans.concurrency import map_concurrently
from factorframe.plans.workspace import materialize, scratch_scope
from factorframe.sources.batch_folders import (
    COMPACTION_INTERVAL,
    BatchFolders,
    Transform,
)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one directory. Reuse the directory to resume it.

    Attributes:
        fold_every: the number of batches between compactions. Higher values make writes cheaper and reads slower.
    """

    fold_every = COMPACTION_INTERVAL

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(
        self, name: str, schema: str, merge_fn: Transform | None = None
    ) -> BatchFolders:
        """Declare one of the job's tables."""
        return BatchFolders(
            self.spark, f"{self.folder}/{name}", schema, merge_fn, self.fold_every
        )

    def log(self, name: str, schema: str, *sort_cols: str) -> BatchFolders:
        """Declare an append-only table. Compaction sorts it to enable data skipping in range queries."""
        return self.table(name, schema, lambda df: df.orderBy(*sort_cols))

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent for a given ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, events: DataFrame, **trigger) -> StreamingQuery:
        """Start consuming a stream. Keyword arguments are passed to ``DataStreamWriter.trigger``."""

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.process(batch, batch_id)

        writer = events.writeStream.foreachBatch(on_batch).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, events: DataFrame) -> DataFrame:
        """Process all available events, stop, and return the result."""
        self.start(events, availableNow=True).awaitTermination()
        return self.result()

    def commit(self, batch_id: int, outputs: Mapping[BatchFolders, DataFrame]) -> None:
        """Write one batch to several tables concurrently."""
        map_concurrently(
            self.spark, lambda table: table.add(batch_id, outputs[table]), outputs
        )


class EventDeduplicator:
    """Drops redelivered events, no matter how late the duplicates arrive.

    No watermark can bound that delay, so a streaming ``dropDuplicates`` would accumulate unbounded executor state
    and shuffle every duplicate of an event to one task. Processed ids are stored in a table instead. Duplicates
    share a timestamp, so each lookup only needs to scan the batch's time range.
    """

    def __init__(self, job: StreamJob, event_id: str, timestamp: str):
        self._event_id = event_id
        self._micros = F.unix_micros(timestamp)
        self._ledger = job.log("delivered", "event_id bigint, micros bigint", "micros")

    def of(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return one row per event not seen in an earlier batch, and record the new ids."""
        new_events = batch.dropDuplicates([self._event_id])
        if batch_id > 0:
            min_micros, max_micros = batch.agg(
                F.min(self._micros), F.max(self._micros)
            ).first()
            seen_ids = self._ledger.unfolded(before=batch_id).filter(
                F.col("micros").between(min_micros, max_micros)
            )
            new_events = new_events.join(
                seen_ids.toDF(self._event_id, "micros"), self._event_id, "anti"
            )
        new_events = materialize(new_events)
        self._ledger.add(
            batch_id,
            new_events.select(self._event_id, self._micros).toDF("event_id", "micros"),
        )
        return new_events
