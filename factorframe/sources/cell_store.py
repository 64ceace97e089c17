"""A ratings matrix maintained by upserts, keeping the latest rating for each cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe import filesystem
from factorframe.functions.dates import utc_month
from factorframe.operators.matrix import (
    newest_ratings,
    filter_observations,
    rejection_reason,
)
from factorframe.plans.concurrency import run_concurrently
from factorframe.sources.batch_folders import BatchFolders
from factorframe.sources.inbox import deliver_new_rows
from factorframe.sources.tables import SCHEMAS

CELL_SCHEMA = "row_id bigint, col_id bigint, rating double, rating_id bigint, rated_at timestamp, n_versions bigint"


def _write_by_month(ratings: DataFrame, path: str) -> None:
    ratings.withColumn("month", utc_month("received_at")).write.partitionBy(
        "month"
    ).parquet(path)


class CellStore:
    """The ``cells`` table, plus a ``quarantine`` table for ratings that are not valid observations."""

    def __init__(self, spark: SparkSession, root: str):
        self.cells = BatchFolders(spark, f"{root}/cells", CELL_SCHEMA, newest_ratings)
        self.quarantine = BatchFolders(
            spark, f"{root}/quarantine", f"{SCHEMAS['ratings']}, reason string"
        )
        self._spark, self._inbox = spark, f"{root}/inbox"

    def merge(self, ratings: DataFrame) -> None:
        """Upsert previously unseen rating events, as one batch per UTC month of arrival.

        Events are partitioned by month in a single pass. They may be out of order or duplicated, and later calls may
        add to the same month. Batches left pending by an interrupted call are merged too.
        """
        increments_glob = deliver_new_rows(
            ratings, "rating_id", self._inbox, _write_by_month
        )
        # Increments are immutable and new ones sort last, so each month partition has a stable batch id across runs.
        for batch_id, path in enumerate(
            filesystem.glob(self._spark, f"{increments_glob}/month=*")
        ):
            if batch_id not in self.cells or batch_id not in self.quarantine:
                self._merge_batch(batch_id, path)

    def _merge_batch(self, batch_id: int, path: str) -> None:
        batch = self._spark.read.schema(SCHEMAS["ratings"]).parquet(
            filesystem.literal(path)
        )
        cells = newest_ratings(
            filter_observations(batch)
            .dropDuplicates(["rating_id"])
            .withColumn("n_versions", F.lit(1))
        )
        rejected = batch.withColumn("reason", rejection_reason()).filter(
            F.col("reason").isNotNull()
        )
        run_concurrently(
            self._spark,
            lambda: self.cells.add(batch_id, cells),
            lambda: self.quarantine.add(batch_id, rejected),
        )
