"""Streaming jobs that incrementally update the ratings table, cell aggregates and degrees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.functions.dates import MICROS_PER_HOUR, utc_day
from factorframe.functions.vectors import is_finite
from factorframe.operators.matrix import (
    add_cells,
    explode_sides,
    coalesce_cells,
    filter_observations,
    rejection_reason,
)
from factorframe.plans.workspace import materialize
from factorframe.sources.rating_files import (
    QUARANTINE_SCHEMA,
    lines_of_scan,
    malformed,
    parse_lines,
    well_formed,
)
from factorframe.sources.tables import BYTES_PER_BATCH, SCHEMAS
from factorframe.sources.text_lines import scan_text
from factorframe.streaming.job import EventDeduplicator, StreamJob

LATE_AFTER_HOURS = 24


def is_late(hours: int = LATE_AFTER_HOURS) -> Column:
    """Return whether a rating was received more than ``hours`` after ``rated_at``, or null if it is undated."""
    return (
        F.unix_micros("received_at") - F.unix_micros("rated_at")
        > hours * MICROS_PER_HOUR
    )


def watch_rating_files(
    spark: SparkSession, path: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream text files as they arrive in a directory. The checkpoint ensures each file is processed once."""
    return scan_text(
        spark.readStream.option("maxBytesPerTrigger", bytes_per_batch), path
    )


class CellFileIngest(StreamJob):
    """Merges ``watch_rating_files`` into a table of cell aggregates, and quarantines malformed lines."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.cells = self.table(
            "cells",
            "row_id bigint, col_id bigint, rating_sum double, n_obs bigint",
            add_cells,
        )
        self.quarantine = self.table("quarantine", QUARANTINE_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(parse_lines(lines_of_scan(batch)))
        self.commit(
            batch_id,
            {
                self.cells: coalesce_cells(well_formed(parsed)),
                self.quarantine: malformed(parsed),
            },
        )

    def result(self) -> DataFrame:
        return self.cells.read()


class RatingIngest(StreamJob):
    """Deduplicates and routes rating events.

    ``bad_id`` and ``bad_rating`` events are quarantined. ``undated``, ``late`` and ``on_time`` events are appended
    to the ratings table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, late_after_hours: int = LATE_AFTER_HOURS
    ):
        super().__init__(spark, folder)
        schema = f"{SCHEMAS['ratings']}, route string, received_day date"
        self.ratings = self.table("ratings", schema)
        self.quarantine = self.table("quarantine", schema)
        self._first_deliveries = EventDeduplicator(self, "rating_id", "received_at")
        self._late_after_hours = late_after_hours

    def process(self, batch: DataFrame, batch_id: int) -> None:
        late = is_late(self._late_after_hours)
        arrival_status = (
            F.when(F.isnull("rated_at"), "undated")
            .when(late, "late")
            .otherwise("on_time")
        )
        routed = self._first_deliveries.of(batch, batch_id).withColumns(
            {
                "rating": F.when(is_finite("rating"), F.col("rating")),
                "route": F.coalesce(rejection_reason(), arrival_status),
                "received_day": utc_day("received_at"),
            }
        )
        is_valid = rejection_reason().isNull()
        self.commit(
            batch_id,
            {
                self.ratings: routed.filter(is_valid),
                self.quarantine: routed.filter(~is_valid),
            },
        )

    def result(self) -> DataFrame:
        return self.ratings.read().unionByName(self.quarantine.read())


def _merge_degrees(parts: DataFrame) -> DataFrame:
    return parts.groupBy("side", "id").agg(
        F.sum("degree").alias("degree"),
        F.sum("rating_sum").alias("rating_sum"),
        F.max("last_received_at").alias("last_received_at"),
    )


def _merge_shapes(parts: DataFrame) -> DataFrame:
    return parts.selectExpr(
        "coalesce(sum(n_obs), 0) AS n_obs",
        "max(max_row_id) AS max_row_id",
        "max(max_col_id) AS max_col_id",
    )


class DegreeTracker(StreamJob):
    """Tracks each id's degree, mean rating and last arrival time, and the matrix's observation count and max ids."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "side string, id bigint, degree bigint, rating_sum double, last_received_at timestamp"
        self.degrees = self.table("degrees", schema, _merge_degrees)
        self.shape = self.table(
            "shape", "n_obs bigint, max_row_id bigint, max_col_id bigint", _merge_shapes
        )
        self._first_deliveries = EventDeduplicator(self, "rating_id", "received_at")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_ratings = self._first_deliveries.of(filter_observations(batch), batch_id)
        degree_rows = explode_sides(
            new_ratings,
            *map(
                F.expr,
                (
                    "1L AS degree",
                    "rating AS rating_sum",
                    "received_at AS last_received_at",
                ),
            ),
        )
        shape_rows = new_ratings.selectExpr(
            "1L AS n_obs", "row_id AS max_row_id", "col_id AS max_col_id"
        )
        self.commit(
            batch_id,
            {
                self.degrees: _merge_degrees(degree_rows),
                self.shape: _merge_shapes(shape_rows),
            },
        )

    def result(self) -> DataFrame:
        return self.degrees.read().selectExpr(
            "side",
            "id",
            "degree",
            "rating_sum / degree AS mean_rating",
            "last_received_at",
        )
