"""A sparse matrix for iterative jobs whose per-id aggregates, such as normal equations, are too wide to shuffle."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.model import AXIS, OTHER_SIDE, SIDES
from factorframe.plans.concurrency import map_concurrently
from factorframe.plans.joins import fits_broadcast, find_hot_keys
from factorframe.plans.workspace import save_and_measure

# Vectors are replicated to every partition that needs them, so use only enough partitions to bound task size.
CELLS_PER_PART = 16_000_000
FEWEST_PARTS = 6
# Bitmask of the other side's partitions that need an id's vector. Above MASK_BITS partitions, a join is used instead.
NEEDED_IN = "_needed_in"
MASK_BITS = 64


@dataclass(frozen=True)
class AggregationInput:
    """Cells to aggregate by ``id``.

    Attributes:
        whole: cells of ids that are contained in a single partition.
        spread: cells of hot ids that span partitions, or None if there are none.
        also: additional aggregates to include in the result.
    """

    whole: DataFrame
    spread: DataFrame | None
    also: list[Column]

    def agg(self, *aggregates: Column) -> DataFrame:
        """Aggregate by id and return ``(id, *aggregates, *also)``. Only the few hot ids are shuffled."""
        result = (
            self.whole.groupBy("_part", "id").agg(*aggregates, *self.also).drop("_part")
        )
        return (
            result
            if self.spread is None
            else result.union(self.spread.groupBy("id").agg(*aggregates, *self.also))
        )


class PartitionedMatrix:
    """Distinct cells, cached once partitioned by row and once by column. Use it as a context manager.

    All cells of an id are colocated in one partition, except for hot ids, which are spread across all partitions.
    """

    def __init__(self, cells: DataFrame):
        self.cells, metrics = save_and_measure(cells, count=F.count("*"))
        self._n_parts = max(FEWEST_PARTS, math.ceil(metrics["count"] / CELLS_PER_PART))
        hot_keys = {side: find_hot_keys(self.cells, [AXIS[side]]) for side in SIDES}
        self._hot = {
            side: [] if df is None else [row[0] for row in df.collect()]
            for side, df in hot_keys.items()
        }
        self._pinned = dict(
            zip(SIDES, map_concurrently(cells.sparkSession, self._pin, SIDES))
        )

    def __enter__(self) -> PartitionedMatrix:
        return self

    def __exit__(self, *_) -> None:
        for cells in self._pinned.values():
            cells.unpersist()

    def degrees(self, side: str) -> DataFrame:
        """Return ``(id, count)`` with the number of cells for each id on the given side."""
        return self.cells.groupBy(F.col(AXIS[side]).alias("id")).count()

    def gather(self, side: str, table: DataFrame) -> AggregationInput:
        """Left-join the cells to a table keyed by the other side's ``id``, ready to aggregate by this side's ids.

        The aggregated result may include a ``NEEDED_IN`` bitmask column. If ``table`` has that column, its rows
        are routed to their partitions without an extra join.
        """
        other_side = OTHER_SIDE[side]
        key = AXIS[OTHER_SIDE[side]]
        cells = self._pinned[side]
        table = table.withColumnRenamed("id", key)
        if fits_broadcast(table):
            joined = cells.join(F.broadcast(table.drop(NEEDED_IN)), key, "left")
        else:
            if NEEDED_IN in table.columns:
                replicated = table.withColumn(
                    "_part", F.expr(f"explode(sequence(0, {self._n_parts - 1}))")
                )
                replicated = replicated.filter(f"getbit({NEEDED_IN}, _part) = 1").drop(
                    NEEDED_IN
                )
            else:
                replicated = cells.select("_part", key).distinct().join(table, key)
            joined = cells.join(
                replicated.repartitionById(self._n_parts, "_part").hint("merge"),
                ["_part", key],
                "left",
            )
        joined = joined.withColumn("id", F.col(AXIS[side]))
        is_hot = F.col("id").isin(self._hot[side])
        mask = F.expr(f"bit_or(shiftleft(1L, {self._part(other_side)})) AS {NEEDED_IN}")
        extra_aggs = [mask] if self._n_parts <= MASK_BITS else []
        return AggregationInput(
            joined.filter(~is_hot),
            joined.filter(is_hot) if self._hot[side] else None,
            extra_aggs,
        )

    def _part(self, side: str) -> str:
        """Return the SQL expression for a cell's partition id on the given side."""
        key = AXIS[side]
        other_key = AXIS[OTHER_SIDE[side]]
        is_hot = (
            f"{key} IN ({', '.join(map(str, self._hot[side]))})"
            if self._hot[side]
            else "false"
        )
        return f"pmod(hash(if({is_hot}, {other_key}, {key})), {self._n_parts})"

    def _pin(self, side: str) -> DataFrame:
        partitioned = self.cells.withColumn(
            "_part", F.expr(self._part(side))
        ).repartitionById(self._n_parts, "_part")
        cached = partitioned.sortWithinPartitions(
            "_part", AXIS[OTHER_SIDE[side]]
        ).persist()
        # Spark uses a cached DataFrame's partitioning only after the cache is materialized.
        cached.count()
        return cached
