"""Storage for vectors between the legs (batches of turns) of a long run, partitioned by the next leg to read them."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe import filesystem
from factorframe.plans.workspace import scratch_folder

FOLDERS_PER_LEVEL = 16


class PartitionedStateStore:
    """Context manager that stores training state partitioned by the leg of ``turns`` in which each row is due.

    Each leg reads its own partition and rewrites only those rows, so the full model is written just once, at the start.
    Rows due much later are grouped into buckets of 16, 256, ... legs and repartitioned when the bucket's first leg is
    reached, as in a hierarchical timing wheel (Varghese and Lauck, SOSP 1987). Both the number of partitions and the
    number of rewrites of an idle vector are therefore logarithmic in the number of legs.
    """

    def __init__(self, state: DataFrame, turns: range, turns_per_leg: int):
        self._state = state
        self._turns = turns
        self._turns_per_leg = turns_per_leg
        self._n_legs = math.ceil(len(turns) / turns_per_leg)
        self._folder = scratch_folder(state.sparkSession)

    def __enter__(self) -> PartitionedStateStore:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def run(self, process_leg: Callable[[DataFrame, range], DataFrame]) -> DataFrame:
        """Advance each leg's due rows to later turns with ``process_leg(df, turns)`` and return the final state."""
        self._file(self._state, after=-1)
        while (leg := self._next_leg()) < self._n_legs:
            turns = self._turns[leg * self._turns_per_leg :][: self._turns_per_leg]
            leg_df = self._read(leg)
            is_due = F.col("due") < turns.stop
            self._file(
                process_leg(leg_df.filter(is_due), turns).union(leg_df.filter(~is_due)),
                after=leg,
            )
            self._folder.remove_part(f"leg={leg}")
        return self._read(self._n_legs)

    def _file(self, df: DataFrame, after: int) -> None:
        leg = F.expr(f"(due - {self._turns.start}L) div {self._turns_per_leg}")
        levels = range(math.ceil(math.log(self._n_legs, FOLDERS_PER_LEVEL)), 0, -1)
        bucket_starts = (leg - leg % FOLDERS_PER_LEVEL**level for level in levels)
        bucket = F.coalesce(
            *(F.when(start > max(after, 0), start) for start in bucket_starts), leg
        )
        output_df = df.withColumn(
            "leg",
            F.when(F.col("due") < self._turns.stop, bucket).otherwise(self._n_legs),
        )
        output_df.write.mode("append").partitionBy("leg").parquet(self._folder.path)

    def _next_leg(self) -> int:
        partition_paths = filesystem.glob(
            self._state.sparkSession, f"{filesystem.literal(self._folder.path)}/leg=*"
        )
        return min(int(path.rsplit("=", 1)[1]) for path in partition_paths)

    def _read(self, leg: int) -> DataFrame:
        return self._state.sparkSession.read.schema(self._state.schema).parquet(
            f"{self._folder.path}/leg={leg}"
        )
