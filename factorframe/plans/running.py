"""Running aggregates over groups too large for one task.

A window function processes each group in a single task. Here the rows are range-partitioned by sort order instead.
Each partition is aggregated independently, then combined with the total of the group's preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorframe.plans.workspace import materialize

COPIES_PER_RUN = 100_000


def _running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    if not keys:
        single_group = rows.withColumn("_group", F.lit(0))
        return _running_aggregate(
            single_group, ["_group"], order, value, name, aggregate, combine
        ).drop("_group")
    # Range boundaries are sampled, so materialize the rows to keep them consistent across both reads below.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    # This window runs over one total per group and range, never the individual rows.
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only the first group in a range can start in an earlier range, so this has at most one row per range.
    prefix_totals = (
        partitioned.groupBy(*keys, "_range")
        .agg(aggregate(value).alias("_total"))
        .select(
            *keys,
            "_range",
            aggregate("_total").over(preceding_ranges).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn("_within", aggregate(value).over(running_window))
        .join(F.broadcast(prefix_totals), [*keys, "_range"], "left")
        .select(*rows.columns, combine(F.col("_within"), F.col("_carried")).alias(name))
    )


def running_sum(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the cumulative sum of ``value`` per group, including the current row."""
    return _running_aggregate(
        rows,
        keys,
        order,
        value,
        name,
        F.sum,
        lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
    )


def running_max(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the cumulative maximum of non-null ``value`` per group, including the current row."""
    return _running_aggregate(rows, keys, order, value, name, F.max, F.greatest)


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name`` with the zero-based row number within each group. Rows must be distinct."""
    numbered = running_sum(rows.withColumn("_one", F.lit(1)), keys, order, "_one", name)
    return numbered.withColumn(name, F.col(name) - 1).drop("_one")


def number_rows_with_duplicates(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number rows like ``number_rows``, but allow duplicates, which get consecutive row numbers.

    Range partitioning cannot split identical rows, so they are collapsed into one row with a count and expanded later.
    """
    row_counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    expanded = replicate_rows(
        running_sum(row_counts, keys, order, "_copies", "_through"), "_copies", "_copy"
    )
    return expanded.select(
        *rows.columns,
        (F.col("_through") - F.col("_copies") + F.col("_copy")).alias(name),
    )


def replicate_rows(rows: DataFrame, count_col: str, name: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 0 in column ``name``. Large counts are split across tasks."""
    chunks = rows.withColumn(
        "_run", F.expr(f"explode(sequence(0L, {count_col} - 1, {COPIES_PER_RUN}L))")
    )
    copy_index = F.expr(
        f"explode(sequence(_run, least(_run + {COPIES_PER_RUN}, {count_col}) - 1))"
    )
    return chunks.repartition(*chunks.columns).withColumn(name, copy_index).drop("_run")
