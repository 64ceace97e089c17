"""Skew-aware joins between fact tables and lookup tables.

The lookup table is broadcast only if it fits within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise,
each hot key in the facts is salted in proportion to its frequency, and only the lookup rows for those keys
are replicated. AQE skew handling alone is not enough, because it skips any join whose input or output
shares a partitioning with an aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.plans.workspace import (
    estimated_bytes,
    materialize,
    num_shuffle_partitions,
    small_table,
)

# Sampling only determines each key's salt fanout. It never affects the join result.
HOT_KEY_SAMPLE = 0.02
FEWEST_SAMPLED_ROWS = 20
# Maximum memory a ``lookup_join_on_grid`` task uses for its partition of either lookup table.
HASHED_BYTES_PER_PART = 128 << 20


def fits_broadcast(table: DataFrame, at_most_bytes: int | None = None) -> bool:
    """Check whether the table fits the broadcast threshold, using ``at_most_bytes`` or else its estimated size."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        estimated_bytes(table) if at_most_bytes is None else at_most_bytes
    ) <= threshold


def with_size_stats(table: DataFrame) -> DataFrame:
    """Materialize the table to get accurate size statistics, unless it already fits the broadcast threshold.

    The optimizer greatly overestimates the size of aggregates and joins.
    """
    return table if fits_broadcast(table) else materialize(table)


def find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that exceed half an average partition, each with its ``_fanout``, or None if there are none.

    The result has at most twice as many rows as there are shuffle partitions.
    """
    spark = facts.sparkSession
    max_hot_keys = 2 * num_shuffle_partitions(spark)
    counts = (
        facts.select(*keys)
        .sample(HOT_KEY_SAMPLE, seed=0)
        .groupingSets([list(keys), []], *keys)
    )
    counts = counts.agg(F.count("*").alias("_rows"), F.grouping_id().alias("_is_total"))
    top_counts = (
        counts.orderBy(F.desc("_is_total"), F.desc("_rows"))
        .limit(max_hot_keys + 1)
        .collect()
    )
    if not top_counts:
        return None
    threshold = max(top_counts[0]["_rows"] / max_hot_keys, FEWEST_SAMPLED_ROWS)
    hot_keys = [
        (*row[: len(keys)], math.ceil(row["_rows"] / threshold))
        for row in top_counts[1:]
        if row["_rows"] > threshold
    ]
    return (
        small_table(
            spark, hot_keys, counts.select(*keys, F.lit(1).alias("_fanout")).schema
        )
        if hot_keys
        else None
    )


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    skewed_like: DataFrame | None = None,
    also_on: Sequence[str] = (),
    at_most_bytes: int | None = None,
) -> DataFrame:
    """Join facts to a lookup table, broadcasting the table or salting hot keys to avoid skew.

    Args:
        facts: the large side, which may be skewed.
        table: the lookup table, with few rows per key.
        keys: the join keys on which the facts may be skewed.
        how: the join type: ``left``, ``inner``, ``semi`` or ``anti``.
        skewed_like: a cheaper DataFrame with the same key distribution as the facts, sampled to detect hot keys.
        also_on: additional join keys.
        at_most_bytes: a guaranteed upper bound on the table's size, for when the optimizer's estimate is unreliable.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    join_keys = [*keys, *also_on]
    size = estimated_bytes(table) if at_most_bytes is None else at_most_bytes
    if fits_broadcast(table, size):
        return facts.join(F.broadcast(table), join_keys, how)
    # If each partition of the table fits the broadcast threshold, a shuffle hash join avoids sorting the facts.
    strategy = (
        "shuffle_hash"
        if fits_broadcast(table, size // num_shuffle_partitions(table.sparkSession))
        else "merge"
    )
    hot_keys = find_hot_keys(facts if skewed_like is None else skewed_like, keys)
    if hot_keys is None:
        return facts.join(table.hint(strategy), join_keys, how)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        condition = F.expr(" AND ".join(f"{key} <=> _hot_{key}" for key in keys))
        with_fanout = df.join(
            F.broadcast(hot_keys.toDF(*(f"_hot_{key}" for key in keys), "_fanout")),
            condition,
            "left",
        )
        return with_fanout.select(*df.columns, F.expr(salt_expr).alias("_salt"))

    # Salting by input partition id separates even duplicate rows and, unlike a random salt, is stable across retries.
    salted_facts = add_salt(facts, "pmod(spark_partition_id(), coalesce(_fanout, 1))")
    replicated_table = add_salt(table, "explode(sequence(0, coalesce(_fanout, 1) - 1))")
    return salted_facts.join(
        replicated_table.hint(strategy), [*join_keys, "_salt"], how
    ).drop("_salt")


def lookup_join_both_axes(
    cells: DataFrame,
    row_lookup: DataFrame,
    col_lookup: DataFrame,
    how: str = "left",
    *,
    skewed_like: DataFrame | None = None,
    at_most_bytes: int | None = None,
) -> DataFrame:
    """Join one lookup table on ``row_id`` and another on ``col_id``. See ``lookup_join`` for the options."""
    options = {
        "skewed_like": cells if skewed_like is None else skewed_like,
        "at_most_bytes": at_most_bytes,
    }
    return lookup_join(
        lookup_join(cells, row_lookup, "row_id", how, **options),
        col_lookup,
        "col_id",
        how,
        **options,
    )


def lookup_join_on_grid(
    cells: DataFrame,
    row_lookup: DataFrame,
    col_lookup: DataFrame,
    bytes_per_id: int,
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join like ``lookup_join_both_axes``, for wide lookup tables that take ``bytes_per_id`` of memory per row.

    With two consecutive joins, the second shuffles the first table's values along with every cell. Here the cells
    are shuffled once, before either join, onto a grid of row and column partitions, and each task receives its
    partition of both tables. The grid is used only if it replicates fewer rows than the two joins would.
    """
    if fits_broadcast(row_lookup) or fits_broadcast(col_lookup):
        return lookup_join_both_axes(
            cells, row_lookup, col_lookup, skewed_like=skewed_like
        )
    skew_source = cells if skewed_like is None else skewed_like
    n_rows = row_lookup.count()
    n_cols = col_lookup.count()
    n_row_parts, n_col_parts = (
        n_ids * bytes_per_id // HASHED_BYTES_PER_PART + 1 for n_ids in (n_rows, n_cols)
    )
    # Use at least one task per core. Splitting the longer axis further replicates only the smaller table.
    n_cores = cells.sparkSession.sparkContext.defaultParallelism
    if n_rows >= n_cols:
        n_row_parts = max(n_row_parts, math.ceil(n_cores / n_col_parts))
    else:
        n_col_parts = max(n_col_parts, math.ceil(n_cores / n_row_parts))
    if n_rows * (n_col_parts - 1) + n_cols * (n_row_parts - 1) >= skew_source.count():
        return lookup_join_both_axes(
            cells, row_lookup, col_lookup, skewed_like=skewed_like
        )

    def build_partition_exprs(key: str, n_parts: int) -> tuple[str, str]:
        """Return SQL for a cell's partition on one axis and for a lookup row's target partitions.

        Hot ids are salted across all partitions of the axis.
        """
        hot_keys = find_hot_keys(skew_source, [key]) if n_parts > 1 else None
        hot_ids = (
            []
            if hot_keys is None
            else [str(row[key]) for row in hot_keys.collect() if row[key] is not None]
        )
        is_hot = f"{key} IN ({', '.join(hot_ids)})" if hot_ids else "false"
        hash_part = f"pmod(hash(bigint({key})), {n_parts})"
        salted_part = (
            f"pmod(hash('{key}', row_id, col_id, spark_partition_id()), {n_parts})"
        )
        return (
            f"if({is_hot}, {salted_part}, {hash_part})",
            f"if({is_hot}, sequence(0, {n_parts - 1}), array({hash_part}))",
        )

    def repartition_on_grid(df: DataFrame, row_expr: str, col_expr: str) -> DataFrame:
        assigned = df.withColumn("_down", F.expr(row_expr)).withColumn(
            "_across", F.expr(col_expr)
        )
        assigned = assigned.select(
            *df.columns, F.expr(f"_down * {n_col_parts} + _across").alias("_task")
        )
        return assigned.repartitionById(n_row_parts * n_col_parts, "_task")

    (row_part, row_targets), (col_part, col_targets) = build_partition_exprs(
        "row_id", n_row_parts
    ), build_partition_exprs("col_id", n_col_parts)
    grid_rows = repartition_on_grid(
        row_lookup,
        f"explode({row_targets})",
        f"explode(sequence(0, {n_col_parts - 1}))",
    ).hint("shuffle_hash")
    grid_cols = repartition_on_grid(
        col_lookup,
        f"explode(sequence(0, {n_row_parts - 1}))",
        f"explode({col_targets})",
    ).hint("shuffle_hash")
    with_rows = repartition_on_grid(cells, row_part, col_part).join(
        grid_rows, ["_task", "row_id"], "left"
    )
    return with_rows.join(grid_cols, ["_task", "col_id"], "left").drop("_task")
