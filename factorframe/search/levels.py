"""The upper levels of the search tree, stored as DataFrames.

Each level splits the nodes that are too large for one task into at most ``fan_out`` cones, and levels are added as
needed. Neither the levels nor the targets are collected to the driver: rows are cogrouped with their node's cone
directory. Below the last level, each task builds the rest of the tree locally (see ``matches``).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorframe.plans.arrays import to_matrix, to_vectors
from factorframe.plans.joins import lookup_join
from factorframe.plans.workspace import (
    materialize,
    save_and_measure,
    num_shuffle_partitions,
    small_table,
)
from factorframe.search.cones import ConeDirectory, assign_to_cones, fit_cone_axes

ROWS_PER_TASK = (1_000, 50_000)
# Up to this many rows, Spark applies a window limit before the shuffle, so no task receives all of the root's targets.
SAMPLE_PER_NODE = 1_000
CONE_AGGREGATES = {
    "shortest": "min(length)",
    "longest": "max(length)",
    "least_cosine": "min(cosine)",
    "mean_cosine": "avg(cosine)",
    "first_id": "min(id)",
}


@dataclass(frozen=True)
class Layout:
    """Search tree sizing: maximum targets per task, cones per upper-level node, and targets per leaf."""

    targets_per_task: int = 200_000
    fan_out: int = 64
    leaf_size: int = 64


@dataclass(frozen=True)
class Index:
    """One cone directory table per level, plus the targets ``(id, features, node, shard)`` assigned to the last level.

    Nodes that cannot be split because they hold duplicate vectors are sharded by a hash of the id.
    """

    levels: list[DataFrame]
    members: DataFrame
    shards: DataFrame


def rows_per_task(spark: SparkSession, n_rows: int) -> int:
    """Return a row count per task that amortizes task overhead while preserving parallelism and bounding memory."""
    return int(np.clip(n_rows // num_shuffle_partitions(spark) + 1, *ROWS_PER_TASK))


def apply_to_cogroups(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema,
) -> DataFrame:
    """Apply ``func`` to bounded buckets of ``df``, each cogrouped with a copy of the ``lookup_df`` rows for its key.

    ``df`` should already be materialized. Its keys are salted with a hash of its first column.
    """
    spark = df.sparkSession
    key_counts, metrics = save_and_measure(
        df.groupBy(*on).count(), total=F.sum("count")
    )
    bucket_counts = key_counts.select(
        *on,
        F.ceil(F.col("count") / rows_per_task(spark, metrics["total"] or 0)).alias(
            "parties"
        ),
    )
    salted = lookup_join(df, bucket_counts, on, "inner").withColumn(
        "party", F.pmod(F.xxhash64(df.columns[0]), "parties")
    )
    replicated = lookup_join(lookup_df, bucket_counts, on, "inner").withColumn(
        "party", F.expr("explode(sequence(0, parties - 1))")
    )
    group_keys = [*on, "party"]
    left, right = (
        side.drop("parties")
        .repartition(num_shuffle_partitions(spark), *group_keys)
        .groupBy(*group_keys)
        for side in (salted, replicated)
    )
    return left.cogroup(right).applyInArrow(
        lambda a, b: func(a, b) if len(a) and len(b) else pa.table({}), schema
    )


def to_cone_directory(cones: pa.Table, rank: int) -> ConeDirectory:
    """Convert one node's rows of a level table to a ``ConeDirectory``."""
    return ConeDirectory(
        to_matrix(cones["axis"], rank),
        *(cones[name].to_numpy() for name in ("tier", *CONE_AGGREGATES)),
    )


def _split_nodes(
    members: DataFrame, node_sizes: DataFrame, rank: int, layout: Layout
) -> tuple[DataFrame, DataFrame]:
    """Split nodes into cones and return the members assigned to their child nodes, along with the new level.

    Axes are fitted on samples, while bounds are computed from all members.
    """

    def fit_node_axes(sample: pa.Table) -> pa.Table:
        node = sample["node"][0].as_py()
        n_cones = sample["cones"][0].as_py()
        axes, tiers = fit_cone_axes(
            to_matrix(sample.sort_by("draw")["features"], rank), n_cones
        )
        child_ids = 2 * layout.fan_out * node + np.arange(len(axes))
        return pa.table(
            {
                "node": np.full(len(axes), node),
                "child": child_ids,
                "axis": to_vectors(axes),
                "tier": tiers,
            }
        )

    def assign_to_children(batch: pa.Table, cones: pa.Table) -> pa.Table:
        cones = cones.sort_by("child")
        axes_and_tiers = to_matrix(cones["axis"], rank), cones["tier"].to_numpy()
        cone_idx, cosines, norms = assign_to_cones(
            to_matrix(batch["features"], rank), *axes_and_tiers
        )
        assignment_cols = {
            "child": cones["child"].take(cone_idx),
            "cosine": cosines,
            "length": norms,
        }
        return pa.table(
            {"id": batch["id"], "features": batch["features"], **assignment_cols}
        )

    # Cone sizes are skewed, so aim for a quarter of a task's capacity per cone.
    n_cones_sql = f"if(size > {layout.targets_per_task}, ceil(4 * size / {layout.targets_per_task}), 1)"
    cone_counts = node_sizes.selectExpr(
        "node", f"least({n_cones_sql}, {layout.fan_out}) AS cones"
    )
    ranked = members.withColumn(
        "draw",
        F.row_number().over(Window.partitionBy("node").orderBy(F.xxhash64("id"))),
    )
    samples = ranked.filter(F.col("draw") <= SAMPLE_PER_NODE).join(cone_counts, "node")
    schema = "node bigint, child bigint, axis array<double>, tier double"
    axes = materialize(samples.groupBy("node").applyInArrow(fit_node_axes, schema))
    schema = (
        "id bigint, features array<double>, child bigint, cosine double, length double"
    )
    assignments = materialize(
        apply_to_cogroups(members, axes, ["node"], assign_to_children, schema)
    )
    agg_exprs = [
        F.expr(f"{agg_sql} AS {name}")
        for name, agg_sql in {**CONE_AGGREGATES, "size": "count(*)"}.items()
    ]
    level = materialize(
        axes.join(assignments.groupBy("child").agg(*agg_exprs), "child")
    )
    return assignments.selectExpr("id", "features", "child AS node"), level


def build_index(targets: DataFrame, rank: int, layout: Layout) -> Index:
    """Build the index, adding levels until every node fits in a task or oversized nodes stop shrinking."""
    members = targets.selectExpr("id", "features", "0L AS node")
    levels = []
    node_sizes = small_table(
        targets.sparkSession, [(0, targets.count())], "node bigint, size bigint"
    )
    oversize_cost_expr = F.expr(
        f"coalesce(sum(if(size > {layout.targets_per_task}, double(size) * size, 0)), 0)"
    )
    prev_cost = math.inf
    while 0 < (cost := node_sizes.agg(oversize_cost_expr).first()[0]) < 0.9 * prev_cost:
        members, level = _split_nodes(members, node_sizes, rank, layout)
        levels = [*levels, level]
        node_sizes = level.selectExpr("child AS node", "size")
        prev_cost = cost
    shards = node_sizes.select(
        "node", F.ceil(F.col("size") / layout.targets_per_task).alias("shards")
    ).filter("shards > 0")
    members = lookup_join(members, shards, "node").withColumn(
        "shard", F.pmod(F.xxhash64("id"), "shards")
    )
    return Index(levels, members.select("id", "features", "node", "shard"), shards)
