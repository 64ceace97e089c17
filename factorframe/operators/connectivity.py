"""Graph algorithms on the matrix, viewed as a bipartite graph with one row-to-column edge per observed cell."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.operators.matrix import degrees, split_sides
from factorframe.plans.graphs import EDGES_PER_TASK, connected_components
from factorframe.plans.joins import lookup_join, lookup_join_both_axes, with_size_stats
from factorframe.plans.workspace import Checkpoints, materialize, save_and_measure

PLAIN_PASSES = 2
# A node is a row id, or the bitwise complement of a column id.
SIDE_AND_ID = ("if(node < 0, 'h', 'w') AS side", "if(node < 0, ~node, node) AS id")


def components(observed: DataFrame, links_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return each id's connected component as ``(side, id, component, n_rows, n_cols)``.

    A component is identified by its smallest row id.
    """
    roots = connected_components(
        observed.selectExpr("row_id AS node", "~col_id AS other"), links_per_task
    )
    component_stats = roots.groupBy("root").agg(
        F.expr("min(if(node >= 0, node, NULL)) AS component"),
        F.expr("count_if(node >= 0) AS n_rows"),
        F.expr("count_if(node < 0) AS n_cols"),
    )
    return lookup_join(roots, with_size_stats(component_stats), "root").selectExpr(
        *SIDE_AND_ID, "component", "n_rows", "n_cols"
    )


def _find_cascading_removals(
    edges: DataFrame, candidates: DataFrame, min_degree: int, num_tasks: int
) -> DataFrame:
    """Return ``(side, id)`` for the nodes that can be pruned based only on the edges between ``candidates``.

    A node's full degree minus the edges removed within one task is an upper bound on its final degree. Each task can
    therefore prune its own partition of the edges to convergence without removing a member of the k-core.
    """

    def prune_partition(partition: pa.Table) -> pa.Table:
        local_edges = np.stack(
            [partition["row_id"].to_numpy(), ~partition["col_id"].to_numpy()]
        )
        nodes, first_indices, endpoints = np.unique(
            local_edges, return_index=True, return_inverse=True
        )
        degree = np.concatenate([partition["row_degree"], partition["col_degree"]])[
            first_indices
        ]
        while (is_removed := (degree[endpoints] < min_degree).any(axis=0)).any():
            degree -= np.bincount(
                endpoints[:, is_removed].ravel(), minlength=len(nodes)
            )
            endpoints = endpoints[:, ~is_removed]
        return pa.table({"node": nodes[degree < min_degree]})

    subgraph = lookup_join_both_axes(
        edges, *split_sides(candidates, "degree", ("row_degree", "col_degree")), "inner"
    )
    partitions = subgraph.withColumn(
        "task", F.pmod(F.hash("row_id"), F.lit(num_tasks))
    ).groupBy("task")
    return partitions.applyInArrow(prune_partition, "node bigint").selectExpr(
        *SIDE_AND_ID
    )


def k_core(observed: DataFrame, min_degree: int) -> DataFrame:
    """Return ``(side, id, core_degree)`` for the largest submatrix where every id has at least ``min_degree`` cells.

    Nodes below the threshold are pruned iteratively until none remain. The edges are materialized once, and each pass
    only subtracts the pruned nodes' edges from the remaining degrees. If convergence is slow, as when each removal
    triggers just one more, later passes resolve such cascades within a single pass.
    """
    edges = materialize(observed.select("row_id", "col_id").distinct())
    is_below_min = F.col("degree") < min_degree
    is_candidate = F.col("degree") < 2 * min_degree
    checkpoints = Checkpoints(keep=2)
    active_nodes = degrees(edges)
    for iteration in itertools.count():
        active_nodes, counts = save_and_measure(
            active_nodes,
            checkpoints.save,
            short=F.count_if(is_below_min),
            fragile=F.count_if(is_candidate),
        )
        if not counts["short"]:
            break
        pruned = active_nodes.filter(is_below_min)
        remaining = active_nodes.filter(~is_below_min)
        max_pruned = counts["short"]
        if iteration >= PLAIN_PASSES:
            num_tasks = 2 * min_degree * counts["fragile"] // EDGES_PER_TASK + 1
            removals = _find_cascading_removals(
                edges, active_nodes.filter(is_candidate), min_degree, num_tasks
            )
            pruned = checkpoints.save(removals.union(pruned.drop("degree")).distinct())
            remaining = active_nodes.join(pruned, ["side", "id"], "anti")
            max_pruned = counts["fragile"]
        pruned_flags = split_sides(
            pruned.withColumn("peeled", F.lit(True)),
            "peeled",
            ("row_peeled", "col_peeled"),
        )
        degree_deltas = (
            lookup_join_both_axes(edges, *pruned_flags, at_most_bytes=16 * max_pruned)
            .filter("row_peeled OR col_peeled")
            .selectExpr(
                "if(row_peeled, 'h', 'w') AS side",
                "if(row_peeled, col_id, row_id) AS id",
                "-1L AS degree",
            )
        )
        active_nodes = (
            remaining.unionByName(degree_deltas)
            .groupBy("side", "id")
            .agg(
                F.sum("degree").alias("degree"),
                F.expr("max(degree) > 0").alias("was_standing"),
            )
            .filter("was_standing")
            .drop("was_standing")
        )
    return active_nodes.withColumnRenamed("degree", "core_degree")
