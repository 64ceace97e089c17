"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.plans.joins import lookup_join, with_size_stats
from factorframe.plans.workspace import Checkpoints, materialize, save_and_measure

EDGES_PER_TASK = 1_000_000


def min_reachable_nodes(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node, given undirected edges ``(edges[0, i], edges[1, i])``."""
    parent = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent


def _build_star_edges(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(edge_batches)
    nodes, endpoints = np.unique(
        np.concatenate([table["node"], table["other"]]), return_inverse=True
    )
    return pa.record_batch(
        {
            "node": nodes,
            "other": nodes[min_reachable_nodes(len(nodes), endpoints.reshape(2, -1))],
        }
    )


def _contract_partitions(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Reduce each partition's edges to one edge per node, preserving connectivity without a shuffle."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += batch.num_rows
            if n_buffered > edges_per_task:
                yield _build_star_edges(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield _build_star_edges(buffer)

    return edges.mapInArrow(contract_edges, "node bigint, other bigint")


def _merge_neighbors(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Contract the graph by mapping each node to the lowest-hash node among itself and its neighbors.

    Returns the ``(node, other)`` mapping and the remaining edges. Each newly seeded hash eliminates a constant
    fraction of the nodes regardless of graph topology (Boegeholz, Brand and Todor, ICDE 2020).
    """
    neighbors = edges.selectExpr(
        "stack(4, node, other, other, node, node, node, other, other) AS (node, other)"
    )
    mapping = materialize(
        neighbors.groupBy("node").agg(
            F.min_by("other", F.xxhash64(F.lit(seed), "other")).alias("other")
        )
    )
    relabeled = lookup_join(edges, mapping.toDF("node", "a"), "node")
    relabeled = lookup_join(
        relabeled, mapping.toDF("other", "b"), "other", skewed_like=edges
    )
    return (
        mapping,
        relabeled.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
        .distinct(),
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node in the ``(node, other)`` edge list with the smallest node in its connected component.

    The graph is contracted until at most ``edges_per_task`` edges remain, which are then resolved in a single
    task. The number of iterations is logarithmic in the number of nodes, regardless of graph diameter.

    Returns ``(node, root)``.
    """
    checkpoints = Checkpoints()
    mappings = []
    for seed in itertools.count():
        edges, metrics = save_and_measure(
            _contract_partitions(edges, edges_per_task),
            checkpoints.save,
            links=F.count("*"),
        )
        if metrics["links"] <= edges_per_task:
            break
        mapping, edges = _merge_neighbors(edges, seed)
        mappings.append(mapping)
    roots = checkpoints.save(
        _contract_partitions(edges.coalesce(1), edges_per_task).toDF("node", "root")
    )
    if not mappings:
        return roots
    for mapping in reversed(mappings):
        resolved = lookup_join(mapping, roots.toDF("other", "root"), "other")
        roots = checkpoints.save(
            resolved.selectExpr("node", "coalesce(root, other) AS root")
        )
    min_nodes = with_size_stats(
        roots.groupBy("root").agg(F.min("node").alias("smallest"))
    )
    return checkpoints.save(
        lookup_join(roots, min_nodes, "root").selectExpr("node", "smallest AS root")
    )
