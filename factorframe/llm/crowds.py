"""Adaptive rehashing of oversized locality-sensitive hashing (LSH) buckets, based on measured collision rates.

Items that are similar but not near-duplicates, such as texts from one template, collide repeatedly under short hashes,
and comparing them has quadratic cost. Longer hashes separate them but need more hash tables for the same recall. Each
dense cluster (``crowd``) gets the hash length that shuffles the fewest rows, keeping its cost well below quadratic.

Items are rows of ``(node, settled, weight, length, buckets)``, with one bucket per table, each built from ``length``
hashes. Items with the same non-null ``settled`` value need not be compared, and each block of a tile holds a total
``weight`` of ``block_size``.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.plans.arrays import to_vectors
from factorframe.plans.graphs import connected_components
from factorframe.plans.joins import lookup_join
from factorframe.plans.workspace import materialize, save_and_measure

OVERFULL_BLOCKS = 2
# Sampled pairs are only used to choose the hash length. Recall is the same at every length.
PAIRS_PER_BUCKET = 64
# Minimum fraction of shuffled rows that a longer hash must save to justify rehashing.
LEAST_SAVING = 0.2
# Ratio of each attempt's false-negative budget to the previous one's, so all later attempts add 1/7 to the first.
MISS_RATIO = 1 / 8
LONGEST_HASH = 128
VALUES_PER_PASS = 1 << 22


@dataclass(frozen=True)
class HashFamily:
    """An LSH family for the values in one column.

    Attributes:
        column: name of the column to hash.
        tables: maps ``(length, attempt)`` to the number of hash tables needed to maintain recall.
        keys: maps ``(values, length, attempt)`` to each value's bucket key in each of those tables.
        agreement: maps two value columns to the collision probability of a single hash.
        most_hashes: maximum number of hashes that can be computed per value across all tables.
    """

    column: str
    tables: Callable[[int, int], int]
    keys: Callable[[pa.Array, int, int], np.ndarray]
    agreement: Callable[[str, str], Column]
    most_hashes: int


def with_buckets(
    rows: DataFrame, family: HashFamily, attempt: int, *scope: str
) -> DataFrame:
    """Add a ``buckets`` column using each row's hash ``length``. Rows that differ in a ``scope`` column share no bucket."""
    column = family.column
    get_num_tables = family.tables
    compute_keys = family.keys

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths).tolist():
                length_group = batch.filter(lengths == length)
                chunk_size = max(
                    VALUES_PER_PASS // (length * get_num_tables(length, attempt)), 128
                )
                for chunk in (
                    length_group.slice(start, chunk_size)
                    for start in range(0, len(length_group), chunk_size)
                ):
                    yield chunk.append_column(
                        "buckets",
                        to_vectors(compute_keys(chunk[column], length, attempt)),
                    )

    bucketed = rows.mapInArrow(
        add_keys, rows.withColumn("buckets", F.lit(None).cast("array<bigint>")).schema
    )
    return bucketed.withColumn(
        "buckets",
        F.transform("buckets", lambda key: F.xxhash64(F.lit(attempt), *scope, key)),
    )


def _find_oversized_bucket_members(
    items: DataFrame, block_size: int
) -> DataFrame | None:
    """Return the members of oversized buckets with a random ``pivot`` per bucket, or None if there are none.

    A bucket's largest ``settled`` group does not count toward the weight limit.
    """
    entries = items.selectExpr(
        "node", "settled", "weight", "length", "explode(buckets) AS bucket"
    )
    sampled_node = F.expr("min_by(node, xxhash64(node, bucket)) AS node")
    group_stats = entries.groupBy("bucket", "settled").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("size"), sampled_node
    )
    bucket_stats = group_stats.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        (F.sum("weight") / block_size).alias("blocks"),
        (F.max(F.expr("if(settled IS NULL, 0, weight)")) / block_size).alias(
            "settled_blocks"
        ),
        F.expr("min_by(node, xxhash64(node, bucket)) AS pivot"),
        F.expr("min_by(settled, xxhash64(node, bucket)) AS pivot_settled"),
    )
    oversized_buckets, metrics = save_and_measure(
        bucket_stats.filter(f"blocks - settled_blocks > {OVERFULL_BLOCKS}"),
        n=F.count("*"),
    )
    return (
        materialize(lookup_join(entries, oversized_buckets, "bucket", "inner"))
        if metrics["n"]
        else None
    )


def _find_dense_clusters(
    items: DataFrame,
    values: DataFrame,
    family: HashFamily,
    attempt: int,
    block_size: int,
) -> DataFrame | None:
    """Return ``(node, crowd, length)`` for items that benefit from longer hashes, or None if there are none.

    Overlapping oversized buckets form a single cluster.
    """
    members = _find_oversized_bucket_members(items, block_size)
    if members is None:
        return None
    clusters = connected_components(members.selectExpr("node", "pivot AS other")).toDF(
        "node", "crowd"
    )
    is_sampled = f"pmod(xxhash64(bucket, node), size) < {PAIRS_PER_BUCKET}"
    pairs = materialize(
        members.filter(
            f"{is_sampled} AND node != pivot AND (settled = pivot_settled) IS NOT TRUE"
        )
    )
    sampled_nodes = materialize(
        pairs.selectExpr("explode(array(node, pivot)) AS node").distinct()
    )
    node_values = materialize(
        lookup_join(
            values.select("node", family.column), sampled_nodes, "node", "semi"
        ).dropDuplicates(["node"])
    )
    pairs = (
        pairs.join(clusters, "node")
        .join(node_values.toDF("node", "own"), "node")
        .join(node_values.toDF("pivot", "other"), "pivot")
    )

    # Each member is shuffled about once, plus once for each block of other items that collide with it.
    table_counts = {
        length: family.tables(length, attempt) for length in range(1, LONGEST_HASH + 1)
    }
    table_counts_col = F.lit(
        [
            count
            for length, count in table_counts.items()
            if count * length <= family.most_hashes
        ]
    )
    collision_rates = pairs.select(
        "crowd",
        "length",
        "size",
        "blocks",
        family.agreement("own", "other").alias("agreement"),
    )
    candidates = collision_rates.withColumn(
        "option",
        F.explode(F.sequence("length", F.greatest("length", F.size(table_counts_col)))),
    )
    sample_weight = F.greatest(
        F.col("size") / PAIRS_PER_BUCKET, F.lit(1)
    ) / F.try_element_at(table_counts_col, "length")
    extra_rows = F.sum(
        sample_weight * F.expr("blocks * pow(agreement, option - length)")
    ).alias("further")
    candidates = (
        candidates.groupBy("crowd", "length", "option")
        .agg(extra_rows)
        .join(clusters.groupBy("crowd").count(), "crowd")
    )
    shuffle_cost = F.try_element_at(table_counts_col, "option") * F.expr(
        "count + further"
    )
    discount = F.expr(f"if(option = length, 1 - {LEAST_SAVING}, 1)")
    best_lengths = candidates.groupBy("crowd", "length").agg(
        F.min_by("option", shuffle_cost * discount).alias("best")
    )
    clusters_to_rehash, metrics = save_and_measure(
        best_lengths.filter("best > length").selectExpr("crowd", "best AS length"),
        n=F.count("*"),
    )
    return (
        materialize(lookup_join(clusters, clusters_to_rehash, "crowd", "inner"))
        if metrics["n"]
        else None
    )


def rehash_dense_clusters(
    items: DataFrame, values: DataFrame, family: HashFamily, block_size: int
) -> DataFrame:
    """Iteratively rehash dense clusters with longer hashes of their ``values`` and union them with the stored items.

    Rows with the same non-null ``crowd`` need not be compared because a later attempt covers their nodes, so each node
    pair is handled by exactly one attempt. ``part`` groups rows by ``crowd``, falling back to ``settled``.
    A cluster keeps its buckets if its pairs are too close to the similarity threshold for any hash length to help.
    """
    attempt_results = []
    for attempt in itertools.count(1):
        clusters = _find_dense_clusters(items, values, family, attempt, block_size)
        if clusters is None:
            break
        attempt_results.append(items.join(clusters.drop("length"), "node", "left"))
        rehashed = with_buckets(
            values.select("node", family.column).join(clusters, "node"),
            family,
            attempt,
            "crowd",
        )
        node_attributes = items.drop("length", "buckets").dropDuplicates(["node"])
        items = materialize(
            node_attributes.join(rehashed.select("node", "length", "buckets"), "node")
        )
    rows = reduce(
        DataFrame.unionByName,
        [*attempt_results, items.withColumn("crowd", F.lit(None).cast("bigint"))],
    )
    group_key = F.struct(
        F.isnotnull("crowd").alias("is_crowd"),
        F.coalesce("crowd", "settled").alias("name"),
    )
    return rows.withColumn("part", F.when(group_key["name"].isNotNull(), group_key))
