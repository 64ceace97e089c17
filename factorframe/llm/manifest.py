"""A Merkle manifest of a corpus: a root hash that commits to every row, and a short inclusion proof per row.

The leaves of each source form a tree ordered by id. The roots of these trees, the *subroots*, form a top-level tree
ordered by source. A change to one source therefore affects no other source's subroot.

Every node is labelled with the interval ``[lo, hi)`` of the leaf ranks that it covers in its tree, and intervals nest.
A node's parent is the node one level up whose interval contains its own. Its siblings are the children that lie in the
difference of the two intervals. Building proofs thus takes one join per level, with no parent pointers or recursion
over rows. The join key ``lo div fanout ** level`` turns the range join into an equi-join with at most ``fanout`` rows
per key.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe import filesystem
from factorframe.plans.joins import lookup_join
from factorframe.plans.running import replicate_rows, number_rows, running_sum
from factorframe.plans.workspace import (
    materialize,
    save_and_measure,
    scratch_scope,
    write_table,
)

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16
SUMMARY_FILE = "_MANIFEST"
# Duplicate rows are stored as one entry, whose leaves have consecutive ranks starting at ``lo``.
ENTRIES_SCHEMA = "tree binary, doc_id bigint, digest string, copies bigint, lo bigint"
INTERVAL_DIGEST_SCHEMA = "lo bigint, hi bigint, digest string"
NODES_SCHEMA = f"tree binary, {INTERVAL_DIGEST_SCHEMA}, children array<struct<{INTERVAL_DIGEST_SCHEMA}>>"
# Each tree ends in a sentinel root node (the ``cap``), which sits above the Merkle root and is excluded from proofs.
IS_ROOT_NODE = "lo = 0 AND size(children) = 1"
TOP_LEAF_EXPRS = ("binary('') AS tree", "place AS lo", "place + 1 AS hi", "digest")
SOURCE_EXPR = "if(length(tree) > 0, substring(string(tree), 2), NULL) AS source"
PROOF_SCHEMA = "array<struct<before: string, after: string>>"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the hex SHA-256 of a row's fields, each encoded as ``<UTF-8 byte count>:<text>``, or ``-`` if null."""

    def encode_field(name: str) -> Column:
        value = F.col(f"`{name}`").cast("string")
        return F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root hash from a leaf digest and its proof.

    Each proof step holds the concatenated digests of the siblings ``before`` and ``after`` the current node.
    """
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )


def _explode_copies(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, indexed by ``copy``. Only rows with multiple copies are shuffled."""
    single_rows = df.filter(F.col(count_col) == 1).withColumn(
        "copy", F.lit(0).cast("bigint")
    )
    return single_rows.union(
        replicate_rows(df.filter(F.col(count_col) > 1), count_col, "copy")
    )


def _build_leaves(entries: DataFrame) -> DataFrame:
    interval_exprs = "lo + copy AS lo", "lo + copy + 1 AS hi"
    return _explode_copies(entries, "copies").selectExpr(
        "tree", *interval_exprs, "digest", "doc_id"
    )


def _write_levels(leaves: DataFrame, output_dir: str, fanout: int) -> list[DataFrame]:
    """Write all trees level by level as ``NODES_SCHEMA`` tables, until each tree has its sentinel root node."""
    levels, nodes = [], leaves
    while True:
        level = len(levels) + 1
        children = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias(
            "children"
        )
        grouped = nodes.groupBy("tree", F.expr(f"lo div {fanout**level}")).agg(
            F.min("lo").alias("lo"), children
        )
        digest = f"if({IS_ROOT_NODE}, children[0].digest, sha2(array_join(children.digest, ''), 256)) AS digest"
        parents = grouped.selectExpr(
            "tree", "lo", "element_at(children, -1).hi AS hi", digest, "children"
        )
        write_level = partial(write_table, path=f"{output_dir}/level={level}")
        parents, metrics = save_and_measure(
            parents, write_level, growing=F.count_if(~F.expr(IS_ROOT_NODE))
        )
        levels.append(parents)
        if not metrics["growing"]:
            return levels
        nodes = parents.filter(~F.expr(IS_ROOT_NODE))


def _get_root_nodes(levels: list[DataFrame]) -> DataFrame:
    roots = (
        nodes.filter(IS_ROOT_NODE).withColumn("level", F.lit(level))
        for level, nodes in enumerate(levels, 1)
    )
    return reduce(DataFrame.union, roots)


def _propagate_proofs(
    nodes: DataFrame, parents: DataFrame, bucket_width: int
) -> DataFrame:
    """Join each node to its parent's ``subroot`` and ``proof``, prepending a proof step for the node's siblings."""
    parents = parents.select(
        F.struct("*").alias("parent"), F.expr(f"{IS_ROOT_NODE} AS is_cap")
    )
    same_bucket = (
        f"tree = parent.tree AND lo div {bucket_width} = parent.lo div {bucket_width}"
    )
    joined = nodes.join(
        parents.hint("merge"),
        F.expr(f"{same_bucket} AND parent.lo <= lo AND hi <= parent.hi"),
    )
    before, after = (
        f"array_join(filter(parent.children, child -> {predicate}).digest, '')"
        for predicate in ("child.hi <= lo", "child.lo >= hi")
    )
    step = f"array(struct({before} AS before, {after} AS after))"
    return joined.selectExpr(
        *nodes.columns,
        "parent.subroot",
        f"if(is_cap, array(), {step}) || parent.proof AS proof",
    )


class Manifest:
    """A manifest written by ``write_manifest``.

    Attributes:
        root: the digest that commits to the whole corpus, or None if the corpus is empty.
    """

    def __init__(self, spark: SparkSession, path: str):
        summary = json.loads(filesystem.read_text(spark, f"{path}/{SUMMARY_FILE}"))
        self.root = summary["root"]
        self._fields = summary["fields"]
        self._fanout = summary["fanout"]

        def read_table(name: str, schema: str = NODES_SCHEMA) -> DataFrame:
            return spark.read.schema(schema).parquet(
                filesystem.literal(f"{path}/{name}")
            )

        self._entries = read_table("entries", ENTRIES_SCHEMA)
        self._subroots = read_table(
            "subroots", f"{NODES_SCHEMA}, level int, place bigint"
        )
        self._sources, self._top = (
            [read_table(f"{name}/level={level + 1}") for level in range(summary[name])]
            for name in ("sources", "top")
        )

    def subroots(self) -> DataFrame:
        """Return ``(source, n_leaves, subroot)``. A subroot changes if and only if its source's rows change."""
        return self._subroots.selectExpr(
            SOURCE_EXPR, "hi AS n_leaves", "digest AS subroot"
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return ``(source, doc_id, change)`` for every id ``added``, ``removed`` or ``changed`` in a source.

        No text is read, and leaves are compared only for sources whose subroots differ. An id that moves is reported
        as removed from one source and added to the other. An id is changed if its rows differ in content or count.
        All null ids in a source count as one id. Either manifest may be empty, but both must cover the same fields.
        """
        if previous._fields != self._fields:
            raise ValueError(
                f"the manifests cover different fields: {previous._fields} and {self._fields}"
            )
        subroot_counts = (
            self._subroots.union(previous._subroots).groupBy("tree", "digest").count()
        )
        changed_trees = materialize(
            subroot_counts.filter("count = 1").select("tree").distinct()
        )
        current = self._entries.selectExpr("*", "copies AS n_now", "0L AS n_before")
        combined = current.union(
            previous._entries.selectExpr("*", "0L AS n_now", "copies AS n_before")
        )
        totals = [F.sum(name).alias(name) for name in ("n_now", "n_before")]
        leaves = (
            lookup_join(combined, changed_trees, "tree", "semi")
            .groupBy("tree", "doc_id", "digest")
            .agg(*totals)
        )
        id_counts = leaves.groupBy("tree", "doc_id").agg(
            *totals, F.expr("bool_or(n_now != n_before) AS differs")
        )
        change_expr = "CASE WHEN n_before = 0 THEN 'added' WHEN n_now = 0 THEN 'removed' ELSE 'changed' END AS change"
        return id_counts.filter("differs").selectExpr(
            SOURCE_EXPR, "doc_id", change_expr
        )

    def proofs(self) -> DataFrame:
        """Return ``(doc_id, leaf, subroot, root, proof)`` for every leaf, with proof steps in leaf-to-root order."""
        return self._with_proofs(
            _build_leaves(self._entries).withColumnRenamed("digest", "leaf")
        )

    def verify(self, documents: DataFrame) -> DataFrame:
        """Verify each input row, returning the columns of ``proofs`` plus ``folded_root`` and ``verified``.

        A row is verified if hashing its digest with the stored siblings of its leaf reproduces the root. Rows are
        matched to leaves by content, and duplicate rows get separate leaves until those run out. A changed row is
        checked against the first unmatched leaf with its id. If there is no such leaf, or its id is null, it fails
        verification and its proof columns are null.
        """
        expected = self._entries.selectExpr(
            "doc_id", "digest", "struct(tree, lo, copies) AS entry"
        )
        grouped = (
            self._presented(documents)
            .unionByName(expected, allowMissingColumns=True)
            .groupBy("doc_id", "digest")
        )
        counts = materialize(
            grouped.agg(
                F.expr("count_if(entry IS NULL) AS n_rows"),
                F.min("entry").alias("entry"),
            )
        )
        unmatched_leaves = (
            counts.filter("n_rows = 0")
            .groupBy("doc_id")
            .agg(F.expr("min(struct(entry, digest AS leaf)) AS first"))
        )
        changed = counts.filter("entry IS NULL").drop("entry")
        changed = lookup_join(
            changed, materialize(unmatched_leaves.select("doc_id", "first.*")), "doc_id"
        )
        matched = (
            counts.filter("entry IS NOT NULL")
            .withColumn("leaf", F.col("digest"))
            .unionByName(changed)
        )
        rank = "entry.lo + least(copy, entry.copies - 1)"
        ranked = _explode_copies(matched, "n_rows").selectExpr(
            "entry.tree",
            f"{rank} AS lo",
            f"{rank} + 1 AS hi",
            "doc_id",
            "leaf",
            "digest",
        )
        recomputed = self._with_proofs(
            ranked, compute_root_from_proof("digest", "proof").alias("folded_root")
        )
        unmatched_rows = ranked.filter("leaf IS NULL").select(
            "doc_id", F.lit(self.root).cast("string").alias("root")
        )
        verified = F.expr("coalesce(folded_root = root, false) AS verified")
        return recomputed.unionByName(unmatched_rows, allowMissingColumns=True).select(
            "*", verified
        )

    def missing(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, leaf)`` for leaves with no matching input row, matching one-to-one by content."""
        leaves = _build_leaves(self._entries).select("doc_id", "digest")
        return leaves.exceptAll(self._presented(documents)).withColumnRenamed(
            "digest", "leaf"
        )

    def _presented(self, documents: DataFrame) -> DataFrame:
        return documents.select(
            F.col("doc_id").cast("bigint"), leaf_digest(self._fields).alias("digest")
        )

    def _descend(
        self, leaves: DataFrame, levels: list[DataFrame], roots: DataFrame
    ) -> DataFrame:
        """Propagate ``subroot`` and ``proof`` from the root nodes to the leaves. Leaf proofs are never shuffled."""
        parents = roots.filter(F.col("level") == len(levels)).drop("level")
        for level in range(len(levels) - 1, 0, -1):
            internal_nodes = _propagate_proofs(
                levels[level - 1].filter(~F.expr(IS_ROOT_NODE)),
                parents,
                self._fanout ** (level + 1),
            )
            parents = internal_nodes.unionByName(
                roots.filter(F.col("level") == level).drop("level")
            )
        return _propagate_proofs(leaves, parents, self._fanout)

    def _with_proofs(self, leaves: DataFrame, *extra_cols: Column) -> DataFrame:
        initial_cols = {
            "subroot": F.lit(None).cast("string"),
            "proof": F.array().cast(PROOF_SCHEMA),
        }
        top_leaves = self._subroots.selectExpr("struct(*) AS cap", *TOP_LEAF_EXPRS)
        roots = self._descend(
            top_leaves, self._top, _get_root_nodes(self._top).withColumns(initial_cols)
        )
        roots = materialize(
            roots.selectExpr("cap.*", "digest AS subroot", "proof").drop("place")
        )
        root_hash = F.lit(self.root).cast("string").alias("root")
        return self._descend(leaves, self._sources, roots).select(
            "doc_id", "leaf", "subroot", root_hash, "proof", *extra_cols
        )


def write_manifest(
    documents: DataFrame,
    path: str,
    fields: Sequence[str] = FIELDS,
    fanout: int = FANOUT,
) -> Manifest:
    """Write a manifest to a new directory. ``documents`` must have ``doc_id``, ``source`` and the given ``fields``.

    Every row becomes a leaf holding its ``leaf_digest``, so text of any length is hashed in full during the scan and
    never shuffled, and null is distinct from empty. While a tree has multiple nodes, each group of ``fanout``
    consecutive nodes, including a shorter final group, is reduced to the SHA-256 of their hex digests. Sources are
    sorted in byte order, nulls first. Within a source, rows are sorted by id (nulls first) and then by digest, and each
    duplicate row gets its own leaf. Other columns are ignored regardless of their names. An empty input has no leaves
    and a root of None.
    """
    if fanout < 2:
        raise ValueError("a node needs at least two children")
    spark = documents.sparkSession
    tree_key = F.expr("binary(coalesce('+' || string(source), '')) AS tree")
    hashed = documents.select(
        tree_key, F.col("doc_id").cast("bigint"), leaf_digest(fields).alias("digest")
    )
    with scratch_scope():
        deduplicated = hashed.groupBy(*hashed.columns).agg(F.count("*").alias("copies"))
        cumulative = running_sum(
            deduplicated, ["tree"], ["doc_id", "digest"], "copies", "through"
        )
        entries = write_table(
            cumulative.selectExpr(*deduplicated.columns, "through - copies AS lo"),
            f"{path}/entries",
        )
        source_levels = _write_levels(_build_leaves(entries), f"{path}/sources", fanout)
        subroots = write_table(
            number_rows(_get_root_nodes(source_levels), [], ["tree"], "place"),
            f"{path}/subroots",
        )
        top_levels = _write_levels(
            subroots.selectExpr(*TOP_LEAF_EXPRS), f"{path}/top", fanout
        )
    root = next((row.digest for row in top_levels[-1].select("digest").collect()), None)
    summary = {
        "root": root,
        "fields": list(fields),
        "fanout": fanout,
        "sources": len(source_levels),
        "top": len(top_levels),
    }
    filesystem.write_text_atomic(spark, f"{path}/{SUMMARY_FILE}", json.dumps(summary))
    return Manifest(spark, path)
