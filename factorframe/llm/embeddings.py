"""Near-duplicate vector detection with Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, SoCG 2004).

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance. Each hash function
quantizes a Gaussian projection into equal-width slots, each hash table combines several hashes into a bucket key, and
vectors that share a bucket in any table are compared exactly.

The number of hashes scales with the number of vectors per label. Dense clusters that still produce oversized buckets
are rehashed with more hash functions (see ``crowds``).

Replicating every vector to all its buckets would shuffle the data once per table. Instead, buckets are prefiltered
using a quantized *code* (one byte per dimension, at most 256), and the full vector is shuffled only to the buckets
where its code has a candidate match.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.llm.batches import compute_bucket_keys
from factorframe.llm.crowds import (
    MISS_RATIO,
    OVERFULL_BLOCKS,
    HashFamily,
    rehash_dense_clusters,
    with_buckets,
)
from factorframe.llm.tiles import compare_tiles, assign_tiles
from factorframe.plans.arrays import to_matrix, to_vectors
from factorframe.plans.graphs import connected_components, min_reachable_nodes
from factorframe.plans.joins import lookup_join
from factorframe.plans.workspace import materialize

VECTORS_PER_BLOCK = 1024
# A code is at most a quarter of a vector's size, so a block of codes holds four times as many rows.
CODE_BLOCKS = 4
PAIRS_PER_PASS = 1 << 19
# Hash slot width, as a multiple of the maximum match distance.
SLOT_WIDTH = 5.0
FEWEST_HASHES = 4
MOST_HASHES = 250_000
TABLES_PER_PASS = 32
CODE_BYTES = 256
# Quantization steps per standard deviation of a coordinate.
CODE_STEPS = 32
# Fraction of the false-negative budget allocated to the codes of longer vectors. The hash tables get the rest.
CODES_SHARE = 0.01
# Codes are shuffled with their bucket keys for this many tables, enough for nearly all close duplicates to collide.
TABLES_RECALLED = 2
# Link schema: a node, a node connected to it, and the increment to the first node's link count.
LINKS = "node bigint, other bigint, n_links bigint"
USABLE = (
    "node IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)"
    " AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that a single hash maps two points ``distance`` apart to the same slot."""
    ratio = width / distance
    return (
        math.erf(ratio / math.sqrt(2))
        - math.sqrt(2 / math.pi) * (1 - math.exp(-(ratio**2) / 2)) / ratio
    )


@dataclass(frozen=True)
class LshScheme:
    """Hash tables and codes with a combined false-negative rate of at most ``miss`` for a pair at ``least_cosine``."""

    least_cosine: float
    miss: float

    def __post_init__(self):
        if not 0 < self.least_cosine < 1 or not 0 < self.miss < 1:
            raise ValueError("least_cosine and miss must lie between 0 and 1")

    @property
    def radius(self) -> float:
        """The maximum Euclidean distance at which two unit vectors match."""
        return math.sqrt(2 - 2 * self.least_cosine)

    def collision(self, distance: float) -> float:
        """Return the single-hash collision probability for two unit vectors ``distance`` apart."""
        return collision_probability(distance, SLOT_WIDTH * self.radius)

    def tables(self, num_hashes: int, attempt: int = 0) -> int:
        """Return the number of tables needed to meet the recall target with ``num_hashes`` hashes per table."""
        miss = self.miss * (1 - CODES_SHARE) * (1 - MISS_RATIO) * MISS_RATIO**attempt
        return math.ceil(
            math.log(miss) / math.log1p(-(self.collision(self.radius) ** num_hashes))
        )

    def first_hashes(self, num_vectors: Column) -> Column:
        """Return the initial hashes per table, targeting one block of unrelated vectors per bucket."""
        required_hashes = F.ceil(
            F.log(VECTORS_PER_BLOCK / num_vectors)
            / math.log(self.collision(math.sqrt(2)))
        )
        max_hashes = next(
            n for n in itertools.count(1) if n * self.tables(n) > MOST_HASHES
        )
        return F.least(
            F.greatest(required_hashes, F.lit(FEWEST_HASHES)), F.lit(max_hashes)
        ).cast("int")

    def keys(self, vectors: pa.Array, num_hashes: int, attempt: int = 0) -> np.ndarray:
        """Return each vector's bucket key in every hash table."""
        num_tables = self.tables(num_hashes, attempt)

        def compute_batch_keys(unit_vectors: np.ndarray, start: int) -> np.ndarray:
            rng = np.random.default_rng([attempt, start])
            width = num_hashes * min(num_tables - start, TABLES_PER_PASS)
            projected = (
                unit_vectors
                @ rng.standard_normal((unit_vectors.shape[1], width))
                / (SLOT_WIDTH * self.radius)
            )
            return (
                compute_bucket_keys(
                    np.floor(projected + rng.random(width)).astype(np.int64), num_hashes
                )
                ^ start
            )

        def compute_all_keys(unit_vectors: np.ndarray) -> np.ndarray:
            return np.hstack(
                [
                    compute_batch_keys(unit_vectors, start)
                    for start in range(0, num_tables, TABLES_PER_PASS)
                ]
            )

        return to_matrix(_map_unit_vectors(vectors, compute_all_keys), num_tables)

    def code_gap(self, code_bytes: int) -> float:
        """Return the maximum root mean square difference between the codes of two matching vectors.

        Rotation preserves distances, and rounding adds at most one quantization step. Projecting to fewer dimensions
        can also inflate a distance, but the probability of exceeding this bound stays within the codes' share of the
        false-negative budget (Dasgupta and Gupta, 2003).
        """
        distortion = 1.0
        log_bound = 2 * math.log(CODES_SHARE * self.miss) / CODE_BYTES
        while (
            code_bytes == CODE_BYTES
            and 1 - distortion + math.log(distortion) > log_bound
        ):
            distortion += 0.01
        return CODE_STEPS * self.radius * math.sqrt(distortion) + 1 + 1e-6


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors, len(vectors[0])).astype(np.float64)
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _map_unit_vectors(
    vectors: pa.Array, func: Callable[[np.ndarray], np.ndarray]
) -> pa.ListArray:
    """Group vectors by length and apply ``func`` to each group's normalized matrix, preserving input order."""
    lengths = pc.list_value_length(vectors).to_numpy()
    mapped = [
        to_vectors(func(_to_unit_vectors(vectors.filter(lengths == length))))
        for length in np.unique(lengths)
    ]
    return pa.concat_arrays(mapped).take(np.argsort(np.argsort(lengths, kind="stable")))


def codes(vectors: pa.Array) -> pa.Array:
    """Project each normalized vector onto at most ``CODE_BYTES`` random orthogonal directions and quantize to int8."""

    def encode(unit_vectors: np.ndarray) -> np.ndarray:
        dim = unit_vectors.shape[1]
        directions = np.linalg.qr(
            np.random.default_rng(dim).standard_normal((dim, min(dim, CODE_BYTES)))
        )[0]
        return (
            np.rint(unit_vectors @ directions * (CODE_STEPS * math.sqrt(dim)))
            .clip(-127, 127)
            .astype(np.int8)
        )

    return _map_unit_vectors(vectors, encode)


def _dot_product(left: str, right: str) -> Column:
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (a, b) -> a + b)"
    )


def _lookup_collision_probability(hashing: LshScheme, own: str, other: str) -> Column:
    """Look up the collision probability of two vector columns, precomputed at distance intervals of 0.01."""
    cosine = F.nanvl(
        F.try_divide(
            _dot_product(own, other),
            F.sqrt(_dot_product(own, own) * _dot_product(other, other)),
        ),
        F.lit(0),
    )
    distance_bin = F.floor(
        100 * F.sqrt(2 - 2 * F.greatest(F.least(cosine, F.lit(1)), F.lit(-1)))
    )
    return F.lit([hashing.collision((step + 0.5) / 100) for step in range(201)])[
        distance_bin
    ]


def _entries(rows: DataFrame, max_earlier_tables: int = MOST_HASHES) -> DataFrame:
    """Explode to one row per table, with its ``bucket`` and up to the first ``max_earlier_tables`` ``earlier`` keys."""
    exploded = rows.selectExpr("*", "posexplode(buckets) AS (table_no, bucket)")
    earlier_buckets = F.expr(
        f"slice(buckets, 1, least(table_no, {max_earlier_tables}))"
    )
    return exploded.withColumn("earlier", earlier_buckets).drop("buckets", "table_no")


def _iter_new_pairs(
    are_close: Callable[[slice, slice], np.ndarray],
    tile: pa.Table,
    left: slice,
    right: slice,
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs for close rows that share no clique, dense cluster or earlier bucket."""
    earlier_buckets = to_matrix(tile["earlier"], len(tile["earlier"][0])).T
    batch_size = max(PAIRS_PER_PASS // len(tile), 1)
    for start in range(0, left.stop, batch_size):
        lhs = slice(start, min(start + batch_size, left.stop))
        rhs = slice(max(right.start, start), right.stop)
        is_close = are_close(lhs, rhs)
        pairs = np.stack(np.unravel_index(np.flatnonzero(is_close), is_close.shape)) + [
            [lhs.start],
            [rhs.start],
        ]
        pairs = pairs[:, pairs[0] < pairs[1]]
        if pairs.size:
            for column in ("settled", "crowd"):
                pairs = pairs[
                    :,
                    pc.not_equal(*map(tile[column].take, pairs))
                    .fill_null(True)
                    .to_numpy(),
                ]
            for buckets in earlier_buckets:
                pairs = pairs[:, buckets[pairs[0]] != buckets[pairs[1]]]
            yield pairs


def _screen_tile(
    hashing: LshScheme, tile: pa.Table, left: slice, right: slice
) -> pa.Table:
    """Return ``(node, bucket)`` for rows with a candidate match by code. The sums are small enough to be exact."""
    width = len(tile["code"][0])
    code_matrix = to_matrix(tile["code"], width).astype(np.float32)
    offsets = (
        (code_matrix**2).sum(axis=1)
        - math.ceil(width * hashing.code_gap(width) ** 2 / 2)
    ) / 2

    def are_close(lhs: slice, rhs: slice) -> np.ndarray:
        return (
            code_matrix[lhs] @ code_matrix[rhs].T >= offsets[lhs, None] + offsets[rhs]
        )

    has_candidate = np.zeros(len(tile), bool)
    for pairs in _iter_new_pairs(are_close, tile, left, right):
        has_candidate[pairs] = True
    return tile.select(["node", "bucket"]).filter(has_candidate)


def _link_tile(
    least_cosine: float, tile: pa.Table, left: slice, right: slice
) -> pa.Table:
    """Return ``LINKS`` for rows with matches outside their clique. A pair counts only in its first colliding table."""
    unit_vectors = _to_unit_vectors(tile["vector"])
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for pairs in _iter_new_pairs(
        lambda lhs, rhs: unit_vectors[lhs] @ unit_vectors[rhs].T >= least_cosine,
        tile,
        left,
        right,
    ):
        n_links += np.bincount(
            pairs.ravel(), copies[pairs[::-1].ravel()], len(tile)
        ).astype(np.int64)
        roots = min_reachable_nodes(len(tile), roots[pairs])[roots]
    return pa.table({"node": nodes, "other": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _find_cliques(
    distinct_vectors: DataFrame, vectors: DataFrame, hashing: LshScheme, block_size: int
) -> DataFrame:
    """Return ``(node, copies, clique)`` for vectors within half the threshold angle of an oversized bucket's pivot.

    By the triangle inequality all members of a clique match each other, so pairwise comparison can be skipped.
    """
    entries = _entries(distinct_vectors)
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.expr("min_by(node, xxhash64(node)) AS pivot")
    )
    oversized = buckets.filter(F.col("size") > OVERFULL_BLOCKS * block_size)
    pivots = materialize(
        oversized.join(
            distinct_vectors.selectExpr("node AS pivot", "code AS pivot_code"), "pivot"
        )
    )
    squared_distance = "aggregate(zip_with(code, pivot_code, (a, b) -> pow(int(a) - b, 2)), 0D, (a, b) -> a + b)"
    candidates = lookup_join(entries, pivots, "bucket", "inner")
    candidates = candidates.filter(
        f"sqrt({squared_distance} / size(code)) <= {hashing.code_gap(CODE_BYTES) / 2 + 1}"
    )
    candidates = materialize(candidates.select("node", "copies", "pivot").distinct())

    pivot_vectors = materialize(
        vectors.toDF("pivot", "pivot_label", "centre").join(pivots, "pivot", "semi")
    )
    norms = F.sqrt(_dot_product("vector", "vector")), F.sqrt(
        _dot_product("centre", "centre")
    )
    in_range = norms[0].between(1e-100, 1e100) & norms[1].between(1e-100, 1e100)
    half_angle = math.acos(hashing.least_cosine) / 2
    is_near_pivot = (
        _dot_product("vector", "centre")
        >= (math.cos(half_angle) + 1e-9) * norms[0] * norms[1]
    )
    members = lookup_join(
        candidates.join(vectors, "node"),
        pivot_vectors,
        "pivot",
        "inner",
        skewed_like=candidates,
    )
    members = members.filter(F.expr("label = pivot_label") & in_range & is_near_pivot)
    return materialize(
        members.groupBy("node", "copies").agg(
            F.expr("min_by(pivot, xxhash64(pivot)) AS clique")
        )
    )


def _find_candidate_buckets(
    bucketed: DataFrame, hashing: LshScheme, block_size: int
) -> DataFrame:
    """Return ``(node, promising)``, listing the buckets (at most one per table) where a vector may have a new match."""
    entries = _entries(
        bucketed.select("node", "settled", "crowd", "part", "code", "buckets"),
        TABLES_RECALLED,
    )
    tiled = assign_tiles(entries, "bucket", "part", F.lit(1), block_size).drop("part")
    tiled = tiled.withColumn("width", F.size("code"))
    screen_fn = partial(_screen_tile, hashing)
    candidates = compare_tiles(
        tiled, ["bucket", "width"], screen_fn, "node bigint, bucket bigint"
    )
    return materialize(
        candidates.groupBy("node").agg(F.collect_set("bucket").alias("promising"))
    )


def _find_links(
    distinct_vectors: DataFrame,
    vectors: DataFrame,
    hashing: LshScheme,
    family: HashFamily,
    block_size: int,
) -> DataFrame:
    """Return the ``LINKS`` between distinct vectors.

    ``distinct_vectors`` has columns ``(node, copies, length, buckets, code)``, and ``vectors`` has
    ``(node, label, vector)``.
    """
    cliques = _find_cliques(distinct_vectors, vectors, hashing, block_size)
    clique_sizes = materialize(
        cliques.groupBy("clique").agg(F.sum("copies").alias("total"))
    )
    clique_links = lookup_join(cliques, clique_sizes, "clique").selectExpr(
        "node", "clique AS other", "total - copies AS n_links"
    )

    with_cliques = distinct_vectors.join(
        cliques.selectExpr("node", "clique AS settled"), "node", "left"
    )
    bucketed = rehash_dense_clusters(
        with_cliques.withColumn("weight", F.lit(1)),
        vectors,
        family,
        CODE_BLOCKS * block_size,
    )
    candidate_buckets = _find_candidate_buckets(
        bucketed, hashing, CODE_BLOCKS * block_size
    )
    candidates = bucketed.drop("code", "weight", "length").join(
        candidate_buckets, "node"
    )
    entries = _entries(materialize(candidates.join(vectors, "node"))).filter(
        "array_contains(promising, bucket)"
    )
    tiled = assign_tiles(
        entries.drop("promising"), "bucket", "part", F.lit(1), block_size
    ).drop("part")
    tiled = tiled.withColumn("width", F.size("vector"))
    link_fn = partial(_link_tile, hashing.least_cosine)
    return clique_links.union(
        compare_tiles(tiled, ["bucket", "label", "width"], link_fn, LINKS)
    )


def _deduplicate_by_id(valid_rows: DataFrame) -> DataFrame:
    """Materialize one ``(node, label, vector)`` per id, with ``code`` and a 128-bit fingerprint ``(digest, check)``."""
    vectors = (
        valid_rows.groupBy("node")
        .agg(F.min(F.struct("label", "vector")).alias("own"))
        .select("node", "own.*")
    )
    derived_columns = {
        "code": F.arrow_udf(codes, "array<tinyint>")("vector"),
        "digest": F.xxhash64("label", "vector"),
        "check": F.xxhash64(F.lit(1), "label", "vector"),
    }
    return materialize(vectors.withColumns(derived_columns))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    least_cosine: float,
    miss: float = 1e-5,
    block_size: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, embedding, label)``.

    Vectors with the same label and length are linked if their cosine similarity, in double precision, is at least
    ``least_cosine``. There are no false positives, and a pair exactly at the threshold is missed with probability
    ``miss``, regardless of table size. ``n_links`` counts directly linked vectors, and ``component_id`` is the smallest
    id in the connected component.

    Exact duplicates are collapsed into one row, and a dense cluster of near-duplicates is counted as a clique. The rest
    of a bucket is compared in tiles of about ``block_size`` squared, each returning one row per linked vector.

    A row is kept with no links if its id or label is null, or its vector is null, empty, zero or contains a null or
    non-finite value. Rows that share an id are represented by their smallest valid vector. Vector lengths may vary.
    Other columns are ignored regardless of name, and empty input produces an empty result.
    """
    hashing = LshScheme(least_cosine, miss)
    family = HashFamily(
        "vector",
        hashing.tables,
        hashing.keys,
        partial(_lookup_collision_probability, hashing),
        MOST_HASHES,
    )
    rows = embeddings.selectExpr(
        "CAST(vec_id AS bigint) AS node", "label", "embedding AS vector"
    )
    deduplicated = _deduplicate_by_id(rows.filter(USABLE))
    num_hashes = hashing.first_hashes(F.count_distinct("digest")).alias("length")
    with_num_hashes = lookup_join(
        deduplicated,
        materialize(deduplicated.groupBy("label").agg(num_hashes)),
        "label",
    )
    hashed = with_buckets(
        with_num_hashes.withColumn("width", F.size("vector")),
        family,
        0,
        "label",
        "width",
    )
    representative = F.min(F.struct("node", "length", "buckets", "code")).alias("first")
    distinct_vectors = hashed.groupBy("digest", "check").agg(
        representative, F.count("*").alias("copies")
    )
    distinct_vectors = materialize(
        distinct_vectors.select("digest", "check", "copies", "first.*")
    )

    vectors = deduplicated.select("node", "label", "vector")
    links = materialize(
        _find_links(
            distinct_vectors.drop("digest", "check"),
            vectors,
            hashing,
            family,
            block_size,
        )
    )
    by_fingerprint = (
        distinct_vectors.join(
            links.groupBy("node").agg(F.sum("n_links").alias("gained")), "node", "left"
        )
        .join(connected_components(links.select("node", "other")), "node", "left")
        .selectExpr(
            "digest",
            "check",
            "copies - 1 + coalesce(gained, 0) AS n_links",
            "coalesce(root, node) AS root",
        )
    )
    by_node = lookup_join(
        deduplicated.select("node", "digest", "check"),
        materialize(by_fingerprint),
        "digest",
        also_on=["check"],
    )
    return lookup_join(rows.select("node"), by_node, "node").selectExpr(
        "node AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, node) AS component_id",
        "coalesce(root = node, true) AS kept",
    )
