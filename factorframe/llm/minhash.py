"""Near-duplicate detection using fast similarity sketching (Dahlgaard, Knudsen and Thorup, FOCS 2017).

Sketches are split into LSH bands, documents that match on a band share a bucket, and every edge is verified against the
full shingle sets. Only connected components are needed, so the pairs in a bucket are never enumerated:

1. Deduplicate identical shingle sets.
2. Compare each document with one leader of its buckets, which connects a group of near-duplicates in linear time.
3. Drop buckets that now lie within one component. In the rest, prune documents that share too few shingles with other
   components to gain an edge. This clears hot buckets caused by a shared passage, again in linear time.
4. Rehash buckets that are still oversized, such as those of templated texts, with longer bands.
5. Compare bucket members in bounded tiles, using bitmaps of about three bits per shingle that give an upper bound on a
   pair's similarity. Full sets are shuffled only for the pairs that pass this filter.

Apart from the rehashing in step 4, no step discards a pair that shares a bucket and could connect two components.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.llm.batches import (
    sizes_to_offsets,
    compute_bucket_keys,
    hash_strings,
    map_texts,
    offsets_to_parent_indices,
    splitmix64_finalize,
    split_words,
    to_list_array,
    to_struct_array,
)
from factorframe.llm.crowds import MISS_RATIO, HashFamily, rehash_dense_clusters
from factorframe.llm.tiles import compare_tiles, assign_tiles
from factorframe.plans.arrays import to_vectors
from factorframe.plans.graphs import connected_components, min_reachable_nodes
from factorframe.plans.joins import lookup_join
from factorframe.plans.workspace import (
    materialize,
    save_and_measure,
    num_shuffle_partitions,
)

# A sketch coordinate has this many random low bits. The high bits hold the index of the pass that filled it.
VALUE_BITS = 48
MAX_SKETCH_SIZE = (1 << (63 - VALUE_BITS)) - 1
EMPTY_BIN = np.iinfo(np.uint64).max
SKETCH_CHUNK_BYTES = 1 << 20
SHINGLES_PER_BLOCK = 400_000
# Per-document overhead, in shingles, so that the block size also limits the number of documents in a block.
SHINGLES_PER_ROW = 600
# One block of bitmaps covers this many blocks of shingle sets.
BITMAP_BLOCKS = 4
WORD_PAIRS_PER_PASS = 1 << 18
SMALL_BUCKETS_PER_BLOCK = 64
# Maximum number of ids in a join's hash table, whether it is broadcast or built in each task.
MAX_HASH_JOIN_IDS = 1_000_000


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH banding parameters.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard index of at least ``percent``
    percent. The number of bands, each with ``band_rows`` coordinates, is chosen so that a pair exactly at the threshold
    has a false negative probability of about ``miss``. The probability is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss: float = 1e-6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.band_rows) < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss < 1
        ):
            raise ValueError(f"out of range: {self}")
        if self.bands * self.band_rows > MAX_SKETCH_SIZE:
            raise ValueError("so low a threshold needs fewer band_rows")

    @property
    def bands(self) -> int:
        """The number of bands in a sketch."""
        return self.bands_of(self.band_rows, 0)

    def bands_of(self, rows: int, attempt: int) -> int:
        """Return the number of bands of length ``rows`` needed to meet the recall target for ``attempt``."""
        collision_prob = (self.percent / 100) ** rows
        return (
            1
            if collision_prob == 1
            else math.ceil(
                math.log(self.miss * MISS_RATIO**attempt) / math.log1p(-collision_prob)
            )
        )

    def holds(self, overlap, size, other_size):
        """Check whether two sets sharing ``overlap`` shingles meet the threshold. Takes numbers, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.distinct)[words.codes]
    words_left = words.bounds[1:][offsets_to_parent_indices(words.bounds)] - np.arange(
        len(hashes)
    )
    shingles = hashes
    for shift in range(1, shingle_words):
        shingles = np.where(
            words_left > shift,
            splitmix64_finalize(shingles) + np.roll(hashes, -shift),
            shingles,
        )
    sets = []
    for start, stop in itertools.pairwise(words.bounds.tolist()):
        doc_shingles = np.sort(
            shingles[start : max(stop - shingle_words + 1, min(start + 1, stop))]
        )
        sets.append(
            np.concatenate(
                [
                    doc_shingles[:1],
                    doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                ]
            )
        )
    return sets


def compute_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Compute a sketch of ``size`` coordinates for each set.

    Two sets match on a coordinate with probability equal to their Jaccard index. Each pass hashes every element to a
    bin, and a bin keeps the minimum value from the earliest pass. The last ``size`` passes target one bin each, so that
    no bin stays empty. A set is dropped from later passes once all its bins are filled.
    """
    sketches = np.full((len(sets), size), EMPTY_BIN)
    elements = np.concatenate(sets)
    set_indices = offsets_to_parent_indices(sizes_to_offsets(list(map(len, sets))))
    unfinished = np.array([len(shingles) > 0 for shingles in sets])
    for pass_index, seed in enumerate(
        splitmix64_finalize(np.arange(1, 2 * size + 1, dtype=np.uint64))
    ):
        hashes = splitmix64_finalize(elements + seed)
        hashed_bins = ((hashes >> VALUE_BITS) * size >> (64 - VALUE_BITS)).view(
            np.int64
        )
        values = hashes & np.uint64((1 << VALUE_BITS) - 1) | np.uint64(
            pass_index << VALUE_BITS
        )
        np.minimum.at(
            sketches.reshape(-1),
            set_indices * size
            + (hashed_bins if pass_index < size else pass_index - size),
            values,
        )
        # Small sets need many passes and extra passes are no-ops, so check for completion only periodically.
        if pass_index < 8 or pass_index % 8 == 0:
            unfinished[unfinished] = sketches[unfinished].max(axis=1) == EMPTY_BIN
            if not unfinished.any():
                break
            active_mask = unfinished[set_indices]
            elements = elements[active_mask]
            set_indices = set_indices[active_mask]
    return sketches


def _summarize_texts(similarity: SimilaritySettings, texts: pa.Array) -> pa.StructArray:
    sets = build_shingle_sets(texts, similarity.shingle_words)
    sketches = compute_sketches(sets, similarity.bands * similarity.band_rows)
    return to_struct_array(
        n_shingles=np.array(list(map(len, sets)), np.int64),
        fingerprint=pa.array(list(map(xxhash.xxh3_128_digest, sets)), pa.binary()),
        buckets=to_vectors(compute_bucket_keys(sketches, similarity.band_rows)),
    )


def minhash_summary(text: Column | str, similarity: SimilaritySettings) -> Column:
    """Return a struct with the size, 128-bit ``fingerprint`` and per-band bucket keys of a text's shingle set."""
    schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    return map_texts(
        text, lambda: partial(_summarize_texts, similarity), schema, SKETCH_CHUNK_BYTES
    )


def _list_shingles(shingle_words: int, texts: pa.Array) -> pa.ListArray:
    sets = build_shingle_sets(texts, shingle_words)
    return to_list_array(
        np.concatenate(sets).view(np.int64), sizes_to_offsets(list(map(len, sets)))
    )


def _hint_id_join(ids: DataFrame) -> DataFrame:
    """Materialize ids and pick a join hint by row count, avoiding a shuffle or sort of the other side if possible."""
    ids, metrics = save_and_measure(ids, n_ids=F.count("*"))
    if metrics["n_ids"] <= MAX_HASH_JOIN_IDS:
        return ids.hint("broadcast")
    return ids.hint(
        "shuffle_hash"
        if metrics["n_ids"]
        <= MAX_HASH_JOIN_IDS * num_shuffle_partitions(ids.sparkSession)
        else "merge"
    )


def _filter_shared_keys(rows: DataFrame, key: str, id_col: str) -> DataFrame:
    """Keep rows whose ``key`` has multiple distinct ``id_col`` values, adding the minimum value as ``leader``."""
    id_ranges = rows.groupBy(key).agg(
        F.min(id_col).alias("leader"), F.max(id_col).alias("last")
    )
    return lookup_join(
        rows, materialize(id_ranges.filter("leader != last").drop("last")), key, "inner"
    )


def _find_links_to_leaders(
    sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    pairs = lookup_join(
        sets.filter("node != other"),
        sets.selectExpr("node AS other", "shingles AS theirs"),
        "other",
    )
    sizes = (
        F.size(col).cast("bigint")
        for col in (F.array_intersect("shingles", "theirs"), "shingles", "theirs")
    )
    return pairs.filter(similarity.holds(*sizes)).select("node", "other")


def _find_candidate_nodes(sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return nodes that share enough shingles with all other components combined to reach the threshold."""
    exploded = sets.select(
        "node",
        "root",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    overlaps = _filter_shared_keys(exploded, "shingle", "root").groupBy("node")
    overlaps = overlaps.agg(F.count("*").alias("common"), F.min("size").alias("size"))
    return overlaps.filter(
        similarity.holds(F.col("common"), F.col("size"), F.col("common"))
    ).select("node")


def _link_tile(
    similarity: SimilaritySettings, table: pa.Table, left: slice, right: slice
) -> pa.Table:
    """Return at most one edge per row, connecting the same components as all similar pairs in the two blocks."""
    sets = table["shingles"].chunk(0)
    roots = table["root"].to_numpy()
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(sizes)
    shingles = sets.flatten().dictionary_encode()
    codes = shingles.indices.to_numpy()
    present = np.zeros(len(shingles.dictionary), np.int32)
    edges = [np.empty((2, 0), np.int64)]
    for row in range(left.stop):
        start = max(right.start, row + 1)
        if (roots[start:] == roots[row]).all():
            continue
        row_codes = codes[offsets[row] : offsets[row + 1]]
        present[row_codes] = 1
        overlaps = np.add.reduceat(
            present.take(codes[offsets[start] :]), offsets[start:-1] - offsets[start]
        )
        present[row_codes] = 0
        matches = start + np.flatnonzero(
            similarity.holds(overlaps, sizes[row], sizes[start:])
        )
        edges.append(np.stack([np.full_like(matches, row), matches]))
    merged_roots = roots[min_reachable_nodes(len(table), np.hstack(edges))]
    return pa.table(
        {
            "node": roots[roots != merged_roots],
            "other": merged_roots[roots != merged_roots],
        }
    )


def _assign_comparison_groups(candidates: DataFrame, block_size: int) -> DataFrame:
    """Return ``(node, root, meeting)`` so that nodes with the same ``leader`` share a comparison group (``meeting``).

    Buckets that share a member form a cluster. If they overlap heavily, the whole cluster is one group, so each set is
    shuffled once rather than once per band. That would be quadratic for a long chain of buckets, so such clusters are
    grouped by leader instead.
    """
    clusters = connected_components(
        candidates.selectExpr("node", "leader AS other")
    ).toDF("node", "cluster")
    members = candidates.join(clusters, "node")
    sizes = members.groupingSets(
        [["cluster"], ["cluster", "leader"]], "cluster", "leader"
    )
    sizes = sizes.agg(F.count_distinct("node").cast("double").alias("size"))
    shuffle_cost = F.col("size") * F.ceil(F.col("size") * SHINGLES_PER_ROW / block_size)
    savings = sizes.groupBy("cluster").agg(
        F.sum(F.when(F.isnull("leader"), shuffle_cost).otherwise(-shuffle_cost)).alias(
            "saved"
        )
    )
    with_savings = lookup_join(
        members,
        materialize(savings.filter("saved > 0")),
        "cluster",
        skewed_like=clusters,
    )
    return with_savings.selectExpr(
        "node", "root", "if(saved IS NULL, cluster, leader) AS meeting"
    ).distinct()


def _rehash_with_longer_bands(
    similarity: SimilaritySettings, sets: pa.Array, rows: int, attempt: int
) -> np.ndarray:
    reseeded = [
        splitmix64_finalize(
            shingles.values.to_numpy().view(np.uint64) + np.uint64(attempt)
        )
        for shingles in sets
    ]
    return compute_bucket_keys(
        compute_sketches(reseeded, rows * similarity.bands_of(rows, attempt)), rows
    )


def _jaccard(own: str, other: str) -> Column:
    return F.size(F.array_intersect(own, other)) / F.size(F.array_union(own, other))


def bitmaps(sets: pa.Array) -> pa.Array:
    """Build a parity bitmap for each set, with 2 to 4 bits per shingle in a power-of-two number of 64-bit words.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference
    (Sandes et al., Inf. Systems 2020).
    """
    sizes = pc.list_value_length(sets).to_numpy()
    shingles = sets.flatten().to_numpy()
    widths = 1 << np.ceil(np.log2(np.maximum(sizes / 32, 1))).astype(np.int64)
    offsets = sizes_to_offsets(widths)
    set_indices = offsets_to_parent_indices(sizes_to_offsets(sizes))
    words = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(
        words,
        offsets[set_indices] + (shingles >> 6) % widths[set_indices],
        1 << (shingles & 63),
    )
    return to_list_array(words, offsets)


def _screen_tile(
    similarity: SimilaritySettings, table: pa.Table, left: slice, right: slice
) -> pa.Table:
    """Return ``(node, root, leader)`` for rows with a candidate match in another component. Matches share a leader."""
    nodes, roots, sizes = (
        table[name].to_numpy().astype(np.int64) for name in ("node", "root", "size")
    )
    widths = pc.list_value_length(table["bitmap"]).to_numpy()
    labels = np.arange(len(table))
    tolerances = sizes * (100 - similarity.percent) // (100 + similarity.percent)

    def group_by_width(block: slice) -> list[np.ndarray]:
        return [
            block.start + np.flatnonzero(widths[block] == width)
            for width in np.unique(widths[block])
        ]

    def xor_fold_bitmaps(rows: np.ndarray, width: int) -> np.ndarray:
        words = table["bitmap"].chunk(0).take(rows).flatten().to_numpy().view(np.uint64)
        return np.bitwise_xor.reduce(
            words.reshape(len(rows), -1, width), axis=1
        ).T.copy()

    for left_rows, right_rows in itertools.product(
        group_by_width(left), group_by_width(right)
    ):
        width = min(widths[left_rows[0]], widths[right_rows[0]])
        left_bits = xor_fold_bitmaps(left_rows, width)
        right_bits = xor_fold_bitmaps(right_rows, width)
        batch_size = max(WORD_PAIRS_PER_PASS // right_bits.size, 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(left_rows), batch_size)
        ):
            distances = np.bitwise_count(
                left_bits[:, batch, None] ^ right_bits[:, None]
            ).sum(axis=0, dtype=np.int32)
            # Add 1 to compensate for rounding both tolerances down.
            left_idx, right_idx = np.nonzero(
                distances
                <= tolerances[left_rows[batch], None] + (tolerances[right_rows] + 1)
            )
            edges = np.stack([left_rows[batch][left_idx], right_rows[right_idx]])
            edges = labels[
                edges[
                    :,
                    (roots[edges[0]] != roots[edges[1]])
                    & (labels[edges[0]] != labels[edges[1]]),
                ]
            ]
            labels = (
                min_reachable_nodes(len(table), edges)[labels] if edges.size else labels
            )
    leaders = nodes.copy()
    np.minimum.at(leaders, labels, nodes)
    return pa.table({"node": nodes, "root": roots, "leader": leaders[labels]}).filter(
        np.bincount(labels)[labels] > 1
    )


def _screen_candidates(
    members: DataFrame, sets: DataFrame, similarity: SimilaritySettings, block_size: int
) -> DataFrame:
    """Return ``(node, root, leader)`` so that bucket members that could be near-duplicates share a leader."""
    weight = (F.col("size") + SHINGLES_PER_ROW).alias("weight")
    nodes = sets.groupBy("node").agg(
        F.min("root").alias("settled"), F.sum(weight).alias("weight")
    )
    buckets = members.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))
    items = materialize(
        nodes.join(buckets, "node").withColumn("length", F.lit(similarity.band_rows))
    )
    family = HashFamily(
        "shingles",
        similarity.bands_of,
        partial(_rehash_with_longer_bands, similarity),
        _jaccard,
        MAX_SKETCH_SIZE,
    )
    entries = (
        rehash_dense_clusters(items, sets, family, block_size)
        .withColumn("bucket", F.explode("buckets"))
        .drop("buckets")
    )

    # Buckets recur across bands, so group those with identical members, and small ones with the same minimum node.
    is_small = f"sum(weight) <= {block_size // SMALL_BUCKETS_PER_BLOCK}"
    group_key = F.expr(f"if({is_small}, min(node), bit_xor(xxhash64(node))) AS meeting")
    buckets = entries.groupBy("bucket").agg(
        group_key, (F.min("part") != F.max("part")).alias("is_open")
    )
    group_members = lookup_join(
        entries, materialize(buckets.filter("is_open")), "bucket", "inner"
    )
    rows = (
        group_members.select("node", "part", "meeting")
        .distinct()
        .join(sets.drop("shingles"), "node")
    )
    tiled = assign_tiles(materialize(rows), "meeting", "part", weight, block_size).drop(
        "part"
    )
    screen = partial(_screen_tile, similarity)
    return materialize(
        compare_tiles(
            tiled, ["meeting"], screen, "node bigint, root bigint, leader bigint"
        ).distinct()
    )


def _find_cross_group_links(
    members: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    similarity: SimilaritySettings,
    block_size: int,
) -> DataFrame:
    """Find the remaining edges between ``components`` whose members share a bucket."""
    labelled = members.join(components, "node", "left").selectExpr(
        "bucket", "node", "coalesce(root, node) AS root"
    )
    unresolved = materialize(
        _filter_shared_keys(materialize(labelled), "bucket", "root").drop("leader")
    )
    unresolved_sets = sets.join(
        _hint_id_join(unresolved.select("node", "root").distinct()), "node"
    )
    candidates = unresolved_sets.join(
        _hint_id_join(_find_candidate_nodes(unresolved_sets, similarity)),
        "node",
        "semi",
    )
    signature_cols = {
        "size": F.size("shingles"),
        "bitmap": F.arrow_udf(bitmaps, "array<bigint>")("shingles"),
    }
    candidates, metrics = save_and_measure(
        candidates.withColumns(signature_cols), n_sets=F.count("*")
    )
    if not metrics["n_sets"]:
        return components.limit(0)
    screened = _screen_candidates(
        unresolved, candidates, similarity, BITMAP_BLOCKS * block_size
    )
    remaining = candidates.select("node", "shingles").join(
        _hint_id_join(_assign_comparison_groups(screened, block_size)), "node"
    )
    tiled = assign_tiles(
        remaining, "meeting", "root", F.size("shingles") + SHINGLES_PER_ROW, block_size
    )
    return compare_tiles(
        tiled, ["meeting"], partial(_link_tile, similarity), "node bigint, other bigint"
    )


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_size: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    Each component is identified by its minimum id, and that document is marked as kept.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle yields one shingle of all
    its words. Null texts and texts without words never match. Rows with a null id never match either; they are kept and
    have a null component. Rows that share an id count as one document with the union of their edges. The threshold is
    inclusive, and texts are never truncated. Other columns are ignored regardless of their names, and an empty input
    returns no rows. ``block_size`` limits the number of shingles that a task holds in memory.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("node"), "text")
    sketches = texts.select(
        "node", minhash_summary("text", similarity).alias("summary")
    )
    sketches = materialize(sketches.select("node", "summary.*"))
    valid_sketches = sketches.filter("node IS NOT NULL AND n_shingles > 0")

    exact_duplicates = _filter_shared_keys(
        valid_sketches.select("fingerprint", "node"), "fingerprint", "node"
    )
    exact_duplicates = exact_duplicates.filter("node != leader").selectExpr(
        "node", "leader AS other"
    )
    deduplicated = materialize(
        valid_sketches.groupBy("fingerprint", "buckets").agg(
            F.min("node").alias("node")
        )
    )
    members = materialize(
        _filter_shared_keys(
            deduplicated.selectExpr("node", "explode(buckets) AS bucket"),
            "bucket",
            "node",
        )
    )

    leaders = _hint_id_join(members.groupBy("node").agg(F.min("leader").alias("other")))
    shingles = map_texts(
        "text",
        lambda: partial(_list_shingles, similarity.shingle_words),
        "array<bigint>",
    )
    sets = materialize(
        texts.join(leaders, "node")
        .distinct()
        .select("node", "other", shingles.alias("shingles"))
    )
    components = connected_components(_find_links_to_leaders(sets, similarity))
    # Materialize first: two Python operators in one task would permanently double the executors' Python workers.
    cross_edges = materialize(
        _find_cross_group_links(
            members, sets.drop("other"), components, similarity, block_size
        )
    )

    roots = connected_components(exact_duplicates.union(components).union(cross_edges))
    return lookup_join(sketches.select("node", "n_shingles"), roots, "node").selectExpr(
        "node AS doc_id",
        "n_shingles",
        "coalesce(root, node) AS component_id",
        "coalesce(root = node, true) AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the minimum id in each component, with all its columns.

    Rows that share an id are deduplicated by text. Rows with a null id are all kept.
    """
    id_counts = (
        find_near_duplicates(documents, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = _hint_id_join(
        id_counts.filter("NOT kept OR count > 1").select("doc_id", "kept")
    )
    result = documents.join(duplicate_ids, "doc_id", "anti")
    repeated_ids = duplicate_ids.filter("kept")
    if not repeated_ids.isEmpty():
        result = result.union(
            documents.join(repeated_ids, "doc_id", "semi").dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return result.to(documents.schema)
