"""The columns that share the most raters.

The shared-rater counts are the sparse product ``AᵀA``, computed tile by tile. Columns are dealt into *bands*, and
a rater sends one list per band rather than one record per pair of columns. A task streams the lists of one pair
of bands, counts, and returns only each column's best few neighbors. The number of bands follows from the measured
size of the product, so every tile is bounded, and a heavy rater's lists are paired in as many tasks as they need.

A rater of nearly everything would still cost a count for every pair. But the ``min_common - 1`` heaviest raters
cannot make a pair qualify by themselves, so they are left out of the product and added back exactly: each column
is marked with those of them that rated it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorframe.functions.vectors import dot
from factorframe.operators.factors import unit_vectors
from factorframe.plans.bundles import apply_to_groups
from factorframe.plans.joins import lookup_join
from factorframe.plans.workspace import materialize, num_shuffle_partitions
from factorframe.search.matches import Ranking

COUNTS_PER_TILE = 4_000_000
COLUMNS_PER_BAND = 500_000
CODES_PER_SHARE = 1_000_000
# Within its band a column has a 31-bit code: its place, followed by one bit for each rater that was set aside.
MARK_BITS = 8


def _pair_codes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """For each rater, every code of its left list packed together with every code of its right list."""
    right_sizes = right.value_lengths().to_numpy()
    raters = np.repeat(np.arange(len(left)), left.value_lengths())
    sizes = right_sizes[raters]
    starts = (np.cumsum(right_sizes) - right_sizes)[raters]
    partners = np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )
    return (
        np.repeat(left.flatten().to_numpy().astype(np.int64) << 32, sizes)
        | right.flatten().to_numpy()[partners]
    )


def _count_tile_pairs(
    batches: Iterator[pa.RecordBatch], same_band: bool, min_common: int, count: int
) -> pa.Table:
    """``(from_left, code, other_code, n_common, jaccard)``: each column's best neighbors within one tile.

    Counts are folded as they come, so memory follows the distinct pairs.
    """

    def fold(parts: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(parts).group_by("pair").aggregate([("n", "sum")])
        return pa.table({"pair": sums["pair"], "n": sums["n_sum"]})

    held: list[pa.Table] = []
    n_raters = np.zeros((2, 1 << (31 - MARK_BITS)), np.int64)
    for batch in batches:
        for known, side in zip(n_raters, ("", "other_")):
            known[batch[f"{side}codes"].flatten().to_numpy() >> MARK_BITS] = (
                batch[f"{side}sizes"].flatten().to_numpy()
            )
        counted = np.unique(
            _pair_codes(batch["codes"], batch["other_codes"]), return_counts=True
        )
        held.append(pa.table(list(counted), names=["pair", "n"]))
        if sum(map(len, held[1:])) > COUNTS_PER_TILE:
            held = [fold(held)]
    totals = fold(held)
    codes, others = np.divmod(totals["pair"].to_numpy(), 2**32)
    counts = totals["n"].to_numpy() + np.bitwise_count(
        codes & others & (2**MARK_BITS - 1)
    )
    kept = (counts >= min_common) & (codes != others if same_band else True)
    codes, others, counts = codes[kept], others[kept], counts[kept]
    jaccard = counts / (
        n_raters[0, codes >> MARK_BITS] + n_raters[1, others >> MARK_BITS] - counts
    )

    def best(from_left: bool) -> pa.Table:
        own, other = (codes, others) if from_left else (others, codes)
        pairs = {
            "from_left": np.full(len(own), from_left),
            "code": own,
            "other_code": other,
            "n_common": counts,
        }
        # Within a band, codes are in the order of the ids, so they settle ties in the same way.
        return pa.table({**pairs, "jaccard": jaccard}).take(
            Ranking(count).winners(own, other, jaccard)
        )

    return best(True) if same_band else pa.concat_tables([best(True), best(False)])


def _band_columns(
    cells: DataFrame, set_aside: list[int], min_common: int, tiles: float
) -> tuple[DataFrame, int]:
    """``(col_id, n_raters, band, code)`` of the columns that can qualify, and how many bands make so many tiles."""
    marks = " + ".join(
        [
            "0",
            *(
                f"if(row_id = {rater}L, {1 << bit}, 0)"
                for bit, rater in enumerate(set_aside)
            ),
        ]
    )
    columns = cells.groupBy("col_id").agg(
        F.count("*").alias("n_raters"), F.expr(f"sum({marks}) AS marks")
    )
    columns = materialize(columns.filter(F.col("n_raters") >= min_common))
    tiles = max(tiles, 4 * num_shuffle_partitions(cells.sparkSession))
    bands = math.ceil(max(math.sqrt(tiles), columns.count() / COLUMNS_PER_BAND))
    code = f"int(shiftleft(row_number() OVER (PARTITION BY band ORDER BY col_id), {MARK_BITS}) + marks)"
    banded = columns.withColumn("band", F.pmod(F.xxhash64("col_id"), F.lit(bands)))
    return (
        materialize(banded.selectExpr("col_id", "n_raters", "band", f"{code} AS code")),
        bands,
    )


def pair_lists(lists: DataFrame, shares: DataFrame) -> DataFrame:
    """Every two lists ``(row_id, band, *arrays)`` of a rater. ``shares`` deals its bands among that many join keys."""
    arrays = lists.columns[2:]
    lists = lookup_join(lists, shares, "row_id").fillna({"shares": 1})
    copies = lists.withColumn(
        "share", F.expr("explode(sequence(0, least(shares - 1, band)))")
    )
    copies = copies.repartition(
        num_shuffle_partitions(lists.sparkSession), "row_id", "share"
    )
    others = copies.withColumnsRenamed(
        {name: f"other_{name}" for name in ("band", "shares", *arrays)}
    )
    # This test names both sides so that it stays in the join, and one shuffle can then feed both.
    in_share = "least(band, other_band) % greatest(shares, other_shares) = share"
    # A column never pairs with itself. Without this test a column rated by everybody would flood its band's own tile.
    has_pairs = f"band < other_band OR band = other_band AND size({arrays[0]}) > 1"
    return (
        copies.join(others, ["row_id", "share"])
        .filter(in_share)
        .filter(has_pairs)
        .drop("shares", "other_shares")
    )


def find_jaccard_neighbors(
    observed: DataFrame,
    min_common: int,
    count: int,
    counts_per_tile: int = COUNTS_PER_TILE,
) -> DataFrame:
    """``(col_id, neighbor_id, n_common, jaccard)`` for columns with ``min_common`` shared raters.

    A column has its ``count`` best neighbors of each band, among which are its ``count`` best of all.
    """
    if min_common < 1:
        raise ValueError(f"min_common must be at least 1, not {min_common}")
    cells = materialize(observed.select("row_id", "col_id").distinct())
    raters = materialize(cells.groupBy("row_id").count())
    heaviest = raters.orderBy(F.desc("count"), "row_id").limit(
        min(min_common - 1, MARK_BITS)
    )
    set_aside = [row.row_id for row in heaviest.collect()]
    counted = ~F.col("row_id").isin(set_aside)
    n_counts = (
        raters.filter(counted).agg(F.sum(F.pow("count", 2))).collect()[0][0] or 0.0
    )
    columns, bands = _band_columns(
        cells, set_aside, min_common, n_counts / counts_per_tile
    )

    def count_tile(
        tile: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        found = _count_tile_pairs(batches, tile[0] == tile[1], min_common, count)
        for name, order in (("band", tile), ("other_band", tile[::-1])):
            found = found.append_column(name, pc.if_else(found["from_left"], *order))
        yield from found.drop_columns("from_left").to_batches()

    coded = lookup_join(cells.filter(counted), columns, "col_id", "inner").groupBy(
        "row_id", "band"
    )
    lists = coded.agg(F.collect_list(F.struct("code", "n_raters")).alias("rated"))
    lists = materialize(
        lists.selectExpr(
            "row_id", "band", "rated.code AS codes", "rated.n_raters AS sizes"
        )
    )
    shares = f"least(ceil(count * least(count, {bands}) / {CODES_PER_SHARE}), {bands}) AS shares"
    paired = pair_lists(
        lists, materialize(raters.selectExpr("row_id", shares).filter("shares > 1"))
    )
    schema = "code bigint, other_code bigint, n_common bigint, jaccard double, band bigint, other_band bigint"
    tile = ["band", "other_band"]
    n_tiles = bands * (bands + 1) // 2
    best = materialize(
        apply_to_groups(
            paired.drop("row_id", "share"), tile, count_tile, schema, n_tiles
        )
    )
    others = columns.selectExpr(
        "col_id AS neighbor_id", "band AS other_band", "code AS other_code"
    )
    named = lookup_join(
        lookup_join(best, columns, ["band", "code"]),
        others,
        ["other_band", "other_code"],
        skewed_like=best,
    )
    return named.select("col_id", "neighbor_id", "n_common", "jaccard")


def co_rated_columns(
    observed: DataFrame,
    col_factors: DataFrame,
    rank: int,
    count: int,
    min_common: int,
    counts_per_tile: int = COUNTS_PER_TILE,
) -> DataFrame:
    """Each column's ``count`` neighbors by Jaccard similarity of raters, with the ``cosine`` of their vectors."""
    place = F.row_number().over(
        Window.partitionBy("col_id").orderBy(F.desc("jaccard"), "neighbor_id")
    )
    ranked = find_jaccard_neighbors(
        observed, min_common, count, counts_per_tile
    ).withColumn("place", place)
    best = materialize(ranked.filter(F.col("place") <= count))
    units = unit_vectors(col_factors, rank)
    with_own = lookup_join(best, units.toDF("col_id", "own"), "col_id")
    with_both = lookup_join(
        with_own, units.toDF("neighbor_id", "other"), "neighbor_id", skewed_like=best
    )
    cosine = dot("own", "other", rank).alias("cosine")
    return with_both.select(
        "col_id", "place", "neighbor_id", "n_common", "jaccard", cosine
    )
