"""Online gradient updates of the row vectors, with the column vectors held fixed.

A row's steps are sequential, but with h fixed each one is an affine map of w, and affine maps compose. A row with
very many ratings is therefore split into chunks (the ``stretch`` column) that are reduced in parallel: the first
starting from the row's vector, and each later one into a matrix and an offset. The chunks are then applied in order.

Chunks are hash-partitioned (the ``part`` column). Ratings are shuffled first and joined to their vectors within each
partition, which avoids shuffling a copy of a vector with every rating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.functions.vectors import coalesce_to_zeros
from factorframe.plans.joins import lookup_join
from factorframe.plans.running import number_rows
from factorframe.plans.workspace import materialize, save_and_measure
from factorframe.training.settings import STEP_OFFSET, Settings

STEPS_PER_CHUNK = 20_000
STEPS_PER_PART = 1_200_000


def _with_step_coefficients(settings: Settings) -> Column:
    """Add the learning rate and weight decay factor to each of a chunk's ``steps``, numbered from ``n_steps``."""
    rate = f"2 * power({STEP_OFFSET} + n_steps + place, -{float(settings.beta)!r}D)"
    decay = f"1 - {rate} * {float(settings.penalty)!r}D / (n_steps + place + 1)"
    return F.expr(
        f"transform(steps, (step, place) -> struct(step.rating, step.h, {rate} AS rate, {decay} AS keep))"
    )


def _chunk_affine_images(rank: int) -> Column:
    """Compute the images of the initial vectors under a chunk's affine map.

    The first chunk has one image, that of the row's vector. For later chunks, image 0 is that of the zero vector,
    which gives the offset. Image f is that of the f-th unit vector with ratings set to zero: a column of the matrix.
    """
    initial = f"if(stretch = 0, features, transform(sequence(1, {rank}), f -> if(f = image, 1D, 0D)))"
    predicted = " + ".join(f"w[{f}] * step.h[{f}]" for f in range(rank))
    scaled_error = f"step.rate * (if(image = 0, step.rating, 0D) - ({predicted}))"
    updated = ", ".join(f"w[{f}] * step.keep + pull * step.h[{f}]" for f in range(rank))
    result = f"aggregate(steps, {initial}, (w, step) -> transform(array({scaled_error}), pull -> array({updated}))[0])"
    return F.expr(
        f"transform(sequence(0, if(stretch = 0, 0, {rank})), image -> {result})"
    )


def _compose_chunks(rank: int) -> Column:
    """Compute a row's final vector by applying its chunks (``stretches``) in order."""
    linear_part = " + ".join(f"w[{f}] * later.images[{f + 1}][i]" for f in range(rank))
    return F.expr(
        "aggregate(slice(stretches, 2, size(stretches)), stretches[0].images[0],"
        f" (w, later) -> transform(later.images[0], (shift, i) -> shift + {linear_part}))"
    )


def step_rows(
    observations: DataFrame,
    row_state: DataFrame,
    col_factors: DataFrame,
    settings: Settings,
    order: Sequence[str],
    steps_per_chunk: int = STEPS_PER_CHUNK,
) -> DataFrame:
    """Apply one step per observation, in ``order``, and return ``(row_id, features, n_steps)`` for the observed rows.

    ``row_state`` has the same schema and holds the current state; missing rows are initialized to zeros. Each row has
    its own step count, which is used in place of its degree in the regularization term.
    """
    rank = settings.rank
    visits = observations.select(*dict.fromkeys([*order, "row_id", "col_id", "rating"]))
    last_chunks = visits.groupBy("row_id").agg(
        F.expr(f"(count(*) - 1) div {steps_per_chunk} AS last_stretch")
    )
    skewed_rows, skew_stats = save_and_measure(
        last_chunks.filter("last_stretch > 0"), count=F.count("*")
    )
    ratings, chunk_state = (
        df.selectExpr("*", "0L AS stretch") for df in (visits, row_state)
    )
    if skew_stats["count"]:
        regular_ratings, skewed_ratings = (
            lookup_join(ratings, skewed_rows, "row_id", how) for how in ("anti", "semi")
        )
        numbered = number_rows(skewed_ratings, ["row_id"], order, "place")
        chunked = numbered.withColumn(
            "stretch", F.expr(f"place div {steps_per_chunk}")
        ).drop("place")
        ratings = regular_ratings.unionByName(materialize(chunked))
        chunk_ids_expr = "explode(sequence(0L, coalesce(last_stretch, 0L))) AS stretch"
        chunk_state = row_state.join(skewed_rows, "row_id", "left").selectExpr(
            *row_state.columns, chunk_ids_expr
        )
    n_partitions = max(
        observations.sparkSession.sparkContext.defaultParallelism,
        visits.count() // STEPS_PER_PART + 1,
    )
    partition_expr = f"pmod(hash(bigint(row_id), stretch), {n_partitions}) AS part"
    ratings, chunk_state = ratings.selectExpr(
        "*", partition_expr
    ), chunk_state.selectExpr("*", partition_expr)
    h_lookup = (
        ratings.select("part", "col_id")
        .distinct()
        .join(col_factors.toDF("col_id", "h"), "col_id")
    )
    ratings, chunk_state, h_lookup = (
        df.repartitionById(n_partitions, "part")
        for df in (ratings, chunk_state, h_lookup)
    )
    step = F.struct(
        *dict.fromkeys([*order, "rating"]), coalesce_to_zeros("h", rank).alias("h")
    )
    prior_steps = F.expr(f"coalesce(n_steps, 0L) + stretch * {steps_per_chunk}")
    chunks = (
        ratings.join(h_lookup.hint("shuffle_hash"), ["part", "col_id"], "left")
        .groupBy("part", "row_id", "stretch")
        .agg(
            F.sort_array(F.collect_list(step)).alias("steps"),
            F.count("*").alias("taken"),
        )
        .join(chunk_state.hint("merge"), ["part", "row_id", "stretch"], "left")
        .withColumns(
            {"features": coalesce_to_zeros("features", rank), "n_steps": prior_steps}
        )
        .withColumn("steps", _with_step_coefficients(settings))
        .withColumns(
            {
                "images": _chunk_affine_images(rank),
                "n_steps": F.col("n_steps") + F.col("taken"),
            }
        )
    )
    if not skew_stats["count"]:
        return chunks.selectExpr("row_id", "images[0] AS features", "n_steps")
    sorted_chunks = F.sort_array(F.collect_list(F.struct("stretch", "images"))).alias(
        "stretches"
    )
    chunks_by_row = chunks.groupBy("row_id").agg(
        sorted_chunks, F.max("n_steps").alias("n_steps")
    )
    return chunks_by_row.select(
        "row_id", _compose_chunks(rank).alias("features"), "n_steps"
    )
