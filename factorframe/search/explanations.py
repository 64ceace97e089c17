"""Reasons for a prediction: the rated columns that add most to it (Hu, Koren and Volinsky, ICDM 2008).

Refitted by least squares, a row's prediction for a column vector g is the sum of ``g·u`` over its rated columns, where
``u = S·A⁻¹h``, S is the sum of the cell's ratings and ``A = penalty·I + Σ h hᵀ``. The largest terms are thus a top-k
search among the row's own vectors u. It runs once per distinct cell, between bounded bundles of a row's requests and
of its ratings, so that a row with very many of both is spread over tasks and no pair is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorframe.functions.vectors import array_from_exprs, dot, weighted_sum
from factorframe.operators.matrix import coalesce_cells, has_valid_ids
from factorframe.plans.arrays import to_matrix
from factorframe.plans.joins import lookup_join
from factorframe.plans.workspace import materialize
from factorframe.search.matches import Ranking
from factorframe.training.least_squares import outer_products, ridge_of, solution

CELL = ["row_id", "col_id"]
VECTORS_PER_BUNDLE = 1_000
DECIMALS = 6


def _bundle_vectors(rows: DataFrame, vector: str, own: str, other: str) -> DataFrame:
    """Each row's ``(col_id, vector)`` in ``<own>_parts`` bundles, once for every bundle of the other kind."""
    part = F.pmod(F.xxhash64("col_id"), f"{own}_parts").alias(f"{own}_part")
    entries = F.collect_list(F.struct("col_id", F.col(vector).alias("vector"))).alias(
        own
    )
    bundles = rows.groupBy("row_id", f"{other}_parts", part).agg(entries)
    return bundles.selectExpr(
        "row_id",
        f"{own}_part",
        own,
        f"explode(sequence(0, {other}_parts - 1)) AS {other}_part",
    )


def _top_contributions(meetings: DataFrame, rank: int, count: int) -> DataFrame:
    ranking = Ranking(count, DECIMALS)

    def compare(
        asked: pa.StructArray, rated: pa.StructArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = (
            to_matrix(asked.field("vector"), rank)
            @ to_matrix(rated.field("vector"), rank).T
        )
        bar = np.sort(terms, axis=1)[:, [-min(count, len(rated))]] - 10.0**-DECIMALS
        rows, cols = np.nonzero(terms >= bar)
        found = (
            asked.field("col_id").to_numpy()[rows],
            rated.field("col_id").to_numpy()[cols],
            terms[rows, cols],
        )
        best = ranking.winners(*found)
        return tuple(values[best] for values in found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                compare(asked.values, rated.values)
                for asked, rated in zip(batch["asked"], batch["rated"])
            ]
            row_ids = np.repeat(
                batch["row_id"].to_numpy(), [len(cols) for cols, _, _ in found]
            )
            yield pa.record_batch(
                [row_ids, *map(np.concatenate, zip(*found))],
                [*CELL, "rated_col_id", "contribution"],
            )

    schema = "row_id bigint, col_id bigint, rated_col_id bigint, contribution double"
    return meetings.select("row_id", "asked", "rated").mapInArrow(run, schema)


def explain(
    requests: DataFrame,
    observed: DataFrame,
    col_factors: DataFrame,
    rank: int,
    penalty: float,
    count: int,
    bundle_size: int = VECTORS_PER_BUNDLE,
) -> DataFrame:
    """``(request_id, place, rated_col_id, contribution, refit_prediction)``: each request's ``count`` largest terms.

    Terms are compared at six decimals, and ties go to the smaller column. Ratings of columns without a vector are left
    out. A request gives no rows if its column has no vector or its row no such rating.
    """
    ridge = ridge_of(penalty, rank)
    columns = col_factors.toDF("col_id", "features")
    requests = materialize(
        requests.filter(has_valid_ids()).select("request_id", *CELL).distinct()
    )
    asked = materialize(
        lookup_join(
            requests.select(*CELL).distinct(),
            columns,
            "col_id",
            "inner",
            skewed_like=requests,
        )
    )
    demand = materialize(
        asked.groupBy("row_id").agg(
            F.ceil(F.count("*") / bundle_size).alias("asked_parts")
        )
    )
    rated = lookup_join(
        coalesce_cells(observed), demand, "row_id", "inner", skewed_like=observed
    )
    rated = materialize(
        lookup_join(rated, columns, "col_id", "inner", skewed_like=observed)
    )
    systems = materialize(
        rated.groupBy("row_id", "asked_parts").agg(
            F.ceil(F.count("*") / bundle_size).alias("rated_parts"),
            outer_products("n_obs", rank).alias("triangle"),
            weighted_sum("rating_sum", "features", rank).alias("target"),
        )
    )
    # A is symmetric, so it is cheaper to solve once for g than once for every h.
    solved = lookup_join(asked, systems, "row_id", "inner").withColumn(
        "solved", solution("triangle", "features", ridge)
    )
    solved = solved.withColumn("refit_prediction", dot("solved", "target", rank))
    solved = materialize(solved.drop("features", "triangle", "target"))
    weighted = array_from_exprs(
        f"rating_sum * features[{factor}]" for factor in range(rank)
    )
    rated = lookup_join(
        rated, systems.select("row_id", "rated_parts"), "row_id"
    ).withColumn("weighted", weighted)

    left = _bundle_vectors(solved, "solved", "asked", "rated")
    right = _bundle_vectors(rated, "weighted", "rated", "asked")
    terms = _top_contributions(
        left.join(right, ["row_id", "asked_part", "rated_part"]), rank, count
    )
    by_size = Window.partitionBy(*CELL).orderBy(
        F.round("contribution", DECIMALS).desc(), "rated_col_id"
    )
    best = terms.withColumn("place", F.row_number().over(by_size)).filter(
        F.col("place") <= count
    )
    best = materialize(best.join(solved.select(*CELL, "refit_prediction"), CELL))
    answers = lookup_join(requests, best, CELL, "inner")
    return answers.select(
        "request_id", "place", "rated_col_id", "contribution", "refit_prediction"
    )
