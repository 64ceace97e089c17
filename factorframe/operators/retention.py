"""Data retention: delete raters inactive beyond the retention period and remove their contribution to the model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.functions.dates import MICROS_PER_DAY
from factorframe.operators.matrix import explode_sides
from factorframe.plans.joins import lookup_join
from factorframe.plans.workspace import materialize
from factorframe.training.least_squares import ridge_of, solve_per_id


def expired_rows(
    ratings: DataFrame, requests: DataFrame, retention_days: int
) -> DataFrame:
    """Materialize each ``row_id`` whose ratings and requests, valid or not, are all older than ``retention_days``.

    Age is relative to the latest received rating rather than wall-clock time, so the result depends only on the data.
    A rater with a record exactly at the cutoff is retained. If there are no ratings, no rater expires.
    """
    if retention_days < 0:
        raise ValueError(
            f"a retention period cannot be negative, as {retention_days} days is"
        )
    (latest_micros,) = ratings.agg(F.max(F.unix_micros("received_at"))).first()
    activity = ratings.selectExpr("row_id", "received_at AS at").union(
        requests.select("row_id", "requested_at")
    )
    last_seen = (
        activity.filter("row_id >= 0")
        .groupBy("row_id")
        .agg(F.max(F.unix_micros("at")).alias("micros"))
    )
    return materialize(
        last_seen.filter(
            F.lit(latest_micros) - F.col("micros") > retention_days * MICROS_PER_DAY
        ).select("row_id")
    )


def drop_expired_rows(records: DataFrame, expired_ids: DataFrame) -> DataFrame:
    """Drop records with an expired ``row_id``. Records without a valid ``row_id`` match no rater and are retained."""
    return lookup_join(records, expired_ids, "row_id", "anti").to(records.schema)


def drop_expired_updates(updates: DataFrame, expired_ids: DataFrame) -> DataFrame:
    """Drop updates to the vectors of expired rows, leaving all other updates unchanged."""
    expired_keys = expired_ids.selectExpr("'w' AS side", "row_id AS vector_id")
    return lookup_join(updates, expired_keys, "vector_id", "anti", also_on=["side"]).to(
        updates.schema
    )


def unlearn(
    observations: DataFrame,
    expired_ids: DataFrame,
    row_factors: DataFrame,
    rank: int,
    penalty: float,
) -> DataFrame:
    """Return ``(side, id, n_removed, n_used, features)`` for the expired rows and every column they rated.

    ``n_removed`` counts the id's deleted observations. Each column vector is refit by least squares on its ``n_used``
    remaining observations that have a row vector, or set to zero if there are none. The previous vector is ignored
    because it was trained on the deleted ratings. Expired rows have null ``features``.
    """
    removed = explode_sides(
        lookup_join(observations, expired_ids, "row_id", "semi"), F.lit(1).alias("n")
    )
    removed = removed.union(expired_ids.selectExpr("'w'", "row_id", "0")).groupBy(
        "side", "id"
    )
    removed = materialize(removed.agg(F.sum("n").alias("n_removed")))
    affected_col_ids = removed.filter("side = 'h'").selectExpr("id AS col_id")
    remaining = lookup_join(
        lookup_join(observations, affected_col_ids, "col_id", "semi"),
        expired_ids,
        "row_id",
        "anti",
        skewed_like=observations,
    )
    cells = lookup_join(
        remaining,
        row_factors.toDF("row_id", "features"),
        "row_id",
        "inner",
        skewed_like=observations,
    )
    # Union in the counts as rows with null features so that columns with no remaining observations are still solved.
    terms = cells.selectExpr("col_id AS id", "rating", "features").unionByName(
        removed.filter("side = 'h'"), True
    )
    count_exprs = F.max("n_removed").alias("n_removed"), F.count("features").alias(
        "n_used"
    )
    refit_columns = solve_per_id(
        terms.groupBy("id"), "1", "rating", ridge_of(penalty, rank), *count_exprs
    )
    removed_rows = removed.filter("side = 'w'").withColumn(
        "n_used", F.lit(0).cast("bigint")
    )
    return removed_rows.unionByName(
        refit_columns.withColumn("side", F.lit("h")), allowMissingColumns=True
    )
