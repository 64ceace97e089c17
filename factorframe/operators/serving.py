"""Score prediction requests, match them with later ratings, and gate model releases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.model import Model
from factorframe.operators.diagnostics import compare_models
from factorframe.operators.factors import base_versions, update_versions
from factorframe.operators.matrix import explode_sides, has_valid_ids
from factorframe.operators.scoring import prediction, with_vectors
from factorframe.plans.running import running_max
from factorframe.plans.workspace import small_table
from factorframe.sources.registry import ModelRegistry


def score_requests(requests: DataFrame, model: Model) -> DataFrame:
    """Score requests and return ``(request_id, row_id, col_id, status, prediction)``.

    ``status`` flags requests with an invalid id or a missing factor vector (cold start).
    """
    status = (
        F.when(~has_valid_ids(), "bad_id")
        .when(F.isnull("w") & F.isnull("h"), "cold_both")
        .when(F.isnull("w"), "cold_row")
        .when(F.isnull("h"), "cold_col")
        .otherwise("scored")
    )
    prediction_col = F.when(has_valid_ids(), prediction(model.rank))
    return with_vectors(requests, model).select(
        "request_id",
        "row_id",
        "col_id",
        status.alias("status"),
        prediction_col.alias("prediction"),
    )


def score_as_of(requests: DataFrame, model: Model, updates: DataFrame) -> DataFrame:
    """Score each request using the latest factor vectors as of its ``requested_at``.

    Joining requests to updates by id would pair every request for a hot id with all of that id's updates.
    Instead, both are unioned into one timeline per id and the latest version is forward-filled.

    Returns ``(request_id, w_update_id, h_update_id, prediction)``.
    """
    versions = (
        base_versions(model)
        .filter("id >= 0")
        .unionByName(update_versions(updates, model.rank))
    )
    version_events = versions.dropDuplicates(["side", "id", "update_id"]).selectExpr(
        "side",
        "id",
        "emitted_at AS at",
        "bigint(NULL) AS request_id",
        "update_id",
        "struct(emitted_at, update_id, features) AS version",
    )
    request_events = explode_sides(
        requests.dropDuplicates(["request_id"]),
        F.col("requested_at").alias("at"),
        "request_id",
    )
    timeline = version_events.unionByName(
        request_events.fillna({"id": -1}), allowMissingColumns=True
    )
    # Null request ids sort first, so an update precedes any requests with the same timestamp.
    filled = running_max(
        timeline,
        ["side", "id"],
        ["at", "request_id", "update_id"],
        "version",
        "in_force",
    )
    request_versions = (
        filled.filter(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(
            F.expr("max(if(side = 'w', in_force, NULL)) AS w"),
            F.expr("max(if(side = 'h', in_force, NULL)) AS h"),
        )
    )
    return request_versions.select(
        "request_id",
        F.col("w.update_id").alias("w_update_id"),
        F.col("h.update_id").alias("h_update_id"),
        prediction(model.rank, "w.features", "h.features").alias("prediction"),
    )


def publish_if_better(
    observed: DataFrame, registry: ModelRegistry, candidate: Model
) -> DataFrame:
    """Register the candidate model and release it only if its RMSE is lower than the live model's.

    Returns the model comparison with an added ``published`` column.
    """
    label = registry.add(candidate)
    comparison = compare_models(observed, registry.live(), registry.get(label))
    comparison = comparison.withColumn(
        "published", F.expr("coalesce(rmse_candidate < rmse_current, false)")
    )
    (result,) = comparison.collect()
    if result.published:
        registry.release(label)
    return small_table(observed.sparkSession, [result], comparison.schema)
