"""Helpers for building small test DataFrames and models and for inspecting query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorframe.model import Model
from factorframe.plans.workspace import small_table

FACTORS_SCHEMA = "id bigint, features array<double>"


def create_ratings_df(spark: SparkSession, observations) -> DataFrame:
    """Create a ratings DataFrame, using each observation's list index as its ``rating_id``."""
    rows = [(rating_id, *cell) for rating_id, cell in enumerate(observations)]
    return small_table(
        spark, rows, "rating_id bigint, row_id bigint, col_id bigint, rating double"
    )


def generate_random_ratings(
    spark: SparkSession, count: int, n_rows: int, n_cols: int
) -> DataFrame:
    """Generate observations with uniformly sampled cells and integer-valued ratings from 1 to 5."""
    cell_exprs = (
        f"pmod(xxhash64(id, 1), {n_rows}) AS row_id",
        f"pmod(xxhash64(id, 2), {n_cols}) AS col_id",
    )
    rating_expr = "double(1 + pmod(xxhash64(id, 3), 5)) AS rating"
    return spark.range(0, count, numPartitions=2).selectExpr(
        "id AS rating_id", *cell_exprs, rating_expr
    )


def generate_random_model(
    spark: SparkSession, n_rows: int, n_cols: int, rank: int = 10
) -> Model:
    """Generate a model with factor values sampled uniformly from 0 to 0.5."""
    features_expr = f"transform(sequence(1, {rank}), f -> abs(xxhash64(id, f, size) / 1.85e19)) AS features"
    id_dfs = (
        spark.range(0, size, numPartitions=2).selectExpr("id", f"{size} AS size")
        for size in (n_rows, n_cols)
    )
    return Model(*(df.selectExpr("id", features_expr) for df in id_dfs), rank)


def create_factors_df(spark: SparkSession, vectors: dict) -> DataFrame:
    return small_table(spark, vectors.items(), FACTORS_SCHEMA)


def create_model(spark: SparkSession, w: dict, h: dict) -> Model:
    return Model(
        create_factors_df(spark, w),
        create_factors_df(spark, h),
        len(next(iter(w.values()))),
    )


def get_plan_nodes(df: DataFrame) -> list[str]:
    """Return one line per physical plan operator, excluding the plans of cached tables."""

    def walk(node) -> list[str]:
        children = node.children()
        return [node.simpleString(100)] + [
            line for i in range(children.size()) for line in walk(children.apply(i))
        ]

    plan = df._jdf.queryExecution().executedPlan()
    return walk(plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan)


class Stopped(Exception):
    """Raised to simulate an application crash during a job."""


def inject_failure_at_call(monkeypatch, target, name: str, call_number: int) -> list:
    """Patch a function to fail on the given call (1-based) and return a live list of each call's positional args."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) == call_number:
            raise Stopped(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return calls
