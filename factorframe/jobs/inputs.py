"""Input loaders shared by most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorframe.model import Model, load_side
from factorframe.operators.matrix import filter_observations
from factorframe.sources.tables import read_table

STORED_RANK = 10
STORED_PENALTY = 0.1
EVENT_COLUMNS = ("rating_id", "row_id", "col_id", "rating")
EVENT_ORDER = ("rating_id",)


def load_observed_ratings(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load valid observations from the ``ratings`` table, including duplicates and any extra columns requested."""
    return filter_observations(read_table(spark, data_dir, "ratings")).select(
        *EVENT_COLUMNS, *extra_columns
    )


def load_deduplicated_events(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load the same observations as ``load_observed_ratings``, deduplicated by ``rating_id``."""
    return load_observed_ratings(spark, data_dir, *extra_columns).dropDuplicates(
        ["rating_id"]
    )


def load_stored_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the model from the ``row_factors`` and ``col_factors`` tables."""
    return Model.load(spark, data_dir, STORED_RANK)


def stored_side(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    """Load one side of the stored model. The other side's table does not need to exist."""
    return load_side(spark, data_dir, side, STORED_RANK)
