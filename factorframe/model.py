"""A matrix factorization ``V ≈ W·H``, stored as two DataFrames of factor vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.functions.vectors import is_valid_vector
from factorframe.plans.concurrency import map_concurrently
from factorframe.sources.tables import read_table

# The side tag of each factor matrix, the matrix axis it belongs to, and the table that stores it.
SIDES = ("w", "h")
AXIS = {"w": "row_id", "h": "col_id"}
OTHER_SIDE = {"w": "h", "h": "w"}
TABLE = {"w": "row_factors", "h": "col_factors"}


def load_side(spark: SparkSession, path: str, side: str, rank: int) -> DataFrame:
    """Load one side of a saved model as ``(id, features)``, keeping only vectors of exactly ``rank`` finite values."""
    return (
        read_table(spark, path, TABLE[side])
        .filter(is_valid_vector("features", rank))
        .toDF("id", "features")
    )


@dataclass(frozen=True)
class Model:
    """Row vectors ``w`` and column vectors ``h``, each ``(id bigint, features array<double>)``.

    Every vector has ``rank`` finite values. An id without a vector predicts 0.
    """

    w: DataFrame
    h: DataFrame
    rank: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, rank: int) -> Model:
        """Load a saved model. Vectors that are not exactly ``rank`` finite values are treated as missing."""
        return cls(*(load_side(spark, path, side, rank) for side in SIDES), rank)

    @classmethod
    def from_vectors(cls, vectors: DataFrame, rank: int) -> Model:
        """Build a model from a ``(side, id, features)`` DataFrame."""
        w, h = (
            vectors.filter(F.col("side") == side).select("id", "features")
            for side in SIDES
        )
        return cls(w, h, rank)

    def save(self, path: str) -> Model:
        """Write both factor tables as Parquet under ``path`` and return the reloaded model."""
        spark = self.w.sparkSession
        map_concurrently(
            spark,
            lambda side: self.keyed(side).write.parquet(
                f"{path}/{TABLE[side]}.parquet"
            ),
            SIDES,
        )
        return Model.load(spark, path, self.rank)

    def side(self, side: str) -> DataFrame:
        """Return the ``(id, features)`` DataFrame for side ``w`` or ``h``."""
        return {"w": self.w, "h": self.h}[side]

    def keyed(self, side: str, features_col: str = "features") -> DataFrame:
        """Return one side's vectors as ``features_col``, with ``row_id`` or ``col_id`` as the join key for cells."""
        return self.side(side).select(
            F.col("id").alias(AXIS[side]), F.col("features").alias(features_col)
        )

    def vectors(self) -> DataFrame:
        """Return the union of both sides as ``(side, id, features)``."""
        w, h = (
            self.side(side).select(F.lit(side).alias("side"), "id", "features")
            for side in SIDES
        )
        return w.unionByName(h)


def explode_factors(vectors: DataFrame, value_col: str = "value") -> DataFrame:
    """Explode the ``features`` column into one row per ``factor`` index and its value."""
    # Plain posexplode would make Spark filter out empty vectors first, evaluating every vector twice.
    exploded = F.posexplode_outer("features").alias("factor", value_col)
    return vectors.select(
        *(exploded if column == "features" else column for column in vectors.columns)
    )
