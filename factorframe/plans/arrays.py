"""Arrow/NumPy conversion for fixed-length vectors, and the small dense linear algebra routines built on it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array without nulls to a read-only matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def triangular_factor(df: DataFrame, vector_col: str, width: int) -> np.ndarray:
    """Return the ``width`` by ``width`` factor R of a tall-skinny QR (TSQR) decomposition.

    Each task reduces its rows to one R factor, and those factors are then reduced the same way. ``R.T @ R``
    equals the Gram matrix, but unlike computing that matrix directly, this does not square the condition number.
    """

    def reduce_qr(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((width, width))
        for batch in batches:
            factor = np.linalg.qr(
                np.vstack([factor, to_matrix(batch[vector_col], width)]), mode="r"
            )
        yield pa.record_batch({vector_col: to_vectors(factor)})

    schema = f"{vector_col} array<double>"
    factor = (
        df.select(vector_col)
        .mapInArrow(reduce_qr, schema)
        .repartition(1)
        .mapInArrow(reduce_qr, schema)
        .collect()
    )
    return (
        np.array([row[vector_col] for row in factor])
        if factor
        else np.zeros((width, width))
    )


def multiply_by_matrix(vector_col: str, matrix: np.ndarray) -> Column:
    """Right-multiply a vector column by a small matrix."""

    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return to_vectors(to_matrix(vectors, len(matrix)) @ matrix)

    return multiply(vector_col)
