"""Helpers for accessing a data directory without Spark and for comparing actual and expected rows."""

from __future__ import annotations

import datetime as dt
import math
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from factorframe.jobs import inputs_sql
from factorframe.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def write_rows(path: Path, table_name: str, rows) -> None:
    """Write tuples as one Parquet file with the schema of a named table."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


class Tables:
    """Expose the tables in a data directory as DuckDB views."""

    def __init__(self, path):
        self.path = str(path)
        self._db = duckdb.connect()
        for name in SCHEMAS:
            self._db.read_parquet(f"{self.path}/{name}.parquet").create_view(name)

    @classmethod
    def write(cls, data_dir: Path, rows_by_table: dict) -> Tables:
        for name in SCHEMAS:
            write_rows(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
        return cls(data_dir)

    def arrow(self, sql: str) -> pa.Table:
        return pa.table(self._db.sql(sql))

    def rows(self, sql: str) -> list[tuple]:
        return as_tuples(self.arrow(sql))

    def observed(
        self, source: str = "observed", where: str = "true", order: str = "rating_id"
    ) -> list[tuple]:
        """``(row, col, rating)`` of the typed ``observed`` rows or of the distinct ``events``."""
        query = f"SELECT row_id, col_id, rating FROM {source} WHERE {where} ORDER BY {order}"
        return self.rows(f"WITH {inputs_sql.EVENTS}, {inputs_sql.PARSED_LINES} {query}")

    @cached_property
    def listed(self) -> list[tuple]:
        """``(row, col, rating)`` of the well-formed rating lines, in line order."""
        return self.observed("parsed", "status = 'ok'", "line_id")

    @cached_property
    def stored(self) -> dict:
        """The valid stored factor vectors, keyed by ``(side, id)``."""
        rows = self.rows(
            f"WITH {inputs_sql.MODEL} SELECT side, id, features FROM stored ORDER BY side, id"
        )
        return {
            (side, vector_id): np.array(features) for side, vector_id, features in rows
        }

    def stored_side(self, side: str) -> tuple[np.ndarray, np.ndarray]:
        """Return one side's ids in ascending order and the corresponding factor matrix."""
        ids = [
            vector_id for vector_side, vector_id in self.stored if vector_side == side
        ]
        return np.array(ids), np.array(
            [self.stored[side, vector_id] for vector_id in ids]
        )


def as_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, an Arrow table or an iterable of rows to a list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    def to_string(value) -> str:
        return str(value.timestamp() if isinstance(value, dt.datetime) else value)

    exact_values = [
        to_string(value)
        for value in row
        if value is not None and not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, including duplicates, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not _is_close(actual_row, expected_row, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, such as {mismatches[:3]}"
