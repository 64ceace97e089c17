"""Deterministic pseudorandom numbers derived from a key.

``rand`` and ``randn`` depend on how rows are partitioned. These values are hash-based, so they are
reproducible across clusters and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gaussian_vector(
    side_expr: str, id_expr: str, rank: int, seed: int, scale: float
) -> Column:
    """Sample ``rank`` values from Normal(0, scale^2) using Box-Muller on the MD5 of ``seed:side:id:factor:a|b``."""

    def uniform_sql(salt: str) -> str:
        key = f"concat('{seed}:', {side_expr}, ':', string({id_expr}), ':', string(factor), ':{salt}')"
        return f"((bigint(conv(substring(md5({key}), 1, 8), 16, 10)) + 0.5D) / 4294967296D)"

    gaussian_sql = f"{float(scale)!r}D * sqrt(-2 * ln({uniform_sql('a')})) * cos(2 * pi() * {uniform_sql('b')})"
    return F.expr(f"transform(sequence(0, {rank - 1}), factor -> {gaussian_sql})")


def uniform(seed: int, *keys: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1) by hashing the seed and keys."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / float(
        2**52
    )
