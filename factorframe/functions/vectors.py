"""Arithmetic on ``array<double>`` columns of a known length.

The functions take column names or SQL fragments and spell the arithmetic out term by term. Unlike
``zip_with`` and ``aggregate``, such expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longer vectors use a higher-order function, since the generated method would be too large to compile well.
MAX_UNROLLED_RANK = 64

INFINITY = "double('inf')"


def is_finite(value: str) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return F.expr(f"abs({value}) < {INFINITY}")


def is_valid_vector(vector: str, rank: int) -> Column:
    """Return true if the vector contains exactly ``rank`` finite values. Never returns null."""
    # array_contains is null rather than false when the array has a null element.
    return F.expr(
        f"coalesce(size({vector}) = {rank} AND NOT array_contains({vector}, -{INFINITY})"
        f" AND array_max({vector}) < {INFINITY}, false)"
    )


def _sum_terms(template: str, left: str, right: str, rank: int) -> Column:
    if rank > MAX_UNROLLED_RANK:
        terms = f"zip_with({left}, {right}, (a, b) -> {template.format(a='a', b='b')})"
        return F.expr(f"aggregate({terms}, 0D, (total, term) -> total + term)")
    return F.expr(
        " + ".join(
            [
                "0D",
                *(
                    template.format(a=f"{left}[{i}]", b=f"{right}[{i}]")
                    for i in range(rank)
                ),
            ]
        )
    )


def dot(left: str, right: str, rank: int) -> Column:
    """Compute the dot product, summing in factor order. Returns null if either vector is null."""
    return _sum_terms("{a} * {b}", left, right, rank)


def squared_norm(vector: str, rank: int) -> Column:
    """Compute the squared L2 norm."""
    return dot(vector, vector, rank)


def squared_distance(left: str, right: str, rank: int) -> Column:
    """Compute the squared Euclidean distance."""
    return _sum_terms("power({a} - {b}, 2)", left, right, rank)


def divide_by_scalar(vector: str, divisor: str, rank: int) -> Column:
    """Divide each element of the vector by a scalar."""
    return array_from_exprs(f"{vector}[{i}] / {divisor}" for i in range(rank))


def max_abs_value(vector: str) -> Column:
    """Return the largest absolute value in the vector."""
    return F.expr(f"greatest(array_max({vector}), -array_min({vector}))")


def zeros(rank: int) -> Column:
    """Return a zero vector of length ``rank``."""
    return F.expr(f"array_repeat(0D, {rank})")


def coalesce_to_zeros(vector: str, rank: int) -> Column:
    """Replace a null vector with the zero vector."""
    return F.coalesce(vector, zeros(rank))


def resize_vector(vector: str, rank: int) -> Column:
    """Truncate or zero-pad the vector to ``rank`` elements, replacing nulls with zeros."""
    return array_from_exprs(f"coalesce(get({vector}, {i}), 0D)" for i in range(rank))


def weighted_sum(weight: str, vector: str, rank: int) -> Column:
    """Return an aggregate expression that sums ``weight * vector``, ignoring null vectors."""
    return array_from_exprs(
        f"coalesce(sum({weight} * {vector}[{i}]), 0D)" for i in range(rank)
    )


def array_from_exprs(exprs: Iterable[str]) -> Column:
    """Build a vector from one SQL expression per element."""
    return F.expr(f"cast(array({', '.join(exprs)}) AS array<double>)")
