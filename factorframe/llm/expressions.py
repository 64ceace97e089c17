"""Column expression helpers for text operators, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_valid_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes and convert nulls to empty strings."""
    text = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly or in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def inclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the inclusive prefix scan (running totals) of an array under an associative operation.

    The stride doubles on each pass, which takes O(n log n) steps versus O(n^2) for appending to an array.
    """

    def scan_step(acc: Column, pass_index: Column) -> Column:
        stride = F.pow(F.lit(2), pass_index).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(initial: Column) -> Column:
        last_pass = F.floor(F.log2(F.greatest(F.size(initial), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_pass), initial, scan_step)

    return bind_once(values, scan)
