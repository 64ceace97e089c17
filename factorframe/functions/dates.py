"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp_col})"
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}))"
    )


def utc_month(timestamp_col: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp_col), "month")


def is_on_or_after_utc_day(timestamp_col: str, day: dt.date) -> Column:
    """Return true at or after midnight UTC on ``day``. Compares the raw column to allow Parquet row group pruning."""
    return F.expr(f"{timestamp_col} >= timestamp'{day} 00:00:00Z'")
