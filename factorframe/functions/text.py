"""Parsing and formatting for the numeric CSV format shared by rating files and model files.

Every comma is a delimiter. Fields are trimmed of surrounding spaces, tabs and carriage returns, and then
of one enclosing pair of double quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PADDING_PATTERN = r"[ \t\r]*"
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]+)?"


def _extract_if_matches(field: Column, pattern: str) -> Column:
    """Return the unquoted field if it matches ``pattern``, else null. Padding is kept, as numeric casts ignore it."""
    return F.when(
        field.rlike(rf'\A{PADDING_PATTERN}("?){pattern}\1{PADDING_PATTERN}\z'),
        F.replace(field, F.lit('"')),
    )


def parse_integer_field(field: Column) -> Column:
    """Parse optionally signed ASCII digits as a ``bigint``. Returns null if malformed or out of range."""
    return _extract_if_matches(field, INTEGER_PATTERN).try_cast("bigint")


def parse_decimal_field(field: Column) -> Column:
    """Parse plain decimal notation as a ``double``, normalizing negative zero to zero. Returns null if malformed."""
    return _extract_if_matches(field, DECIMAL_PATTERN).cast("double") + 0.0


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces, tabs and carriage returns."""
    return line.rlike(rf"\A{PADDING_PATTERN}\z")


def format_plain_decimal(value_col: str) -> Column:
    """Format a finite double in plain notation, with just enough digits to round-trip."""
    shortest = F.col(value_col).cast("string")
    fixed_point = F.regexp_replace(F.format_string("%.340f", value_col), r"\.?0+\z", "")
    return F.when(shortest.contains("E"), fixed_point).otherwise(
        F.regexp_replace(shortest, r"\.0\z", "")
    )


def format_four_decimals_sql(value: str) -> str:
    """Build SQL that formats a finite double exactly as C's ``%.4f`` does.

    ``format_string`` rounds the shortest decimal form half up, and so prints 0.03125 as 0.0313. Here the
    exact binary value is rounded half to even. The fraction is split into high and low parts, whose
    products with 10,000 are both exact, to distinguish exact ties from near ties.
    """
    abs_value = f"abs({value})"
    fraction = f"({abs_value} - floor({abs_value}))"
    high_part = f"double(float({fraction}))"
    scaled_floor = f"floor({fraction} * 1e4D)"
    round_direction = f"signum(({high_part} * 1e4D - {scaled_floor} - 0.5D) + ({fraction} - {high_part}) * 1e4D)"
    rounded = f"bigint(rint({scaled_floor} + 0.5D + 0.25D * {round_direction}))"
    fixed_point = f"string(cast(floor({abs_value}) AS decimal(19, 0)) + cast({rounded} AS decimal(5, 0)) * 0.0001BD)"
    digits = f"if({abs_value} < 1e18D, {fixed_point}, concat({_large_integer_digits_sql(abs_value)}, '.0000'))"
    return f"concat(if(power({value}, -1) < 0, '-', ''), {digits})"


def _large_integer_digits_sql(abs_value: str) -> str:
    """Build SQL for the exact digits of a double too large for a ``bigint``, converting base 2^24 to base 10^9."""
    shifted = "(limb * 16777216 + state.carry)"
    limbs = f"""aggregate(
        sequence(42, 0), array_repeat(0L, 35),
        (limbs, place) -> aggregate(
            limbs,
            named_struct('done', array_repeat(0L, 0), 'carry', floor({abs_value} / power(2, 24 * place) % 16777216)),
            (state, limb) -> named_struct(
                'done', concat(state.done, array({shifted} % 1000000000)), 'carry', {shifted} div 1000000000),
            state -> state.done))"""
    return f"trim(LEADING '0' FROM array_join(transform(reverse({limbs}), limb -> lpad(string(limb), 9, '0')), ''))"
