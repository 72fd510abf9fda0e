"""Rates and totals. Division by zero returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    count,
    count_if,
    lit,
    try_divide,
)


def safe_divide(part: Column | str, whole: Column | str) -> Column:
    """Return `part / whole`, or null if `whole` is zero."""
    return try_divide(part, whole)


def percent(
    part: Column | str, whole: Column | str, decimals: int | None = None
) -> Column:
    """Return `part` as a percentage of `whole`, rounded half up if `decimals` is given."""
    percentage = safe_divide(part, whole) * 100
    return percentage if decimals is None else F.round(percentage, decimals)


def percent_of_rows(condition: Column | str, decimals: int | None = None) -> Column:
    """Return the percentage of rows in a group that satisfy `condition`, treating null as false."""
    return percent(count_if(condition), count("*"), decimals)


def zero_if_null(value: Column | str) -> Column:
    """Return `value`, or zero if it is null."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum `value` over a group, returning zero if there are no non-null values."""
    return zero_if_null(F.sum(value))


def count_distinct_small(value: Column) -> Column:
    """Count the distinct integers from 0 to 30 in a group, using a bitmask to avoid an extra shuffle."""
    return bit_count(zero_if_null(bit_or(call_function("shiftleft", lit(1), value))))


def is_true(flag: Column | str) -> Column:
    """Return `flag`, or false if it is null."""
    return coalesce(flag, lit(False))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating toward zero. The result is exact for every 64-bit value."""
    return call_function("div", dividend, lit(divisor))
