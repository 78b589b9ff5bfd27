"""Exact integer arithmetic and small logical helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, when


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating towards zero, without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def ceil_percent_of(total: Column, percent: int) -> Column:
    """Return ``percent`` % of ``total``, rounded up to an integer, without overflowing."""
    return integer_divide(total, 100) * percent + integer_divide(
        total % 100 * percent + 99, 100
    )


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def any_null(column_names: Iterable[str]) -> Column:
    return any_of(col(name).isNull() for name in column_names)


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test null-safe inequality, equivalent to SQL's ``IS DISTINCT FROM``."""
    return ~left.eqNullSafe(right)


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
