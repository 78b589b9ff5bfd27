"""Strict string parsers. Each returns null unless the input exactly matches the expected format.

Spark's casts alone are too lenient: they trim whitespace and accept ``1d`` or ``NaN``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, unix_seconds, when
from pyspark.sql.types import DataType

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_ISSUE_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_DURATION_DAYS_PATTERN = r"\A[0-9]{1,5}\z"


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse optionally signed ASCII digits as the integer type ``data_type``; null on overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_finite_float(text: Column) -> Column:
    """Parse a decimal number as the nearest 32-bit float, or null if the result is not finite."""
    value = text.try_cast("float")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)


def parse_issue_time(text: Column) -> Column:
    """Parse a valid UTC timestamp such as ``2024-03-06T17:43:46`` into epoch seconds."""
    timestamp = concat(text, lit("Z")).try_cast("timestamp_ltz")
    return when(text.rlike(_ISSUE_TIME_PATTERN), unix_seconds(timestamp))


def parse_duration_days(text: Column) -> Column:
    """Parse a duration in days from one to five ASCII digits."""
    return when(text.rlike(_DURATION_DAYS_PATTERN), text.try_cast("bigint"))
