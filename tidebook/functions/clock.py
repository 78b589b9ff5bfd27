"""Epoch-second arithmetic that is independent of the session time zone."""

from __future__ import annotations

import math
import time

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, lit, pmod, sequence

from tidebook.functions.numbers import integer_divide

POLL_INTERVAL = 300
HOUR = 3_600
DAY = 86_400


def current_epoch_seconds() -> int:
    """Return the current time in epoch seconds, rounded half up."""
    return math.floor(time.time() + 0.5)


def floor_to(seconds: Column, step: int) -> Column:
    """Round ``seconds`` down to a multiple of ``step``."""
    return seconds - pmod(seconds, lit(step))


def utc_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(integer_divide(floor_to(seconds, DAY), DAY).cast("int"))


def round_to_second(seconds: Column) -> Column:
    """Round fractional epoch seconds half up to whole seconds."""
    return floor(seconds + 0.5)


def overlapping_period_starts(seconds: Column, step: int, lookback: int) -> Column:
    """Return the starts of the ``step``-second periods overlapping ``[seconds, seconds + lookback]``.

    Exploding this array replicates a row into the later periods whose lookback window includes
    it, so each period of a time series can be processed independently.
    """
    return sequence(
        floor_to(seconds, step), floor_to(seconds + lookback, step), lit(step)
    )
