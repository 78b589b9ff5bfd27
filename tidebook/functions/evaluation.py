"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it repeatedly."""
    return transform(array(value), body)[0]


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator for ``withColumn`` so later steps reuse its value.

    Otherwise, predicate pushdown would inline the expression into every pushed-down filter.
    """
    return explode(array(expr))
