"""Helpers for querying Parquet tables with DuckDB and comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb

from tidebook.schemas import INPUT_TABLES

_ROUNDED_COLUMNS = (
    "all_avg buy_avg sell_avg buy_stddev sell_stddev avg_price price_stddev".split()
)


def run_sql(data_dir, sql):
    """Run ``sql`` on the input tables in ``data_dir`` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_records(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect ``columns`` as sorted tuples, or as sorted scalars for a single column."""
    rows = sorted(
        (tuple(row) for row in df.select(*columns).collect()), key=_nulls_first_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected):
    """Assert equal column names and rows, tolerating only float error caused by summation order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _is_close(name, actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]


def _non_float_sort_key(row):
    return _nulls_first_key(
        None if isinstance(value, float) else value for value in row.values()
    )


def _is_close(column, actual, expected):
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    # Means and standard deviations rounded to four decimals may round in opposite directions near a tie.
    both_rounded = (
        column in _ROUNDED_COLUMNS
        and round(actual, 4) == actual
        and round(expected, 4) == expected
    )
    return math.isclose(
        actual, expected, rel_tol=1e-9, abs_tol=1.01e-4 if both_rounded else 1e-12
    )
