"""Tests that large-table deduplication matches a full sort while sorting only duplicate keys."""

import pytest

from tests.support.compare import assert_same_rows, collect_records, run_sql, values
from tests.support.tables import (
    MIDNIGHT,
    to_utc_datetime,
    marker,
    make_raw_order,
    write_tables,
)
from tidebook.operators.repeats import first_per_key
from tidebook.operators.skew import first_rows
from tidebook.plans import frames, frames_sql, ingest, ingest_sql
from tidebook.scratch import Scratch

LATE_ARRIVAL = dict(landed_at=to_utc_datetime(MIDNIGHT + 9_000))
BASE_ROWS = [
    make_raw_order(poll, id, 10 + id, buy=id % 2 == 0)
    for poll in (1, 2, 3)
    for id in range(400)
]
# An exact duplicate and a lower-ranked duplicate, followed by late rows that replace a row,
# add a row, invalidate a poll, and are dropped as a duplicate.
EXTRA_ROWS = [
    BASE_ROWS[0],
    make_raw_order(1, 1, 900, price=None),
    make_raw_order(1, 2, 0, price=11, **LATE_ARRIVAL),
    make_raw_order(1, 500, 901, **LATE_ARRIVAL),
    make_raw_order(2, None, 900, **LATE_ARRIVAL),
    make_raw_order(3, 2, 900, price=99, **LATE_ARRIVAL),
]


@pytest.fixture
def most_sorted(spark, tmp_path, monkeypatch):
    """Return a function that checks a job against its SQL and returns its largest sort's row count."""
    row_counts = []

    def spy_first_rows(df, *args):
        row_counts.append(df.count())
        return first_rows(df, *args)

    def run(job, sql):
        markers = [marker(poll, 1) for poll in (1, 2, 3)]
        data_dir = write_tables(
            tmp_path, raw_polls=markers, raw_orders=BASE_ROWS + EXTRA_ROWS
        )
        assert_same_rows(collect_records(job(spark, data_dir)), run_sql(data_dir, sql))
        return max(row_counts)

    monkeypatch.setattr("tidebook.operators.repeats.ROWS_PER_TASK", 500)
    monkeypatch.setattr("tidebook.operators.repeats.first_rows", spy_first_rows)
    return run


@pytest.mark.parametrize("block_bits, saved", [(18, False), (0, True)])
def test_dedup_handles_null_keys_hot_keys_and_saturated_filter(
    spark, monkeypatch, block_bits, saved
):
    monkeypatch.setattr("tidebook.operators.repeats.ROWS_PER_TASK", 500)
    monkeypatch.setattr("tidebook.operators.repeats.BLOCK_BITS", block_bits)
    key_expr = "CASE WHEN id < 3 THEN NULL WHEN id < 1000 THEN 3 WHEN id < 1100 THEN id - id % 2 ELSE id"
    df = spark.range(2_000).selectExpr("id", f"{key_expr} END key")

    result = first_per_key(df, ["key"], "id", scratch=Scratch(spark) if saved else None)
    assert result.columns == df.columns
    assert values(result, "id") == [0, 3, *range(1_000, 1_100, 2), *range(1_100, 2_000)]


def test_late_rows_are_sorted_only_with_rows_sharing_their_key(most_sorted):
    assert most_sorted(frames.history_restate, frames_sql.HISTORY_RESTATE) == 6


def test_dedup_first_sorts_only_duplicate_orders(most_sorted):
    assert most_sorted(ingest.dedup_first, ingest_sql.DEDUP_FIRST) == 8


def test_backfill_sorts_only_duplicate_orders(most_sorted):
    assert most_sorted(frames.backfill_history, frames_sql.BACKFILL_HISTORY) == 8
