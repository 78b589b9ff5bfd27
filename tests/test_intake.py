"""Tests for incremental ingestion of decoded rows: merging batches and avoiding redundant reads."""

from tests.support.compare import values
from tests.support.tables import frame, marker, make_raw_order, write_tables
from tidebook.jobs.intake import IngestionState
from tidebook.operators.repeats import first_per_key, key_hashes
from tidebook.schemas import RAW_ORDERS, RAW_POLLS
from tidebook.scratch import Scratch
from tidebook.sources.folder import read_table
from tidebook.sources.store import TableStore

ON_TIME_ROWS = [make_raw_order(poll, id, 10 + id) for poll in (1, 2) for id in (1, 2)]


def take(store, data_dir, rows, markers=()):
    spark = store.spark
    batch_df = read_table(spark, write_tables(data_dir, raw_orders=rows), RAW_ORDERS)
    markers_df = frame(spark, RAW_POLLS, markers)
    changes = IngestionState(store, "job").take(
        batch_df, markers_df, scratch=Scratch(spark)
    )
    store.publish()
    return changes


def test_late_rows_do_not_trigger_full_deduplication_of_stored_rows(
    spark, tmp_path, output, monkeypatch
):
    dedup_calls = []

    def spy_first_per_key(df, *args, **kwargs):
        dedup_calls.append((df.count(), kwargs.get("total")))
        return first_per_key(df, *args, **kwargs)

    monkeypatch.setattr("tidebook.jobs.intake.first_per_key", spy_first_per_key)
    store = TableStore(spark, output)
    take(store, tmp_path / "first", ON_TIME_ROWS)
    changes = take(store, tmp_path / "late", [make_raw_order(1, 1, 0, price=11)])

    assert values(changes.orders, "id", "price") == [("1", 11), ("2", 10)]
    assert dedup_calls == [(4, 4), (2, None)]
    assert (
        values(changes.polls.keys, "poll_id") == [1] and changes.unclean.keys.isEmpty()
    )
    assert changes.polls.keys.inputFiles() == changes.unclean.keys.inputFiles() == []


def test_stored_rows_are_read_through_a_filter_of_only_candidate_duplicates(
    spark, tmp_path, output, monkeypatch
):
    row_counts = []

    def spy_key_hashes(df, key):
        row_counts.append(df.count())
        return key_hashes(df, key)

    monkeypatch.setattr("tidebook.jobs.intake.key_hashes", spy_key_hashes)
    # Shrink the filter to force false positives: none of the stored rows is a real duplicate.
    monkeypatch.setattr("tidebook.operators.repeats.BLOCK_BITS", 0)
    store = TableStore(spark, output)
    rows = [make_raw_order(1, id, id) for id in range(200)]
    take(store, tmp_path / "first", rows[:100])
    changes = take(store, tmp_path / "late", rows[100:])

    assert values(changes.orders, "id") == sorted(map(str, range(200)))
    assert 0 < row_counts[-1] < 100


def test_mixed_replayed_and_empty_batches_keep_the_first_row_per_id(
    spark, tmp_path, output
):
    store = TableStore(spark, output)
    assert take(store, tmp_path / "empty", []) is None
    take(store, tmp_path / "first", [*ON_TIME_ROWS, make_raw_order(2, None, 20)])

    late_rows = [
        make_raw_order(1, 1, 5, price=11),
        make_raw_order(1, 2, 30, price=None),
        make_raw_order(2, None, 0),
    ]
    mixed_rows = 2 * [
        *late_rows,
        make_raw_order(3, 1, 0),
        make_raw_order(3, 1, 1, price=99),
    ]
    changes = take(store, tmp_path / "mixed", mixed_rows)
    expected = [(1, "1", 11), (1, "2", 10), (2, "1", 10), (2, "2", 10), (3, "1", 10)]
    assert values(changes.orders, "poll_id", "id", "price") == expected
    assert values(changes.unclean.keys, "poll_id") == [2]
    assert take(store, tmp_path / "again", mixed_rows) is None

    changes = take(store, tmp_path / "last", [make_raw_order(3, 1, 2)], [marker(1, 1)])
    assert values(changes.orders, "poll_id", "id", "price") == expected[:2]
