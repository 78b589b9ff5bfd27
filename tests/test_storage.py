"""Tests for table publishing, environments and scratch space."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from tests.support.compare import values
from tests.support.tables import frame, make_history_row, order
from tidebook.schemas import BIGINT, MARKET_HISTORY, ORDER_BOOK, TableSchema
from tidebook.scratch import Scratch
from tidebook.sources.environment import BOOK, HISTORY, Environment
from tidebook.sources.store import ConcurrentPublishError, TableStore, publish_table

NUMBERS_TABLE = TableSchema("numbers", dict(id=BIGINT))


def create_regions_df(spark, *region_ids):
    return frame(spark, ORDER_BOOK, [order(0, region_id=r) for r in region_ids]).select(
        "region_id"
    )


def test_changes_are_invisible_until_published(spark, output):
    store = TableStore(spark, output)
    store.append(NUMBERS_TABLE, spark.range(2))
    assert TableStore(spark, output).read(NUMBERS_TABLE).isEmpty()

    store.publish()
    assert values(TableStore(spark, output).read(NUMBERS_TABLE), "id") == [0, 1]


def test_reader_has_snapshot_isolation(spark, output):
    writer = TableStore(spark, output)
    writer.append(NUMBERS_TABLE, spark.range(2))
    writer.publish()
    reader = TableStore(spark, output)
    writer.replace(NUMBERS_TABLE, writer.read(NUMBERS_TABLE).filter("id = 1"))
    writer.publish()

    assert values(reader.read(NUMBERS_TABLE), "id") == [0, 1]
    assert values(TableStore(spark, output).read(NUMBERS_TABLE), "id") == [1]


@pytest.mark.parametrize("first_change", [TableStore.append, TableStore.replace])
@pytest.mark.parametrize("second_change", [TableStore.append, TableStore.replace])
def test_concurrent_writers_conflict_unless_exactly_one_appends(
    spark, output, first_change, second_change
):
    publish_table(output, NUMBERS_TABLE, spark.range(1))
    first = TableStore(spark, output)
    second = TableStore(spark, output)
    first_change(first, NUMBERS_TABLE, spark.range(1, 2))
    second_change(second, NUMBERS_TABLE, spark.range(2, 3))
    first.publish()

    if first_change is second_change:
        with pytest.raises(ConcurrentPublishError):
            second.publish()
        assert TableStore(spark, output).parts(NUMBERS_TABLE) == first.parts(
            NUMBERS_TABLE
        )
    else:
        second.publish()
        assert values(TableStore(spark, output).read(NUMBERS_TABLE), "id") == [1, 2]


def test_store_opens_latest_version(spark, output):
    for version in range(12):
        store = TableStore(spark, output)
        assert store.version == version
        store.publish()


def test_reset_creates_or_truncates_only_target_environment(spark, output):
    for name in ("production", "dev"):
        environment = Environment(spark, output, name)
        environment.load_book(frame(spark, ORDER_BOOK, [order(1)]))
        environment.append_history(
            frame(spark, MARKET_HISTORY, [make_history_row(0)] * 2)
        )
        environment.publish()
    for name in ("dev", "dev", "new"):
        environment = Environment(spark, output, name)
        environment.reset()
        environment.publish()
        reopened = environment.reopened()
        assert {BOOK.name, HISTORY.name} <= set(reopened.tables())
        assert (reopened.book().schema, reopened.history().schema) == (
            BOOK.schema,
            HISTORY.schema,
        )
        assert reopened.book().isEmpty() and reopened.history().isEmpty()

    production = Environment(spark, output)
    assert (production.book().count(), production.history().count()) == (1, 2)


def test_region_updates_do_not_rewrite_other_regions(spark, output):
    environment = Environment(spark, output)
    environment.load_book(
        frame(spark, ORDER_BOOK, [order(r, region_id=r) for r in (1, 2, 3)])
    )
    (initial_part,) = environment.parts(BOOK)

    environment.delete_regions(create_regions_df(spark, 1, 1, 99))
    for order_id in (7, 8):
        orders_df = frame(spark, ORDER_BOOK, [order(order_id, region_id=2)])
        environment.replace_regions(create_regions_df(spark, 2), orders_df)
    assert values(environment.book(), "id") == ["3", "8"]
    assert initial_part in environment.parts(BOOK) and len(environment.parts(BOOK)) == 2

    environment.delete_regions(create_regions_df(spark, 2, 3))
    assert environment.book().isEmpty() and environment.book().schema == BOOK.schema


def test_log_compaction_preserves_entries(spark, output, monkeypatch):
    monkeypatch.setattr("tidebook.sources.store.MAX_LOG_PARTS", 2)
    environment = Environment(spark, output)
    for entry in range(4):
        environment.append_log(NUMBERS_TABLE, spark.range(entry, entry + 1))

    assert values(environment.read(NUMBERS_TABLE), "id") == [0, 1, 2, 3]
    assert len(environment.parts(NUMBERS_TABLE)) == 2


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    def get_first_input_file(df):
        return Path(urlsplit(df.inputFiles()[0]).path)

    retained_file = get_first_input_file(Scratch(spark).save(spark.range(1)))
    with Scratch(spark) as scratch:
        temp_file = get_first_input_file(scratch.save(spark.range(1)))

    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert temp_file.is_relative_to(urlsplit(checkpoint_dir).path)
    assert retained_file.exists() and not temp_file.exists()
