"""Tests for compaction and vacuum with concurrent readers and writers."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import values
from tests.support.tables import MIDNIGHT, frame, make_history_row, order
from tidebook import filesystem
from tidebook.jobs.vacuum import compact_parts, stored_rows, run_maintenance, vacuum
from tidebook.operators.keyset import KeySet
from tidebook.plans import frames
from tidebook.plans.common import open_environment
from tidebook.schemas import MARKET_HISTORY, ORDER_BOOK
from tidebook.sources.environment import BOOK, HISTORY, Environment
from tidebook.sources.store import ConcurrentPublishError


def stage_poll(environment, poll_id):
    spark = environment.spark
    orders_df = frame(spark, ORDER_BOOK, [order(poll_id)])
    environment.replace_regions(orders_df, orders_df)
    history_df = frame(
        spark, MARKET_HISTORY, [make_history_row(MIDNIGHT + poll_id)] * 2
    )
    environment.append_history(history_df.selectExpr("*", f"{poll_id}L AS poll_id"))


@pytest.fixture
def environment(spark, output):
    env = Environment(spark, output)
    env.load_book(frame(spark, ORDER_BOOK, [order("old"), order("other", region_id=2)]))
    for poll_id in (1, 2):
        stage_poll(env, poll_id)
        env.publish()
    return env


def test_vacuum_deletes_old_files_only_after_grace_period(environment):
    reader = environment.reopened()
    vacuum(environment, grace=600)
    assert (
        values(reader.book(), "id") == ["2", "other"] and reader.history().count() == 4
    )

    version = environment.version
    assert vacuum(environment, grace=0) == [] and environment.version == version
    assert values(environment.book(), "id") == ["2", "other"]
    assert values(stored_rows(environment), "table_name", "region_id", "row_count") == [
        ("market_history", 1, 4),
        ("order_book", 1, 1),
        ("order_book", 2, 1),
    ]


def test_vacuum_preserves_staged_and_concurrently_published_writes(
    environment, monkeypatch
):
    scanner = environment.reopened()
    original_publish = environment.publish
    stage_poll(scanner, 3)
    environment.expire(grace=0)

    def publish_after_scanner():
        if scanner.has_changed(BOOK):
            scanner.publish()
        original_publish()

    monkeypatch.setattr(environment, "publish", publish_after_scanner)
    vacuum(environment, grace=0)
    assert values(environment.book(), "id") == ["3", "other"]
    assert values(environment.history(), "poll_id") == [1, 1, 2, 2, 3, 3]
    assert len(environment.parts_in_storage(HISTORY)) == 1


def test_vacuum_lists_but_does_not_delete_parts_from_other_runs(
    environment, monkeypatch
):
    monkeypatch.setattr("tidebook.sources.store._OWN_PARTS", {})
    stale_dirs = vacuum(environment, grace=0)
    assert len(stale_dirs) == 5 and all(
        filesystem.exists(environment.spark, path) for path in stale_dirs
    )


def test_compaction_does_not_restore_or_retain_deleted_frames(spark, environment):
    stale_env = environment.reopened()
    environment.withdraw_frames(KeySet(spark.range(1, 2).toDF("poll_id"), "poll_id"))
    environment.publish()
    with pytest.raises(ConcurrentPublishError):
        compact_parts(stale_env)

    vacuum(stale_env, grace=0)
    assert values(stale_env.history(), "poll_id") == [2, 2]
    assert values(stored_rows(stale_env), "row_count") == [1, 1, 2]


@pytest.mark.parametrize(
    "small_bytes", [0, 1 << 20], ids=["large parts", "one small part"]
)
def test_vacuum_purges_replaced_orders_without_small_parts_to_compact(
    spark, environment, monkeypatch, small_bytes
):
    monkeypatch.setattr("tidebook.jobs.vacuum.SMALL_PART_BYTES", small_bytes)
    environment.delete_regions(spark.range(1, 2).toDF("region_id"))
    environment.publish()
    vacuum(environment, grace=0)
    stored_df = stored_rows(environment).filter("table_name = 'order_book'")
    assert values(stored_df, "region_id", "row_count") == [(2, 1)]


def test_maintenance_bounds_part_count(environment, monkeypatch):
    monkeypatch.setattr("tidebook.jobs.vacuum.MERGE_EVERY", 4)
    for poll_id in range(3, 9):
        stage_poll(environment, poll_id)
        environment.publish()
        run_maintenance(environment, grace=0)
        assert all(
            len(environment.parts_in_storage(table)) < 4 for table in (BOOK, HISTORY)
        )
    assert environment.history().count() == 16


def test_retention_reduces_storage_size(spark, medium_dir, output):
    open_environment(spark, medium_dir, output, "production", MARKET_HISTORY)
    size_before = filesystem.size(spark, output)
    frames.history_retention(spark, medium_dir, output, grace=0)
    assert filesystem.size(spark, output) < 0.7 * size_before


def test_only_one_concurrent_writer_creates_file(spark, tmp_path):
    def try_create(text):
        try:
            filesystem.create_text(spark, str(tmp_path / "contested"), text)
        except FileExistsError:
            return None
        return text

    with ThreadPoolExecutor(8) as pool:
        successful_writes = list(filter(None, pool.map(try_create, "abcdefgh")))
    assert successful_writes == [path.read_text() for path in tmp_path.iterdir()]
