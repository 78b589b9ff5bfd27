"""Check that streaming views match their reference SQL under any batching, ordering or replay."""

from pathlib import Path

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_rows, collect_records, run_sql, values
from tests.support.tables import (
    MIDNIGHT,
    append_table_file,
    make_history_row,
    write_tables,
)
from tidebook.plans import views, views_sql
from tidebook.schemas import INPUT_TABLES, MARKET_HISTORY
from tidebook.sources.folder import stream_table
from tidebook.sources.store import TableStore
from tidebook.streaming.frame_views import PERIOD_DURATION, latest_quotes

STREAMING_VIEWS = [
    name
    for name in vars(views)
    if hasattr(views_sql, name.upper()) and "stream" in name
]


@pytest.mark.parametrize("name", STREAMING_VIEWS)
def test_view_matches_sql_with_out_of_order_batches_and_restart(
    spark, tmp_path, output, name
):
    data_dir = str(tmp_path / "input")
    rows_by_table = generate_edge_case_tables(seed=11)
    for batch_index in (0, 1):
        for table in INPUT_TABLES:
            append_table_file(
                data_dir, table, rows_by_table[table.name][batch_index::2]
            )
        result_df = getattr(views, name)(spark, data_dir, output)

    assert_same_rows(
        collect_records(result_df), run_sql(data_dir, getattr(views_sql, name.upper()))
    )


def test_late_quotes_retract_and_add_alerts(spark, tmp_path, output):
    def make_quote(offset, mid):
        return make_history_row(MIDNIGHT + offset, mid, mid)

    data_dir = write_tables(
        tmp_path, market_history=[make_quote(-300, 100), make_quote(300, 120)]
    )
    append_table_file(data_dir, MARKET_HISTORY, [make_quote(1_500, 50)])
    alerts_df = views.stream_price_alerts(spark, data_dir, output)
    assert values(alerts_df, "previous_mid", "mid") == [(100, 120)]

    append_table_file(
        data_dir, MARKET_HISTORY, [make_quote(-1, 110), make_quote(600, 120)]
    )
    alerts_df = views.stream_price_alerts(spark, data_dir, output)
    assert values(alerts_df, "previous_mid", "mid") == [(120, 50)]


def test_late_frame_merges_two_sessions(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path, market_history=[make_history_row(0), make_history_row(1_800)]
    )
    assert values(
        views.stream_market_sessions(spark, data_dir, output), "frame_count"
    ) == [1, 1]

    append_table_file(
        data_dir, MARKET_HISTORY, [make_history_row(900), make_history_row(0)]
    )
    assert values(
        views.stream_market_sessions(spark, data_dir, output), "frame_count"
    ) == [3]


def test_batch_rewrites_only_affected_periods(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path,
        market_history=[make_history_row(n * PERIOD_DURATION) for n in range(9)],
    )
    views.stream_market_sessions(spark, data_dir, output)
    append_table_file(data_dir, MARKET_HISTORY, [make_history_row(PERIOD_DURATION + 1)])
    sessions_df = views.stream_market_sessions(spark, data_dir, output)

    assert values(sessions_df, "frame_count") == [1] * 8 + [2]
    for table, expected_counts in (("rows", [2, 9]), ("results", [1, 9])):
        written_df = spark.read.parquet(f"{output}/market_sessions/{table}")
        assert values(written_df.groupBy("part").count(), "count") == expected_counts


def test_replaying_published_batch_is_idempotent(spark, tmp_path, output, monkeypatch):
    data_dir = write_tables(
        tmp_path, market_history=[make_history_row(0), make_history_row(1)]
    )
    original_publish = TableStore.publish

    def publish_then_fail(store):
        original_publish(store)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(TableStore, "publish", publish_then_fail)
        views.stream_sliding_liquidity(spark, data_dir, output)

    assert (
        values(views.stream_sliding_liquidity(spark, data_dir, output), "quote_count")
        == [2] * 4
    )


def test_compaction_keeps_latest_row_per_key(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr("tidebook.streaming.views.MERGE_EVERY", 2)
    for timestamp, type_id in [(5, 1), (7, 2), (9, 1), (3, 2), (4, 3)]:
        append_table_file(
            tmp_path, MARKET_HISTORY, [make_history_row(timestamp, type_id=type_id)]
        )
    view = latest_quotes(
        stream_table(spark, str(tmp_path), MARKET_HISTORY, files_per_batch=1)
    )

    result_df = view.catch_up(output)

    assert values(result_df, "type_id", "datetime") == [(1, 9), (2, 7), (3, 4)]
    assert len({Path(path).parent for path in result_df.inputFiles()}) == 2


def test_state_is_checkpointed_without_changing_session_config(
    spark, awkward_dir, output
):
    conf_before = spark.conf.getAll
    views.stream_latest_quotes(spark, awkward_dir, output)

    assert list(Path(output).rglob("*.changelog"))
    assert spark.conf.getAll == conf_before
