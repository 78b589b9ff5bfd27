"""Tests for the output and idempotency of batch jobs that modify stored tables."""

from tests.support.compare import assert_same_rows, collect_records, run_sql, values
from tests.support.tables import (
    MIDNIGHT,
    frame,
    make_history_row,
)
from tidebook.functions.clock import DAY, HOUR
from tidebook.jobs.backfill import BACKFILL_LOG
from tidebook.jobs.history import append_frames, downsample_history
from tidebook.operators.flow import get_orders_as_of
from tidebook.plans import flow, frames
from tidebook.plans.common_sql import DEDUPLICATED_CTE
from tidebook.schemas import MARKET_HISTORY
from tidebook.sources.environment import DOWNSAMPLED_HISTORY, Environment


def create_history_df(spark, *offsets, **overrides):
    return frame(
        spark,
        MARKET_HISTORY,
        [make_history_row(MIDNIGHT + offset, **overrides) for offset in offsets],
    )


def get_history_offsets(environment):
    return [
        timestamp - MIDNIGHT
        for timestamp in values(environment.reopened().history(), "datetime")
    ]


def test_backfill_logs_skipped_polls_and_is_idempotent(spark, awkward_dir, output):
    first_run, second_run = (
        collect_records(frames.backfill_history(spark, awkward_dir, output))
        for _ in range(2)
    )

    assert_same_rows(second_run, first_run)
    environment = Environment(spark, output)
    assert environment.history().count() == len(first_run)
    skipped_polls = values(environment.read(BACKFILL_LOG).dropna(), "poll_id", "reason")
    assert skipped_polls == [
        (4, "bad_order"),
        (5, "overflow"),
        (131, "no_marker"),
        (132, "bad_order"),
    ]


def test_appends_late_frames_and_ignores_replays(spark, output):
    environment = Environment(spark, output)
    append_frames(environment, create_history_df(spark, 0, 600, 600))
    initial_files = set(environment.history().inputFiles())
    append_frames(environment, create_history_df(spark, -DAY, 300, 600))
    append_frames(environment, create_history_df(spark, 600, region_id=2))
    version = environment.version
    append_frames(environment, create_history_df(spark, -DAY, 0))

    assert get_history_offsets(environment) == [-DAY, 0, 300, 600, 600]
    assert environment.version == version
    assert initial_files <= set(environment.history().inputFiles())


def test_downsampling_rewrites_old_hours_only_for_late_frames(spark, output):
    environment = Environment(spark, output)
    append_frames(
        environment, create_history_df(spark, 0, 300, HOUR, HOUR + 1, DAY + HOUR + 5)
    )
    downsample_history(environment)
    assert get_history_offsets(environment) == [300, HOUR, HOUR + 1, DAY + HOUR + 5]
    (downsampled_part,) = environment.parts(DOWNSAMPLED_HISTORY)

    append_frames(environment, create_history_df(spark, DAY + 2 * HOUR))
    downsample_history(environment)
    assert get_history_offsets(environment) == [
        300,
        HOUR + 1,
        DAY + HOUR + 5,
        DAY + 2 * HOUR,
    ]
    assert downsampled_part in environment.parts(DOWNSAMPLED_HISTORY)

    append_frames(environment, create_history_df(spark, 600, HOUR))
    for _ in range(2):
        downsample_history(environment)
        assert get_history_offsets(environment) == [
            600,
            HOUR + 1,
            DAY + HOUR + 5,
            DAY + 2 * HOUR,
        ]


def test_order_versions_reconstruct_snapshot_as_of_any_poll(spark, awkward_dir):
    versions_df = flow.order_versions(spark, awkward_dir)
    for poll in (1, 3, 64, 132):
        expected_sql = f"""
        WITH {DEDUPLICATED_CTE}
        SELECT region_id, id, price, volume FROM kept SEMI JOIN (
            SELECT region_id, max(poll_id) AS poll_id FROM raw_polls WHERE poll_id <= {poll}
            GROUP BY region_id
        ) USING (region_id, poll_id)"""
        snapshot_df = get_orders_as_of(versions_df, poll).drop("valid_from")
        assert_same_rows(
            collect_records(snapshot_df), run_sql(awkward_dir, expected_sql)
        )
