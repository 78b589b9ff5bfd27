"""Tests for late, partial and duplicate delivery of rows, markers and polls."""

import random
import time

import pytest

from tests.support.compare import values
from tests.support.tables import (
    MIDNIGHT,
    append_table_file,
    make_feed,
    frame,
    to_utc_datetime,
    item,
    marker,
    order,
    make_raw_order,
    write_tables,
)
from tidebook.jobs.backfill import BACKFILL_LOG
from tidebook.jobs.history import record_book_frame
from tidebook.plans import flow, frames, polls
from tidebook.schemas import FEED_PAGES, FEED_POLLS, ORDER_BOOK
from tidebook.sources.environment import POLL_LOG, Environment
from tidebook.sources.feed import CapturedFeed
from tidebook.sources.landing_zone import RECEIPT_SCHEMA, LandingZone
from tidebook.streaming.landing import ingest_polls
from tidebook.streaming.scanner import start_landing_zone_scan

LATE_ARRIVAL = dict(landed_at=to_utc_datetime(MIDNIGHT + 9_000))
MARKERS = [marker(poll, 1) for poll in (1, 2, 3, 4)]
ON_TIME_ROWS = [
    *(
        make_raw_order(poll, 1, 5, price=None if poll == 3 else 10)
        for poll in (1, 2, 3, 4)
    ),
    *(make_raw_order(poll, 2, 6, buy=False) for poll in (1, 2, 3, 4)),
]
# In order: replace an existing row, add a row, invalidate a poll, repair a poll, and a no-op.
LATE_ROWS = [
    make_raw_order(1, 1, 0, price=11, **LATE_ARRIVAL),
    make_raw_order(1, 3, 7, **LATE_ARRIVAL),
    make_raw_order(2, None, 7, **LATE_ARRIVAL),
    make_raw_order(3, 1, 0, **LATE_ARRIVAL),
    make_raw_order(4, 1, 7, price=99, **LATE_ARRIVAL),
]


def test_late_rows_restate_only_affected_polls(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path, raw_polls=MARKERS, raw_orders=ON_TIME_ROWS + LATE_ROWS
    )
    columns = [
        "poll_id",
        "action",
        "old_all_count",
        "new_all_count",
        "old_max_buy",
        "new_max_buy",
    ]
    for _ in range(2):
        assert values(frames.history_restate(spark, data_dir, output), *columns) == [
            (1, "update", 2, 3, 10, 11),
            (2, "delete", 2, None, 10, None),
            (3, "insert", None, 2, None, 10),
        ]
    environment = Environment(spark, output)
    assert environment.version == 2
    assert values(environment.history(), "poll_id", "max_buy") == [
        (1, 11),
        (3, 10),
        (4, 10),
    ]
    skipped_df = environment.read(BACKFILL_LOG).dropna()
    assert values(skipped_df, "poll_id", "reason") == [(2, "bad_order")]


def test_poll_with_markers_split_across_files_is_applied_atomically(
    spark, tmp_path, output
):
    feed = make_feed(
        {1: {r: [item(r), item(10 + r, buy=False), item(9)] for r in (1, 2)}}
    )
    data_dir = write_tables(tmp_path, feed_pages=feed["feed_pages"])
    environment = Environment(spark, output)
    landing_dir = f"{output}/landing"
    for marker_row in reversed(feed["feed_polls"]):
        append_table_file(data_dir, FEED_POLLS, [marker_row])
        landed_df = polls.stream_land_polls(spark, data_dir, landing_dir)
        start_landing_zone_scan(
            environment, LandingZone(spark, landing_dir), None
        ).awaitTermination()

    environment.refresh()
    assert values(landed_df, "region_id", "page_count") == [(1, 1), (2, 1)]
    assert values(environment.read(POLL_LOG), "region_count", "kept_count") == [(2, 5)]
    assert values(environment.history(), "region_id", "all_count") == [(1, 3), (2, 2)]


def test_streamed_poll_receipt_is_deferred_until_newer_poll_is_due(spark, output):
    zone = LandingZone(spark, output)
    feed = CapturedFeed(frame(spark, FEED_PAGES, []))
    for marker_key, expected_poll_ids in (((1, 1), []), ((1, 2), []), ((2, 1), [1])):
        ingest_polls(
            zone,
            frame(spark, FEED_POLLS, [marker(*marker_key)]),
            feed,
            more_to_come=True,
        )
        assert (
            values(spark.read.json(f"{output}/receipts", RECEIPT_SCHEMA), "poll_id")
            == expected_poll_ids
        )


def test_out_of_order_polls_match_sequential_processing(spark, tmp_path):
    rng = random.Random(4)
    arrival_order = [*range(8, 24, 2), *range(1, 24, 2), *range(0, 8, 2)]
    items_by_poll = {
        poll: {
            region: [
                item(10 * region),
                item(10 * region + 1, buy=False),
                item(rng.randrange(5)),
            ]
            for region in sorted(rng.sample(range(1, 8), 2))
        }
        for poll in arrival_order
    }
    book, latest_poll_by_region, outcomes = {}, {}, []
    for poll in arrival_order:
        deduplicated = {}
        for region, items in items_by_poll[poll].items():
            deduplicated = {
                entry["id"]: (poll, region) for entry in items
            } | deduplicated
        fresh_regions = {
            region
            for region in items_by_poll[poll]
            if latest_poll_by_region.get(region, -1) < poll
        }
        incoming = {
            id: source
            for id, source in deduplicated.items()
            if source[1] in fresh_regions
        }
        retained = {
            id: source for id, source in book.items() if source[1] not in fresh_regions
        }
        ok = not incoming.keys() & retained.keys()
        if ok:
            book, latest_poll_by_region = (
                retained | incoming,
                latest_poll_by_region | dict.fromkeys(fresh_regions, poll),
            )
        reason = None if ok else "key_conflict"
        outcomes += [
            (poll, r, reason, ok and r in fresh_regions, int(ok))
            for r in items_by_poll[poll]
        ]
    expected = sorted((*row, list(book.values()).count(row[:2])) for row in outcomes)

    feed = make_feed(items_by_poll)
    for page in feed["feed_pages"]:
        page["landed_at"] = to_utc_datetime(arrival_order.index(page["poll_id"]))
    result = polls.late_poll_catch_up(spark, write_tables(tmp_path, **feed))
    assert {row[2:4] for row in expected} == {
        (None, True),
        (None, False),
        ("key_conflict", False),
    }
    assert values(result, *result.columns) == expected


def test_on_demand_runs_are_stored_and_replay_is_reported(spark, tmp_path, output):
    book = [order(8, price=1.5), order(9, buy=False)]
    data_dir = write_tables(
        tmp_path, order_book=book, raw_polls=MARKERS, raw_orders=ON_TIME_ROWS
    )
    start_time = time.time()
    result = frames.frame_on_demand(spark, data_dir, output)
    first_timestamp, second_timestamp = values(result, "datetime")

    assert values(result, "run_no", "max_buy") == [(1, 1.5), (2, 10)]
    assert start_time - 1 <= first_timestamp < second_timestamp <= time.time() + 1
    assert record_book_frame(Environment(spark, output), first_timestamp) == (
        first_timestamp,
        "already_stored",
    )


def test_book_at_poll_ignores_later_and_invalid_polls(spark, tmp_path):
    book = [order(8), order(9, region_id=2)]
    data_dir = write_tables(
        tmp_path, order_book=book, raw_polls=MARKERS, raw_orders=ON_TIME_ROWS
    )
    result = flow.book_at_poll(spark, data_dir, poll_id=3)

    assert result.columns == [*ORDER_BOOK.columns, "poll_id"]
    assert values(result, "id", "poll_id") == [("1", 2), ("2", 2), ("9", None)]
