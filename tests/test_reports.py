"""Tests for reports, using small hand-computed cases with boundary values."""

import math
from datetime import date

import pytest

from tests.support.compare import values
from tests.support.tables import (
    MIDNIGHT,
    frame,
    make_history_row,
    marker,
    order,
    make_raw_order,
)
from tidebook.functions.clock import DAY, HOUR
from tidebook.operators import flow, ladders, regional, series, upkeep
from tidebook.schemas import MARKET_HISTORY, ORDER_BOOK, RAW_ORDERS, RAW_POLLS
from tidebook.scratch import Scratch


def create_book_df(spark, bids=(), asks=()):
    """Create an order book DataFrame from ``(price, volume, station)`` tuples."""
    order_specs = [(True, *bid) for bid in bids] + [(False, *ask) for ask in asks]
    orders = (
        order(id, buy=buy, price=price, volume=volume, station_id=station)
        for id, (buy, price, volume, station) in enumerate(order_specs)
    )
    return frame(spark, ORDER_BOOK, orders)


def create_mid_price_history(spark, mid_by_offset):
    """Create a single market's history DataFrame from ``{seconds after midnight: mid}``."""
    rows = (
        make_history_row(MIDNIGHT + offset, mid, mid)
        for offset, mid in mid_by_offset.items()
    )
    return frame(spark, MARKET_HISTORY, rows)


def create_poll_dfs(spark, volumes):
    """Create a single region's marker and order DataFrames from ``{poll_id: {id: volume}}``."""
    rows = (
        make_raw_order(p, id, id, volume=volume)
        for p in volumes
        for id, volume in volumes[p].items()
    )
    markers_df = frame(spark, RAW_POLLS, (marker(poll, 1) for poll in volumes))
    return markers_df, frame(spark, RAW_ORDERS, rows)


def test_quantile_is_first_price_reaching_cumulative_volume_share(spark):
    book_df = create_book_df(
        spark, bids=[(1, 5, 1), (2, 19, None), (4, 1, 1), (8, 75, 2)]
    )
    assert values(
        ladders.compute_weighted_price_quantiles(book_df), "p05", "p25", "p50"
    ) == [(1, 4, 8)]


def test_fill_partially_consumes_last_price_level(spark):
    result = ladders.compute_fill_cost(
        create_book_df(spark, bids=[(10, 2, 1), (5, 9, 2), (1, 70, 1)])
    )
    assert values(result, "quantity", "best_price", "worst_price", "avg_price") == [
        (5, 10, 5, 7)
    ]


def test_crossed_market_clears_at_lowest_volume_maximizing_price(spark):
    book_df = create_book_df(
        spark, bids=[(12, 3, 1), (10, 4, 1)], asks=[(8, 2, 1), (9, 3, 1), (13, 9, 1)]
    )
    volume_columns = ("demand_volume", "supply_volume", "tradable_volume")
    assert values(
        ladders.find_crossed_markets(book_df), "clearing_price", *volume_columns
    ) == [(9, 7, 5, 5)]


def test_arbitrage_excludes_same_station_as_source(spark):
    book_df = create_book_df(
        spark, bids=[(10, 5, 1), (7, 5, 2), (6, 5, 3)], asks=[(6, 2, 1), (8, 9, 2)]
    )
    actual = values(
        ladders.find_station_arbitrage(book_df),
        "station_id",
        "source_station_id",
        "profit",
    )
    assert actual == [(1, 2, 10), (2, 1, 2)]


def test_time_weight_spanning_midnight_is_attributed_to_quote_day(spark):
    result = series.compute_daily_spreads(
        create_mid_price_history(spark, {-1_000: 10, -100: 20, 100: 30})
    )
    assert values(result, "utc_day", "covered_seconds", "avg_bid") == [
        (date(2024, 3, 4), 800, 12.5),
        (date(2024, 3, 5), 300, 30),
    ]


def test_price_band_window_includes_quote_exactly_one_hour_old(spark):
    result = series.compute_moving_price_bands(
        create_mid_price_history(spark, {-601: 99, -600: 10, 0: 20, 3_000: 21})
    )
    columns = ("datetime", "window_count", "mean_mid", "breakout")
    assert values(result, *columns)[-1] == (MIDNIGHT + 3_000, 2, 15, 1)


def test_ewma_decays_by_elapsed_time_across_days(spark):
    result = series.compute_mid_ewma(
        create_mid_price_history(spark, {-1_800: 10, 0: 20, HOUR: 35, 40 * DAY: 1})
    )
    smoothed = [value for _, value in values(result, "datetime", "smoothed")]
    assert smoothed == pytest.approx([10, 15, 30, 1], rel=1e-12)


def test_ewma_of_constant_series_is_exact(spark):
    result = series.compute_mid_ewma(
        create_mid_price_history(spark, {307 * n: 0.7 for n in range(-20, 20)})
    )
    assert set(values(result, "smoothed")) == {0.7}


def test_unchanged_run_spans_days_and_ends_at_gap(spark):
    constant_mids = {offset: 5 for offset in range(-600, DAY + 1, 600)}
    result = upkeep.compact_unchanged_runs(
        create_mid_price_history(
            spark, {-1_200: 5, -900: 6, **constant_mids, DAY + 601: 5}
        )
    )
    assert [n for _, n in values(result, "first_datetime", "frame_count")] == [
        1,
        1,
        146,
        1,
    ]


def test_pooling_adds_between_station_variance_and_preserves_single_station_stats(
    spark,
):
    rows = [make_history_row(0, bid, station_id=bid, buy_stddev=1) for bid in (10, 14)]
    rows.append(make_history_row(1, 0.7, buy_volume=3, buy_stddev=0.1))
    result = regional.pool_history_by_region(
        frame(spark, MARKET_HISTORY, rows), Scratch(spark)
    )
    actual = values(result.filter("buy"), "datetime", "avg_price", "price_stddev")
    assert actual == [(0, 12, math.sqrt(5)), (1, 0.7, 0.1)]


def test_orders_close_on_empty_snapshot_and_reopen_afterwards(spark):
    result = flow.order_changes(
        *create_poll_dfs(spark, {1: {7: 5}, 2: {7: 4}, 4: {}, 5: {7: 4}})
    )
    assert values(result, "poll_id", "change_kind", "old_volume", "new_volume") == [
        (2, "resized", 5, 4),
        (4, "closed", 4, None),
        (5, "opened", None, 4),
    ]


def test_survival_excludes_preexisting_orders_and_censors_open_orders(spark):
    open_ids = {1: [1], 2: [2, 3, 4], 3: [3, 4], 4: [3, 4], 5: [4, 5]}
    poll_dfs = create_poll_dfs(
        spark, {poll: dict.fromkeys(ids, 1) for poll, ids in open_ids.items()}
    )
    assert values(
        flow.estimate_order_survival(*poll_dfs),
        "age",
        "at_risk",
        "ended_count",
        "survival",
    ) == [
        (1, 4, 1, 0.75),
        (2, 2, 0, 0.75),
        (3, 2, 1, 0.375),
        (4, 1, 0, 0.375),
    ]
