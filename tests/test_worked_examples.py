"""Check built-in jobs against hand-computed results, including boundary values and ties."""

import math
from datetime import date

import pytest

from tests.support.compare import values
from tests.support.tables import (
    MIDNIGHT,
    make_feed,
    make_history_row,
    to_utc_datetime,
    item,
    marker,
    order,
    page,
    make_raw_order,
    write_tables,
)
from tidebook.functions.clock import DAY, HOUR
from tidebook.plans import book, estimates, feed, flow, history, ingest, polls, views


@pytest.fixture
def check(spark, tmp_path):
    """Return a function that runs a job on the given tables and asserts on selected columns."""

    def assert_job_output(job, columns, expected, options=None, **tables):
        result_df = job(spark, write_tables(tmp_path, **tables), **(options or {}))
        rows = values(result_df, *columns.split())
        assert [tuple(map(_approx_if_float, row)) for row in rows] == expected

    return assert_job_output


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def make_quote(offset, mid, **overrides):
    return make_history_row(offset, mid, mid, **overrides)


def test_region_endpoints(check):
    region_texts = {5: " +007 ", 2: str(2**63 - 1), 7: "7", 8: str(2**63), 9: "\t1"}
    entries = [
        dict(
            entry_id=n,
            environment="a" if n < 8 else "A",
            region_label="",
            region_text=text,
        )
        for n, text in region_texts.items()
    ]
    expected = [
        (2, 0, f"at/{2**63 - 1}", True),
        (5, 1, "at/7", True),
        (7, 2, "at/7", True),
        (8, 0, None, False),
        (9, 1, None, False),
    ]
    columns = "entry_id region_ord start_href usable"
    options = dict(address_template="at/{}")
    check(feed.region_endpoints, columns, expected, options, region_config=entries)


ARRIVALS = dict(
    raw_polls=[marker(1, 1, frame_time=100.9), marker(1, 2), marker(4, 1)],
    raw_orders=[
        make_raw_order(1, 7, 0, landed_at=to_utc_datetime(100.99), volume=2),
        make_raw_order(1, 7, 0, landed_at=to_utc_datetime(100.99), volume=2),
        make_raw_order(1, 7, 0, page_no=1, landed_at=to_utc_datetime(101), volume=None),
        make_raw_order(1, None, 1, page_no=1, landed_at=to_utc_datetime(101)),
        make_raw_order(1, 7, 0, region_id=2, volume=2),
        make_raw_order(1, 8, 1, region_id=2, price=None, buy=None, volume=None),
        make_raw_order(1, 8, 2, region_id=2, price=None, volume=None),
        make_raw_order(9, 7, 0),
    ],
)


def test_region_counts(check):
    columns = "poll_id region_id fetched_count page_count late_count count_change"
    expected = [(1, 1, 3, 2, 2, None), (1, 2, 3, 1, 0, None), (4, 1, 0, 0, 0, -3)]
    check(ingest.region_counts, columns, expected, **ARRIVALS)


def test_ingest_audit(check):
    count_prefixes = ("region", "landed", "copy", "null_id", "order", "duplicate")
    columns = " ".join(["poll_id", *(f"{prefix}_count" for prefix in count_prefixes)])
    expected = [(1, 2, 7, 1, 1, 2, 3), (4, 1, 0, 0, 0, 0, 0), (9, 0, 1, 0, 0, 1, 0)]
    check(ingest.ingest_audit, columns, expected, **ARRIVALS)


def test_duplicate_disagreements(check):
    columns = "id region_id dropped_count other_region_count other_price_count other_volume_count"
    check(ingest.duplicate_disagreements, columns, [(7, 1, 2, 1, 0, 1)], **ARRIVALS)


def test_stream_order_dedup(check):
    expected = [(1, 1, 1, 1, 2), (1, 2, 1, 0, 0), (9, 1, 1, 1, 1)]
    columns = "poll_id region_id order_count buy_count volume"
    check(views.stream_order_dedup, columns, expected, **ARRIVALS)


def test_stream_order_state(check):
    columns = "id region_id first_poll last_poll poll_count first_volume last_volume last_price"
    expected = [(7, 1, 1, 9, 2, 2, 1, 10), (8, 2, 1, 1, 1, None, None, None)]
    check(views.stream_order_state, columns, expected, **ARRIVALS)


def test_key_conflicts(check):
    check(
        ingest.key_conflicts,
        "poll_id id new_region_id stored_region_id",
        [(1, "2", 1, 3)],
        raw_polls=[marker(1, 1), marker(1, 2)],
        raw_orders=[
            *(make_raw_order(1, n, n) for n in (1, 2, 3, 4)),
            make_raw_order(1, 4, 0, region_id=0),
        ],
        order_book=[
            order(order_id, region_id=r)
            for order_id, r in {1: 2, 2: 3, "03": 3, 4: 3}.items()
        ],
    )


def test_region_health(check):
    items_by_poll = {
        1: {1: [item(1), item(1)], 2: [item(1), item(2)]},
        2: {1: [], 2: None, 3: []},
        3: {1: []},
    }
    poll_columns = "poll_count accepted_count broken_count"
    columns = f"region_id {poll_columns} last_poll kept_count duplicate_count"
    expected = [
        (1, 3, 2, 0, 3, 1, 1),
        (2, 2, 1, 1, 1, 1, 1),
        (3, 1, 0, 0, None, None, None),
    ]
    check(polls.region_health, columns, expected, **make_feed(items_by_poll))


def test_stream_late_pages(check):
    page_arrivals = [("a", 100.9), ("b", 101), ("b", 101), ("c", 40)]
    check(
        views.stream_late_pages,
        "region_id has_marker page_count late_count max_delay",
        [(1, True, 3, 1, 1), (2, True, 0, 0, None), (3, False, 1, 0, None)],
        feed_polls=[marker(1, 1, frame_time=100.5), marker(1, 2)],
        feed_pages=[
            *(page(1, 1, href, None, ts) for href, ts in page_arrivals),
            page(1, 3, "a", None),
        ],
    )


STATION_ORDERS = [
    order(1, price=4.0, volume=0),
    order(2, price=3.0, volume=2, buy=False),
    order(3, price=1.0, volume=6, station_id=20),
    order(4, price=9.0, volume=0, station_id=None, buy=False),
]


def test_market_coverage(check):
    expected = [
        ("buy_only", 1, 1, 6, 0.25),
        ("no_station", 1, 1, 0, 0.25),
        ("two_sided", 1, 2, 2, 0.5),
    ]
    columns = "kind market_count order_count volume order_share"
    check(book.market_coverage, columns, expected, order_book=STATION_ORDERS)


def test_market_rollup(check):
    expected = [
        ("region", None, 4, 6, 2, -1, 1.5),
        ("station", None, 1, 0, 0, None, None),
        ("station", 10, 2, 0, 2, -1, 3),
        ("station", 20, 1, 6, 0, None, 1),
        ("type", None, 4, 6, 2, -1, 1.5),
    ]
    columns = "grain station_id order_count buy_volume sell_volume spread avg_price"
    check(book.market_rollup, columns, expected, order_book=STATION_ORDERS)


def test_top_markets(check):
    tied_orders = [order(n, type_id=n % 2, station_id=n) for n in range(11)]
    large_orders = [
        order(11, type_id=9, station_id=11, volume=9),
        order(12, station_id=None, volume=99),
    ]
    by_type_and_station = enumerate([0, 2, 4, 6, 8, 10, 1, 3, 5], 2)
    expected = [
        (1, 11, 0.45),
        *((rank, station, 0.05) for rank, station in by_type_and_station),
    ]
    check(
        book.top_markets,
        "rank_no station_id value_share",
        expected,
        order_book=tied_orders + large_orders,
    )


def test_order_expiry(check):
    orders = [
        order(
            f"{days}+{second}",
            duration=str(days),
            issued_date=f"2024-03-05T00:00:0{second}",
        )
        for days in (0, 1, 7, 30)
        for second in (0, 1)
    ]
    orders += [order(1, duration="100000"), order(2, issued_date="2023-02-29T00:00:00")]
    expected = [
        ("day", 2, MIDNIGHT + 1),
        ("expired", 1, MIDNIGHT),
        ("later", 1, MIDNIGHT + 30 * DAY + 1),
        ("month", 2, MIDNIGHT + 7 * DAY + 1),
        ("unreadable", 2, None),
        ("week", 2, MIDNIGHT + DAY + 1),
    ]
    columns = "bucket order_count first_expiry"
    check(book.order_expiry, columns, expected, dict(now=MIDNIGHT), order_book=orders)


def test_depth_ladder(check):
    levels = [
        (True, 2, 1),
        (True, 8, 2),
        (True, 8, 3),
        (True, 9, 0),
        (False, 7, 1),
        (False, 5, 4),
    ]
    check(
        book.depth_ladder,
        "buy level_no price order_count cum_volume cum_value",
        [
            (False, 1, 5, 1, 4, 20),
            (False, 2, 7, 1, 5, 27),
            (True, 1, 8, 2, 5, 40),
            (True, 2, 2, 1, 6, 42),
        ],
        order_book=[
            order(n, buy=b, price=p, volume=v) for n, (b, p, v) in enumerate(levels)
        ],
    )


def test_price_outliers(check):
    orders = [
        order(n, price=price) for n, price in enumerate([1.75, 2, 10, 20, 50, 50.5])
    ]
    small_sample = [
        order(10 + n, type_id=35, price=price) for n, price in enumerate([1, 1, 1, 99])
    ]
    expected = [(1.75, 10, "low"), (50.5, 10, "high")]
    columns = "price median_price direction"
    check(book.far_off_orders, columns, expected, order_book=orders + small_sample)


def test_quotes_at_issue(check):
    issue_times = [
        "04T23:00:00",
        "04T23:59:59",
        "05T00:00:00",
        "05T01:00:00",
        "05T01:00:01",
    ]
    bids = {-20: 1, -10: None, 0: 5}
    check(
        book.quotes_at_issue,
        "id age_seconds price_ratio",
        [("1", 9, None), ("2", 0, 2), ("3", HOUR, 2)],
        order_book=[
            order(n, issued_date=f"2024-03-{time}")
            for n, time in enumerate(issue_times)
        ],
        market_history=[
            make_history_row(MIDNIGHT + offset, bid) for offset, bid in bids.items()
        ],
    )


def test_hourly_candles(check):
    quotes = [
        make_quote(0, 5),
        make_quote(9, 8),
        make_quote(9, 8),
        make_quote(10, 0),
        make_quote(HOUR, 1),
    ]
    check(
        history.hourly_candles,
        "hour_start open_mid high_mid low_mid close_mid quote_count close_volume",
        [(0, 5, 8, 2, 2, 3, None), (HOUR, 1, 1, 1, 1, 1, 3)],
        market_history=[*quotes, make_history_row(HOUR - 1, 1, 3, all_volume=None)],
    )


def test_daily_volatility(check):
    check(
        history.daily_volatility,
        "utc_day return_count volatility close_ratio max_drawdown",
        [
            (date(1969, 12, 31), 0, None, 1, 0),
            (date(1970, 1, 1), 2, math.log(2), 0.5, 0.75),
        ],
        market_history=[
            make_quote(-1, 99),
            make_quote(0, 4),
            make_quote(900, 8),
            make_quote(1801, 2),
            make_quote(1802, 2),
        ],
    )


def test_resample_quotes(check):
    check(
        history.resample_quotes,
        "tick source_datetime max_buy",
        [(tick, 0, 5) for tick in (0, 300, 600)]
        + [(t, 1201, None) for t in (1500, 1800, 2100)],
        market_history=[make_quote(0, 5), make_quote(-1, 7), make_quote(1201, None)],
    )


def test_region_price_index(check):
    closes_by_station = {10: {0: 1, 1: 8, 3: 5, 4: 10}, 20: {0: 6, 1: 3}, 30: {1: 50}}
    check(
        history.region_price_index,
        "hour_start matched_count hour_ratio price_index",
        [
            (0, 0, 1, 100),
            (HOUR, 2, 2, 200),
            (3 * HOUR, 0, 1, 200),
            (4 * HOUR, 1, 2, 400),
        ],
        market_history=[
            make_quote(hour * HOUR + offset, mid if offset else 77, station_id=station)
            for station, mids in closes_by_station.items()
            for hour, mid in mids.items()
            for offset in (0, HOUR - 1)
        ],
    )


def test_hub_correlation(check):
    uptrend = [(time, 1 + time) for time in range(10)]
    series = {
        (1, 5): uptrend,
        (1, 6): [(t, 2 * mid) for t, mid in uptrend],
        (2, 1): uptrend[:9],
    }
    series[2, 2] = [(time, 2520) for time in range(10)]
    check(
        history.hub_correlation,
        "station_id hub_station_id pair_count mean_ratio correlation",
        [(2, 5, 10, 738.1, None), (6, 5, 10, 2, 1)],
        market_history=[
            make_quote(time, mid, region_id=region, station_id=station)
            for (region, station), quotes in series.items()
            for time, mid in quotes
        ],
    )


def test_history_gaps(check):
    frames = [(0, 10), (599, 10), (599, 20), (1199, 10), (1199, 10), (2398, 30)]
    check(
        history.history_gaps,
        "gap_start gap_end missed_polls market_count",
        [(599, 1199, 1, 1), (1199, 2398, 2, 0)],
        market_history=[
            make_history_row(time, station_id=station) for time, station in frames
        ],
    )


def test_history_audit(check):
    invalid_row = make_history_row(1, all_volume=4, buy_avg=10.0001)
    other_rows = [
        make_history_row(2, all_count=None),
        make_history_row(DAY - 1, buy_count=2),
        make_history_row(DAY),
    ]
    check(
        history.history_audit,
        "row_count copy_count null_count volume_errors count_errors price_errors",
        [(1, 0, 0, 0, 0, 0), (4, 1, 1, 1, 1, 1)],
        market_history=[invalid_row, invalid_row, *other_rows],
    )


def snapshots(*books):
    """Build the raw tables for one region from one ``{id: (price, volume)}`` mapping per poll."""
    rows = [
        make_raw_order(poll_id, order_id, order_id, price=price, volume=volume)
        for poll_id, orders in enumerate(books)
        for order_id, (price, volume) in orders.items()
    ]
    return dict(
        raw_polls=[marker(poll_id, 1) for poll_id in range(len(books))], raw_orders=rows
    )


def test_inferred_trades(check):
    tables = snapshots(
        {1: (2, 9), 2: (5, 9)}, {1: (6, 6)}, {1: (6, 5), 2: (5, 1)}, {1: (6, 7)}, {}
    )
    columns = "trade_count quantity turnover avg_price"
    check(flow.inferred_trades, columns, [(2, 4, 12, 3)], **tables)


def test_best_price_changes(check):
    tied_orders = {2: (5, 1), 1: (5, 1)}
    tables = snapshots(
        tied_orders, {2: (5, 1)}, {3: (6, 1), 1: (7, 0)}, {}, {4: (9, 1)}
    )
    columns = "snapshot_count leader_count lead_changes undercuts"
    check(flow.best_price_contests, columns, [(4, 4, 2, 1)], **tables)


def test_station_price_levels(check):
    asks = [(1, 10, 1), (1, 10, 50), (1, 20, 4), (2, 10, 100), (2, 20, 400)]
    orders = [
        order(p, type_id=type_id, station_id=station, price=p, buy=False)
        for type_id, station, p in asks
    ]
    check(
        estimates.station_price_levels,
        "station_id type_count price_level",
        [(10, 2, 0.5), (20, 2, 2)],
        order_book=[*orders, order(9, type_id=1, price=0.01)],
    )
