"""Generators for small random tables with frequent nulls, duplicates, ties and boundary values.

All data here is synthetic, including the malformed page bodies and dates.
"""

import json
import random

from tests.support.tables import (
    MIDNIGHT,
    make_page_chain,
    make_history_row,
    to_utc_datetime,
    item,
    marker,
    order,
    page,
    make_raw_order,
)

REGIONS = (1, 2, 3)
STATIONS = (10, 1_020_000_000_000)
PRICES = (0.01, 2.0, 9.5, 10.0, 10.0, 10.03125, 10.25, 11.0, 50.0, 51.0, 1234567.89)
VOLUMES = (0, 1, 1, 2, 5, 19, 20, 2_000_000_000)
EDGE_CASE_BODIES = (
    None,
    "",
    "<html>try again later</html>",
    "[]",
    "null",
    '{"items": null}',
    '{"items": {"id": 1}}',
    '{"detail": {"items": []}}',
    '{"items": [{"id": 1}',
    '{"items": []} and more',
    '{"items": [], "next": null}',
    '{"items": [], "next": {"href": 1}}',
    '{"items": [], "next": {"href": "p0"}}',
    '{"items": [], "next": {"href": "nowhere"}}',
)
EDGE_CASE_VALUES = (
    None,
    "",
    " 5",
    "5\n",
    "+007",
    "1e3",
    "n/a",
    5.0,
    2**31,
    2**63,
    1e39,
    True,
    [],
    {},
)
SIDE_VALUES = (True, True, False, False, None, 0, 1, 0.0, "", "0", "false", [], {}, [0])


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    return dict(
        region_config=_generate_region_config(),
        order_book=_generate_order_book(rng),
        market_history=_generate_market_history(rng),
        **_generate_raw_polls(rng),
        **_generate_feed(rng),
    )


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _inject_nulls(rng, row, columns, null_rate):
    return row | {name: None for name in columns if rng.random() < null_rate}


def _generate_region_config():
    regions_by_environment = {
        "production": [" 1", "+002 ", "1", "99"],
        "Production": ["3"],
        "odd/name %20*": ["2", "-4"],
        "draft": ["1", "2.0", "\t3", "٣", "9223372036854775808", "", None],
    }
    entries = [
        (name, text) for name, texts in regions_by_environment.items() for text in texts
    ]
    return [
        dict(
            entry_id=(-1) ** n * n * 20_000,
            environment=name,
            region_label="x",
            region_text=text,
        )
        for n, (name, text) in enumerate(entries)
    ]


def _generate_order_book(rng):
    malformed_dates = [
        "",
        "2024-02-30T00:00:00",
        "2024-03-05T24:00:00",
        "2024-03-05T00:00:60",
    ]
    malformed_dates += [
        "2024-03-05T00:00:00Z",
        "2024-03-05 00:00:00",
        "2024-03-05T00:00:00\n",
    ]
    dates = [
        f"{to_utc_datetime(MIDNIGHT + 300 * n):%Y-%m-%dT%H:%M:%S}"
        for n in range(-12, 24)
    ]
    rows = [
        order(
            id,
            type_id=rng.choice([1, 1, 1, 2, 3, id]),
            region_id=rng.choice([*REGIONS, 9]),
            station_id=rng.choice([*STATIONS, *STATIONS, None]),
            buy=rng.random() < 0.5,
            price=rng.choice([*PRICES, 0.0, -3.0]),
            volume=rng.choice(VOLUMES),
            min_volume=rng.choice([1, None]),
            issued_date=rng.choice([*dates, *malformed_dates, "2024-03-06T01:00:00"]),
            duration=rng.choice(
                ["0", "1", "2", "8", "031", "99999", "100000", "P90D", " 7", ""]
            ),
        )
        for id in range(20, 320)
    ]
    overflow_orders = [
        order(n, type_id=999, region_id=3, buy=n == 1, price=2e11) for n in (1, 2)
    ]
    return rows + overflow_orders + [order("007", region_id=9)]


def _generate_market_history(rng):
    timestamps = [MIDNIGHT - 7_200]
    for step in rng.choices(
        [1, 299, 300, 300, 300, 300, 600, 601, 900, 901, 3_600], k=45
    ):
        timestamps.append(timestamps[-1] + step)
    timestamps += [
        MIDNIGHT - 300,
        MIDNIGHT,
        MIDNIGHT + 86_399,
        MIDNIGHT + 86_400,
        MIDNIGHT + 3_000_000,
    ]
    rows = []
    for market in [(t, r, s) for t in (1, 2) for r in REGIONS[:2] for s in STATIONS]:
        key = dict(zip(("type_id", "region_id", "station_id"), market))
        bid = 9
        volume = 2
        for timestamp in sorted(set(timestamps)):
            if rng.random() < 0.3 and market != (1, 2, 10):
                bid = rng.choice([0, 8, 9, 9, 10, 10.0001, 15, 99_999_999_997.9999])
                volume = rng.choice([0, 2, 7, 5_000_000_000])
            row = make_history_row(
                timestamp,
                bid,
                round(bid + 2, 4),
                sell_volume=volume,
                buy_stddev=1,
                **key,
            )
            if rng.random() < 0.85:
                rows.append(
                    _inject_nulls(
                        rng, row, ["max_buy", "all_volume", "all_count"], 0.06
                    )
                )
    return _add_duplicates(rng, rows + _generate_day_boundary_series(rng))


def _generate_day_boundary_series(rng):
    """Generate short frame series for enough markets to cover every day-boundary pattern."""
    rows = []
    for type_id in range(100, 250):
        timestamp = MIDNIGHT - rng.choice([0, 1, 600, 900, 1_800])
        for step in rng.choices(
            [1, 300, 300, 300, 600, 601, 900, 901], k=rng.randint(1, 7)
        ):
            mid = rng.choice([10, 10, 11, 12.1])
            rows.append(
                make_history_row(
                    timestamp, mid, mid, type_id=type_id, region_id=100 + type_id // 2
                )
            )
            timestamp += step
    return rows


def _generate_raw_polls(rng):
    markers, rows, orders = [], [], {}
    for poll in (1, 2, 4, 5, 63, 64, 65, 130, 131, 132):
        polled_regions = [
            region for region in REGIONS if poll != 131 and rng.random() < 0.85
        ]
        markers += [
            marker(poll, r, frame_time=MIDNIGHT + poll + 0.5) for r in polled_regions
        ]
        for item_pos, id in enumerate(rng.choices(range(3, 40), k=70)):
            if id not in orders or rng.random() < 0.25:
                orders[id] = dict(
                    price=rng.choice(PRICES[3:7]), volume=rng.choice(VOLUMES)
                )
            region = REGIONS[id % 3] if rng.random() < 0.95 else rng.choice(REGIONS)
            landed_at = to_utc_datetime(MIDNIGHT + poll + rng.choice([-5, 0.9, 1]))
            row = make_raw_order(
                poll, id, item_pos, region, buy=id % 2 == 0, **orders[id]
            )
            row = _inject_nulls(rng, row, ["buy", "station_id", "volume_entered"], 0.05)
            if poll in (4, 132):
                row = _inject_nulls(rng, row, ["id", "type_id", "price", "volume"], 0.1)
            if (poll, region) != (64, 2):
                rows.append(row | dict(page_no=rng.randrange(3), landed_at=landed_at))
    rows += [
        make_raw_order(5, 90 + n, 100 + n, buy=n == 0, price=2e11, type_id=9)
        for n in (0, 1)
    ]
    rows += [make_raw_order(2, 90, 100), make_raw_order(2, 90, 101, price=None)]
    return dict(raw_polls=markers, raw_orders=_add_duplicates(rng, rows))


def _generate_feed(rng):
    markers, pages = [], []
    for poll in range(1, 13):
        for position, region in enumerate(
            rng.sample(REGIONS, rng.choice([1, 2, 2, 3]))
        ):
            markers.append(marker(poll, region, region_ord=3 * position))
            item_lists = [
                _generate_items(rng, region, spoiled=poll == 3)
                for _ in range(rng.randint(1, 4))
            ]
            pages += make_page_chain(poll, region, *item_lists)
    for poll, body in enumerate(EDGE_CASE_BODIES, start=20):
        markers += [marker(poll, 1), marker(poll, 2)]
        first_page = page(poll, 2, "p0", {"items": [], "next": {"href": "p1"}})
        pages += [
            *make_page_chain(poll, 1, [item(1_000)]),
            first_page,
            page(poll, 2, "p1", body),
        ]
    markers += [marker(40, 1), marker(41, 1)]
    pages += make_page_chain(41, 1, [item(1_001, price=2e11), item(1_002, buy=False)])
    pages += [page(1, 1, "unlinked", {"items": [{}]}), page(50, 1, "p0", {"items": []})]
    for row in pages:
        row["landed_at"] = to_utc_datetime(
            MIDNIGHT + 300 * row["poll_id"] + rng.choice([-9, 0.9, 1, 70])
        )
    return dict(feed_polls=markers, feed_pages=_add_duplicates(rng, pages))


def _generate_items(rng, region, spoiled):
    items = []
    for _ in range(rng.choice([0, 3, 6])):
        id = (
            1_000 * region + rng.randrange(12)
            if rng.random() < 0.96
            else rng.choice([25, 5_000])
        )
        overrides = dict(
            buy=rng.choice(SIDE_VALUES), volume=rng.choice(VOLUMES), regionID=77
        )
        price = rng.choice([*PRICES, "10.5", "1e1"])
        station = rng.choice([*STATIONS, "10", None])
        items.append(
            item(rng.choice([id, str(id)]), price=price, stationID=station, **overrides)
        )
    if spoiled:
        for field in ("type", "stationID", "minVolume", "price"):
            items += [item(9_000, **{field: value}) for value in EDGE_CASE_VALUES]
        items += [
            item(12_345_678_901),
            item(None),
            item(9_001, without="buy"),
            {"ID": {"id": 1}},
        ]
        items += [7, None, "text", [item(9_002)], json.dumps(item(9_003))]
    return items
