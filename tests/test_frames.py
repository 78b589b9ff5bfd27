"""Tests for history frame statistics, checked against hand-computed values or exact arithmetic."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from tests.support.compare import collect_records, values
from tests.support.tables import frame, marker, order, make_raw_order, write_tables
from tidebook.functions.prices import weighted_stddev
from tidebook.operators.book import side_stats
from tidebook.operators.frames import book_frame
from tidebook.plans import frames
from tidebook.schemas import MARKET_HISTORY, ORDER_BOOK
from tidebook.scratch import Scratch
from tidebook.sources.environment import Environment


def build_book_frame(spark, orders):
    return book_frame(frame(spark, ORDER_BOOK, orders), 0, Scratch(spark))


def test_frame_from_raw_orders_matches_hand_computed_values(spark, tmp_path):
    polled_orders = [
        # id, type, region, station, buy, price, volume
        (1, 34, 1, 10, True, 10, 1),
        (2, 34, 1, 10, True, 20, 3),
        (3, 34, 1, 10, False, 30, 2),
        (4, 34, 1, 10, False, 50, 2),
        (2, 34, 1, 10, True, 999, 9),
        (5, 35, 1, 10, True, 7, 5),
        (6, 36, 1, None, True, 1, 1),
        (7, 36, 1, None, False, 2, 1),
        (8, 37, 1, 10, True, 5, 0),
        (9, 37, 1, 10, False, 6, 4),
        (1, 34, 2, 20, False, 1, 1),
        (10, 34, 2, 20, True, 1234567.89, 1),
        (11, 34, 2, 20, False, 1234568.01, 1),
    ]
    rows = [
        make_raw_order(
            1,
            id,
            n,
            region,
            type_id=type_id,
            station_id=station,
            buy=buy,
            price=price,
            volume=volume,
        )
        for n, (id, type_id, region, station, buy, price, volume) in enumerate(
            polled_orders
        )
    ]
    markers = [marker(1, region, frame_time=1000.6) for region in (1, 2)]
    data_dir = write_tables(tmp_path, raw_polls=markers, raw_orders=rows)

    bid, ask = 1234567.875, 1234568.0
    assert values(
        frames.backfill_history(spark, data_dir), *MARKET_HISTORY.columns
    ) == [
        (34, 1, 10, 1001, 8, 4, 4, 20, 30, 4.3301, 10, 28.75, 17.5, 40, 4, 2, 2),
        (34, 2, 20, 1001, 2, 1, 1, bid, ask, 0, 0, 1234567.9375, bid, ask, 2, 1, 1),
        (37, 1, 10, 1001, 4, 0, 4, 5, 6, None, 0, 6, None, 6, 2, 1, 1),
    ]


def test_rounds_half_away_from_zero(spark):
    result_df = build_book_frame(
        spark, [order(1, price=0.03125), order(2, buy=False, price=-0.03125)]
    )
    rounded = Decimal("0.0313")
    assert values(result_df, "max_buy", "buy_avg", "min_sell", "sell_avg") == [
        (rounded, rounded, -rounded, -rounded)
    ]


def test_zero_volume_order_affects_best_price_but_not_stddev(spark):
    buys = [
        order(1, price=987654321.0, volume=2_000_000_000),
        order(2, price=2e9, volume=0),
    ]
    result_df = build_book_frame(
        spark, [*buys, {**buys[0], "id": "3"}, order(4, buy=False)]
    )
    assert values(result_df, "max_buy", "buy_stddev", "buy_volume") == [
        (2e9, 0, 4_000_000_000)
    ]


def test_splitting_an_order_changes_only_the_counts(spark):
    other_orders = [order(1, price=9.3, volume=4), order(2, buy=False, price=12.1)]
    unsplit_df = build_book_frame(
        spark, [*other_orders, order(3, price=7.7, volume=10)]
    )
    split_df = build_book_frame(
        spark,
        [*other_orders, order(3, price=7.7, volume=3), order(4, price=7.7, volume=7)],
    )
    count_columns = ("all_count", "buy_count")
    assert collect_records(unsplit_df.drop(*count_columns)) == collect_records(
        split_df.drop(*count_columns)
    )


def test_stddev_is_numerically_stable_for_large_similar_prices(spark):
    rng = random.Random(1)
    pairs = [
        (2**33 + 1024 * rng.randrange(3), rng.randrange(1, 10**6)) for _ in range(200)
    ]
    orders = [order(n, price=float(p), volume=v) for n, (p, v) in enumerate(pairs)]
    book_df = frame(spark, ORDER_BOOK, orders).repartition(5)
    total_volume = sum(volume for _, volume in pairs)
    mean = Fraction(sum(price * volume for price, volume in pairs), total_volume)
    expected = math.sqrt(
        sum(volume * (price - mean) ** 2 for price, volume in pairs) / total_volume
    )

    (stddev,) = book_df.agg(weighted_stddev(book_df.price, book_df.volume)).first()
    assert stddev == pytest.approx(expected, rel=1e-8)


def test_stddev_is_nonzero_with_extreme_volume_skew(spark):
    asks = [(1e10, 2_000_000_000), (1e10 + 1024, 1)]
    orders = [order(n, buy=False, price=p, volume=v) for n, (p, v) in enumerate(asks)]
    result_df = build_book_frame(spark, [*orders, order(9)])
    assert values(result_df, "sell_stddev", "buy_stddev") == [(Decimal("0.0229"), 0)]


def test_stddev_with_skewed_volumes_matches_exact_arithmetic(spark):
    rng, orders, expected = random.Random(2), [], []
    for type_id in range(2_000):
        base_price, relative_range = 10 ** rng.uniform(-2, 10.9), 10 ** rng.uniform(
            -7.5, -1
        )
        prices = [
            float(np.float32(base_price * (1 + relative_range * rng.random())))
            for _ in range(4)
        ]
        pairs = [
            (p, rng.choice([1, 7, int(2e9 ** rng.random()), 2 * 10**9])) for p in prices
        ]
        total_volume = sum(volume for _, volume in pairs)
        mean = sum(Fraction(price) * volume for price, volume in pairs) / total_volume
        expected.append(
            math.sqrt(
                sum(v * (Fraction(p) - mean) ** 2 for p, v in pairs) / total_volume
            )
        )
        orders += [
            order(0, type_id=type_id, station_id=None, price=p, volume=v)
            for p, v in pairs
        ]

    stats_df = side_stats(
        frame(spark, ORDER_BOOK, orders).repartition(3), Scratch(spark)
    )
    actual = [stddev for _, stddev in values(stats_df, "type_id", "price_stddev")]
    assert actual == pytest.approx(expected, rel=0, abs=0.000052)


def test_frame_is_stored_once_with_decimal_prices(spark, tmp_path, output):
    data_dir = write_tables(tmp_path, order_book=[order(1), order(2, buy=False)])
    for frame_time in (100, 100, 399.5):
        frames.history_frame(spark, data_dir, output, frame_time=frame_time)

    history_df = Environment(spark, output).history().select(MARKET_HISTORY.columns)
    assert history_df.schema == MARKET_HISTORY.schema
    assert values(history_df, "datetime") == [100, 400]


def test_overflowing_frame_is_logged_and_not_stored(spark, tmp_path, output, caplog):
    data_dir = write_tables(
        tmp_path, order_book=[order(1, price=2e11), order(2, buy=False)]
    )
    result_df = frames.history_frame(spark, data_dir, output)

    assert values(result_df, "max_buy", "min_sell") == [(None, 10)]
    assert Environment(spark, output).history().isEmpty()
    assert "too large" in caplog.text


def test_each_valid_environment_stores_only_its_configured_regions(
    spark, awkward_dir, output, caplog
):
    frames.configured_frames(spark, awkward_dir, output)

    def get_region_ids(environment_name):
        return set(
            values(Environment(spark, output, environment_name).history(), "region_id")
        )

    assert get_region_ids("production") == {1, 2}
    assert get_region_ids("odd/name %20*") == {2}
    assert Environment(spark, output, "draft").tables() == []
    assert "draft: refused" in caplog.text
