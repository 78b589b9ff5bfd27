"""Build history frames: thirteen statistics for each market with both buy and sell orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tidebook.functions.clock import round_to_second
from tidebook.functions.numbers import any_of
from tidebook.functions.prices import weighted_mean
from tidebook.operators.dispersion import WeightedStddevAggregator
from tidebook.operators.skew import lookup_join
from tidebook.schemas import MARKER_KEY, MARKET_KEY, MARKET_HISTORY, MONEY
from tidebook.scratch import Scratch

_DERIVED_PRICE_COLUMNS = ("buy_stddev", "sell_stddev", "all_avg", "buy_avg", "sell_avg")
_PRICE_COLUMNS = ("max_buy", "min_sell", *_DERIVED_PRICE_COLUMNS)


def book_frame(book: DataFrame, frame_time: float, scratch: Scratch) -> DataFrame:
    """Build the history frame for ``book``, timestamped with ``frame_time`` (epoch seconds).

    The result has the history columns plus ``overflow``, which is true where a price statistic is
    null because it is too large for the history schema.
    """
    timestamp = round_to_second(lit(frame_time))
    timestamped = _compute_market_statistics(book, scratch).withColumn(
        "datetime", timestamp
    )
    return timestamped.select(*MARKET_HISTORY.columns, "overflow")


def build_poll_frames(
    orders: DataFrame, markers: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build one frame per poll, covering the regions it lists. See :func:`book_frame`."""
    frame_times = markers.select(
        *MARKER_KEY, round_to_second(col("frame_time")).alias("datetime")
    )
    statistics = _compute_market_statistics(orders, scratch, "poll_id")
    timestamped = lookup_join(statistics, frame_times, MARKER_KEY, spread_by=MARKET_KEY)
    return timestamped.select("poll_id", *MARKET_HISTORY.columns, "overflow")


def to_analysis_schema(frames: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols`` and the history columns, casting means and stddevs to double."""
    double_cols = {name: col(name).cast("double") for name in _DERIVED_PRICE_COLUMNS}
    return frames.select(*leading_cols, *MARKET_HISTORY.columns).withColumns(
        double_cols
    )


def aggregate_markets(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Compute buy, sell and total statistics in one scan and shuffle by conditional aggregation.

    Expired and zero-volume orders are included. Orders without a station belong to no market and
    are excluded.
    """
    buy = col("buy")
    price = col("price").cast("double")
    volume = col("volume")
    buy_volume = when(buy, volume)
    sell_volume = when(~buy, volume)
    return (
        orders.filter(col("station_id").isNotNull())
        .groupBy(*group_cols, *MARKET_KEY)
        .agg(
            F.sum(volume).alias("all_volume"),
            F.sum(buy_volume).alias("buy_volume"),
            F.sum(sell_volume).alias("sell_volume"),
            F.max(when(buy, price)).alias("max_buy"),
            F.min(when(~buy, price)).alias("min_sell"),
            *_build_stddev_aggregator(*group_cols).first_pass(),
            weighted_mean(price, volume).alias("all_avg"),
            weighted_mean(price, buy_volume).alias("buy_avg"),
            weighted_mean(price, sell_volume).alias("sell_avg"),
            count("*").alias("all_count"),
            count_if(buy).alias("buy_count"),
            count_if(~buy).alias("sell_count"),
        )
        .filter((col("buy_count") > 0) & (col("sell_count") > 0))
    )


def _build_stddev_aggregator(*group_cols: str) -> WeightedStddevAggregator:
    buy, volume = col("buy"), col("volume")
    side_volumes = {"buy_stddev": when(buy, volume), "sell_stddev": when(~buy, volume)}
    return WeightedStddevAggregator([*group_cols, *MARKET_KEY], side_volumes)


def _compute_market_statistics(
    orders: DataFrame, scratch: Scratch, *group_cols: str
) -> DataFrame:
    """Materialize :func:`aggregate_markets` and cast its prices to the history's storage type."""
    statistics = _build_stddev_aggregator(*group_cols).settle(
        aggregate_markets(orders, *group_cols), orders, scratch
    )
    cast_prices = {name: col(name).try_cast(MONEY) for name in _PRICE_COLUMNS}
    overflow = any_of(
        col(name).isNotNull() & cast_prices[name].isNull() for name in _PRICE_COLUMNS
    )
    return statistics.withColumns({"overflow": overflow, **cast_prices})
