"""Order book report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.functions.clock import current_epoch_seconds
from tidebook.operators import book, ladders, series
from tidebook.plans.common import read_book, read_report_inputs
from tidebook.schemas import MARKET_HISTORY, ORDER_BOOK
from tidebook.scratch import Scratch


def side_stats(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Compute volume, best price, weighted mean and standard deviation per market and side."""
    return book.side_stats(read_book(spark, data_dir, environment), Scratch(spark))


def market_coverage(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Report how much of each region's book the history covers, and why the rest is excluded."""
    return book.compute_market_coverage(read_book(spark, data_dir, environment))


def market_rollup(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Roll up item volumes, best prices, spread and mean price by station, region and overall."""
    return book.compute_market_rollup(read_book(spark, data_dir, environment))


def top_markets(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Return each region's top ten markets by open order value."""
    return book.get_top_markets(read_book(spark, data_dir, environment))


def order_expiry(
    spark: SparkSession,
    data_dir: str,
    environment: str | None = None,
    now: int | None = None,
) -> DataFrame:
    """Report how much of each region's book has expired or expires within a day, week or month."""
    now = current_epoch_seconds() if now is None else now
    return book.summarize_order_expiry(read_book(spark, data_dir, environment), now)


def depth_ladder(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Return each market's price levels with cumulative volume and value from the best price."""
    return ladders.build_depth_ladder(read_book(spark, data_dir, environment))


def weighted_price_quantiles(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Compute exact volume-weighted price quantiles per item, region and side."""
    return ladders.compute_weighted_price_quantiles(
        read_book(spark, data_dir, environment)
    )


def fill_cost(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Compute execution prices for filling the best-priced 5% of an item's volume in a region."""
    return ladders.compute_fill_cost(read_book(spark, data_dir, environment))


def crossed_markets(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Find markets where best bid >= best ask, with the clearing price that maximizes volume."""
    return ladders.find_crossed_markets(read_book(spark, data_dir, environment))


def station_arbitrage(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """For each market's best bid, find the cheapest other station that sells the item for less."""
    return ladders.find_station_arbitrage(read_book(spark, data_dir, environment))


def far_off_orders(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Find likely bait or mistyped orders: over 5x or under 1/5 of their item's median price."""
    return ladders.find_price_outliers(read_book(spark, data_dir, environment))


def quotes_at_issue(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Join each open order to its market's best prices as of the time it was issued."""
    orders_df, history_df = read_report_inputs(
        spark, data_dir, environment, ORDER_BOOK, MARKET_HISTORY
    )
    return series.join_quotes_at_issue(orders_df, history_df)


def market_report(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Report each market's current best prices with its history coverage and price range."""
    orders_df, history_df = read_report_inputs(
        spark, data_dir, environment, ORDER_BOOK, MARKET_HISTORY
    )
    return book.build_market_report(orders_df, history_df)
