"""Jobs for sketch-based estimates, iterative estimators and machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.models import (
    anomalies,
    fair_price,
    fills,
    forecast,
    segments,
    station_levels,
)
from tidebook.operators import sketches
from tidebook.plans.common import resolve_output_dir
from tidebook.schemas import (
    BIGINT,
    BINARY,
    MARKET_HISTORY,
    ORDER_BOOK,
    RAW_ORDERS,
    TableSchema,
)
from tidebook.scratch import Scratch
from tidebook.sources.folder import read_raw_polls, read_table
from tidebook.sources.store import publish_table

MARKET_SKETCHES = TableSchema(
    "market_sketches", dict(region_id=BIGINT, hour_start=BIGINT, markets=BINARY)
)


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct orders and stations per item across all polls."""
    return sketches.estimate_distinct_orders(read_table(spark, data_dir, RAW_ORDERS))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentile of each item and side across all polls."""
    return sketches.estimate_price_quantiles(read_table(spark, data_dir, RAW_ORDERS))


def approx_frequent_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items that make up at least one percent of the feed, in bounded memory."""
    return sketches.find_frequent_types(read_table(spark, data_dir, RAW_ORDERS))


def approx_active_markets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write hourly sketches per region and estimate distinct markets by hour, day and overall."""
    hourly_df = sketches.build_hourly_market_sketches(
        read_table(spark, data_dir, MARKET_HISTORY)
    )
    published_df = publish_table(
        resolve_output_dir(spark, output), MARKET_SKETCHES, hourly_df
    )
    return sketches.estimate_active_markets(published_df)


def clipped_fair_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a volume-weighted price per item and side, sigma-clipping until no outliers remain."""
    return fair_price.compute_clipped_fair_price(
        read_table(spark, data_dir, ORDER_BOOK), Scratch(spark)
    )


def station_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's relative price level, controlling for the mix of items it sells."""
    book_df = read_table(spark, data_dir, ORDER_BOOK)
    return station_levels.fit_station_price_levels(book_df, Scratch(spark))


def mid_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each market's hourly closing mid prices on the last day, training on earlier days."""
    return forecast.forecast_mid_prices(
        read_table(spark, data_dir, MARKET_HISTORY), Scratch(spark)
    )


def order_fill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each order in the latest polls partly fills by the next poll."""
    return fills.score_order_fills(*read_raw_polls(spark, data_dir), Scratch(spark))


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster markets into five segments by price, spread, quote count and price variability."""
    return segments.cluster_markets(
        read_table(spark, data_dir, MARKET_HISTORY), Scratch(spark)
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each order and label the outliers by behavior pattern."""
    return anomalies.score_order_anomalies(
        *read_raw_polls(spark, data_dir), Scratch(spark)
    )
