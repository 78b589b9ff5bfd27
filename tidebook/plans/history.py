"""Reports on market history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators import regional, series, upkeep
from tidebook.plans.common import read_history
from tidebook.scratch import Scratch


def hourly_candles(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Compute hourly open, high, low and close (OHLC) mid prices per market."""
    return series.hourly_candles(read_history(spark, data_dir, environment))


def daily_spreads(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Compute the daily time-weighted bid, ask and spread per market."""
    return series.compute_daily_spreads(read_history(spark, data_dir, environment))


def moving_price_bands(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Return each quote with its market's trailing one-hour mean and range, and a breakout flag."""
    return series.compute_moving_price_bands(read_history(spark, data_dir, environment))


def daily_volatility(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Compute the daily price change, realised volatility and maximum drawdown per market."""
    return series.compute_daily_volatility(read_history(spark, data_dir, environment))


def resample_quotes(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Resample the history to five-minute intervals without forward-filling across outages."""
    return series.resample_quotes(read_history(spark, data_dir, environment))


def smoothed_mid(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Compute the EWMA of each market's mid price with a 30-minute half-life."""
    return series.compute_mid_ewma(read_history(spark, data_dir, environment))


def region_pooled_history(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Aggregate station-level frames into regional frames per item and side."""
    history = read_history(spark, data_dir, environment)
    return regional.pool_history_by_region(history, Scratch(spark))


def region_price_index(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Compute an hourly chained price index per region."""
    return regional.compute_region_price_index(
        read_history(spark, data_dir, environment)
    )


def hub_correlation(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Compute the price correlation between each market and the hub market for the same item."""
    return regional.compute_hub_correlation(read_history(spark, data_dir, environment))


def history_gaps(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Find gaps in each region's history caused by failed polls and outages."""
    return upkeep.find_history_gaps(
        read_history(spark, data_dir, environment), Scratch(spark)
    )


def history_audit(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Count duplicate rows, null statistics and consistency errors per region and day."""
    return upkeep.audit_history(read_history(spark, data_dir, environment))
