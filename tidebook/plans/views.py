"""Streaming view jobs. Each processes all available input files and returns the view's contents.

When rerun with the same ``output``, a view resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.plans.common import resolve_output_dir
from tidebook.schemas import FEED_PAGES, FEED_POLLS, MARKET_HISTORY, RAW_ORDERS
from tidebook.sources.folder import stream_table
from tidebook.streaming import frame_views, order_views


def stream_order_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate incoming order rows and aggregate them by poll and region."""
    view = order_views.kept_orders(stream_table(spark, data_dir, RAW_ORDERS))
    return view.catch_up(resolve_output_dir(spark, output))


def stream_order_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain one record per order with its first and last polls and the values seen in each."""
    view = order_views.order_records(stream_table(spark, data_dir, RAW_ORDERS))
    return view.catch_up(resolve_output_dir(spark, output))


def stream_late_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect late pages, markers without pages, and pages without a marker."""
    markers, pages = (
        stream_table(spark, data_dir, table) for table in (FEED_POLLS, FEED_PAGES)
    )
    return order_views.late_pages(markers, pages).catch_up(
        resolve_output_dir(spark, output)
    )


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming frames into a table of each market's latest prices."""
    view = frame_views.latest_quotes(stream_table(spark, data_dir, MARKET_HISTORY))
    return view.catch_up(resolve_output_dir(spark, output))


def stream_sliding_liquidity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate each item's spread and depth over one-hour windows with a 15-minute slide."""
    view = frame_views.sliding_liquidity(stream_table(spark, data_dir, MARKET_HISTORY))
    return view.catch_up(resolve_output_dir(spark, output))


def stream_price_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when a market's mid price changes by more than 10% between frames."""
    view = frame_views.price_alerts(stream_table(spark, data_dir, MARKET_HISTORY))
    return view.catch_up(resolve_output_dir(spark, output))


def stream_market_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the session windows during which each market has both buy and sell orders."""
    view = frame_views.market_sessions(stream_table(spark, data_dir, MARKET_HISTORY))
    return view.catch_up(resolve_output_dir(spark, output))
