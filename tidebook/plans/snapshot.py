"""Time-dependent jobs, pinned to the sample order book's snapshot time for reproducible results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.plans import book, frames

# 2024-03-07 01:00 UTC.
BOOK_TIME = 1_709_773_200


def history_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the history frame for the sample order book."""
    return frames.history_frame(spark, data_dir, frame_time=BOOK_TIME)


def configured_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each environment's history frame for the sample order book."""
    return frames.configured_frames(spark, data_dir, frame_time=BOOK_TIME)


def order_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sample orders that had expired or were about to expire at snapshot time."""
    return book.order_expiry(spark, data_dir, now=BOOK_TIME)
