"""Batch and streaming jobs that run the poll cycle on captured pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tidebook.functions.clock import POLL_INTERVAL
from tidebook.jobs.cycle import (
    POLLS_PER_PASS,
    apply_polls,
    batch_polls_by_arrival,
    build_poll_report,
)
from tidebook.jobs.vacuum import summarize_visible_rows, stored_rows, vacuum
from tidebook.operators import verdicts
from tidebook.operators.frames import to_analysis_schema
from tidebook.plans import book
from tidebook.plans.common import open_environment, resolve_output_dir
from tidebook.schemas import FEED_POLLS, MARKER_KEY, MARKET_HISTORY, ORDER_BOOK
from tidebook.scratch import Scratch
from tidebook.sources.environment import (
    DEFAULT_ENVIRONMENT,
    POLL_LOG,
    REGION_LOG,
    Environment,
)
from tidebook.sources.feed import CapturedFeed
from tidebook.sources.folder import read_pages, read_table, stream_table
from tidebook.sources.landing_zone import LandingZone
from tidebook.streaming.drill import run_crash_recovery_test
from tidebook.streaming.landing import build_landing_report, start_ingestion
from tidebook.streaming.scanner import start_directory_scan


def poll_outcomes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Apply the polls to the book and return the poll log, including rejection reasons."""
    env = open_environment(spark, data_dir, output, environment, ORDER_BOOK)
    return _run_batch_load(env, data_dir).read(POLL_LOG)


def refresh_order_book(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Load the polls and return the order book as of each region's latest accepted poll."""
    env = open_environment(spark, data_dir, output, environment, ORDER_BOOK)
    return _run_batch_load(env, data_dir).book()


def record_poll_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Load the polls and return the frames that accepted polls appended to the existing history."""
    env = open_environment(
        spark, data_dir, output, environment, ORDER_BOOK, MARKET_HISTORY
    )
    return _read_polled_frames(_run_batch_load(env, data_dir))


def region_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Load the polls and report each region's data freshness and the poll failures it caused."""
    env = open_environment(spark, data_dir, output, environment, ORDER_BOOK)
    return verdicts.compute_region_health(
        _run_batch_load(env, data_dir).read(REGION_LOG)
    )


def late_poll_catch_up(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Load the polls in completion order and report the stored results of each poll.

    A valid late poll has its frame recorded but never overwrites a region loaded by a newer poll.
    """
    env = open_environment(spark, data_dir, output, environment, ORDER_BOOK)
    markers = read_table(spark, data_dir, FEED_POLLS)
    pages = read_pages(spark, data_dir)
    for poll_ids in batch_polls_by_arrival(markers, pages):
        apply_polls(env, markers.filter(col("poll_id").isin(poll_ids)), pages)
    report = build_poll_report(env.reopened())
    return report.select(*MARKER_KEY, "reason", "replaced", "frame_rows", "book_rows")


def stored_market_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Load the polls, then run ``market_report`` on the stored order book and history."""
    env = open_environment(
        spark, data_dir, output, environment, ORDER_BOOK, MARKET_HISTORY
    )
    return book.market_report(spark, _run_batch_load(env, data_dir).root, environment)


def storage_vacuum(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
    grace: float = 0,
) -> DataFrame:
    """Publish the polls one at a time, vacuum, and compare visible and stored row counts."""
    env = open_environment(
        spark, data_dir, output, environment, ORDER_BOOK, MARKET_HISTORY
    )
    env = _run_batch_load(env, data_dir, polls_per_publish=1)
    before = Scratch(spark).save(summarize_visible_rows(env))
    vacuum(env, grace)
    return _compare_row_counts(before, summarize_visible_rows(env), stored_rows(env))


def stream_land_polls(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    poll_interval: float = POLL_INTERVAL,
    keep_running: bool = False,
) -> DataFrame:
    """Stream due polls from the captured feed into the landing zone and report results per region.

    With ``keep_running``, check for new data every ``poll_interval`` seconds until stopped.
    """
    landing_zone = LandingZone(spark, resolve_output_dir(spark, output))
    due_polls = stream_table(spark, data_dir, FEED_POLLS)
    feed = CapturedFeed(read_pages(spark, data_dir))
    start_ingestion(
        landing_zone, due_polls, feed, poll_interval if keep_running else None
    ).awaitTermination()
    return build_landing_report(landing_zone)


def stream_current_book(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
    poll_interval: float = POLL_INTERVAL,
    keep_running: bool = False,
) -> DataFrame:
    """Run the streaming scanner over all available data and return the order book.

    With ``keep_running``, check for new data every ``poll_interval`` seconds until stopped.
    """
    env = open_environment(spark, data_dir, output, environment, ORDER_BOOK)
    return _run_scanner(env, data_dir, poll_interval if keep_running else None).book()


def stream_history_frames(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
    poll_interval: float = POLL_INTERVAL,
    keep_running: bool = False,
) -> DataFrame:
    """Run the streaming scanner over all available data and return the recorded frames.

    With ``keep_running``, check for new data every ``poll_interval`` seconds until stopped.
    """
    env = open_environment(spark, data_dir, output, environment, ORDER_BOOK)
    return _read_polled_frames(
        _run_scanner(env, data_dir, poll_interval if keep_running else None)
    )


def scanner_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Crash and restart the scanner in an isolated environment and report each poll's results."""
    env = open_environment(spark, data_dir, output, "drill", ORDER_BOOK)
    run_crash_recovery_test(env, data_dir)
    report = build_poll_report(env.reopened())
    return report.select(*MARKER_KEY, "ok", "frame_rows", "framed_orders", "book_rows")


def _run_batch_load(
    env: Environment, data_dir: str, polls_per_publish: int = POLLS_PER_PASS
) -> Environment:
    markers = read_table(env.spark, data_dir, FEED_POLLS)
    apply_polls(env, markers, read_pages(env.spark, data_dir), polls_per_publish)
    return env.reopened()


def _run_scanner(
    env: Environment, data_dir: str, poll_interval: float | None
) -> Environment:
    start_directory_scan(env, data_dir, poll_interval).awaitTermination()
    return env.reopened()


def _compare_row_counts(
    before: DataFrame, after: DataFrame, stored: DataFrame
) -> DataFrame:
    """Combine the three row counts per table and region. Null region IDs never match each other."""
    source = col("source")
    count_columns = ["rows_before", "rows_after", "stored_rows"]
    before, after, stored = (
        df.withColumn("source", lit(name))
        for name, df in zip(count_columns, (before, after, stored))
    )
    null_region_key = when(col("region_id").isNull(), source).alias("unmatched")

    def sum_row_counts(name: str) -> Column:
        return F.sum(when(source == name, col("row_count")).otherwise(0)).alias(name)

    volume_sum = F.sum(when(source == "rows_after", col("volume_sum"))).alias(
        "volume_sum"
    )
    return (
        before.union(after)
        .union(stored)
        .groupBy("table_name", "region_id", null_region_key)
        .agg(*map(sum_row_counts, count_columns), volume_sum)
        .drop("unmatched")
    )


def _read_polled_frames(env: Environment) -> DataFrame:
    return to_analysis_schema(
        env.history().filter(col("poll_id").isNotNull()), "poll_id"
    )
