"""Jobs that compute history frames and maintain the history table."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit

from tidebook.functions.clock import current_epoch_seconds
from tidebook.jobs import history
from tidebook.jobs.backfill import BACKFILL_LOG, backfill, compute_net_corrections
from tidebook.jobs.book import replace_polled_regions
from tidebook.operators.frames import book_frame, to_analysis_schema
from tidebook.operators.ingest import split_late_rows
from tidebook.operators.upkeep import compact_unchanged_runs
from tidebook.plans.common import open_environment, resolve_output_dir
from tidebook.schemas import (
    BIGINT,
    HISTORY_KEY,
    MARKET_HISTORY,
    MARKET_TYPES,
    ORDER_BOOK,
    REGION_CONFIG,
    STATISTIC_TYPES,
    TableSchema,
)
from tidebook.scratch import Scratch
from tidebook.sources.environment import DEFAULT_ENVIRONMENT
from tidebook.sources.folder import read_raw_polls, read_table
from tidebook.sources.store import GRACE_SECONDS, publish_table

COMPACT_HISTORY = TableSchema(
    "compact_history",
    dict(
        MARKET_TYPES,
        first_datetime=BIGINT,
        last_datetime=BIGINT,
        frame_count=BIGINT,
        **STATISTIC_TYPES,
    ),
)


def history_frame(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
    frame_time: float | None = None,
) -> DataFrame:
    """Compute the statistics of every two-sided market of the book and append them to the history.

    The frame is stamped with the present time unless it is given one. If a statistic is too large
    to store, it is null in the result and nothing is appended. A skipped frame is reported.
    """
    frame_time = current_epoch_seconds() if frame_time is None else frame_time
    frame = book_frame(
        read_table(spark, data_dir, ORDER_BOOK), frame_time, Scratch(spark)
    )
    history.record_frame(open_environment(spark, data_dir, output, environment), frame)
    return to_analysis_schema(frame)


def configured_frames(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    frame_time: float | None = None,
) -> DataFrame:
    """Append a frame to each environment's history, filtered to its configured regions."""
    config, book = (
        read_table(spark, data_dir, table) for table in (REGION_CONFIG, ORDER_BOOK)
    )
    output_dir = resolve_output_dir(spark, output)
    frame_time = current_epoch_seconds() if frame_time is None else frame_time
    frames = history.record_configured_frames(
        output_dir, config, book, frame_time, Scratch(spark)
    )
    return to_analysis_schema(frames, "environment")


def frame_on_demand(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Record a frame of the stored book before and after loading the latest snapshots.

    Both frames use the current time. The second write is then repeated with the same timestamp to
    simulate a retry after a lost response. The retry is idempotent and adds no rows.
    """
    env = open_environment(spark, data_dir, output, environment, ORDER_BOOK)
    first_time, _ = history.record_book_frame(env)
    replace_polled_regions(env, *read_raw_polls(spark, data_dir))
    while current_epoch_seconds() <= first_time:
        time.sleep(0.1)
    second_time, _ = history.record_book_frame(env)
    history.record_book_frame(env, second_time)
    run_no = (
        array_position(lit([first_time, second_time]), col("datetime"))
        .cast("int")
        .alias("run_no")
    )
    return (
        env.history()
        .filter(col("datetime").isin(first_time, second_time))
        .select(run_no, *HISTORY_KEY, "all_count", "all_volume", "max_buy", "min_sell")
    )


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Backfill frames for all valid archived polls in one batch and log why others were skipped."""
    env = open_environment(spark, data_dir, output, environment)
    backfill(env, *read_raw_polls(spark, data_dir))
    backfilled_polls = env.read(BACKFILL_LOG).filter(col("reason").isNull())
    return to_analysis_schema(
        env.history().join(backfilled_polls, "poll_id", "left_semi"), "poll_id"
    )


def history_restate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Build frames from on-time rows, restate them with late rows, and return the corrections."""
    env = open_environment(spark, data_dir, output, environment)
    markers, raw_orders = read_raw_polls(spark, data_dir)
    for batch in split_late_rows(markers, raw_orders):
        backfill(env, markers, batch)
    return compute_net_corrections(env)


def history_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
    replays: int = 1,
) -> DataFrame:
    """Import history in two batches, newer first, and return stored totals per region and time.

    Both batches are replayed ``replays`` more times to simulate producer retries.
    """
    env = open_environment(spark, data_dir, output, environment)
    frames = read_table(spark, data_dir, MARKET_HISTORY)
    min_time, max_time = frames.agg(F.min("datetime"), F.max("datetime")).first()
    is_newer = col("datetime") > ((min_time or 0) + (max_time or 0)) // 2
    for _ in range(1 + replays):
        for batch in (frames.filter(is_newer), frames.filter(~is_newer)):
            history.append_frames(env, batch)
    return (
        env.history()
        .groupBy("region_id", "datetime")
        .agg(
            count("*").alias("row_count"),
            F.sum("all_volume").alias("all_volume"),
            F.sum("all_count").alias("all_count"),
        )
    )


def history_compact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run-length encode each market's unchanged frames and write them to ``compact_history``."""
    runs = compact_unchanged_runs(read_table(spark, data_dir, MARKET_HISTORY))
    return publish_table(resolve_output_dir(spark, output), COMPACT_HISTORY, runs)


def history_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
    grace: float = GRACE_SECONDS,
) -> DataFrame:
    """Keep the last day of history in full and downsample the rest to hourly frames per market.

    Files written by this run and superseded more than ``grace`` seconds ago are deleted.
    """
    env = open_environment(spark, data_dir, output, environment, MARKET_HISTORY)
    env.retrying(lambda: history.downsample_history(env))
    env.expire(grace)
    return env.history().select(MARKET_HISTORY.columns)
