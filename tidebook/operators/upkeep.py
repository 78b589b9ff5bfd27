"""Market history maintenance: data quality audits, gap detection, compaction and downsampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lit,
    struct,
    when,
)

from tidebook.functions.clock import DAY, HOUR, POLL_INTERVAL, floor_to, utc_day
from tidebook.functions.numbers import any_null, integer_divide
from tidebook.operators.skew import first_rows, lookup_join
from tidebook.schemas import HISTORY_KEY, MARKET_KEY, STATISTIC_COLUMNS
from tidebook.scratch import Scratch


def audit_history(history_df: DataFrame) -> DataFrame:
    """Count duplicates, null statistics and inconsistent rows per region and UTC day."""
    checks = {
        "null_count": any_null(STATISTIC_COLUMNS),
        "volume_errors": _is_total_mismatch("buy_volume", "sell_volume", "all_volume"),
        "count_errors": _is_total_mismatch("buy_count", "sell_count", "all_count"),
        "price_errors": expr("buy_avg > max_buy OR sell_avg < min_sell"),
    }
    per_key_df = history_df.groupBy(*HISTORY_KEY).agg(
        count("*").alias("stored"),
        *(bool_or(is_invalid).alias(name) for name, is_invalid in checks.items()),
    )
    return per_key_df.groupBy(
        "region_id", utc_day(col("datetime")).alias("utc_day")
    ).agg(
        F.sum("stored").alias("row_count"),
        F.sum(col("stored") - 1).alias("copy_count"),
        *(count_if(name).alias(name) for name in checks),
    )


def find_history_gaps(
    history_df: DataFrame, scratch: Scratch, poll_interval: int = POLL_INTERVAL
) -> DataFrame:
    """Find each region's polling gaps and count the markets present at both ends of each gap."""
    timestamp = col("datetime")
    start = col("gap_start")
    end = col("gap_end")
    min_gap = 2 * poll_interval
    # A gap cannot fit inside a bucket of width min_gap, so only compare each bucket's min and max.
    buckets_df = history_df.groupBy("region_id", floor_to(timestamp, min_gap)).agg(
        F.min(timestamp).alias("gap_end"), F.max(timestamp).alias("last")
    )
    region_window = Window.partitionBy("region_id").orderBy(end)
    gaps_df = scratch.save(
        buckets_df.withColumn("gap_start", lag("last").over(region_window))
        .filter(end - start >= min_gap)
        .select("region_id", start, end, explode(array(start, end)).alias("datetime"))
    )
    return (
        lookup_join(
            history_df, gaps_df, ["region_id", "datetime"], spread_by=MARKET_KEY
        )
        .groupBy(*MARKET_KEY, start, end)
        .agg((F.min(timestamp) < F.max(timestamp)).alias("at_both_ends"))
        .groupBy("region_id", start, end)
        .agg(
            (integer_divide(end - start, poll_interval) - 1).alias("missed_polls"),
            count_if("at_both_ends").alias("market_count"),
        )
    )


def compact_unchanged_runs(
    history_df: DataFrame, max_step: int = 2 * POLL_INTERVAL
) -> DataFrame:
    """Run-length encode each market's identical consecutive frames up to ``max_step`` seconds apart.

    The first pass finds runs per market and day. Only a day's first and last runs can extend into
    another day, so only those share a window partition in the pass that merges across midnight.
    """
    timestamp = col("datetime")
    run_id = col("run")
    deduplicated_df = history_df.select(*HISTORY_KEY, *STATISTIC_COLUMNS).distinct()
    frames_df = deduplicated_df.select(
        *MARKET_KEY,
        floor_to(timestamp, DAY).alias("lane"),
        timestamp.alias("first_datetime"),
        timestamp.alias("last_datetime"),
        lit(1).alias("frame_count"),
        *STATISTIC_COLUMNS,
    )
    daily_runs_df = _merge_runs(frames_df, max_step, may_continue=lit(True))
    is_interior = (run_id > 1) & (
        run_id < F.max(run_id).over(Window.partitionBy(*MARKET_KEY, "lane"))
    )
    rekeyed_df = daily_runs_df.withColumn(
        "lane", when(is_interior, col("first_datetime"))
    )
    return _merge_runs(rekeyed_df, max_step, may_continue=run_id == 1).drop(
        "lane", "run"
    )


def assign_run_id(continues_run: Column, window: WindowSpec) -> Column:
    """Return a 1-based run id that increments wherever ``continues_run`` is false or null."""
    run_start_flag = when(continues_run, 0).otherwise(1)
    return F.sum(run_start_flag).over(window.rowsBetween(Window.unboundedPreceding, 0))


def get_hourly_last_frames(history_df: DataFrame) -> DataFrame:
    """Return the latest row for each market and UTC hour, unchanged."""
    timestamp = col("datetime")
    return first_rows(
        history_df, [*MARKET_KEY, floor_to(timestamp, HOUR)], desc(timestamp)
    )


def _merge_runs(runs_df: DataFrame, max_step: int, may_continue: Column) -> DataFrame:
    """Merge adjacent runs with equal statistics per market and ``lane``, where ``may_continue``."""
    window = Window.partitionBy(*MARKET_KEY, "lane").orderBy("first_datetime")
    stats = struct(*STATISTIC_COLUMNS)
    step = col("first_datetime") - lag("last_datetime").over(window)
    continues_run = (
        may_continue & (step <= max_step) & (stats == lag(stats).over(window))
    )
    return (
        runs_df.withColumn("continues", continues_run)
        .withColumn("run", assign_run_id(col("continues"), window))
        .groupBy(*MARKET_KEY, "lane", "run")
        .agg(
            F.min("first_datetime").alias("first_datetime"),
            F.max("last_datetime").alias("last_datetime"),
            F.sum("frame_count").alias("frame_count"),
            *(any_value(name).alias(name) for name in STATISTIC_COLUMNS),
        )
    )


def _is_total_mismatch(buy_col: str, sell_col: str, total_col: str) -> Column:
    """Check whether buy + sell differs from the total, in decimal so bad values cannot overflow."""
    return col(buy_col).cast("decimal(20,0)") + col(sell_col) != col(total_col)
