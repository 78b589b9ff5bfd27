"""Streaming views over history frames. All tolerate out-of-order and duplicate input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lag, lit, max_by, sequence

from tidebook.functions.clock import (
    HOUR,
    POLL_INTERVAL,
    floor_to,
    overlapping_period_starts,
)
from tidebook.functions.prices import has_valid_quote, relative_spread
from tidebook.operators.upkeep import assign_run_id
from tidebook.schemas import HISTORY_KEY, MARKET_KEY
from tidebook.streaming.views import KeyedAggregateView, PeriodRecomputeView

# Time series are partitioned into periods of this many seconds. This spreads a busy market across
# tasks and limits how much a view must recompute for a late frame.
PERIOD_DURATION = 4 * HOUR


def latest_quotes(frames_df: DataFrame) -> KeyedAggregateView:
    """Track each market's latest best prices, volumes and spread, ignoring older frames."""
    latest_df = frames_df.groupBy(*MARKET_KEY).agg(
        F.max("datetime").alias("datetime"),
        *(
            max_by(name, "datetime").alias(name)
            for name in ("max_buy", "min_sell", "buy_volume", "sell_volume")
        ),
    )
    spread = F.col("min_sell") - F.col("max_buy")
    return KeyedAggregateView(
        "latest_quotes", MARKET_KEY, latest_df.withColumn("spread", spread)
    )


def sliding_liquidity(
    frames_df: DataFrame, duration: int = HOUR, slide: int = HOUR // 4
) -> PeriodRecomputeView:
    """Compute each item's mean spread and peak volume in windows starting every ``slide`` seconds.

    The window ``duration`` must be a multiple of ``slide``. Quotes are pre-aggregated into *panes*
    of ``slide`` seconds, which are combined into windows. A window belongs to the period it starts in.
    """
    pane = F.col("pane")
    window_start = F.col("window_start")
    first_window = floor_to(F.col("datetime"), slide) - duration + slide
    quotes_df = frames_df.filter(has_valid_quote()).select(
        *HISTORY_KEY,
        "all_volume",
        relative_spread().alias("spread"),
        explode(
            overlapping_period_starts(first_window, PERIOD_DURATION, duration - slide)
        ).alias("period"),
    )

    def aggregate_windows(rows: DataFrame) -> DataFrame:
        window_starts = sequence(pane - duration + slide, pane, lit(slide))
        return (
            rows.groupBy(
                "period", "type_id", floor_to(F.col("datetime"), slide).alias("pane")
            )
            .agg(
                count("*").alias("count"),
                F.sum("spread").alias("spread"),
                F.max("all_volume").alias("peak"),
            )
            .withColumn("window_start", explode(window_starts))
            .filter(floor_to(window_start, PERIOD_DURATION) == F.col("period"))
            .groupBy("period", "type_id", window_start)
            .agg(
                F.sum("count").alias("quote_count"),
                (F.sum("spread") / F.sum("count")).alias("avg_spread"),
                F.max("peak").alias("peak_volume"),
            )
        )

    return PeriodRecomputeView(
        "sliding_liquidity", quotes_df, _deduplicate, aggregate_windows
    )


def price_alerts(
    frames_df: DataFrame, threshold_pct: int = 10, max_gap: int = 3 * POLL_INTERVAL
) -> PeriodRecomputeView:
    """Flag quotes whose mid price moved more than ``threshold_pct`` percent since the previous quote.

    The previous quote must be at most ``max_gap`` seconds older. A late quote can add or retract
    alerts, because its whole period is recomputed.
    """
    event_time = F.col("datetime")
    twice_mid = F.col("twice_mid")
    twice_previous = F.col("twice_previous")
    quotes_df = frames_df.filter(has_valid_quote()).select(
        *HISTORY_KEY,
        (F.col("max_buy") + F.col("min_sell")).alias("twice_mid"),
        explode(overlapping_period_starts(event_time, PERIOD_DURATION, max_gap)).alias(
            "period"
        ),
    )

    def detect_alerts(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*MARKET_KEY, "period").orderBy(event_time)
        mid, previous_mid = (
            col.cast("double") / 2 for col in (twice_mid, twice_previous)
        )
        return (
            rows.withColumn("previous_datetime", lag(event_time).over(window))
            .withColumn("twice_previous", lag(twice_mid).over(window))
            .filter(
                (event_time >= F.col("period"))
                & (event_time - F.col("previous_datetime") <= max_gap)
            )
            .filter(
                F.abs(twice_mid - twice_previous) * 100 > twice_previous * threshold_pct
            )
            .select(
                "period",
                *HISTORY_KEY,
                "previous_datetime",
                mid.alias("mid"),
                previous_mid.alias("previous_mid"),
                (mid / previous_mid).alias("price_ratio"),
            )
        )

    return PeriodRecomputeView("price_alerts", quotes_df, _deduplicate, detect_alerts)


def market_sessions(
    frames_df: DataFrame, max_gap: int = 3 * POLL_INTERVAL
) -> PeriodRecomputeView:
    """Group each market's frames into sessions with gaps of at most ``max_gap`` seconds.

    Sessions are stored per period, and a late frame may merge two of them. Sessions that cross a
    period boundary are merged on read.
    """
    event_time = F.col("datetime")
    rows = frames_df.select(
        *HISTORY_KEY, "all_count", floor_to(event_time, PERIOD_DURATION).alias("period")
    )

    def merge_sessions(sessions_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols, *MARKET_KEY).orderBy(
            "first_datetime"
        )
        gap = F.col("first_datetime") - lag("last_datetime").over(window)
        return (
            sessions_df.withColumn("continues", gap <= max_gap)
            .withColumn("run", assign_run_id(F.col("continues"), window))
            .groupBy(*partition_cols, *MARKET_KEY, "run")
            .agg(
                F.min("first_datetime").alias("first_datetime"),
                F.max("last_datetime").alias("last_datetime"),
                F.sum("frame_count").alias("frame_count"),
                F.max("peak_count").alias("peak_count"),
            )
            .drop("run")
        )

    def sessionize(stored_df: DataFrame) -> DataFrame:
        initial_cols = dict(
            first_datetime=event_time, last_datetime=event_time, frame_count=lit(1)
        )
        return merge_sessions(
            stored_df.withColumns({**initial_cols, "peak_count": F.col("all_count")}),
            "period",
        )

    return PeriodRecomputeView(
        "market_sessions", rows, _deduplicate, sessionize, merge_sessions
    )


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()
