"""Per-market price time series.

No row-level window spans a market's full history. Each window partition covers at most one
market-day (up to 86,400 distinct rows), and days are linked through one summary row per day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tidebook.functions.clock import (
    DAY,
    HOUR,
    POLL_INTERVAL,
    floor_to,
    overlapping_period_starts,
    utc_day,
)
from tidebook.functions.numbers import any_null
from tidebook.functions.prices import has_valid_quote, mid_price, relative_spread
from tidebook.functions.text import parse_issue_time
from tidebook.operators.skew import hot_key_salted_join
from tidebook.schemas import HISTORY_KEY, MARKET_KEY

# 0.5 ** 1075 underflows to zero in double precision, so older data has no effect.
_HALF_LIVES_TO_UNDERFLOW = 1_075


def extract_quotes(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the distinct valid quotes with their best prices, ``mid`` and any ``extra_cols``."""
    # Keys are never null. Filtering explicitly stops later joins from inferring their own not-null
    # filters, so a query that uses the quotes twice can reuse one shuffle.
    valid_history = history.filter(has_valid_quote() & ~any_null(HISTORY_KEY))
    quotes = valid_history.select(*HISTORY_KEY, "max_buy", "min_sell", *extra_cols)
    return quotes.distinct().withColumn("mid", mid_price())


def hour_start() -> Column:
    return floor_to(col("datetime"), HOUR).alias("hour_start")


def hourly_candles(history: DataFrame) -> DataFrame:
    """Compute OHLC mid prices per market and hour, with the open order volume at the close."""
    return (
        extract_quotes(history, "all_volume")
        .groupBy(*MARKET_KEY, hour_start())
        .agg(
            min_by("mid", "datetime").alias("open_mid"),
            F.max("mid").alias("high_mid"),
            F.min("mid").alias("low_mid"),
            max_by("mid", "datetime").alias("close_mid"),
            F.count("*").alias("quote_count"),
            max_by("all_volume", "datetime").alias("close_volume"),
        )
    )


def compute_daily_spreads(
    history: DataFrame, max_weight: int = 2 * POLL_INTERVAL
) -> DataFrame:
    """Compute the time-weighted bid, ask and relative spread per market and UTC day.

    Each quote is weighted by the seconds until the market's next quote, capped at ``max_weight`` so
    that an outage does not inflate it. A market's last quote is weighted by one poll interval.
    """
    time, weight = col("datetime"), col("weight")
    measures = {
        "seconds": lit(1),
        "bid": col("max_buy").cast("double"),
        "ask": col("min_sell").cast("double"),
        "spread": relative_spread(),
        "crossed": (col("max_buy") >= col("min_sell")).cast("int"),
    }

    def cap_weight(seconds: Column, default: int) -> Column:
        return least(coalesce(seconds, lit(default)), lit(max_weight))

    # Each day's last quote is weighted later, using the opening time of the next day with quotes.
    daily_stats = (
        extract_quotes(history)
        .withColumn("utc_day", utc_day(time))
        .withColumn(
            "weight",
            cap_weight(lead(time).over(_market_period_window("utc_day")) - time, 0),
        )
        .groupBy(*MARKET_KEY, "utc_day")
        .agg(
            F.min(time).alias("opened"),
            F.max(time).alias("closed"),
            *(
                F.sum(weight * value).alias(f"sum_{name}")
                for name, value in measures.items()
            ),
            *(
                max_by(value, time).alias(f"last_{name}")
                for name, value in measures.items()
            ),
        )
    )
    next_open_time = lead("opened").over(
        Window.partitionBy(*MARKET_KEY).orderBy("utc_day")
    )

    def weighted_sum(name: str) -> Column:
        return col(f"sum_{name}") + weight * col(f"last_{name}")

    return daily_stats.withColumn(
        "weight", cap_weight(next_open_time - col("closed"), POLL_INTERVAL)
    ).select(
        *MARKET_KEY,
        "utc_day",
        weighted_sum("seconds").alias("covered_seconds"),
        (weighted_sum("bid") / weighted_sum("seconds")).alias("avg_bid"),
        (weighted_sum("ask") / weighted_sum("seconds")).alias("avg_ask"),
        (weighted_sum("spread") / weighted_sum("seconds")).alias("avg_spread"),
        weighted_sum("crossed").alias("crossed_seconds"),
    )


def compute_moving_price_bands(history: DataFrame, span: int = HOUR) -> DataFrame:
    """Compute the rolling mean and range of mid prices in the ``span`` seconds before each quote.

    ``breakout`` is 1 if the mid is above that range, -1 if below it, and 0 otherwise.

    A sliding window frame is recomputed for every row, which is slow for densely quoted markets.
    Instead, time is bucketed into periods of ``span`` seconds. Each window is then a prefix of the
    current period plus a suffix of the previous one, and both are running aggregates.
    """
    time = col("datetime")
    mid = col("mid")
    offset = col("offset")
    is_current_period = time >= col("period_start")
    period_window = Window.partitionBy(*MARKET_KEY, "period_start")
    prefix_window = period_window.orderBy(offset).rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = period_window.orderBy(offset.desc()).rangeBetween(
        Window.unboundedPreceding, 0
    )

    def partial_aggs(agg_func: Callable[[Column], Column]) -> list[Column]:
        current_mid = when(is_current_period, mid)
        previous_mid = when(~is_current_period, mid)
        return [
            agg_func(current_mid).over(prefix_window),
            agg_func(previous_mid).over(suffix_window),
        ]

    count = sum(partial_aggs(F.count))
    bands = {
        "window_count": count,
        "mean_mid": try_divide(
            sum(zeroifnull(partial) for partial in partial_aggs(F.sum)), count
        ),
        "low_mid": least(*partial_aggs(F.min)),
        "high_mid": greatest(*partial_aggs(F.max)),
    }
    breakout = (
        when(mid > col("high_mid"), 1).when(mid < col("low_mid"), -1).otherwise(0)
    )
    return (
        extract_quotes(history)
        .withColumn("offset", time - floor_to(time, span))
        .withColumn(
            "period_start", explode(overlapping_period_starts(time, span, span))
        )
        .withColumns(bands)
        .filter(is_current_period)
        .select(*HISTORY_KEY, mid, *bands, breakout.alias("breakout"))
    )


def compute_daily_volatility(
    history: DataFrame, max_gap: int = 3 * POLL_INTERVAL
) -> DataFrame:
    """Compute realised volatility, price change and maximum drawdown per market and UTC day.

    Returns are computed only between consecutive quotes at most ``max_gap`` seconds apart.
    """
    time, mid = col("datetime"), col("mid")
    day_window = _market_period_window("utc_day")
    is_within_gap = time - lag(time).over(day_window) <= max_gap
    peak = F.max(mid).over(day_window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        extract_quotes(history)
        .withColumn("utc_day", utc_day(time))
        .withColumns(
            {
                "log_return": when(is_within_gap, log(mid / lag(mid).over(day_window))),
                "drawdown": 1 - mid / peak,
            }
        )
        .groupBy(*MARKET_KEY, "utc_day")
        .agg(
            F.count("log_return").alias("return_count"),
            sqrt(F.sum(col("log_return") * col("log_return"))).alias("volatility"),
            (max_by(mid, time) / min_by(mid, time)).alias("close_ratio"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def resample_quotes(
    history: DataFrame, step: int = POLL_INTERVAL, stale_after: int = 3 * POLL_INTERVAL
) -> DataFrame:
    """Resample each market to multiples of ``step`` seconds, forward-filling its latest row.

    A row expires once it is ``stale_after`` seconds old. Each row is exploded to the few ticks it
    can fill, which avoids generating a time grid or sorting.
    """
    time = col("datetime")
    first_tick = floor_to(time + step - 1, step)
    last_tick = floor_to(time + stale_after - 1, step)
    ticks = when(first_tick <= last_tick, sequence(first_tick, last_tick, lit(step)))
    return (
        history.withColumn("tick", explode(ticks))
        .groupBy(*MARKET_KEY, "tick")
        .agg(
            F.max(time).alias("source_datetime"),
            *(
                max_by(name, time).alias(name)
                for name in ("max_buy", "min_sell", "all_volume")
            ),
        )
    )


def compute_mid_ewma(history: DataFrame, half_life: int = 1_800) -> DataFrame:
    """Compute a time-based exponentially weighted moving average (EWMA) of each market's mid.

    Unrolling the recurrence, the EWMA equals the mid minus the sum of all price changes so far,
    each decayed by the time since the quote it started from. Within a period this is a running sum;
    the carry-over from earlier periods comes from one summary row per period. Changes are scaled to
    the start of their period, and a period is 48 half-lives, so the decay factors cannot overflow.
    """
    time = col("datetime")
    mid = col("mid")
    period_start = col("period_start")
    period_window = _market_period_window("period_start")
    market_window = Window.partitionBy(*MARKET_KEY).orderBy(period_start)

    def decay(seconds: Column) -> Column:
        return F.pow(lit(0.5), seconds / half_life)

    def scaled_change(new_mid: Column, old_mid: Column, old_time: Column) -> Column:
        return zeroifnull((new_mid - old_mid) * decay(period_start - old_time))

    changes = (
        extract_quotes(history)
        .withColumn("period_start", zeroifnull(floor_to(time, 48 * half_life)))
        .withColumn(
            "move",
            scaled_change(
                mid, lag(mid).over(period_window), lag(time).over(period_window)
            ),
        )
    )
    first_change = scaled_change(
        col("open"), lag("close").over(market_window), lag("closed").over(market_window)
    )
    lookback_window = market_window.rangeBetween(
        -_HALF_LIVES_TO_UNDERFLOW * half_life, -1
    )
    carry_over = aggregate(
        "earlier",
        lit(0.0),
        lambda acc, period: acc
        + period["all_moves"] * decay(period_start - period["period_start"]),
    )
    opening_offsets = (
        changes.groupBy(*MARKET_KEY, period_start)
        .agg(
            min_by(mid, time).alias("open"),
            max_by(mid, time).alias("close"),
            F.max(time).alias("closed"),
            F.sum("move").alias("later_moves"),
        )
        .withColumn("first_move", first_change)
        .withColumn("all_moves", col("first_move") + col("later_moves"))
        .withColumn(
            "earlier",
            collect_list(struct(period_start, "all_moves")).over(lookback_window),
        )
        .select(
            *MARKET_KEY, period_start, (carry_over + col("first_move")).alias("opening")
        )
    )
    running_sum = F.sum("move").over(
        period_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    ewma_offset = (col("opening") + col("so_far")) * decay(time - period_start)
    return (
        changes.withColumn("so_far", running_sum)
        .join(opening_offsets, [*MARKET_KEY, "period_start"])
        .select(*HISTORY_KEY, mid, (mid - ewma_offset).alias("smoothed"))
    )


def join_quotes_at_issue(
    book: DataFrame, history: DataFrame, max_age: int = HOUR
) -> DataFrame:
    """As-of join each order to its market's latest history frame at the time it was issued.

    Frames more than ``max_age`` seconds old are ignored. To avoid a range join, frame times and
    issue times are unioned and aggregated to one row per market and second, and a single pass over
    each market-day forward-fills the latest frame.
    """
    time = col("datetime")
    issued = col("issued")
    day_start = col("day_start")
    orders = book.withColumn("issued", parse_issue_time(col("issued_date")))
    issue_times = orders.select(*MARKET_KEY, issued.alias("datetime"), issued).dropna()
    frames = history.select(*HISTORY_KEY, time.alias("framed"), "max_buy", "min_sell")
    frame = when(col("framed").isNotNull(), struct(time, "max_buy", "min_sell"))
    running_window = _market_period_window("day_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    asof_quotes = (
        frames.unionByName(issue_times, allowMissingColumns=True)
        .groupBy(*HISTORY_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("issued", "framed", "max_buy", "min_sell")
            )
        )
        .withColumn("day_start", explode(overlapping_period_starts(time, DAY, max_age)))
        .withColumn("latest", last(frame, ignorenulls=True).over(running_window))
        .filter((issued >= day_start) & (issued - col("latest.datetime") <= max_age))
        .select(*MARKET_KEY, issued, "latest.*")
    )
    best_price = (
        when(col("buy"), col("max_buy")).otherwise(col("min_sell")).cast("double")
    )
    return hot_key_salted_join(
        orders, asof_quotes, [*MARKET_KEY, "issued"], spread_by=["id"]
    ).select(
        "id",
        *MARKET_KEY,
        "buy",
        time,
        (issued - time).alias("age_seconds"),
        "max_buy",
        "min_sell",
        when(best_price > 0, col("price").cast("double") / best_price).alias(
            "price_ratio"
        ),
    )


def _market_period_window(period_col: str) -> WindowSpec:
    """Return a window partitioned by market and ``period_col``, ordered by time."""
    return Window.partitionBy(*MARKET_KEY, period_col).orderBy("datetime")
