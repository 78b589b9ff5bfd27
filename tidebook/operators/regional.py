"""Cross-market history analytics: regional aggregates, price indices and hub correlation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    exp,
    inline,
    lag,
    lit,
    log,
    max_by,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tidebook.functions.clock import HOUR
from tidebook.functions.numbers import clamp
from tidebook.functions.prices import (
    has_valid_quote,
    mid_price,
    weighted_mean,
    weighted_variance,
)
from tidebook.operators.series import hour_start, extract_quotes
from tidebook.operators.skew import (
    first_rows,
    lookup_join,
    salted_join,
    hot_key_salted_join,
)
from tidebook.schemas import HISTORY_KEY, MARKET_KEY
from tidebook.scratch import Scratch

_POOLING_KEY = ["type_id", "region_id", "datetime", "buy"]


def pool_history_by_region(history: DataFrame, scratch: Scratch) -> DataFrame:
    """Aggregate station-level history to one row per item, region, timestamp and side.

    A side is included if it has positive volume and no null prices. The pooled variance is the
    within-station variance plus the between-station variance, so the raw orders are not needed.
    """
    units = col("units")
    mean = col("mean")
    variance = col("variance")
    within_variance = weighted_mean(col("deviation") * col("deviation"), units)
    aggregations = {
        "station_count": count("*"),
        "volume": F.sum(units),
        "best_price": when(col("buy"), F.max("best")).otherwise(F.min("best")),
        "avg_price": weighted_mean(mean, units),
    }
    pooled = scratch.save(
        _unpivot_sides(history.dropDuplicates(HISTORY_KEY))
        .groupBy(*_POOLING_KEY)
        .agg(
            *(value.alias(name) for name, value in aggregations.items()),
            (within_variance + weighted_variance(mean, units)).alias("variance"),
            (F.max(F.abs(mean)) * (F.max(mean) - F.min(mean))).alias("scale"),
        )
    )
    # The single-pass variance has a rounding error of about 1e-16 times the scale. This matters
    # only when one station holds nearly all the volume at a single price; those few groups are
    # recomputed in a second pass centred on their known mean.
    is_imprecise = variance < col("scale") * 1e-5
    precise = pooled.filter(~is_imprecise).drop("scale")
    imprecise = scratch.save(pooled.filter(is_imprecise))
    if not imprecise.isEmpty():
        between_variance = F.sum(units * F.pow(mean - col("avg_price"), 2)) / F.sum(
            units
        )
        precise = precise.union(
            lookup_join(
                _unpivot_sides(history),
                imprecise,
                _POOLING_KEY,
                spread_by=["station_id"],
            )
            .dropDuplicates([*_POOLING_KEY, "station_id"])
            .groupBy(*_POOLING_KEY, *aggregations)
            .agg(within_variance + between_variance)
        )
    return precise.select(
        *_POOLING_KEY, *aggregations, sqrt(variance).alias("price_stddev")
    )


def _unpivot_sides(history: DataFrame) -> DataFrame:
    """Unpivot history to one row per side, keeping sides with positive volume and no nulls."""

    def build_side_struct(side: str, best_price_col: str) -> Column:
        return struct(
            lit(side == "buy").alias("buy"),
            col(f"{side}_volume").alias("units"),
            col(best_price_col).alias("best"),
            col(f"{side}_avg").cast("double").alias("mean"),
            col(f"{side}_stddev").cast("double").alias("deviation"),
        )

    sides = inline(
        array(
            build_side_struct("buy", "max_buy"), build_side_struct("sell", "min_sell")
        )
    )
    return history.select(*HISTORY_KEY, sides).filter(col("units") > 0).dropna()


def compute_region_price_index(history: DataFrame) -> DataFrame:
    """Compute an hourly chain-linked price index per region, with a base of 100.

    Each link is the geometric mean price ratio of the markets with a close in both hours, so
    markets entering or leaving do not move the index. Both windows run over hourly aggregates
    rather than individual quotes.
    """
    hour, close = col("hour_start"), col("close")
    hourly_closes = (
        history.filter(has_valid_quote())
        .groupBy(*MARKET_KEY, hour_start())
        .agg(max_by(mid_price(), "datetime").alias("close"))
    )
    market_window = Window.partitionBy(*MARKET_KEY).orderBy(hour)
    is_consecutive = lag(hour).over(market_window) == hour - HOUR
    hourly_changes = (
        hourly_closes.withColumn(
            "change", when(is_consecutive, log(close / lag(close).over(market_window)))
        )
        .groupBy("region_id", hour)
        .agg(
            count("change").alias("matched_count"),
            coalesce(avg("change"), lit(0.0)).alias("change"),
        )
    )
    running_window = (
        Window.partitionBy("region_id")
        .orderBy(hour)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return hourly_changes.select(
        "region_id",
        hour,
        "matched_count",
        exp("change").alias("hour_ratio"),
        (100 * exp(F.sum("change").over(running_window))).alias("price_index"),
    )


def compute_hub_correlation(history: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Compute the mean ratio and Pearson correlation of each market's mid price to its hub's.

    An item's hub is its most frequently quoted market.
    """
    mids = extract_quotes(history).select(*HISTORY_KEY, "mid")
    hubs = first_rows(
        mids.groupBy(*MARKET_KEY).count(),
        ["type_id"],
        desc("count"),
        "region_id",
        "station_id",
    )
    hub_mids = salted_join(
        mids, hubs.drop("count"), MARKET_KEY, spread_by=["datetime"]
    ).toDF("type_id", "hub_region_id", "hub_station_id", "datetime", "hub_mid")
    mid, hub_mid = col("mid"), col("hub_mid")
    is_hub = (col("region_id") == col("hub_region_id")) & (
        col("station_id") == col("hub_station_id")
    )
    both_vary = (F.min(mid) < F.max(mid)) & (F.min(hub_mid) < F.max(hub_mid))
    pearson = try_divide(covar_pop(mid, hub_mid), stddev_pop(mid) * stddev_pop(hub_mid))
    return (
        hot_key_salted_join(
            mids, hub_mids, ["type_id", "datetime"], spread_by=MARKET_KEY
        )
        .filter(~is_hub)
        .groupBy(*MARKET_KEY, "hub_region_id", "hub_station_id")
        .agg(
            count("*").alias("pair_count"),
            avg(mid / hub_mid).alias("mean_ratio"),
            when(both_vary, clamp(pearson, lit(-1.0), lit(1.0))).alias("correlation"),
        )
        .filter(col("pair_count") >= min_pairs)
    )
