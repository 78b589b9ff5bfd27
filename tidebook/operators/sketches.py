"""Approximate aggregates from mergeable sketches, for archives too large to count on each query."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from tidebook.functions.clock import DAY, floor_to
from tidebook.functions.prices import is_buy
from tidebook.operators.series import hour_start

# 2^14 HyperLogLog buckets give a standard error of 0.8% and use at most 8 KB per sketch.
HLL_BUCKET_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# The frequent-items sketch has a count error below 3 / MAX_TRACKED_ITEMS of the total row count.
MAX_TRACKED_ITEMS = 10_000


def estimate_distinct_orders(orders: DataFrame) -> DataFrame:
    """Return each item's exact row count and approximate distinct order and station counts."""
    return (
        orders.filter(col("type_id").isNotNull())
        .groupBy("type_id")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_estimate(_hll_sketch(col("id"))).alias("order_estimate"),
            hll_sketch_estimate(_hll_sketch(col("station_id"))).alias(
                "station_estimate"
            ),
        )
    )


def estimate_price_quantiles(
    orders: DataFrame, percents: tuple[int, ...] = (5, 50, 95)
) -> DataFrame:
    """Estimate unweighted price quantiles per item and side. Each is an observed price."""
    fractions = [percent / 100 for percent in percents]
    return (
        orders.filter(col("type_id").isNotNull() & col("price").isNotNull())
        .groupBy("type_id", is_buy().alias("buy"))
        .agg(
            count("*").alias("row_count"),
            percentile_approx("price", fractions, QUANTILE_ACCURACY).alias("quantiles"),
        )
        .withColumns({f"p{p:02d}": col("quantiles")[i] for i, p in enumerate(percents)})
        .drop("quantiles")
    )


def find_frequent_types(orders: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find the most frequent items (heavy hitters) in a single pass.

    The result includes every item with at least a ``min_support`` fraction of the rows, and none
    with less than half of that. Each task keeps one fixed-size sketch regardless of cardinality.
    """
    threshold = 0.75 * min_support
    max_tracked = max(MAX_TRACKED_ITEMS, math.ceil(12 / min_support))
    top_k = call_function(
        "approx_top_k",
        col("type_id"),
        lit(math.ceil(2 / min_support)),
        lit(max_tracked),
    )
    return (
        orders.filter(col("type_id").isNotNull())
        .agg(top_k.alias("leaders"), count("*").alias("total_rows"))
        .select(inline("leaders").alias("type_id", "row_estimate"), "total_rows")
        .filter(col("row_estimate") >= col("total_rows") * threshold)
    )


def build_hourly_market_sketches(history: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the markets with a history frame, per region and hour."""
    market_id = concat_ws("/", "type_id", "station_id")
    return history.groupBy("region_id", hour_start()).agg(
        _hll_sketch(market_id).alias("markets")
    )


def estimate_active_markets(hourly_sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate markets per region at 'hour', 'day' and 'all' grains."""
    hour = col("hour_start")
    periods = create_map(
        lit("hour"), hour, lit("day"), floor_to(hour, DAY), lit("all"), lit(0)
    )
    return (
        hourly_sketches.select(
            "region_id", "markets", explode(periods).alias("grain", "period_start")
        )
        .groupBy("region_id", "grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("markets")).alias("market_estimate"))
    )


def _hll_sketch(value: Column) -> Column:
    return hll_sketch_agg(value, HLL_BUCKET_BITS)
