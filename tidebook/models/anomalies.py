"""Anomaly scoring for orders, to detect bots, bait orders and price manipulation.

For each feature, the model estimates the fraction of orders with a positive value and the median
of those values, then fits a tail distribution: exponential for rates, which cannot exceed 1, and
Pareto for price and volume ratios, which are unbounded. An order's surprisal for a feature is the
negative log probability of a value at least as extreme, and its score sums the surprisal in excess
of a baseline. The method is unsupervised, and medians are robust to the outliers being detected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    max_by,
    percentile_approx,
    struct,
    when,
)

from tidebook.functions.prices import is_tradable
from tidebook.operators.flow import order_history_window, snapshots
from tidebook.operators.skew import skew_aware_join, salted_join
from tidebook.schemas import MARKET_KEY
from tidebook.scratch import Scratch

# Maps each feature to the anomaly type that an extreme value suggests. Zero is never anomalous.
FEATURE_ANOMALY_TYPES = {
    "reprice_rate": "bot",
    "refill_rate": "bot",
    "price_distance": "bait",
    "cross_rate": "manipulation",
    "return_rate": "manipulation",
    "price_jump": "manipulation",
    "excess_size": "manipulation",
}
# Minimum denominator for rates, so that one event on a short-lived order does not inflate its rate.
MIN_OBSERVATIONS = 8
# Pareto tail index: far in the tail, doubling a log ratio makes it 2 ** TAIL_INDEX times as rare.
TAIL_INDEX = 3
# Behaviour shown by at least this fraction of orders is normal and would only add noise to the score.
NORMAL_THRESHOLD = 0.2


def build_order_behavior_features(
    markers_df: DataFrame, rows_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute the ``FEATURE_ANOMALY_TYPES`` features per region and order, over its tradable snapshots.

    Rates count events per observation: price changes, volume increases, prices that cross the
    opposite side's best, and reappearances after a gap. The other features are log ratios: the
    largest single price change, and the order's price and volume relative to its item's medians.
    """
    buy = col("buy")
    price = col("price")
    log_price = log("price")
    volume = col("volume")
    market_poll_key = ["poll_id", *MARKET_KEY]
    observations_df = scratch.save(
        snapshots(markers_df, rows_df).select(
            *market_poll_key, "id", "snapshot_no", buy, price, volume
        )
    )
    crossed_markets_df = scratch.save(
        observations_df.filter(is_tradable())
        .groupBy(*market_poll_key)
        .agg(
            F.max(when(buy, price)).alias("bid"), F.min(when(~buy, price)).alias("ask")
        )
        .filter(col("bid") > col("ask"))
    )

    def lag(value: Column) -> Column:
        return F.lag(value).over(order_history_window())

    event_flags = {
        "reprice_rate": log_price != lag(log_price),
        "refill_rate": volume > lag(volume),
        "cross_rate": when(buy, price > col("ask")).otherwise(price < col("bid")),
        "return_rate": col("snapshot_no") > lag(col("snapshot_no")) + 1,
    }
    rate_denominator = greatest(count("*"), lit(MIN_OBSERVATIONS))
    orders_df = scratch.save(
        skew_aware_join(
            observations_df, crossed_markets_df, market_poll_key, ["id"], "left"
        )
        .withColumns({**event_flags, "jump": F.abs(log_price - lag(log_price))})
        .filter(is_tradable() & col("type_id").isNotNull())
        .groupBy("region_id", "id")
        .agg(
            max_by("type_id", "poll_id").alias("type_id"),
            count("*").alias("snapshot_count"),
            *((count_if(name) / rate_denominator).alias(name) for name in event_flags),
            coalesce(F.max("jump"), lit(0.0)).alias("price_jump"),
            F.min(log_price).alias("low"),
            F.max(log_price).alias("high"),
            log(F.max(volume)).alias("size"),
        )
    )
    item_medians_df = orders_df.groupBy("type_id").agg(
        percentile_approx("high", 0.5).alias("usual_price"),
        percentile_approx("size", 0.5).alias("usual_size"),
    )
    median_log_price = col("usual_price")
    log_ratios = {
        "price_distance": greatest(
            col("high") - median_log_price, median_log_price - col("low")
        ),
        "excess_size": greatest(col("size") - col("usual_size"), lit(0.0)),
    }
    return (
        salted_join(orders_df, item_medians_df, ["type_id"], spread_by=["id"])
        .withColumns(log_ratios)
        .select("region_id", "id", "type_id", "snapshot_count", *FEATURE_ANOMALY_TYPES)
    )


def score_order_anomalies(
    markers_df: DataFrame,
    rows_df: DataFrame,
    scratch: Scratch,
    max_tail_probability: float = 0.005,
) -> DataFrame:
    """Return :func:`build_order_behavior_features` with an anomaly ``score``, 0 for normal orders.

    ``suspicion`` is the anomaly type of the feature with the highest surprisal if its tail
    probability is at most ``max_tail_probability``, and null otherwise.
    """
    features_df = scratch.save(
        build_order_behavior_features(markers_df, rows_df, scratch)
    )
    surprisals = _fit_surprisal_scores(features_df)
    top_anomaly = greatest(
        *(
            struct(
                surprisal.alias("surprise"),
                lit(FEATURE_ANOMALY_TYPES[name]).alias("suggests"),
            )
            for name, surprisal in surprisals.items()
        )
    )
    excess_surprisals = (
        greatest(surprisal + math.log(NORMAL_THRESHOLD), lit(0))
        for surprisal in surprisals.values()
    )
    return features_df.withColumns(
        {
            "score": sum(excess_surprisals),
            "suspicion": when(
                top_anomaly["surprise"] >= -math.log(max_tail_probability),
                top_anomaly["suggests"],
            ),
        }
    )


def _fit_surprisal_scores(features_df: DataFrame) -> dict[str, Column]:
    """Return a surprisal expression for each feature, fitted in a single aggregation."""
    positive_values = (when(col(name) > 0, col(name)) for name in FEATURE_ANOMALY_TYPES)
    order_count, *feature_stats = features_df.agg(
        count("*"),
        *(
            struct(count(value), percentile_approx(value, 0.5))
            for value in positive_values
        ),
    ).first()

    def build_surprisal(name: str, positive_count: int, median: float | None) -> Column:
        if not positive_count:
            return lit(0.0)
        ratio_to_median = col(name) / median
        if name.endswith("_rate"):
            tail_surprisal = ratio_to_median * math.log(2)
        else:
            tail_surprisal = TAIL_INDEX * log1p(
                ratio_to_median * (2 ** (1 / TAIL_INDEX) - 1)
            )
        return when(
            ratio_to_median > 0, math.log(order_count / positive_count) + tail_surprisal
        ).otherwise(0.0)

    return {
        name: build_surprisal(name, *stats)
        for name, stats in zip(FEATURE_ANOMALY_TYPES, feature_stats)
    }
