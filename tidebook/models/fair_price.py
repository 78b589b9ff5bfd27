"""Robust fair price estimation per item and side using sigma clipping."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    lit,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from tidebook.functions.evaluation import evaluate_once, let
from tidebook.functions.numbers import clamp
from tidebook.functions.prices import centred_variance, weighted_mean
from tidebook.operators.ladders import aggregate_price_levels
from tidebook.operators.skew import lookup_join, split_by_group_size
from tidebook.scratch import Scratch

CLIP_SIGMAS = 3
# Fraction of the mean added to the clipping threshold, so that rounding error never drops an order.
RELATIVE_TOLERANCE = 1e-6
MAX_LEVELS_PER_ROW = 50_000

_GROUP_KEY = ["type_id", "buy"]
_RESULT_COLUMNS = [
    "order_count",
    "kept_count",
    "round_count",
    "fair_price",
    "low_price",
    "high_price",
]


def compute_clipped_fair_price(
    book_df: DataFrame, scratch: Scratch, max_levels: int = MAX_LEVELS_PER_ROW
) -> DataFrame:
    """Compute the volume-weighted mean price after iterative three-sigma clipping.

    Each iteration drops all outliers and recomputes the mean, until none remain. ``round_count`` is
    the number of iterations that dropped orders. Groups with at most ``max_levels`` distinct prices
    are collected into an array and clipped in one pass. Larger groups stay distributed and need two
    aggregations per iteration.
    """
    levels = scratch.save(
        aggregate_price_levels(book_df, _GROUP_KEY).withColumnRenamed(
            "order_count", "orders"
        )
    )
    small_groups_df, large_groups_df = split_by_group_size(
        levels, _GROUP_KEY, max_levels, scratch
    )
    clipped_df = _clip_in_array(small_groups_df)
    return (
        clipped_df
        if large_groups_df is None
        else clipped_df.unionByName(_clip_by_aggregation(large_groups_df, scratch))
    )


def _is_within_clip_bounds(price: Column, mean: Column, stddev: Column) -> Column:
    return (
        F.abs(price.cast("double") - mean)
        <= CLIP_SIGMAS * stddev + RELATIVE_TOLERANCE * mean
    )


def _clip_in_array(levels: DataFrame) -> DataFrame:
    """Collect each group's price levels into an array and clip it. The caller must bound group size."""
    all_levels = col("levels")
    retained_levels = col("kept")

    def filter_to_bounds(state: Column) -> Column:
        return F.filter(
            all_levels,
            lambda level: level["price"].between(state["low"], state["high"]),
        )

    def build_state(
        remaining_levels: Column, dropped_any: Column, iteration_count: Column
    ) -> Column:
        return struct(
            array_min(remaining_levels["price"]).alias("low"),
            array_max(remaining_levels["price"]).alias("high"),
            dropped_any.alias("dropped_any"),
            iteration_count.alias("tries"),
        )

    def clip_once(state: Column, _: Column) -> Column:
        def update_state(remaining_levels: Column) -> Column:
            return build_state(
                remaining_levels,
                size(remaining_levels) < size(filter_to_bounds(state)),
                state["tries"] + 1,
            )

        next_state = let(
            let(filter_to_bounds(state), _filter_outlier_levels), update_state
        )
        return when(state["dropped_any"], next_state).otherwise(state)

    # Every iteration but the last drops a level, so one iteration per level guarantees convergence.
    final_state = aggregate(
        all_levels, build_state(all_levels, lit(True), lit(0)), clip_once
    )
    mean = _weighted_mean(retained_levels, lambda price: price)
    return (
        levels.groupBy(*_GROUP_KEY)
        .agg(
            F.sum("orders").alias("order_count"),
            collect_list(struct("price", "volume", "orders")).alias("levels"),
        )
        .withColumn("final", evaluate_once(final_state))
        .withColumn("kept", filter_to_bounds(col("final")))
        .select(
            *_GROUP_KEY,
            "order_count",
            aggregate("kept.orders", lit(0).cast("bigint"), _add).alias("kept_count"),
            (col("final.tries") - 1).alias("round_count"),
            clamp(mean, col("final.low"), col("final.high")).alias("fair_price"),
            col("final.low").alias("low_price"),
            col("final.high").alias("high_price"),
        )
    )


def _filter_outlier_levels(levels: Column) -> Column:
    """Apply one sigma-clipping iteration to an array of price levels."""

    def filter_inliers(mean: Column) -> Column:
        return let(
            sqrt(_weighted_mean(levels, lambda price: (price - mean) * (price - mean))),
            lambda sigma: F.filter(
                levels,
                lambda level: _is_within_clip_bounds(level["price"], mean, sigma),
            ),
        )

    return let(_weighted_mean(levels, lambda price: price), filter_inliers)


def _weighted_mean(levels: Column, value_fn: Callable[[Column], Column]) -> Column:
    """Return the volume-weighted mean of ``value_fn(price)`` over an array of price levels."""
    terms = transform(
        levels, lambda level: level["volume"] * value_fn(level["price"].cast("double"))
    )
    return aggregate(terms, lit(0.0), _add) / aggregate(
        levels["volume"], lit(0.0), _add
    )


def _add(left: Column, right: Column) -> Column:
    return left + right


def _clip_by_aggregation(levels: DataFrame, scratch: Scratch) -> DataFrame:
    """Track the remaining price range in one row per group and narrow it until it converges."""
    price, volume = col("price"), col("volume")

    def compute_group_stats(
        remaining_df: DataFrame, order_count: Column, round_count: int
    ) -> DataFrame:
        """Compute the mean, then the standard deviation in a second pass, as the array path does."""
        means_df = remaining_df.groupBy(*_GROUP_KEY).agg(
            order_count.alias("order_count"),
            lit(round_count).alias("round_count"),
            F.sum("orders").alias("kept_count"),
            weighted_mean(price, volume).alias("fair_price"),
            F.min(price).alias("low_price"),
            F.max(price).alias("high_price"),
        )
        with_means_df = lookup_join(
            remaining_df.select(levels.columns),
            scratch.save(means_df),
            _GROUP_KEY,
            ["price"],
        )
        stddev = sqrt(centred_variance(price, volume, col("fair_price")))
        return scratch.save(
            with_means_df.groupBy(means_df.columns).agg(stddev.alias("deviation"))
        )

    def is_inlier(value: Column) -> Column:
        return _is_within_clip_bounds(value, col("fair_price"), col("deviation"))

    is_converged = is_inlier(col("low_price")) & is_inlier(col("high_price"))
    levels = scratch.save(levels)
    state_dfs = [compute_group_stats(levels, F.sum("orders"), 0)]
    while not (unconverged_df := state_dfs[-1].filter(~is_converged)).isEmpty():
        inliers_df = lookup_join(
            levels, unconverged_df, _GROUP_KEY, spread_by=["price"]
        ).filter(price.between(col("low_price"), col("high_price")) & is_inlier(price))
        state_dfs.append(
            compute_group_stats(inliers_df, F.max("order_count"), len(state_dfs))
        )
    return (
        reduce(DataFrame.unionByName, state_dfs)
        .filter(is_converged)
        .select(*_GROUP_KEY, *_RESULT_COLUMNS)
    )
