"""Predict the probability that an open order is partially filled by the next poll."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    least,
    lit,
    log,
    struct,
)

from tidebook.functions.prices import best_price_sort_key, is_tradable
from tidebook.operators.flow import (
    lead_snapshot,
    lag_snapshot,
    order_history_window,
    snapshots,
)
from tidebook.operators.ladders import MARKET_SIDE_KEY
from tidebook.operators.skew import salted_join
from tidebook.scratch import Scratch

FEATURES = [
    "gap",
    "nearness",
    "rivals",
    "alone",
    "own_fills",
    "side_fills",
    "used",
    "single_unit",
]
# Distances from the best price, as log ratios. The nearness feature decays to 1/e at NEAR_GAP.
# The gap is capped at FAR_GAP, beyond which all orders are equally unlikely to fill.
NEAR_GAP = 0.03
FAR_GAP = 0.3
L2_PENALTY = 1e-4


def score_order_fills(
    markers_df: DataFrame,
    rows_df: DataFrame,
    scratch: Scratch,
    test_fraction: float = 0.25,
) -> DataFrame:
    """Train on earlier polls and score the orders in the most recent ``test_fraction`` of polls.

    ``score`` is the logistic regression probability that the order's volume is lower in its
    region's next snapshot, and ``filled`` is the observed label.
    """
    examples_df = scratch.save(build_fill_examples(markers_df, rows_df, scratch))
    is_test = col("poll_id") >= _get_first_test_poll_id(markers_df, test_fraction)
    score = _fit_fill_model(examples_df.filter(~is_test))
    return examples_df.filter(is_test).withColumn("score", score).drop(*FEATURES)


def build_fill_examples(
    markers_df: DataFrame, rows_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build ``FEATURES`` and the ``filled`` label for tradable orders before each region's last snapshot.

    Features use only the current and earlier snapshots: distance from the best price, order count
    and fill rate on the same side of the market, and the order's own fill history.
    """
    volume, price = col("volume"), col("price")
    cumulative_window = order_history_window().rowsBetween(Window.unboundedPreceding, 0)
    orders_df = scratch.save(
        snapshots(markers_df, rows_df)
        .withColumn("fell", volume < lag_snapshot(volume, order_history_window()))
        .select(
            "poll_id",
            "id",
            "region_id",
            price,
            volume,
            "volume_entered",
            "buy",
            "fell",
            "next_poll",
            struct(*MARKET_SIDE_KEY).alias("side"),
            _rate(
                count_if("fell").over(cumulative_window),
                count("fell").over(cumulative_window),
            ).alias("own_fills"),
            coalesce(
                lead_snapshot(volume, order_history_window()) < volume, lit(False)
            ).alias("filled"),
        )
        .filter(is_tradable() & col("next_poll").isNotNull())
    )
    side_stats_df = orders_df.groupBy("poll_id", "side").agg(
        F.abs(F.min(best_price_sort_key(price))).alias("best_price"),
        count("*").alias("side_orders"),
        _rate(count_if("fell"), count("fell")).alias("side_fills"),
    )
    gap = least(F.abs(log(price) - log("best_price")), lit(FAR_GAP))
    features = {
        "gap": gap,
        "nearness": exp(-gap / NEAR_GAP),
        "rivals": log("side_orders"),
        "alone": col("side_orders") == 1,
        "used": coalesce(volume < col("volume_entered"), lit(False)),
        "single_unit": volume == 1,
    }
    return (
        salted_join(
            orders_df, side_stats_df, ["poll_id", "side"], spread_by=["id"], salts=4
        )
        .withColumns({name: value.cast("double") for name, value in features.items()})
        .select("poll_id", "id", "region_id", "filled", *FEATURES)
    )


def _rate(successes: Column, trials: Column) -> Column:
    """Return a smoothed success rate that shrinks towards zero when there are few trials."""
    return successes / (trials + 5)


def _get_first_test_poll_id(markers_df: DataFrame, test_fraction: float) -> int:
    polls_df = markers_df.select("poll_id").distinct()
    test_polls_df = polls_df.orderBy(desc("poll_id")).limit(
        math.ceil(polls_df.count() * test_fraction)
    )
    return test_polls_df.agg(F.min("poll_id")).first()[0] or 0


def _fit_fill_model(train_df: DataFrame) -> Column:
    """Return the fitted probability as an expression over ``FEATURES``, or a base rate if a class is missing."""
    row_count, fill_count = train_df.agg(count("*"), count_if("filled")).first()
    if fill_count in (0, row_count):
        return lit((fill_count + 1) / (row_count + 2))
    labelled_df = train_df.withColumn("label", col("filled").cast("double"))
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        labelled_df
    )
    model = LogisticRegression(regParam=L2_PENALTY, tol=1e-4).fit(assembled_df)
    terms = (
        col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
