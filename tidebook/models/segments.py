"""Cluster markets into segments by price, spread and activity."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct

from tidebook.functions.prices import relative_spread
from tidebook.operators.series import extract_quotes
from tidebook.schemas import MARKET_KEY
from tidebook.scratch import Scratch

FEATURES = ["log_price", "avg_spread", "log_quotes", "variety"]
# A standard deviation below this is only rounding error, so the feature is treated as constant.
MIN_STDDEV = 1e-12

log = logging.getLogger(__name__)


def build_market_features(history_df: DataFrame, min_quotes: int = 10) -> DataFrame:
    """Compute ``FEATURES`` for markets with enough quotes; ``variety`` is the distinct quote ratio."""
    frequency = col("count")
    quote_count = F.sum(frequency)
    return (
        extract_quotes(history_df)
        .groupBy(*MARKET_KEY, "max_buy", "min_sell", "mid")
        .count()
        .groupBy(*MARKET_KEY)
        .agg(
            quote_count.alias("quote_count"),
            F.log(F.sum(frequency * col("mid")) / quote_count).alias("log_price"),
            (F.sum(frequency * relative_spread()) / quote_count).alias("avg_spread"),
            F.log(quote_count).alias("log_quotes"),
            (count("*") / quote_count).alias("variety"),
        )
        .filter(col("quote_count") >= min_quotes)
        .drop("quote_count")
    )


def cluster_markets(
    history_df: DataFrame, scratch: Scratch, num_segments: int = 5, max_starts: int = 5
) -> DataFrame:
    """Return :func:`build_market_features` with a ``segment`` from k-means on standardised features.

    K-means is restarted with a new seed if any cluster is empty. A warning is logged if all
    ``max_starts`` runs leave one empty, which is inevitable with fewer distinct markets than segments.
    """
    markets_df = scratch.save(build_market_features(history_df))
    scaled_features = _standardise_features(markets_df)
    if not scaled_features:
        log.warning("the markets do not differ, so they form one segment")
        return markets_df.withColumn("segment", lit(0))
    features_df = markets_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    for seed in range(max_starts):
        model = KMeans(
            k=num_segments, seed=seed, tol=1e-2, predictionCol="segment"
        ).fit(features_df)
        if all(model.summary.clusterSizes):
            break
    else:
        non_empty_count = sum(map(bool, model.summary.clusterSizes))
        log.warning(
            "only %d of %d segments have markets", non_empty_count, num_segments
        )
    return model.transform(features_df).drop("features")


def _standardise_features(markets_df: DataFrame) -> list[Column]:
    """Return the non-constant features, scaled to zero mean and unit variance."""
    moments = markets_df.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    return [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, moments)
        if stddev is not None and stddev > MIN_STDDEV
    ]
