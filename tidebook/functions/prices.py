"""Volume-weighted aggregates and other price expressions.

The aggregates ignore rows with a null volume, so ``F.when(side, volume)`` restricts an aggregate to
one side and lets a single ``groupBy`` compute both sides. All of them support map-side aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    floor,
    lit,
    log2,
    sqrt,
    try_divide,
    when,
)

BANDS_PER_DOUBLING = 16


def is_tradable() -> Column:
    """Check whether an order has a positive price and remaining volume."""
    return (col("price") > 0) & (col("volume") > 0)


def has_valid_quote() -> Column:
    """Check whether a history row has a positive best bid and best ask."""
    return (col("max_buy") > 0) & (col("min_sell") > 0)


def is_buy() -> Column:
    """Check whether a polled order is a buy order. A null side defaults to sell."""
    return coalesce(col("buy"), lit(False))


def mid_price() -> Column:
    """Return the mean of best bid and ask. Prices have few enough digits to compare mids exactly."""
    return (col("max_buy") + col("min_sell")).cast("double") / 2


def relative_spread() -> Column:
    """Return the bid-ask spread as a fraction of the mid price; negative in a crossed market."""
    return try_divide((col("min_sell") - col("max_buy")).cast("double"), mid_price())


def best_price_sort_key(value: Column) -> Column:
    """Negate a buy-side price or price band so that each side's best sorts first when ascending.

    Applying this function twice returns the original value.
    """
    return when(col("buy"), -value).otherwise(value)


def price_band(price: Column) -> Column:
    """Bucket a positive price into a logarithmic band about 4 % wide, numbered in price order.

    For any input, a band contains fewer than 750,000 distinct 32-bit prices and there are fewer
    than 4,500 bands. This bounds the work both within and across bands.
    """
    return floor(log2(price) * BANDS_PER_DOUBLING)


def weighted_mean(price: Column, volume: Column) -> Column:
    """Compute the volume-weighted mean price as a double, or null if total volume is zero."""
    price = price.cast("double")
    mean = try_divide(F.sum(volume * price), F.sum(volume))
    return when(mean.isNotNull(), coalesce(_single_price_or_null(price, volume), mean))


def weighted_variance(price: Column, volume: Column) -> Column:
    """Compute the volume-weighted population variance of price, or null if total volume is zero.

    The naive one-pass formula, mean square minus squared mean, suffers catastrophic cancellation
    when prices are large and close together. This uses the identity

        sum(v * (p - mean)^2) = n * (cov(v * p, p) - mean * cov(v, p))

    instead: Spark accumulates covariances around running means, which is numerically stable and
    still needs only one pass. Some precision is lost when nearly all the volume is at one large
    price; see :func:`centred_variance`.
    """
    price = price.cast("double")
    weight = when(volume != 0, volume.cast("double"))
    mean = try_divide(F.sum(volume * price), F.sum(volume))
    mean_weighted_sq_dev = covar_pop(weight * price, price) - mean * covar_pop(
        weight, price
    )
    variance = try_divide(mean_weighted_sq_dev * count(weight), F.sum(volume))
    has_variance = _single_price_or_null(price, volume).isNull() & (variance > 0)
    return when(has_variance, variance).when(variance.isNotNull(), 0.0)


def weighted_stddev(price: Column, volume: Column) -> Column:
    """Return the square root of :func:`weighted_variance`; exactly zero for a single price."""
    return sqrt(weighted_variance(price, volume))


def centred_variance(price: Column, volume: Column, centre: Column) -> Column:
    """Compute :func:`weighted_variance` at full precision, given a ``centre`` close to the mean."""
    deviation = price.cast("double") - centre
    mean_dev, mean_sq_dev = (
        try_divide(F.sum(volume * term), F.sum(volume))
        for term in (deviation, deviation * deviation)
    )
    variance = mean_sq_dev - mean_dev * mean_dev
    return when(variance < 0, 0.0).otherwise(variance)


def _single_price_or_null(price: Column, volume: Column) -> Column:
    """Return the only price with non-zero volume, or null if there is not exactly one."""
    price_with_volume = when(volume != 0, price)
    return when(
        F.min(price_with_volume) == F.max(price_with_volume), F.min(price_with_volume)
    )
