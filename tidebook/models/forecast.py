"""Forecast each market's closing price one hour ahead."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    lead,
    lit,
    log,
    max_by,
    min_by,
    stddev_pop,
    when,
)

from tidebook.functions.clock import DAY, HOUR
from tidebook.functions.numbers import clamp
from tidebook.operators.series import hour_start, extract_quotes
from tidebook.schemas import MARKET_KEY
from tidebook.scratch import Scratch

# Window lengths, in hours, for the trailing moving averages of log price.
LEVEL_HOURS = (1, 6, 24)
FEATURES = ["to_open", *(f"to_level_{hours}" for hours in LEVEL_HOURS)]
# Ridge penalty on standardised features.
L2_PENALTY = 0.02


def forecast_mid_prices(
    history_df: DataFrame, scratch: Scratch, max_log_change: float = 2.0
) -> DataFrame:
    """Train on all days except the last, and forecast each hourly close of the last day.

    Price jumps tend to mean-revert, so a single ridge regression across all markets predicts the
    next hour's log return from the close's distance to its hour's open and to its moving averages.
    Predicted log returns are clamped to plus or minus ``max_log_change``.
    """
    hourly_df = scratch.save(build_hourly_features(history_df))
    last_hour = hourly_df.agg(F.max("known_hour")).first()[0] or 0
    is_test = col("hour_start") >= last_hour // DAY * DAY
    examples_df = hourly_df.filter(col("actual_mid").isNotNull())
    log_return = _fit_log_return_model(examples_df.filter(~is_test))
    clamped_return = clamp(log_return, lit(-max_log_change), lit(max_log_change))
    return examples_df.filter(is_test).select(
        *MARKET_KEY,
        "hour_start",
        "previous_mid",
        "actual_mid",
        (col("previous_mid") * exp(clamped_return)).alias("predicted_mid"),
    )


def build_hourly_features(history_df: DataFrame) -> DataFrame:
    """Build features per market and ``known_hour`` with quotes, using data up to that hour's end.

    ``actual_mid`` is the target: the next hour's close, or null if that hour has no quotes.
    """
    known_hour = col("known_hour")
    log_close = log("close")
    market_window = Window.partitionBy(*MARKET_KEY).orderBy(known_hour)

    def moving_average(hours: int) -> Column:
        return avg("level").over(market_window.rangeBetween(-(hours - 1) * HOUR, 0))

    has_next_hour = lead(known_hour).over(market_window) == known_hour + HOUR
    return (
        extract_quotes(history_df)
        .groupBy(*MARKET_KEY, hour_start().alias("known_hour"))
        .agg(
            min_by("mid", "datetime").alias("open"),
            max_by("mid", "datetime").alias("close"),
            avg(log("mid")).alias("level"),
        )
        .select(
            *MARKET_KEY,
            known_hour,
            (known_hour + HOUR).alias("hour_start"),
            col("close").alias("previous_mid"),
            when(has_next_hour, lead("close").over(market_window)).alias("actual_mid"),
            (log("open") - log_close).alias("to_open"),
            *(
                (moving_average(hours) - log_close).alias(f"to_level_{hours}")
                for hours in LEVEL_HOURS
            ),
        )
    )


def _fit_log_return_model(train_df: DataFrame) -> Column:
    """Return the fitted log return as an expression over ``FEATURES``, or zero if labels are absent or constant."""
    labelled_df = train_df.withColumn(
        "label", log(col("actual_mid") / col("previous_mid"))
    )
    label_stddev = labelled_df.agg(stddev_pop("label")).first()[0]
    if not label_stddev:
        return lit(0.0)
    # Spark divides the penalty by the label's standard deviation, so multiply to cancel that out.
    regression = LinearRegression(
        fitIntercept=False, regParam=L2_PENALTY * label_stddev
    )
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        labelled_df
    )
    model = regression.fit(assembled_df)
    return sum(
        col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)
    )
