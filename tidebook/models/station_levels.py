"""Estimate each station's relative price level, controlling for the mix of items it sells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, exp, lit, log

from tidebook.functions.prices import is_tradable
from tidebook.schemas import MARKET_KEY
from tidebook.scratch import Scratch

MAX_BROADCAST_EFFECTS = 500_000

_ITEM_KEY = ["type_id"]
_STATION_KEY = ["region_id", "station_id"]


def fit_station_price_levels(
    book_df: DataFrame,
    scratch: Scratch,
    sweeps: int = 10,
    max_broadcast: int = MAX_BROADCAST_EFFECTS,
) -> DataFrame:
    """Fit ``log(best ask) = item effect + station effect`` and return ``exp(station effect)``.

    Each sweep sets the item effects and then the station effects to their mean residuals. The item
    effects are broadcast if there are at most ``max_broadcast`` items. All other effects are
    materialized, which truncates the lineage and lets Spark use their size to choose between a
    broadcast join and a shuffle join that splits skewed keys.
    """
    if sweeps < 1:
        raise ValueError("sweeps must be at least 1.")
    observations_df = scratch.save(
        book_df.filter(is_tradable() & ~col("buy") & col("station_id").isNotNull())
        .groupBy(*MARKET_KEY)
        .agg(log(F.min("price").cast("double")).alias("log_price"))
    )
    can_broadcast_items = (
        observations_df.select(_ITEM_KEY).distinct().count() <= max_broadcast
    )

    def fit_effects(df: DataFrame, group_key: list[str]) -> DataFrame:
        mean_residual = avg(col("log_price") - col("effect"))
        return df.groupBy(*group_key).agg(
            count("*").alias("seen"), mean_residual.alias("effect")
        )

    with_station_effects_df = observations_df.withColumn("effect", lit(0.0))
    for _ in range(sweeps):
        item_effects_df = fit_effects(with_station_effects_df, _ITEM_KEY)
        with_item_effects_df = observations_df.join(
            (
                broadcast(item_effects_df)
                if can_broadcast_items
                else scratch.save(item_effects_df)
            ),
            _ITEM_KEY,
        )
        station_effects_df = scratch.save(
            fit_effects(with_item_effects_df, _STATION_KEY)
        )
        with_station_effects_df = observations_df.join(station_effects_df, _STATION_KEY)
    return station_effects_df.select(
        *_STATION_KEY,
        col("seen").alias("type_count"),
        exp("effect").alias("price_level"),
    )
