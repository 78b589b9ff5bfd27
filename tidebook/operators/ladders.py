"""Order book analytics that depend on price ordering: depth, quantiles and matching.

Orders are first aggregated to one row per price level. Running sums are then partitioned by price
band, so even a skewed group that holds most of the book is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from tidebook.functions.numbers import any_of, ceil_percent_of
from tidebook.functions.prices import (
    best_price_sort_key,
    is_tradable,
    price_band,
    weighted_mean,
)
from tidebook.operators.skew import add_running_sums, salted_join
from tidebook.schemas import MARKET_KEY

MARKET_SIDE_KEY = [*MARKET_KEY, "buy"]
REGIONAL_SIDE_KEY = ["type_id", "region_id", "buy"]


def aggregate_price_levels(book: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate the tradable orders of each group to one row per price."""
    return (
        book.filter(is_tradable())
        .groupBy(*group_cols, "price")
        .agg(count("*").alias("order_count"), F.sum("volume").alias("volume"))
    )


def build_depth_ladder(book: DataFrame) -> DataFrame:
    """Rank each market side's price levels, best first, with cumulative volume and value."""
    price = col("price")
    levels = aggregate_price_levels(
        _drop_null_stations(book), MARKET_SIDE_KEY
    ).withColumns({"levels": lit(1), "value": col("volume") * price.cast("double")})
    ladder = add_running_sums(
        levels,
        MARKET_SIDE_KEY,
        order=best_price_sort_key(price),
        block=best_price_sort_key(price_band(price)),
        amounts=["levels", "volume", "value"],
    )
    level_no = col("cum_levels").cast("int").alias("level_no")
    return ladder.select(
        *MARKET_SIDE_KEY,
        level_no,
        "price",
        "order_count",
        "volume",
        "cum_volume",
        "cum_value",
    )


def compute_weighted_price_quantiles(
    book: DataFrame, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute volume-weighted price quantiles per item, region and side.

    Each quantile is the lowest price at or below which the given percentage of volume lies.
    """
    return _compute_weighted_quantiles(
        aggregate_price_levels(book, REGIONAL_SIDE_KEY),
        REGIONAL_SIDE_KEY,
        "volume",
        percents,
    )


def compute_fill_cost(book: DataFrame, percent: int = 5) -> DataFrame:
    """Compute fill prices for the best-priced ``percent`` of volume per item, region and side."""
    price, volume = col("price"), col("volume")
    target_quantity = ceil_percent_of(col("total_volume"), percent)
    ladder = add_running_sums(
        aggregate_price_levels(book, REGIONAL_SIDE_KEY),
        REGIONAL_SIDE_KEY,
        order=best_price_sort_key(price),
        block=best_price_sort_key(price_band(price)),
        amounts=["volume"],
        needed=col("before_volume") < target_quantity,
    )
    remaining_quantity = target_quantity - (col("cum_volume") - volume)
    return (
        ladder.withColumn("taken", least(volume, remaining_quantity))
        .filter(col("taken") > 0)
        .groupBy(*REGIONAL_SIDE_KEY)
        .agg(
            F.sum("taken").alias("quantity"),
            min_by(price, "cum_volume").alias("best_price"),
            max_by(price, "cum_volume").alias("worst_price"),
            count("*").alias("level_count"),
            weighted_mean(price, col("taken")).alias("avg_price"),
        )
    )


def find_crossed_markets(book: DataFrame) -> DataFrame:
    """Find markets whose best bid is at or above their best ask, with their clearing price.

    The clearing price is the lowest price that maximises tradable volume.
    """
    price = col("price")
    levels = (
        _drop_null_stations(book)
        .filter(is_tradable())
        .groupBy(*MARKET_KEY, "price")
        .agg(
            F.sum(when(col("buy"), col("volume")).otherwise(0)).alias("bid"),
            F.sum(when(~col("buy"), col("volume")).otherwise(0)).alias("ask"),
        )
    )
    supply_demand = add_running_sums(
        levels,
        MARKET_KEY,
        order=price,
        block=price_band(price),
        amounts=["bid", "ask"],
        needed=(col("through_ask") > 0) & (col("before_bid") < col("total_bid")),
    ).withColumns(
        {
            "demand": col("total_bid") - col("cum_bid") + col("bid"),
            "supply": col("cum_ask"),
        }
    )
    tradable_volume = least("demand", "supply")
    clearing = struct(
        price.alias("clearing_price"),
        col("demand").alias("demand_volume"),
        col("supply").alias("supply_volume"),
        tradable_volume.alias("tradable_volume"),
    )
    # Tradable volume is positive only from the best ask to the best bid, inclusive.
    return (
        supply_demand.filter(tradable_volume > 0)
        .groupBy(*MARKET_KEY)
        .agg(
            F.max(price).alias("max_buy"),
            F.min(price).alias("min_sell"),
            max_by(clearing, struct(tradable_volume, -price)).alias("clearing"),
        )
        .select(*MARKET_KEY, "max_buy", "min_sell", "clearing.*")
    )


def find_price_outliers(
    book: DataFrame, factor: int = 5, min_orders: int = 5
) -> DataFrame:
    """Find orders priced more than ``factor`` times above or below their item's median price."""
    medians = (
        _compute_weighted_quantiles(
            aggregate_price_levels(book, ["type_id"]), ["type_id"], "order_count", [50]
        )
        .filter(col("order_count") >= min_orders)
        .select("type_id", col("p50").alias("median_price"))
    )
    price = col("price").cast("double")
    median = col("median_price").cast("double")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        salted_join(book.filter(is_tradable()), medians, ["type_id"], spread_by=["id"])
        .select(
            "id",
            *MARKET_SIDE_KEY,
            "price",
            "median_price",
            direction.alias("direction"),
        )
        .filter(col("direction").isNotNull())
    )


def find_station_arbitrage(book: DataFrame) -> DataFrame:
    """Match each market's best bid with the cheapest other market that sells the item for less.

    The source is always one of the item's two cheapest markets, which avoids a pairwise join.
    """
    sort_key = best_price_sort_key(col("price"))
    best_levels = (
        aggregate_price_levels(_drop_null_stations(book), MARKET_SIDE_KEY)
        .groupBy(*MARKET_SIDE_KEY)
        .agg(
            min_by("price", sort_key).alias("price"),
            min_by("volume", sort_key).alias("volume"),
        )
    )
    offer = struct("price", "region_id", "station_id", "volume")
    ask_window = Window.partitionBy("type_id").orderBy(
        "price", "region_id", "station_id"
    )
    cheapest_offers = (
        best_levels.filter(~col("buy"))
        .withColumn("place", row_number().over(ask_window))
        .filter(col("place") <= 2)
        .groupBy("type_id")
        .agg(sort_array(collect_list(offer)).alias("offers"))
    )

    def is_other_market(candidate: Column) -> Column:
        return any_of(
            candidate[name] != col(name) for name in ("region_id", "station_id")
        )

    bid, ask = col("price"), col("source.price")
    quantity = least("volume", "source.volume")
    return (
        salted_join(
            best_levels.filter("buy"),
            cheapest_offers,
            ["type_id"],
            spread_by=MARKET_KEY,
        )
        .withColumn("source", get(F.filter("offers", is_other_market), 0))
        .filter(bid > ask)
        .select(
            *MARKET_KEY,
            col("source.region_id").alias("source_region_id"),
            col("source.station_id").alias("source_station_id"),
            bid.alias("bid"),
            ask.alias("ask"),
            quantity.alias("quantity"),
            (quantity * (bid.cast("double") - ask.cast("double"))).alias("profit"),
        )
    )


def _drop_null_stations(book: DataFrame) -> DataFrame:
    return book.filter(col("station_id").isNotNull())


def _compute_weighted_quantiles(
    levels: DataFrame,
    group_cols: Sequence[str],
    weight_col: str,
    percents: Sequence[int],
) -> DataFrame:
    """Compute each group's total weight and exact price quantiles (``p05``, ``p50``, etc.)."""
    price = col("price")
    total_weight = col(f"total_{weight_col}")
    thresholds = {
        f"p{percent:02d}": ceil_percent_of(total_weight, percent)
        for percent in percents
    }
    contains_quantile = any_of(
        (col(f"before_{weight_col}") < threshold)
        & (col(f"through_{weight_col}") >= threshold)
        for threshold in thresholds.values()
    )
    ladder = add_running_sums(
        levels, group_cols, price, price_band(price), [weight_col], contains_quantile
    )
    return ladder.groupBy(*group_cols).agg(
        F.max(f"total_{weight_col}").alias(weight_col),
        *(
            F.min(when(col(f"cum_{weight_col}") >= threshold, price)).alias(name)
            for name, threshold in thresholds.items()
        ),
    )
