"""Summary aggregations and change sets for the order book."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    desc,
    grouping,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from tidebook.functions.clock import DAY
from tidebook.functions.numbers import is_distinct_from
from tidebook.functions.prices import (
    best_price_sort_key,
    has_valid_quote,
    is_tradable,
    mid_price,
    weighted_mean,
)
from tidebook.functions.text import parse_duration_days, parse_issue_time
from tidebook.operators.dispersion import WeightedStddevAggregator
from tidebook.schemas import MARKET_KEY, MONEY, ORDER_BOOK
from tidebook.scratch import Scratch

# Expiry bucket name -> inclusive upper bound, in days from now.
EXPIRY_HORIZONS = {"expired": 0, "day": 1, "week": 7, "month": 30}


def side_stats(book: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute volume, best price, weighted mean and standard deviation per market side.

    Unlike a history frame, the result includes one-sided markets and orders without a station.
    """
    price, volume = col("price"), col("volume")
    stddev_aggregator = WeightedStddevAggregator(
        [*MARKET_KEY, "buy"], {"price_stddev": volume}
    )
    stats = book.groupBy(*stddev_aggregator.keys).agg(
        count("*").alias("order_count"),
        F.sum(volume).alias("volume"),
        best_price_sort_key(F.min(best_price_sort_key(price))).alias("best_price"),
        weighted_mean(price, volume).alias("avg_price"),
        *stddev_aggregator.first_pass(),
    )
    rounded_cols = {
        name: F.round(name, MONEY.scale) for name in ("avg_price", "price_stddev")
    }
    return stddev_aggregator.settle(stats, book, scratch).withColumns(rounded_cols)


def build_market_report(book: DataFrame, history: DataFrame) -> DataFrame:
    """Join each market's order count and best prices with its history coverage and OHLC mids."""
    buy = col("buy")
    timestamp = col("datetime")
    mid = when(has_valid_quote(), mid_price())
    book_stats = book.groupBy(*MARKET_KEY).agg(
        count("*").alias("order_count"),
        F.max(when(buy, col("price"))).alias("best_bid"),
        F.min(when(~buy, col("price"))).alias("best_ask"),
    )
    quoted_at = when(col("low").isNotNull(), timestamp)
    history_stats = (
        history.groupBy(*MARKET_KEY, timestamp)
        .agg(F.min(mid).alias("low"), F.max(mid).alias("high"))
        .groupBy(*MARKET_KEY)
        .agg(
            count("*").alias("frame_count"),
            F.max(timestamp).alias("last_datetime"),
            min_by("low", quoted_at).alias("open_mid"),
            F.max("high").alias("high_mid"),
            F.min("low").alias("low_mid"),
            max_by("low", quoted_at).alias("close_mid"),
        )
    )
    report = book_stats.join(history_stats, MARKET_KEY, "full").filter(
        col("station_id").isNotNull()
    )
    return report.fillna(0, ["order_count", "frame_count"])


def compute_market_coverage(book: DataFrame) -> DataFrame:
    """Count markets and orders by region and kind. Only 'two_sided' markets appear in history."""
    kind = (
        when(col("station_id").isNull(), "no_station")
        .when(bool_and("buy"), "buy_only")
        .when(bool_or("buy"), "two_sided")
        .otherwise("sell_only")
    )
    markets = book.groupBy(*MARKET_KEY).agg(
        kind.alias("kind"),
        count("*").alias("order_count"),
        F.sum("volume").alias("volume"),
    )
    totals_by_kind = markets.groupBy("region_id", "kind").agg(
        count("*").alias("market_count"),
        F.sum("order_count").alias("order_count"),
        F.sum("volume").alias("volume"),
    )
    region_order_count = F.sum("order_count").over(Window.partitionBy("region_id"))
    return totals_by_kind.withColumn(
        "order_share", col("order_count") / region_order_count
    )


def compute_market_rollup(book: DataFrame) -> DataFrame:
    """Roll up each item's volumes, best prices, spread and weighted mean at three grains.

    The grains are station, region and overall. Orders are pre-aggregated to one row per market so
    the grouping sets do not expand every order into three rows.
    """
    buy = col("buy")
    price = col("price")
    volume = col("volume")
    markets = book.groupBy(*MARKET_KEY).agg(
        count("*").alias("orders"),
        F.sum(when(buy, volume).otherwise(0)).alias("bought"),
        F.sum(when(~buy, volume).otherwise(0)).alias("sold"),
        F.max(when(buy, price)).alias("bid"),
        F.min(when(~buy, price)).alias("ask"),
        F.sum(volume * price.cast("double")).alias("value"),
    )
    grain = (
        when(grouping("region_id") == 1, "type")
        .when(grouping("station_id") == 1, "region")
        .otherwise("station")
    )
    metrics = {
        "order_count": F.sum("orders"),
        "buy_volume": F.sum("bought"),
        "sell_volume": F.sum("sold"),
        "max_buy": F.max("bid"),
        "min_sell": F.min("ask"),
        "spread": F.min("ask").cast("double") - F.max("bid").cast("double"),
        "avg_price": try_divide(F.sum("value"), F.sum("bought") + F.sum("sold")),
    }
    return (
        markets.groupingSets(
            [MARKET_KEY, ["type_id", "region_id"], ["type_id"]], *MARKET_KEY
        )
        .agg(
            grain.alias("grain"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("grain", *MARKET_KEY, *metrics)
    )


def get_top_markets(book: DataFrame, per_region: int = 10) -> DataFrame:
    """Return each region's top markets by open order value, with their share of its total."""
    markets = (
        book.filter(is_tradable() & col("station_id").isNotNull())
        .groupBy(*MARKET_KEY)
        .agg(
            count("*").alias("order_count"),
            F.sum(col("volume") * col("price").cast("double")).alias("open_value"),
        )
    )
    # Aggregate the totals separately. A second window function would prevent Spark from
    # applying the per-region top-N limit before the shuffle.
    region_totals = markets.groupBy("region_id").agg(
        F.sum("open_value").alias("region_value")
    )
    rank_window = Window.partitionBy("region_id").orderBy(
        desc("open_value"), *MARKET_KEY
    )
    return (
        markets.withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= per_region)
        .join(region_totals, "region_id")
        .select(
            "region_id",
            "rank_no",
            "type_id",
            "station_id",
            "order_count",
            "open_value",
            (col("open_value") / col("region_value")).alias("value_share"),
        )
    )


def summarize_order_expiry(book: DataFrame, now: int) -> DataFrame:
    """Aggregate orders by region, side and expiry bucket relative to ``now`` (epoch seconds)."""
    expiry = col("expiry")
    bucket = when(expiry.isNull(), "unreadable")
    for name, days in EXPIRY_HORIZONS.items():
        bucket = bucket.when(expiry <= now + days * DAY, name)
    duration_seconds = parse_duration_days(col("duration")) * DAY
    return (
        book.withColumn(
            "expiry", parse_issue_time(col("issued_date")) + duration_seconds
        )
        .groupBy("region_id", "buy", bucket.otherwise("later").alias("bucket"))
        .agg(
            count("*").alias("order_count"),
            F.sum("volume").alias("volume"),
            F.min(expiry).alias("first_expiry"),
        )
    )


def book_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff ``old`` against ``new`` by region and id, returning inserts, updates and deletes.

    The ``old`` and ``new`` structs hold the non-key columns; the missing side is null.
    """
    key_cols = ["region_id", "id"]
    values = struct(*(name for name in ORDER_BOOK.columns if name not in key_cols))
    action = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    return (
        old.select(*key_cols, values.alias("old"))
        .join(new.select(*key_cols, values.alias("new")), key_cols, "full")
        .filter(is_distinct_from(col("old"), col("new")))
        .withColumn("action", action)
    )


def apply_changes(book: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from :func:`book_changes` to ``book``."""
    unchanged = book.join(changes, ["region_id", "id"], "left_anti")
    upserts = changes.filter(col("action") != "delete").select(
        "region_id", "id", "new.*"
    )
    return unchanged.select(ORDER_BOOK.columns).unionByName(upserts)
