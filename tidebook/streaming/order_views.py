"""Streaming views over order rows, pages and markers. All tolerate out-of-order input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    shiftright,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from tidebook.operators.ingest import ROW_KEY, first_occurrences
from tidebook.schemas import MARKER_KEY, PAGE_KEY
from tidebook.streaming.views import KeyedAggregateView, PeriodRecomputeView


def kept_orders(orders_df: DataFrame) -> PeriodRecomputeView:
    """Total the orders, buy orders and volume per poll and region, after deduplication.

    Each poll is one period. The first occurrence of each id is stored, and is replaced if a
    late-arriving row sorts before it.
    """
    projected_df = orders_df.select("id", *ROW_KEY, "region_id", "buy", "volume")

    def aggregate_totals(deduplicated_df: DataFrame) -> DataFrame:
        return deduplicated_df.groupBy("period", *MARKER_KEY).agg(
            count("*").alias("order_count"),
            count_if("buy").alias("buy_count"),
            coalesce(F.sum("volume"), lit(0)).alias("volume"),
        )

    updates_df = projected_df.withColumn("period", col("poll_id"))
    return PeriodRecomputeView(
        "kept_orders", updates_df, first_occurrences, aggregate_totals
    )


def order_records(orders_df: DataFrame) -> KeyedAggregateView:
    """Track each order's first and last poll, its values in those polls, and its poll count.

    Polls are recorded in a bitmask, with one state row per order and block of 64 poll ids. This
    counts each poll once despite duplicate rows, and keeps state rows at a fixed size.
    """
    key_cols = ["id", "poll_block"]
    value_cols = ["region_id", "price", "volume"]
    newest_first = bitwise_not("poll_id").alias("newest_first")
    blocks_df = (
        orders_df.filter(col("id").isNotNull())
        .groupBy("id", shiftright("poll_id", 6).alias("poll_block"))
        .agg(
            bit_or(expr("shiftleft(1L, int(poll_id & 63))")).alias("polls"),
            F.min(struct(*ROW_KEY, *value_cols)).alias("first"),
            F.min(struct(newest_first, *ROW_KEY, *value_cols)).alias("last"),
        )
    )

    def merge_blocks(stored_df: DataFrame) -> DataFrame:
        first, last = F.min("first"), F.min("last")
        return stored_df.groupBy("id").agg(
            last["region_id"].alias("region_id"),
            first["poll_id"].alias("first_poll"),
            last["poll_id"].alias("last_poll"),
            F.sum(bit_count("polls")).alias("poll_count"),
            first["price"].alias("first_price"),
            last["price"].alias("last_price"),
            first["volume"].alias("first_volume"),
            last["volume"].alias("last_volume"),
        )

    return KeyedAggregateView("order_records", key_cols, blocks_df, merge_blocks)


def late_pages(markers_df: DataFrame, pages_df: DataFrame) -> KeyedAggregateView:
    """Report, per poll and region, whether a marker exists and how many pages arrived late.

    A page is late if it arrives after the frame time. Either stream may lag by any amount. A
    stream-stream join would put all of a region's pages in one task, so the streams are unioned
    into a single aggregation instead, with one row per page and per marker.
    """
    arrivals_df = pages_df.select(*PAGE_KEY, unix_seconds("landed_at").alias("second"))
    deadlines_df = markers_df.select(*MARKER_KEY, floor("frame_time").alias("second"))
    events_df = (
        arrivals_df.unionByName(deadlines_df, allowMissingColumns=True)
        .groupBy(*PAGE_KEY)
        .agg(F.max("second").alias("second"))
    )

    def aggregate_delays(stored_df: DataFrame) -> DataFrame:
        is_marker = col("href").isNull()
        delay = col("second") - col("due")
        due_df = stored_df.filter(is_marker).select(
            *MARKER_KEY, col("second").alias("due")
        )
        page_counts_df = (
            stored_df.filter(~is_marker).groupBy(*MARKER_KEY, "second").count()
        )
        return (
            page_counts_df.join(due_df, MARKER_KEY, "full")
            .groupBy(*MARKER_KEY)
            .agg(
                F.max("due").isNotNull().alias("has_marker"),
                zeroifnull(F.sum("count")).alias("page_count"),
                F.sum(when(delay > 0, col("count")).otherwise(0)).alias("late_count"),
                F.max(delay).alias("max_delay"),
            )
        )

    return KeyedAggregateView("late_pages", PAGE_KEY, events_df, aggregate_delays)
