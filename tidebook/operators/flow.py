"""Track order changes across consecutive snapshots of a region.

A *snapshot* is the deduplicated, possibly empty, set of orders for one marker. Every window here is
partitioned by order, market side or region, so each partition holds at most one row per poll.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    sequence,
    stack,
    when,
)

from tidebook.functions.clock import round_to_second
from tidebook.functions.numbers import is_distinct_from
from tidebook.functions.prices import best_price_sort_key, is_buy, is_tradable
from tidebook.operators.ingest import first_occurrences
from tidebook.operators.ladders import MARKET_SIDE_KEY
from tidebook.operators.skew import first_rows, lookup_join
from tidebook.operators.upkeep import assign_run_id
from tidebook.schemas import MARKER_KEY


def snapshots(markers: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the orders of every snapshot, with the snapshot's sequence number in its region.

    Adds a one-based ``snapshot_no``, ``taken_at`` in whole seconds, and the ``next_poll`` and
    ``next_taken_at`` of the region's next snapshot, which are null for the latest one.
    """
    region_window = Window.partitionBy("region_id").orderBy("poll_id")
    taken_at = round_to_second(col("frame_time"))
    snapshot_metadata = markers.select(
        *MARKER_KEY,
        row_number().over(region_window).alias("snapshot_no"),
        taken_at.alias("taken_at"),
        lead("poll_id").over(region_window).alias("next_poll"),
        lead(taken_at).over(region_window).alias("next_taken_at"),
    )
    orders = first_occurrences(rows).withColumn("buy", is_buy())
    return lookup_join(orders, snapshot_metadata, MARKER_KEY, spread_by=["id"])


def order_history_window() -> WindowSpec:
    """Return a window partitioned by order and region, sorted oldest snapshot first."""
    return Window.partitionBy("id", "region_id").orderBy("snapshot_no")


def lag_snapshot(value: Column | str, window: WindowSpec) -> Column:
    """Return ``value`` from the previous snapshot, or null if the partition has no row in it."""
    is_consecutive = lag("snapshot_no").over(window) == col("snapshot_no") - 1
    return when(is_consecutive, lag(value).over(window))


def lead_snapshot(value: Column | str, window: WindowSpec) -> Column:
    """Return ``value`` from the next snapshot, or null if the partition has no row in it."""
    is_consecutive = lead("snapshot_no").over(window) == col("snapshot_no") + 1
    return when(is_consecutive, lead(value).over(window))


def order_changes(markers: DataFrame, rows: DataFrame) -> DataFrame:
    """Return orders 'opened', 'closed', 'repriced' or 'resized' between a region's snapshots."""
    price = col("price")
    volume = col("volume")
    null = lit(None)
    with_adjacent_state = snapshots(markers, rows).withColumns(
        {
            "was_open": lag_snapshot("id", order_history_window()).isNotNull(),
            "stays_open": lead_snapshot("id", order_history_window()).isNotNull(),
            "was_price": lag_snapshot(price, order_history_window()),
            "was_volume": lag_snapshot(volume, order_history_window()),
        }
    )
    upsert_kind = (
        when(col("snapshot_no") == 1, null)
        .when(~col("was_open"), "opened")
        .when(is_distinct_from(price, col("was_price")), "repriced")
        .when(is_distinct_from(volume, col("was_volume")), "resized")
    )
    close_kind = when(col("next_poll").isNotNull() & ~col("stays_open"), "closed")
    # Each row yields up to two events: a change in its own snapshot and a close in the next.
    events = stack(
        lit(2),
        *("poll_id", upsert_kind, "was_price", price, "was_volume", volume),
        *("next_poll", close_kind, price, null, volume, null),
    )
    change_cols = ["change_kind", "old_price", "new_price", "old_volume", "new_volume"]
    return (
        with_adjacent_state.select(
            "region_id", "id", events.alias("poll_id", *change_cols)
        )
        .filter(col("change_kind").isNotNull())
        .select(*MARKER_KEY, "id", *change_cols)
    )


def order_versions(markers: DataFrame, rows: DataFrame) -> DataFrame:
    """Build SCD Type 2 order history: one row per run of snapshots with the same price and volume.

    A version is valid from ``from_poll`` (inclusive) to ``to_poll`` (exclusive, null if current).
    """
    return (
        _add_run_ids(snapshots(markers, rows), unchanged=["price", "volume"])
        .groupBy("region_id", "id", "run")
        .agg(
            F.min("poll_id").alias("from_poll"),
            max_by("next_poll", "poll_id").alias("to_poll"),
            min_by("taken_at", "poll_id").alias("valid_from"),
            max_by("next_taken_at", "poll_id").alias("valid_to"),
            count("*").alias("snapshot_count"),
            any_value("price").alias("price"),
            any_value("volume").alias("volume"),
        )
        .drop("run")
    )


def get_orders_as_of(versions: DataFrame, poll_id: int | None = None) -> DataFrame:
    """Rebuild the open orders as of ``poll_id`` (default: latest) from :func:`order_versions`.

    ``valid_from`` is the time the order's price and volume took effect.
    """
    is_active = col("to_poll").isNull()
    if poll_id is not None:
        is_active = (col("from_poll") <= poll_id) & (
            is_active | (col("to_poll") > poll_id)
        )
    return versions.filter(is_active).select(
        "region_id", "id", "price", "volume", "valid_from"
    )


def infer_trades(markers: DataFrame, rows: DataFrame) -> DataFrame:
    """Infer traded volume and turnover per market side from decreases in order volume.

    An order that disappears may have been cancelled, so it does not count as a trade.
    """
    volume_decrease = col("volume").cast("bigint") - lead_snapshot(
        "volume", order_history_window()
    )
    return (
        snapshots(markers, rows)
        .withColumn("fall", volume_decrease)
        .filter(
            (col("fall") > 0) & col("price").isNotNull() & col("type_id").isNotNull()
        )
        .groupBy(*MARKET_SIDE_KEY)
        .agg(
            count("*").alias("trade_count"),
            F.sum("fall").alias("quantity"),
            F.sum(col("fall") * col("price")).alias("turnover"),
        )
        .withColumn("avg_price", col("turnover") / col("quantity"))
    )


def count_best_price_changes(markers: DataFrame, rows: DataFrame) -> DataFrame:
    """Count changes of the best-priced order per market side, and how many improved the price."""
    tradable_orders = (
        snapshots(markers, rows)
        .filter(
            is_tradable() & col("type_id").isNotNull() & col("station_id").isNotNull()
        )
        .select(
            *MARKET_SIDE_KEY,
            "snapshot_no",
            "id",
            best_price_sort_key(col("price")).alias("rank"),
        )
    )
    side_window = Window.partitionBy(*MARKET_SIDE_KEY).orderBy("snapshot_no")
    return (
        first_rows(tradable_orders, [*MARKET_SIDE_KEY, "snapshot_no"], "rank", "id")
        .withColumns(
            {
                "changed": col("id") != lag_snapshot("id", side_window),
                "improved": col("rank") < lag_snapshot("rank", side_window),
            }
        )
        .groupBy(*MARKET_SIDE_KEY)
        .agg(
            count("*").alias("snapshot_count"),
            count_distinct("id").alias("leader_count"),
            count_if("changed").alias("lead_changes"),
            count_if(col("changed") & col("improved")).alias("undercuts"),
        )
    )


def estimate_order_survival(markers: DataFrame, rows: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of new orders per region and side.

    ``survival`` is the share of orders open for more than ``age`` snapshots. Orders already open in
    the first snapshot have an unknown age and are excluded. Those still open in the last are
    right-censored: they count as at risk but not as ended.
    """
    age = col("age")
    group_cols = ["region_id", "buy"]
    lifetimes = (
        _add_run_ids(snapshots(markers, rows))
        .groupBy("region_id", "id", "run")
        .agg(
            F.min("snapshot_no").alias("began"),
            min_by("buy", "poll_id").alias("buy"),
            count("*").cast("int").alias("length"),
            bool_and(col("next_poll").isNotNull()).alias("ended"),
        )
        .filter(col("began") > 1)
    )
    counts_by_length = lifetimes.groupBy(*group_cols, "length").agg(
        count("*").alias("spells"), count_if("ended").alias("ended")
    )
    length_desc_window = Window.partitionBy(*group_cols).orderBy(desc("length"))
    age_window = Window.partitionBy(*group_cols).orderBy(age)
    hazard = col("ended_count") / col("at_risk")
    return (
        counts_by_length.withColumns(
            {
                "at_risk": F.sum("spells").over(length_desc_window),
                "shorter": lead("length", default=0).over(length_desc_window),
            }
        )
        .withColumn("age", explode(sequence(col("shorter") + 1, "length")))
        .withColumn(
            "ended_count", when(age == col("length"), col("ended")).otherwise(0)
        )
        .select(
            *group_cols,
            age,
            "at_risk",
            "ended_count",
            product(1 - hazard).over(age_window).alias("survival"),
        )
    )


def _add_run_ids(orders: DataFrame, unchanged: Sequence[str] = ()) -> DataFrame:
    """Assign ids to each order's runs of consecutive snapshots with equal ``unchanged`` columns."""
    continues_run = lag_snapshot("id", order_history_window()).isNotNull()
    for name in unchanged:
        continues_run &= col(name).eqNullSafe(lag(name).over(order_history_window()))
    flagged = orders.withColumn("continues", continues_run)
    return flagged.withColumn(
        "run", assign_run_id(col("continues"), order_history_window())
    )
