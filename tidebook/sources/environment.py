"""Order book, history and poll log storage for one environment, such as production or dev."""

from __future__ import annotations

from dataclasses import replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidebook.functions.clock import HOUR, floor_to, utc_day
from tidebook.operators.keyset import KeySet
from tidebook.operators.skew import lookup_join, salt
from tidebook.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    MARKET_KEY,
    MARKET_HISTORY,
    ORDER_BOOK,
    STRING,
    TableSchema,
)
from tidebook.sources.poll_store import PollStore

DEFAULT_ENVIRONMENT = "production"

BOOK = TableSchema(ORDER_BOOK.name, dict(ORDER_BOOK.types, poll_id=BIGINT))
HISTORY = TableSchema(
    MARKET_HISTORY.name,
    dict(MARKET_HISTORY.types, poll_id=BIGINT, utc_day=DATE),
    partition_by=("utc_day",),
)
# Older history, downsampled to one frame per market per hour.
DOWNSAMPLED_HISTORY = replace(HISTORY, name="market_history_thinned")
METADATA_COLUMNS = ("poll_id", "utc_day")

# Maps each region to the part of BOOK that holds its current orders.
BOOK_REGIONS = TableSchema("book_regions", dict(region_id=BIGINT, book_part=STRING))

POLL_LOG = TableSchema(
    "poll_log",
    dict(
        poll_id=BIGINT,
        ok=BOOLEAN,
        reason=STRING,
        region_count=BIGINT,
        kept_count=BIGINT,
        duplicate_count=BIGINT,
    ),
)
REGION_LOG = TableSchema(
    "region_log",
    dict(
        poll_id=BIGINT,
        region_id=BIGINT,
        chain_status=STRING,
        fetched_count=BIGINT,
        kept_count=BIGINT,
        duplicate_count=BIGINT,
        replaced=BOOLEAN,
    ),
)


class Environment(PollStore):
    """One environment's tables under ``root``. Readers see changes only after :meth:`publish`."""

    def __init__(
        self, spark: SparkSession, root: str, name: str = DEFAULT_ENVIRONMENT
    ) -> None:
        super().__init__(spark, f"{root.rstrip('/')}/env-{quote(name, safe='')}")
        self.root = root
        self.name = name

    def reopened(self) -> Environment:
        """Return a new instance at the latest published snapshot, without unpublished changes."""
        return type(self)(self.spark, self.root, self.name)

    def book(self) -> DataFrame:
        """Return the open orders. ``poll_id`` is the source poll, or null for imported orders."""
        region_index = self.read(BOOK_REGIONS).withColumnRenamed("book_part", "part")
        stored_orders = self.read_parts(BOOK, self.parts(BOOK))
        orders = lookup_join(
            stored_orders, region_index, ["part", "region_id"], spread_by=["id"]
        )
        return orders.select(BOOK.columns)

    def history(self) -> DataFrame:
        """Return all frames, partitioned by ``utc_day``. ``poll_id`` is null for imported rows."""
        return self.read(HISTORY).union(self.read(DOWNSAMPLED_HISTORY))

    def reset(self) -> None:
        """Create the order book and history tables, or truncate them and all related logs."""
        self.clear()
        for table in (BOOK, HISTORY):
            self.keep_only(table, [])

    def load_book(self, orders: DataFrame) -> None:
        """Overwrite the order book with ``orders``. Passing in :meth:`book` compacts the table."""
        self.keep_only(BOOK_REGIONS, [])
        self.replace_regions(orders.select("region_id"), orders)

    def replace_regions(self, regions: DataFrame, orders: DataFrame) -> None:
        """Overwrite ``regions`` with ``orders``. A region with no new orders becomes empty.

        Only the new orders and the small region index are written. The orders of other regions are
        neither read nor rewritten.
        """
        part = self.append(
            BOOK, _add_null_poll_id(orders).sortWithinPartitions("region_id")
        )
        index_updates = regions.select(
            "region_id", lit(part).alias("book_part")
        ).distinct()
        self._index_regions(self._regions_except(regions).unionByName(index_updates))

    def delete_regions(self, regions: DataFrame) -> None:
        """Delete all orders in ``regions``, a DataFrame with a ``region_id`` column."""
        self._index_regions(self._regions_except(regions))

    def append_history(self, frames: DataFrame, table: TableSchema = HISTORY) -> str:
        """Append ``frames`` to the history without reading existing rows; return the new part."""
        frame_time = col("datetime")
        layout_cols = {
            "utc_day": utc_day(frame_time),
            "hour": floor_to(frame_time, HOUR),
            "salt": salt(MARKET_KEY),
        }
        # Rebalance so files are evenly sized and span few hours each, even when one hour is skewed.
        rebalanced = (
            _add_null_poll_id(frames)
            .withColumns(layout_cols)
            .hint("rebalance", "hour", "salt")
        )
        return self.append(table, rebalanced)

    def withdraw_frames(self, poll_keys: KeySet) -> None:
        """Soft-delete the given polls' frames from the history without rewriting data files."""
        for table in (HISTORY, DOWNSAMPLED_HISTORY):
            self.withdraw(table, poll_keys)

    def _regions_except(self, regions: DataFrame) -> DataFrame:
        excluded_regions = regions.select("region_id").distinct()
        return self.read(BOOK_REGIONS).join(excluded_regions, "region_id", "left_anti")

    def _index_regions(self, region_index: DataFrame) -> None:
        """Overwrite the region index and drop the order book parts it no longer references."""
        self.replace(BOOK_REGIONS, region_index)
        referenced_parts = (
            self.read(BOOK_REGIONS).select("book_part").distinct().collect()
        )
        self.keep_only(BOOK, [row.book_part for row in referenced_parts])


def _add_null_poll_id(df: DataFrame) -> DataFrame:
    if "poll_id" in df.columns:
        return df
    return df.withColumn("poll_id", lit(None).cast(BIGINT))
