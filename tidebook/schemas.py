"""Explicit schemas for the input tables. The package never relies on schema inference."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
MONEY = DecimalType(15, 4)
STRING = StringType()
TIMESTAMP = TimestampType()


@dataclass(frozen=True)
class TableSchema:
    """A table's name, ordered column types and partition columns."""

    name: str
    types: dict[str, DataType]
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.types.items()]
        )


MARKET_TYPES = dict(type_id=INT, region_id=BIGINT, station_id=BIGINT)
STATISTIC_TYPES = dict(
    all_volume=BIGINT,
    buy_volume=BIGINT,
    sell_volume=BIGINT,
    max_buy=MONEY,
    min_sell=MONEY,
    buy_stddev=MONEY,
    sell_stddev=MONEY,
    all_avg=MONEY,
    buy_avg=MONEY,
    sell_avg=MONEY,
    all_count=BIGINT,
    buy_count=BIGINT,
    sell_count=BIGINT,
)

MARKET_KEY = list(MARKET_TYPES)
STATISTIC_COLUMNS = list(STATISTIC_TYPES)
MARKER_KEY = ["poll_id", "region_id"]
PAGE_KEY = [*MARKER_KEY, "href"]
HISTORY_KEY = [*MARKET_KEY, "datetime"]

REGION_CONFIG = TableSchema(
    "region_config",
    dict(entry_id=BIGINT, environment=STRING, region_label=STRING, region_text=STRING),
)

RAW_POLLS = TableSchema(
    "raw_polls",
    dict(poll_id=BIGINT, region_id=BIGINT, region_ord=INT, frame_time=DOUBLE),
)

RAW_ORDERS = TableSchema(
    "raw_orders",
    dict(
        poll_id=BIGINT,
        region_id=BIGINT,
        region_ord=INT,
        page_no=INT,
        item_pos=INT,
        id=BIGINT,
        type_id=INT,
        station_id=BIGINT,
        volume_entered=INT,
        volume=INT,
        min_volume=INT,
        buy=BOOLEAN,
        price=DOUBLE,
        issued=STRING,
        duration=INT,
        landed_at=TIMESTAMP,
    ),
)

FEED_POLLS = TableSchema("feed_polls", dict(RAW_POLLS.types, start_href=STRING))

FEED_PAGES = TableSchema(
    "feed_pages",
    dict(
        poll_id=BIGINT, region_id=BIGINT, href=STRING, body=STRING, landed_at=TIMESTAMP
    ),
)

ORDER_BOOK = TableSchema(
    "order_book",
    dict(
        type_id=INT,
        region_id=BIGINT,
        station_id=BIGINT,
        id=STRING,
        volume_entered=INT,
        volume=INT,
        min_volume=INT,
        buy=BOOLEAN,
        price=FLOAT,
        issued_date=STRING,
        duration=STRING,
    ),
)

MARKET_HISTORY = TableSchema(
    "market_history", dict(MARKET_TYPES, datetime=BIGINT, **STATISTIC_TYPES)
)

INPUT_TABLES = (
    REGION_CONFIG,
    FEED_POLLS,
    FEED_PAGES,
    RAW_POLLS,
    RAW_ORDERS,
    ORDER_BOOK,
    MARKET_HISTORY,
)
