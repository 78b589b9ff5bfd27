"""Factories for small input tables. Tests set only the relevant fields; the rest use defaults."""

import json
import os
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tidebook.schemas import INPUT_TABLES, MARKET_HISTORY, MONEY

MIDNIGHT = 1_709_596_800
ISSUED = "2024-03-05T00:00:00"


def to_utc_datetime(seconds):
    return datetime.fromtimestamp(seconds, timezone.utc)


def order(id, **overrides):
    """Build an ``order_book`` row."""
    defaults = dict(
        type_id=34, region_id=1, station_id=10, buy=True, price=10.0, volume=1
    )
    extra_defaults = dict(
        volume_entered=5, min_volume=1, issued_date=ISSUED, duration="90"
    )
    return {**defaults, **extra_defaults, "id": str(id), **overrides}


def make_raw_order(poll_id, id, item_pos, region_id=1, **overrides):
    """Build a ``raw_orders`` row, with ``region_ord`` defaulting to the region id."""
    page_fields = dict(
        poll_id=poll_id, region_id=region_id, region_ord=region_id, page_no=0
    )
    item_fields = dict(
        id=id,
        item_pos=item_pos,
        issued=ISSUED,
        duration=90,
        landed_at=to_utc_datetime(MIDNIGHT),
    )
    return {**order(id), **page_fields, **item_fields, **overrides}


def make_history_row(datetime, bid=10, ask=12, **overrides):
    """Build a ``market_history`` row."""
    key = dict(type_id=34, region_id=1, station_id=10, datetime=datetime)
    totals = dict(
        all_volume=3,
        buy_volume=1,
        sell_volume=2,
        all_count=2,
        buy_count=1,
        sell_count=1,
    )
    price_stats = dict(
        buy_stddev=0, sell_stddev=0, all_avg=bid, buy_avg=bid, sell_avg=ask
    )
    row = {**key, **totals, **price_stats, "max_buy": bid, "min_sell": ask, **overrides}
    price_columns = (
        name for name, data_type in MARKET_HISTORY.types.items() if data_type == MONEY
    )
    return row | {
        name: Decimal(str(row[name])) for name in price_columns if row[name] is not None
    }


def marker(poll_id, region_id, **overrides):
    """Build a ``feed_polls`` or ``raw_polls`` row."""
    defaults = dict(
        region_ord=region_id, frame_time=MIDNIGHT + 300.0 * poll_id, start_href="p0"
    )
    return {**defaults, "poll_id": poll_id, "region_id": region_id, **overrides}


def item(id, without=None, **overrides):
    """Build an order in the feed's JSON format, omitting the field named by ``without``."""
    defaults = dict(
        id=id, type=34, stationID=10, volumeEntered=5, volume=1, minVolume=1, buy=True
    )
    fields = {**defaults, "price": 10.0, "issued": ISSUED, "duration": 90, **overrides}
    return {name: value for name, value in fields.items() if name != without}


def page(poll_id, region_id, href, body, landed_at=MIDNIGHT):
    """Build a ``feed_pages`` row, serializing ``body`` as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    key = dict(poll_id=poll_id, region_id=region_id, href=href)
    return dict(key, body=text, landed_at=to_utc_datetime(landed_at))


def make_page_chain(poll_id, region_id, *item_lists):
    """Build a complete chain of linked pages (p0, p1, ...), one per list of items."""
    bodies = [
        {"items": items, "next": {"href": f"p{n + 1}"}}
        for n, items in enumerate(item_lists)
    ]
    del bodies[-1]["next"]
    return [page(poll_id, region_id, f"p{n}", body) for n, body in enumerate(bodies)]


def make_feed(polls):
    """Build poll markers and pages from ``{poll_id: {region_id: items}}``, one page per region."""
    regions = [
        (poll, region, items) for poll in polls for region, items in polls[poll].items()
    ]
    return dict(
        feed_polls=[marker(poll, region) for poll, region, _ in regions],
        feed_pages=[row for region in regions for row in make_page_chain(*region)],
    )


def arrow(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def frame(spark, table, rows):
    return spark.createDataFrame(arrow(table, rows), table.schema)


def append_table_file(data_dir, table, rows):
    """Append a Parquet file to a table's directory, with a later mtime than the existing files."""
    table_dir = Path(data_dir, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"{file_index}.parquet"
    pq.write_table(arrow(table, rows), path)
    os.utime(path, (MIDNIGHT + file_index, MIDNIGHT + file_index))


def write_tables(data_dir, **rows):
    """Write all input tables, empty where no rows are given, and return the data directory."""
    for table in INPUT_TABLES:
        append_table_file(data_dir, table, rows.get(table.name, []))
    return str(data_dir)
