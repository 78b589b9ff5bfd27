"""Order flow reports derived from changes between polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tidebook.functions.clock import HOUR
from tidebook.operators import flow
from tidebook.operators.ingest import get_book_as_of
from tidebook.plans.common import resolve_output_dir
from tidebook.schemas import BIGINT, DOUBLE, INT, ORDER_BOOK, TableSchema
from tidebook.scratch import Scratch
from tidebook.sources.folder import read_raw_polls, read_table
from tidebook.sources.store import publish_table

ORDER_VERSIONS = TableSchema(
    "order_versions",
    dict(
        region_id=BIGINT,
        id=BIGINT,
        from_poll=BIGINT,
        to_poll=BIGINT,
        valid_from=BIGINT,
        valid_to=BIGINT,
        snapshot_count=BIGINT,
        price=DOUBLE,
        volume=INT,
    ),
)


def order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive snapshots into a changelog of opened, closed, repriced and resized orders."""
    return flow.order_changes(*read_raw_polls(spark, data_dir))


def order_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each order version with its validity range in polls and time (SCD Type 2)."""
    versions = flow.order_versions(*read_raw_polls(spark, data_dir))
    return publish_table(resolve_output_dir(spark, output), ORDER_VERSIONS, versions)


def book_at_poll(
    spark: SparkSession,
    data_dir: str,
    poll_id: int | None = None,
    seconds_back: int = HOUR,
) -> DataFrame:
    """Return the full order book as of the given poll.

    ``poll_id`` defaults to the last poll at least ``seconds_back`` seconds older than the latest
    one, falling back to the first poll if none is old enough.
    """
    markers, raw_orders = read_raw_polls(spark, data_dir)
    if poll_id is None:
        latest_time = markers.agg(F.max("frame_time")).first()[0] or 0
        eligible_poll_id = when(
            col("frame_time") <= latest_time - seconds_back, col("poll_id")
        )
        poll_id = (
            markers.agg(coalesce(F.max(eligible_poll_id), F.min("poll_id"))).first()[0]
            or 0
        )
    book = read_table(spark, data_dir, ORDER_BOOK)
    return get_book_as_of(book, markers, raw_orders, poll_id, Scratch(spark))


def inferred_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer traded volume and turnover per market side, since the feed does not report them."""
    return flow.infer_trades(*read_raw_polls(spark, data_dir))


def best_price_contests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the best-priced order changes on each market side."""
    return flow.count_best_price_changes(*read_raw_polls(spark, data_dir))


def order_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of new orders per region and side."""
    return flow.estimate_order_survival(*read_raw_polls(spark, data_dir))
