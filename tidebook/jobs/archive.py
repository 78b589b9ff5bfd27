"""Jobs that archive each poll's deduplicated orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tidebook.jobs.intake import IngestionState
from tidebook.operators.skew import lookup_join
from tidebook.schemas import BIGINT, MARKER_KEY, ORDER_BOOK, STRING, TableSchema
from tidebook.scratch import Scratch
from tidebook.sources.poll_store import PollStore
from tidebook.sources.store import TableStore

ARCHIVE = TableSchema("order_archive", dict(poll_id=BIGINT, **ORDER_BOOK.types))
SNAPSHOTS = TableSchema("snapshots", ARCHIVE.types)

# Manifest of the polls and regions visible to readers, with the SNAPSHOTS part that stores each.
PUBLISHED_SNAPSHOTS = TableSchema(
    "published_snapshots", dict(poll_id=BIGINT, region_id=BIGINT, rows_part=STRING)
)


def archive_clean_polls(
    store: PollStore, raw_orders: DataFrame, rows_per_file: int | None = None
) -> None:
    """Merge a batch into ``ARCHIVE``, which stores the deduplicated rows of all valid polls.

    A poll changed by late-arriving rows is rewritten, or removed if they invalidate it. Each file
    contains at most ``rows_per_file`` rows; 0 or ``None`` disables the limit.
    """
    with Scratch(store.spark) as scratch:
        if changed := IngestionState(store, "archive", rows_per_file).take(
            raw_orders, scratch=scratch
        ):
            store.withdraw(ARCHIVE, changed.polls)
            store.append(
                ARCHIVE, changed.unclean.exclude(changed.orders), rows_per_file
            )
            store.publish()


def publish_snapshots(
    store: TableStore, markers: DataFrame, raw_orders: DataFrame
) -> None:
    """Write the deduplicated rows of the polls changed by a batch and publish the complete polls.

    A poll is complete if it is valid and has markers. Rows of other polls stay on disk for
    inspection. Late-arriving rows atomically replace a published poll, or unpublish it if they
    invalidate it.
    """
    with Scratch(store.spark) as scratch:
        if changed := IngestionState(store, "snapshot").take(
            raw_orders, markers, scratch=scratch
        ):
            part = store.append(SNAPSHOTS, changed.orders)
            manifest_entries = changed.unclean.exclude(changed.markers).select(
                *MARKER_KEY, lit(part)
            )
            store.replace(
                PUBLISHED_SNAPSHOTS,
                changed.polls.exclude(store.read(PUBLISHED_SNAPSHOTS)).union(
                    manifest_entries
                ),
            )
            store.publish()


def read_published_snapshots(store: TableStore) -> DataFrame:
    """Read the orders of published polls, restricted to the regions listed by each poll."""
    snapshots = store.read_parts(SNAPSHOTS, store.parts(SNAPSHOTS))
    manifest = store.read(PUBLISHED_SNAPSHOTS).withColumnRenamed("rows_part", "part")
    published_orders = lookup_join(
        snapshots, manifest, ["part", *MARKER_KEY], spread_by=["id"]
    )
    return published_orders.select(SNAPSHOTS.columns)


def build_snapshot_report(store: TableStore, markers: DataFrame) -> DataFrame:
    """Report publication status and last-written and visible row counts per poll and region."""
    is_latest_part = col("part") == F.max("part").over(Window.partitionBy("poll_id"))
    written_counts = (
        store.read_parts(SNAPSHOTS, store.parts(SNAPSHOTS))
        .groupBy("part", *MARKER_KEY)
        .count()
        .withColumn("is_newest", is_latest_part)
        .filter("is_newest")
        .select(*MARKER_KEY, col("count").alias("written_count"))
    )
    visible_counts = (
        read_published_snapshots(store)
        .groupBy(*MARKER_KEY)
        .agg(count("*").alias("visible_count"))
    )
    published_flags = store.read(PUBLISHED_SNAPSHOTS).select(
        *MARKER_KEY, lit(True).alias("published")
    )
    return (
        markers.select(*MARKER_KEY)
        .join(published_flags, MARKER_KEY, "full")
        .join(written_counts, MARKER_KEY, "full")
        .join(visible_counts, MARKER_KEY, "left")
        .fillna({"published": False, "written_count": 0, "visible_count": 0})
    )
