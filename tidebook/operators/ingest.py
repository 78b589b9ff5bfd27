"""Deduplication, validation and per-poll audit counts for decoded order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lag,
    lit,
    min_by,
    struct,
    unix_seconds,
    when,
)

from tidebook.functions.numbers import any_null, is_distinct_from
from tidebook.functions.prices import is_buy
from tidebook.operators.keyset import KeySet
from tidebook.operators.repeats import first_per_key
from tidebook.operators.skew import lookup_join
from tidebook.schemas import MARKER_KEY, ORDER_BOOK
from tidebook.scratch import Scratch

ARRIVAL_ORDER = ["region_ord", "page_no", "item_pos"]
ROW_KEY = ["poll_id", *ARRIVAL_ORDER]
ORDER_KEY = ["id", "poll_id"]
REQUIRED_COLUMNS = ["id", "type_id", "volume", "price", "issued", "duration"]


def first_occurrences(rows: DataFrame) -> DataFrame:
    """Deduplicate each poll across its regions, keeping the first row to arrive per non-null id.

    An order can appear twice if it shifts to the next page while the poll is being fetched.
    """
    return first_per_key(rows.filter(col("id").isNotNull()), ORDER_KEY, *ARRIVAL_ORDER)


def find_invalid_polls(rows: DataFrame, scratch: Scratch) -> KeySet:
    """Find polls with a null id, or with a null required value remaining after deduplication.

    Only ids with at least one invalid row are deduplicated to check whether that row is retained,
    which avoids shuffling the whole table.
    """
    flagged = rows.select("id", *ROW_KEY, any_null(REQUIRED_COLUMNS).alias("defective"))
    candidate_keys = scratch.save(
        flagged.filter("defective").select(*ORDER_KEY).distinct()
    )
    deduplicated = first_occurrences(
        lookup_join(flagged, candidate_keys, ORDER_KEY, spread_by=ARRIVAL_ORDER)
    )
    invalid_keys = (
        deduplicated.filter("defective")
        .select(*ORDER_KEY)
        .union(candidate_keys.filter(col("id").isNull()))
    )
    return KeySet(invalid_keys, "poll_id")


def to_storage_schema(orders: DataFrame) -> DataFrame:
    """Cast polled orders to the book schema, keeping ``poll_id``. Prices are narrowed to 32 bits."""
    renamed = orders.withColumns({"buy": is_buy(), "issued_date": col("issued")})
    return renamed.select(
        "poll_id",
        *(col(name).cast(data_type) for name, data_type in ORDER_BOOK.types.items()),
    )


def get_latest_markers(markers: DataFrame) -> DataFrame:
    """Return the latest ``poll_id`` for each region."""
    return markers.groupBy("region_id").agg(F.max("poll_id").alias("poll_id"))


def get_latest_valid_snapshots(
    markers: DataFrame, rows: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the regions listed by a valid poll, and each one's orders from its latest valid poll.

    The regions come from the markers, so regions that returned no orders are still included.
    """
    latest_markers = scratch.save(
        get_latest_markers(find_invalid_polls(rows, scratch).exclude(markers))
    )
    # An id's first row can be in any region of its poll, so deduplicate entire polls.
    deduplicated = first_occurrences(KeySet(latest_markers, "poll_id").select(rows))
    return latest_markers, to_storage_schema(
        lookup_join(deduplicated, latest_markers, MARKER_KEY, spread_by=["id"])
    )


def get_book_as_of(
    book: DataFrame, markers: DataFrame, rows: DataFrame, poll_id: int, scratch: Scratch
) -> DataFrame:
    """Return ``book`` with polls up to and including ``poll_id`` applied. Later polls are not read.

    The ``poll_id`` column is the poll that loaded each order, or null if it came from ``book``.
    """
    within_cutoff = col("poll_id") <= poll_id
    regions, orders = get_latest_valid_snapshots(
        markers.filter(within_cutoff), rows.filter(within_cutoff), scratch
    )
    return (
        KeySet(regions, "region_id")
        .exclude(book)
        .unionByName(orders, allowMissingColumns=True)
    )


def split_late_rows(markers: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into on-time and late-arriving rows.

    A row is late if it landed after its marker's ``frame_time``, compared in whole seconds. Rows
    without a marker count as on time.
    """
    deadlines = markers.select(*MARKER_KEY, floor("frame_time").alias("due"))
    with_deadline = lookup_join(
        rows, deadlines, MARKER_KEY, spread_by=ARRIVAL_ORDER, how="left"
    )
    is_late = coalesce(unix_seconds("landed_at") > col("due"), lit(False))
    return with_deadline.filter(~is_late).select(rows.columns), with_deadline.filter(
        is_late
    ).select(rows.columns)


def compute_region_counts(markers: DataFrame, rows: DataFrame) -> DataFrame:
    """Count rows before deduplication, pages and late rows per marker, plus the row count delta."""
    arrival_counts = (
        rows.select(*ROW_KEY, "region_id", unix_seconds("landed_at").alias("landed"))
        .distinct()
        .groupBy(*MARKER_KEY, "page_no", "landed")
        .count()
    )
    is_late = col("landed") > floor("frame_time")
    counts = (
        markers.join(arrival_counts, MARKER_KEY, "left")
        .groupBy(*MARKER_KEY)
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("fetched_count"),
            count_distinct("page_no").alias("page_count"),
            F.sum(when(is_late, col("count")).otherwise(0)).alias("late_count"),
        )
    )
    previous_count = lag("fetched_count").over(
        Window.partitionBy("region_id").orderBy("poll_id")
    )
    return counts.withColumn("count_change", col("fetched_count") - previous_count)


def audit_ingest(markers: DataFrame, rows: DataFrame) -> DataFrame:
    """Break down each poll's landed rows into redelivered rows, null ids, orders and duplicates."""
    has_id = col("id").isNotNull()
    counts_by_id = rows.groupBy(*ORDER_KEY).agg(
        count("*").alias("landed"), count_distinct(*ARRIVAL_ORDER).alias("different")
    )
    counts_by_poll = counts_by_id.groupBy("poll_id").agg(
        F.sum("landed").alias("landed_count"),
        F.sum(col("landed") - col("different")).alias("copy_count"),
        F.sum(when(~has_id, col("different"))).alias("null_id_count"),
        count_if(has_id).alias("order_count"),
        F.sum(when(has_id, col("different") - 1)).alias("duplicate_count"),
    )
    region_counts = markers.groupBy("poll_id").agg(count("*").alias("region_count"))
    return region_counts.join(counts_by_poll, "poll_id", "full").fillna(0)


def find_duplicate_mismatches(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Count duplicates per poll and id whose region, price or volume differs from the retained row.

    A single aggregation finds the few ids with mismatched rows, and only those rows are compared.
    """
    compare_cols = {"region": "region_id", "price": "price", "volume": "volume"}
    rows = rows.filter(col("id").isNotNull()).select(
        "id", *ROW_KEY, *compare_cols.values()
    )
    values = struct(*compare_cols.values())
    mismatched_ids = scratch.save(
        rows.groupBy(*ORDER_KEY)
        .agg(
            min_by(values, struct(*ARRIVAL_ORDER)).alias("kept"),
            (F.min(values) != F.max(values)).alias("disagree"),
        )
        .filter("disagree")
    )
    return (
        lookup_join(rows, mismatched_ids, ORDER_KEY, spread_by=ARRIVAL_ORDER)
        .dropDuplicates(ROW_KEY)
        .groupBy("poll_id", "id", col("kept.region_id").alias("kept_region_id"))
        .agg(
            (count("*") - 1).alias("dropped_count"),
            *(
                count_if(is_distinct_from(col(name), col("kept")[name])).alias(
                    f"other_{label}_count"
                )
                for label, name in compare_cols.items()
            ),
        )
        .withColumnRenamed("kept_region_id", "region_id")
    )
