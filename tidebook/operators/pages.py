"""Parsing, validation and profiling of captured feed pages and their items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
)

from tidebook.functions import feed
from tidebook.functions.evaluation import evaluate_once, let
from tidebook.functions.feed import ITEM_FIELDS
from tidebook.functions.numbers import any_of
from tidebook.schemas import MARKER_KEY, PAGE_KEY
from tidebook.scratch import Scratch
from tidebook.session import small_splits

ITEM_COLUMNS = [field.column for field in ITEM_FIELDS]
# Compressed pages take seconds per MB to parse, so larger splits cause straggler tasks.
PAGE_SPLIT_BYTES = 16 << 20


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return one row per distinct page with its status and, if 'ok', its item count and link.

    ``link`` is 'last' if there is no ``next`` member, 'next' if it holds a string URL, and 'broken'
    otherwise. Pages are deduplicated after parsing to avoid shuffling their bodies.
    """
    return (
        _parse_pages(pages, col("body"))
        .select(*PAGE_KEY, *_page_metadata_columns())
        .distinct()
    )


def decode_pages(
    pages: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse pages once and return the validated pages, typed items and item counts.

    The first two correspond to :func:`validate_pages` and :func:`extract_typed_items`, and both
    have a ``page_id``. Items are returned for every copy of a page, but the validated row has the
    id of only one copy, so joining on it deduplicates the items without shuffling page bodies.

    The third DataFrame has the ``item_count`` of every copy. The parsed output is materialised
    without a shuffle, and page metadata is saved separately so that page-level queries do not scan
    one row per item.
    """
    pages_with_id = pages.select(
        *PAGE_KEY, "body", monotonically_increasing_id().alias("page_id")
    )
    parsed = _parse_pages(
        pages_with_id, feed.preserve_item_literals(col("body"))
    ).select(
        "page_id",
        *MARKER_KEY,
        "page",
        struct(*PAGE_KEY, *_page_metadata_columns()).alias("facts"),
    )
    exploded = parsed.select(
        "*", posexplode_outer("page.items").alias("item_pos", "item_json")
    )
    item_cols = [
        "page_id",
        *MARKER_KEY,
        "item_pos",
        *ITEM_COLUMNS,
        "incomplete",
        "unstorable",
    ]
    metadata = when(coalesce("item_pos", lit(0)) == 0, col("facts")).alias("facts")
    with small_splits(pages.sparkSession, PAGE_SPLIT_BYTES):
        decoded = scratch.save(_cast_item_fields(exploded).select(*item_cols, metadata))
        page_metadata = scratch.save(
            decoded.filter(col("facts").isNotNull()).select("page_id", "facts.*")
        )
    validated = page_metadata.groupBy(page_metadata.columns[1:]).agg(
        F.min("page_id").alias("page_id")
    )
    item_counts = page_metadata.select("page_id", "poll_id", "item_count")
    return (
        validated,
        decoded.filter(col("item_pos").isNotNull()).select(item_cols),
        item_counts,
    )


def extract_typed_items(pages: DataFrame) -> DataFrame:
    """Return one row per item of each valid page, with the ten order fields cast to storage types.

    An item is ``incomplete`` if a field is missing, and ``unstorable`` if a value violates an order
    book constraint.
    """
    return _cast_item_fields(
        _explode_items(pages, feed.preserve_item_literals(col("body")))
    )


def find_item_violations(pages: DataFrame) -> DataFrame:
    """Return one row per item and field that violates the order book schema, with the item's JSON.

    ``problem`` is 'missing', 'null', 'too_long' or 'unconvertible'.
    """
    field_errors = array(
        *(
            struct(
                lit(field.name).alias("field_name"),
                when(array_contains("absent", field.name), "missing")
                .otherwise(
                    feed.get_validation_error(field, col("item"), col(field.column))
                )
                .alias("problem"),
            )
            for field in ITEM_FIELDS
        )
    )
    return (
        extract_typed_items(pages)
        .filter(col("incomplete") | col("unstorable"))
        .select(*PAGE_KEY, "item_pos", inline(field_errors), "item_json")
        .filter(col("problem").isNotNull())
        .distinct()
    )


def profile_fields(pages: DataFrame) -> DataFrame:
    """Profile item fields by name and JSON type, with occurrence counts and poll ranges."""
    item_fields = _explode_items(pages, feed.blank_string_values(col("body"))).select(
        *PAGE_KEY,
        inline(feed.parse_item_members(col("item_json"))).alias("field_name", "value"),
    )
    field_counts = item_fields.groupBy(
        *PAGE_KEY, "field_name", feed.json_type(col("value")).alias("json_type")
    ).agg(count("*").alias("with_copies"))
    # Divide by the number of copies to count each page once without shuffling page bodies.
    copy_counts = pages.groupBy(*PAGE_KEY).agg(count("*").alias("copies"))
    is_known = col("field_name").isin([field.name for field in ITEM_FIELDS])
    return (
        field_counts.join(copy_counts, PAGE_KEY)
        .groupBy("field_name", "json_type", is_known.alias("known"))
        .agg(
            F.sum(expr("with_copies div copies")).alias("item_count"),
            count_distinct("poll_id").alias("poll_count"),
            F.min("poll_id").alias("first_poll"),
            F.max("poll_id").alias("last_poll"),
        )
    )


def _parse_pages(pages: DataFrame, body: Column) -> DataFrame:
    return pages.withColumn("page", evaluate_once(let(body, feed.parse_page)))


def _page_metadata_columns() -> list[Column]:
    body, page = col("body"), col("page")
    is_valid = page["items"].isNotNull()
    next_href = feed.next_href(page)
    link = when(next_href.isNotNull(), "next").when(feed.has_next(body, page), "broken")
    return [
        feed.page_status(body, page).alias("status"),
        when(is_valid, size(page["items"])).alias("item_count"),
        when(is_valid, link.otherwise("last")).alias("link"),
        when(is_valid, next_href).alias("next_href"),
    ]


def _explode_items(pages: DataFrame, body: Column) -> DataFrame:
    items = posexplode("page.items").alias("item_pos", "item_json")
    return _parse_pages(pages, body).select(*pages.drop("body").columns, items)


def _cast_item_fields(items: DataFrame) -> DataFrame:
    item_json = col("item_json")
    item = col("item")
    errors = (
        feed.get_validation_error(field, item, col(field.column))
        for field in ITEM_FIELDS
    )
    return (
        items.withColumn("item", evaluate_once(feed.parse_item(item_json)))
        .withColumn("absent", feed.find_missing_fields(item_json, item))
        .withColumns(
            {
                field.column: feed.cast_to_storage_type(field, item_json, item)
                for field in ITEM_FIELDS
            }
        )
        .withColumn("incomplete", size("absent") > 0)
        .withColumn("unstorable", any_of(error.isNotNull() for error in errors))
    )
