"""Jobs that deduplicate and audit decoded order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators import conflicts, ingest
from tidebook.schemas import ORDER_BOOK, RAW_ORDERS
from tidebook.scratch import Scratch
from tidebook.sources.folder import read_raw_polls, read_table


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by poll and order ID across regions, keeping the first occurrence."""
    key_columns = ["poll_id", "id"]
    value_columns = [
        name for name in RAW_ORDERS.columns if name not in (*key_columns, "landed_at")
    ]
    return ingest.first_occurrences(read_table(spark, data_dir, RAW_ORDERS)).select(
        *key_columns, *value_columns
    )


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, pages and late rows fetched for each poll and listed region."""
    return ingest.compute_region_counts(*read_raw_polls(spark, data_dir))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each poll's landed rows into orders, duplicate IDs, exact copies and null IDs."""
    return ingest.audit_ingest(*read_raw_polls(spark, data_dir))


def duplicate_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose dropped duplicates differ in region, price or volume."""
    return ingest.find_duplicate_mismatches(
        read_table(spark, data_dir, RAW_ORDERS), Scratch(spark)
    )


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polled orders whose ID already exists in a book region the poll would not overwrite."""
    markers, raw_orders = read_raw_polls(spark, data_dir)
    book = read_table(spark, data_dir, ORDER_BOOK)
    return conflicts.find_key_conflicts(
        ingest.first_occurrences(raw_orders), markers, book
    )
