"""Jobs that process region configuration and captured feed pages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators import chains, pages, regions
from tidebook.operators.ingest import ARRIVAL_ORDER
from tidebook.operators.keyset import KeySet
from tidebook.plans.common import ADDRESS_TEMPLATE, resolve_output_dir
from tidebook.schemas import (
    BIGINT,
    FEED_POLLS,
    INT,
    MARKER_KEY,
    REGION_CONFIG,
    STRING,
    TableSchema,
)
from tidebook.scratch import Scratch
from tidebook.sources.folder import read_pages, read_table
from tidebook.sources.store import publish_table

FAILED_FETCHES = TableSchema(
    "failed_fetches",
    dict(poll_id=BIGINT, region_id=BIGINT, chain_status=STRING, href=STRING),
)
QUARANTINE = TableSchema(
    "quarantine",
    dict(
        poll_id=BIGINT,
        region_id=BIGINT,
        href=STRING,
        item_pos=INT,
        field_name=STRING,
        problem=STRING,
        item_json=STRING,
    ),
)

log = logging.getLogger(__name__)


def region_endpoints(
    spark: SparkSession, data_dir: str, address_template: str = ADDRESS_TEMPLATE
) -> DataFrame:
    """Parse the configured region IDs and build the first-page URL for each region."""
    return regions.build_region_endpoints(
        read_table(spark, data_dir, REGION_CONFIG), address_template
    )


def page_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each captured response and return its status, item count and next-page link."""
    return pages.validate_pages(read_pages(spark, data_dir))


def page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow pagination links to number each region's pages and report each chain's status."""
    markers = read_table(spark, data_dir, FEED_POLLS)
    page_chains = chains.resolve_page_chains(
        markers, page_check(spark, data_dir), Scratch(spark)
    )
    return page_chains.drop("item_count")


def fetch_region_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse fully fetched polls into typed orders, preserving arrival order and duplicates.

    Incomplete polls are excluded, and their pagination failures are written to ``failed_fetches``.
    """
    markers = read_table(spark, data_dir, FEED_POLLS)
    feed_pages = read_pages(spark, data_dir)
    page_chains, items = chains.fetch_items(markers, feed_pages, Scratch(spark))
    output_dir = resolve_output_dir(spark, output)
    failed_fetches = publish_table(
        output_dir, FAILED_FETCHES, chains.get_broken_chains(page_chains)
    )
    failed_polls = KeySet(failed_fetches, "poll_id")
    for (poll_id,) in failed_polls.keys.toLocalIterator():
        log.warning(
            "poll %d was not wholly fetched; see %s", poll_id, FAILED_FETCHES.name
        )
    return failed_polls.exclude(items).select(
        *MARKER_KEY, *ARRIVAL_ORDER, *pages.ITEM_COLUMNS
    )


def order_violations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine items that violate order book constraints and return the violations."""
    violations = pages.find_item_violations(read_pages(spark, data_dir))
    return publish_table(
        resolve_output_dir(spark, output), QUARANTINE, violations
    ).drop("item_json")


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item fields by name and JSON type to detect schema drift in the feed."""
    return pages.profile_fields(read_pages(spark, data_dir))
