"""Tests for resolving pagination chains, both in a single step and by pointer jumping."""

import pytest

from tests.support.compare import assert_same_rows, collect_records, run_sql, values
from tests.support.tables import make_page_chain, frame, marker, page
from tidebook.operators.chains import resolve_page_chains
from tidebook.operators.pages import validate_pages
from tidebook.plans.feed import FAILED_FETCHES, fetch_region_orders
from tidebook.plans.feed_sql import PAGE_CHAIN
from tidebook.schemas import FEED_PAGES, FEED_POLLS
from tidebook.scratch import Scratch
from tidebook.sources.folder import read_table
from tidebook.sources.store import TableStore


@pytest.mark.parametrize("max_folded", [0, 2])
def test_pointer_jumping_matches_reference_sql(spark, awkward_dir, max_folded):
    markers_df, pages_df = (
        read_table(spark, awkward_dir, table) for table in (FEED_POLLS, FEED_PAGES)
    )
    chains_df = resolve_page_chains(
        markers_df, validate_pages(pages_df), Scratch(spark), max_folded
    )
    assert_same_rows(
        collect_records(chains_df.drop("item_count")), run_sql(awkward_dir, PAGE_CHAIN)
    )


def test_long_cyclic_chain_visits_each_page_once(spark):
    length = 700
    pages = make_page_chain(1, 1, *[[]] * length)
    pages[-1] = page(1, 1, f"p{length - 1}", {"items": [], "next": {"href": "p123"}})
    pages.append(page(1, 1, "side entrance", {"items": [], "next": {"href": "p5"}}))
    markers_df = frame(spark, FEED_POLLS, [marker(1, 1)])

    chains_df = resolve_page_chains(
        markers_df, validate_pages(frame(spark, FEED_PAGES, pages)), Scratch(spark)
    )

    expected = [(n, f"p{n}", "cycle") for n in range(length)]
    assert values(chains_df, "page_no", "href", "chain_status") == expected


def test_failed_fetches_are_reported_with_the_failing_href(
    spark, awkward_dir, output, caplog
):
    fetch_region_orders(spark, awkward_dir, output)
    failures = values(
        TableStore(spark, output).read(FAILED_FETCHES),
        "poll_id",
        "chain_status",
        "href",
    )

    assert {(20, "bad_page", "p1"), (33, "missing_page", "nowhere")} <= set(failures)
    assert "poll 20 was not wholly fetched" in caplog.text
