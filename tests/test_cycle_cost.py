"""Tests that the poll cycle avoids unnecessary work. The malformed pages are synthetic."""

import re

import pytest

from tests.support.compare import assert_same_rows, collect_records, run_sql, values
from tests.support.tables import (
    MIDNIGHT,
    make_feed,
    frame,
    make_history_row,
    item,
    page,
    write_tables,
)
from tidebook.operators.pages import decode_pages
from tidebook.operators.skew import first_rows, lookup_join
from tidebook.plans import polls, polls_sql
from tidebook.schemas import FEED_PAGES
from tidebook.scratch import Scratch
from tidebook.session import small_splits
from tidebook.sources.environment import Environment


def test_publishing_a_poll_prunes_partitions_of_other_polls(
    spark, tmp_path, monkeypatch, capsys
):
    original_replace_regions = Environment.replace_regions

    def spy_replace_regions(environment, regions, orders):
        orders.explain("formatted")
        original_replace_regions(environment, regions, orders)

    monkeypatch.setattr(Environment, "replace_regions", spy_replace_regions)
    feed = make_feed({1: {1: [item(1)]}, 2: {1: [item(2), item(3)]}})
    result_df = polls.storage_vacuum(spark, write_tables(tmp_path, **feed))

    scanned_poll_ids = re.findall(
        r"PartitionFilters: .*poll_id\S+ = (\d+)", capsys.readouterr().out
    )
    assert scanned_poll_ids == ["1", "2"]
    assert values(result_df, "rows_before", "rows_after", "stored_rows") == [(2, 2, 2)]


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_only_duplicate_items_are_sorted(spark, tmp_path, monkeypatch, broadcast_rows):
    row_counts = []

    def spy_first_rows(df, *args):
        row_counts.append(df.count())
        return first_rows(df, *args)

    monkeypatch.setattr("tidebook.operators.repeats.ROWS_PER_TASK", 100)
    monkeypatch.setattr("tidebook.operators.skew.MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr("tidebook.operators.verdicts.first_rows", spy_first_rows)
    feed = make_feed(
        {
            1: {
                1: [item(id) for id in range(200)],
                2: [item(0, volume=9)],
                3: [item(300)],
            },
            2: {1: [item(1), item(1, without="price")]},
        }
    )
    duplicate_page = feed["feed_pages"][2]
    unlinked_page = page(1, 1, "lost", {"items": [item(400)]})
    feed["feed_pages"] += [duplicate_page, unlinked_page]
    data_dir = write_tables(tmp_path, **feed)

    book = collect_records(polls.refresh_order_book(spark, data_dir))
    assert_same_rows(book, run_sql(data_dir, polls_sql.REFRESH_ORDER_BOOK))
    assert len(book) == 201 and row_counts == [5]


def test_page_validation_and_item_counts_do_not_read_item_files(spark):
    full_page = page(1, 1, "full", {"items": [item(1), item(1), None]})
    rows = [
        full_page,
        full_page,
        page(1, 1, "empty", {"items": []}),
        page(1, 1, "lost", None),
    ]
    validated_df, items_df, sizes_df = decode_pages(
        frame(spark, FEED_PAGES, rows), Scratch(spark)
    )

    assert not {*validated_df.inputFiles(), *sizes_df.inputFiles()} & set(
        items_df.inputFiles()
    )
    assert values(validated_df, "href", "item_count") == [
        ("empty", 0),
        ("full", 3),
        ("lost", None),
    ]
    assert values(sizes_df, "item_count") == [None, 0, 3, 3] and items_df.count() == 6


@pytest.mark.parametrize("at_most, counts", [(2, 0), (10**9, 1)])
def test_lookup_join_skips_count_when_lookup_is_known_to_be_small(
    spark, monkeypatch, at_most, counts
):
    lookup_df, count_calls = spark.range(2), []
    monkeypatch.setattr(
        type(lookup_df), "count", lambda df: count_calls.append(df) or 2
    )
    joined_df = lookup_join(spark.range(5), lookup_df, ["id"], ["id"], at_most=at_most)
    assert values(joined_df, "id") == [0, 1] and len(count_calls) == counts


def test_vacuumed_history_is_scanned_once_for_both_counts(spark, tmp_path, capsys):
    rows = [
        *[make_history_row(MIDNIGHT, all_volume=None)] * 2,
        make_history_row(MIDNIGHT, region_id=None),
    ]
    result_df = polls.storage_vacuum(spark, write_tables(tmp_path, market_history=rows))
    assert values(result_df, *result_df.columns[1:]) == [
        (None, 0, 0, 1, None),
        (None, 0, 1, 0, 3),
        (None, 1, 0, 0, None),
        (1, 2, 2, 2, None),
    ]

    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \S*utc_day", final_plan)) == 1


@pytest.mark.parametrize("given, inside", [("1g", "2048"), ("1k", "1k")])
def test_split_size_only_decreases_and_is_restored_after_an_error(
    spark, settings, given, inside
):
    config_key = "spark.sql.files.maxPartitionBytes"
    settings({config_key: given})
    with pytest.raises(KeyError), small_splits(spark, 2048):
        assert spark.conf.get(config_key) == inside
        raise KeyError
    assert spark.conf.get(config_key) == given
