"""Tests for the poll cycle: poll validation and the resulting order book and history updates."""

import random

import pytest

from tests.support.compare import values
from tests.support.tables import MIDNIGHT, make_feed, frame, item, order
from tidebook.jobs.cycle import apply_polls
from tidebook.schemas import FEED_PAGES, FEED_POLLS, ORDER_BOOK
from tidebook.sources.environment import POLL_LOG, REGION_LOG, Environment


@pytest.fixture
def environment(spark, output):
    env = Environment(spark, output)
    env.load_book(
        frame(spark, ORDER_BOOK, [order(100 * r, region_id=r) for r in (1, 2, 3)])
    )
    env.publish()
    return env


def apply(environment, polls, **options):
    feed = make_feed(polls)
    spark = environment.spark
    input_dfs = (
        frame(spark, table, feed[table.name]) for table in (FEED_POLLS, FEED_PAGES)
    )
    apply_polls(environment, *input_dfs, **options)
    return dict(values(environment.read(POLL_LOG), "poll_id", "reason"))


def test_overwrites_polled_regions_even_when_empty_and_preserves_others(environment):
    items = [item(1), item(2, buy=False), item(1, price=99)]
    apply(
        environment, {1: {1: items, 2: [item("2"), item("02")]}, 2: {1: items, 2: []}}
    )

    assert values(environment.book(), "region_id", "id", "price", "poll_id") == [
        (1, "1", 10, 2),
        (1, "2", 10, 2),
        (3, "300", 10, None),
    ]
    assert values(environment.history(), "datetime") == [MIDNIGHT + 300, MIDNIGHT + 600]
    log_columns = (
        "poll_id",
        "region_id",
        "fetched_count",
        "kept_count",
        "duplicate_count",
    )
    assert values(environment.read(REGION_LOG), *log_columns) == [
        (1, 1, 3, 2, 1),
        (1, 2, 2, 1, 1),
        (2, 1, 3, 2, 1),
        (2, 2, 0, 0, 0),
    ]


def test_skips_entire_poll_with_the_first_matching_reason(environment):
    overflow_items = [item(1, price=2e11), item(2, buy=False)]
    reasons = apply(
        environment,
        {
            1: {1: [item(1), item(1, price=None), item(3, price=2e11)]},
            2: {1: [item(1), item(1, without="minVolume")], 2: []},
            3: {1: [item(300), item(2, stationID="dock")]},
            4: {1: [item(300), *overflow_items]},
            5: {1: overflow_items},
            6: {1: [item(None)], 2: None},
        },
    )
    expected = [None, "bad_order", "bad_order", "key_conflict", "overflow", "bad_feed"]
    assert list(reasons.values()) == expected
    assert values(environment.book(), "id") == ["1", "200", "3", "300"]
    assert environment.history().isEmpty()


def apply_polls_sequentially(book, polls):
    """Apply the cycle's key conflict rule in plain Python; ``book`` maps order ids to regions."""
    reasons = {}
    for poll, regions in polls.items():
        deduplicated_orders = {}
        for region in sorted(regions):
            for entry in regions[region]:
                deduplicated_orders.setdefault(str(entry["id"]), region)
        unpolled_orders = {
            id: region for id, region in book.items() if region not in regions
        }
        reasons[poll] = (
            "key_conflict"
            if deduplicated_orders.keys() & unpolled_orders.keys()
            else None
        )
        book = book if reasons[poll] else unpolled_orders | deduplicated_orders
    return book, reasons


@pytest.mark.parametrize("seed, polls_per_publish", [(1, 64), (2, 64), (3, 25)])
def test_cascading_key_conflicts_match_sequential_processing(
    environment, seed, polls_per_publish
):
    rng = random.Random(seed)
    polls = {
        poll: {
            region: [
                item(id) for id in rng.sample([100, 200, 300, 4, 5], rng.randint(0, 2))
            ]
            for region in rng.sample([1, 2, 3, 4], rng.randint(1, 3))
        }
        for poll in range(60)
    }
    expected_book, expected_reasons = apply_polls_sequentially(
        {"100": 1, "200": 2, "300": 3}, polls
    )

    assert (
        apply(environment, polls, polls_per_publish=polls_per_publish)
        == expected_reasons
    )
    assert values(environment.book(), "id", "region_id") == sorted(
        expected_book.items()
    )


def test_replayed_poll_is_a_noop_and_stale_poll_leaves_book_unchanged(environment):
    newer_poll = {5: {1: [item(1), item(2, buy=False)]}}
    apply(environment, newer_poll)
    version = environment.version
    apply(environment, newer_poll)
    assert environment.version == version

    assert apply(environment, {4: {1: []}, **newer_poll}) == {4: None, 5: None}
    assert values(environment.book().filter("region_id = 1"), "id") == ["1", "2"]
    assert environment.history().count() == 1


def test_unexpected_error_aborts_the_job_without_publishing(environment, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr(environment, "append_history", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        apply(environment, {1: {1: [item(1)]}})

    assert values(environment.reopened().book(), "id") == ["100", "200", "300"]
    assert environment.reopened().read(POLL_LOG).isEmpty()
