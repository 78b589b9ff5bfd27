"""Tests for poll ingestion and the streaming scanner, including crash recovery."""

import json
import subprocess
import sys
import time

import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_same_rows, collect_records, run_sql, values
from tests.support.tables import (
    MIDNIGHT,
    append_table_file,
    make_feed,
    frame,
    item,
    marker,
    write_tables,
)
from tidebook import filesystem
from tidebook.operators.verdicts import judge_polls
from tidebook.plans import polls_sql
from tidebook.plans.polls import scanner_restart
from tidebook.schemas import FEED_PAGES, FEED_POLLS
from tidebook.scratch import Scratch
from tidebook.sources.crawler import Crawler
from tidebook.sources.environment import BOOK, POLL_LOG, Environment
from tidebook.sources.feed import CapturedFeed, LiveFeed
from tidebook.sources.landing_zone import LandingZone
from tidebook.sources.store import TableStore
from tidebook.streaming.drill import with_publish_failure, run_crash_recovery_test
from tidebook.streaming.landing import ingest_polls, build_landing_report, start_polling
from tidebook.streaming.scanner import (
    read_poll_pages,
    start_directory_scan,
    start_landing_zone_scan,
)

MARKET_ITEMS = [item(1), item(2, buy=False)]
FEED = make_feed(
    {
        1: {1: MARKET_ITEMS, 2: [item(3)]},
        2: {1: None},
        3: {1: [*MARKET_ITEMS, item(4)], 2: []},
    }
)


def test_crash_before_publish_hides_poll_until_restart(spark, tmp_path, output):
    data_dir = write_tables(tmp_path, feed_pages=FEED["feed_pages"])
    for poll in (1, 2, 3):
        append_table_file(
            data_dir,
            FEED_POLLS,
            [row for row in FEED["feed_polls"] if row["poll_id"] == poll],
        )
    environment = Environment(spark, output)

    with pytest.raises(StreamingQueryException, match="PlannedCrash"):
        failing_env = with_publish_failure(environment, from_version=2)
        start_directory_scan(
            failing_env, data_dir, None, files_per_batch=1
        ).awaitTermination()
    crashed_env = environment.reopened()
    assert values(crashed_env.book(), "id", "poll_id") == [("1", 1), ("2", 1), ("3", 1)]
    assert values(crashed_env.history(), "poll_id") == [1]

    start_directory_scan(
        environment, data_dir, None, files_per_batch=1
    ).awaitTermination()
    recovered_env = environment.reopened()
    assert values(recovered_env.book(), "id", "poll_id") == [
        ("1", 3),
        ("2", 3),
        ("4", 3),
    ]
    assert values(recovered_env.history(), "datetime") == [
        MIDNIGHT + 300,
        MIDNIGHT + 900,
    ]
    assert values(recovered_env.read(POLL_LOG), "poll_id", "ok") == [
        (1, True),
        (2, False),
        (3, True),
    ]


def test_ingestion_interrupted_between_polls_resumes_and_feeds_scanner(
    spark, output, monkeypatch
):
    zone = LandingZone(spark, f"{output}/landing")
    markers_df = frame(spark, FEED_POLLS, FEED["feed_polls"])
    feed = CapturedFeed(frame(spark, FEED_PAGES, FEED["feed_pages"]))
    original_create_text = filesystem.create_text
    monkeypatch.setattr("tidebook.streaming.landing.POLLS_PER_LANDING", 1)

    def fail_on_second_poll(session, path, text):
        if zone.newest_poll() and "receipts" not in path:
            raise OSError("stopped")
        original_create_text(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(filesystem, "create_text", fail_on_second_poll)
        ingest_polls(zone, markers_df, feed)
    assert values(build_landing_report(zone), "poll_id") == [1, 1]

    ingest_polls(zone, markers_df, feed)
    page_counts = values(build_landing_report(zone), "poll_id", "page_count")
    assert page_counts == [(1, 1), (1, 1), (2, 1), (3, 1), (3, 1)]

    start_landing_zone_scan(
        Environment(spark, output), zone, poll_interval=None
    ).awaitTermination()
    assert values(Environment(spark, output).history(), "poll_id", "all_count") == [
        (1, 2),
        (3, 3),
    ]


def test_live_feed_stops_on_failures_cycles_and_disallowed_sites(spark, tmp_path):
    def page_uri(name):
        return (tmp_path / name).as_uri()

    # These pages, including the truncated one, are synthetic.
    links = {"a0": page_uri("a1"), "a1": page_uri("a0"), "b0": page_uri("absent")}
    for name, href in {**links, "c0": "https://elsewhere.example/"}.items():
        (tmp_path / name).write_text(json.dumps({"items": [], "next": {"href": href}}))
    (tmp_path / "d0").write_text('{"items": [{"note": "Zölvra')
    (tmp_path / "e0").write_bytes(b'{"items": ["\xff"]}')
    markers = [
        marker(1, n, start_href=page_uri(f"{name}0")) for n, name in enumerate("abcde")
    ]

    feed = LiveFeed(Crawler(retry_pause=0))
    pages_df = feed.fetch(frame(spark, FEED_POLLS, markers), Scratch(spark))

    def expected_page(name):
        path = tmp_path / name
        return page_uri(name), path.read_text() if path.exists() else None

    assert values(pages_df, "region_id", "page_no", "href", "body") == [
        (0, 0, *expected_page("a0")),
        (0, 1, *expected_page("a1")),
        (1, 0, *expected_page("b0")),
        (1, 1, *expected_page("absent")),
        (2, 0, *expected_page("c0")),
        (2, 1, "https://elsewhere.example/", None),
        (3, 0, *expected_page("d0")),
        (4, 0, page_uri("e0"), None),
    ]
    failures = values(pages_df.filter("body IS NULL"), "region_id", "failure")
    assert failures == [(1, "unreachable"), (2, "site_not_allowed"), (4, "not_utf8")]


def test_crawler_follows_link_to_allowed_site(tmp_path):
    last_body = '{"items":[]}'
    (tmp_path / "start").write_text(
        json.dumps({"items": [], "next": {"href": f"data:,{last_body}"}})
    )
    pages = Crawler(allowed_sites=("data:",)).follow((tmp_path / "start").as_uri())
    assert [page["body"] for page in pages][1:] == [last_body]


def test_batch_reads_only_page_files_for_its_polls(spark, tmp_path, output):
    data_dir = str(tmp_path / "with space")
    for poll in (1, 2):
        append_table_file(
            data_dir,
            FEED_PAGES,
            [row for row in FEED["feed_pages"] if row["poll_id"] == poll],
        )
        markers_df = frame(spark, FEED_POLLS, [marker(poll, 1)])
        pages_df = read_poll_pages(markers_df, data_dir, TableStore(spark, output))
        assert len(pages_df.inputFiles()) == 1 and set(values(pages_df, "poll_id")) == {
            poll
        }


def test_crash_recovery_injects_failure_before_accepted_poll_is_published(
    spark, tmp_path, output
):
    data_dir = write_tables(tmp_path, **make_feed({1: {1: MARKET_ITEMS}, 2: {1: None}}))
    environment = Environment(spark, output)

    assert run_crash_recovery_test(environment, data_dir)
    assert len(environment.parts_in_storage(BOOK)) == 2
    assert values(environment.reopened().history(), "poll_id") == [1]


@pytest.mark.parametrize(
    "first_items, passes",
    [(MARKET_ITEMS, [[1], [1, 2, 3, 4]]), ([item(None)], [[1], [2, 3], [2, 3, 4]])],
    ids=["first poll accepted", "first poll skipped"],
)
def test_crash_recovery_validates_later_polls_only_once(
    spark, tmp_path, monkeypatch, first_items, passes
):
    validated_batches = []

    def spy_judge_polls(poll_ids, *args):
        validated_batches.append(poll_ids)
        return judge_polls(poll_ids, *args)

    monkeypatch.setattr("tidebook.jobs.cycle.judge_polls", spy_judge_polls)
    # Synthetic cases: an unreadable page, duplicate IDs and an empty region.
    later_polls = {
        2: {1: None},
        3: {2: [item(5), item(5), item(6, buy=False)]},
        4: {1: []},
    }
    data_dir = write_tables(tmp_path, **make_feed({1: {1: first_items}, **later_polls}))

    result = collect_records(scanner_restart(spark, data_dir))
    assert_same_rows(result, run_sql(data_dir, polls_sql.SCANNER_RESTART))
    assert validated_batches == passes


def test_fetch_task_unpickles_without_package_installed(spark, monkeypatch):
    markers_df = frame(spark, FEED_POLLS, [])
    monkeypatch.setattr(type(markers_df), "mapInArrow", lambda _, task, schema: task)
    task = LiveFeed().fetch(markers_df, Scratch(spark))

    unpickle_script = "import pickle, sys; sys.modules['tidebook'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(task),
        check=True,
    )


def test_polling_and_scanning_run_concurrently(spark, tmp_path, output):
    (tmp_path / "start").write_text(json.dumps({"items": MARKET_ITEMS}))
    markers_df = frame(
        spark, FEED_POLLS, [marker(0, 1, start_href=(tmp_path / "start").as_uri())]
    )
    environment = Environment(spark, output)
    zone = LandingZone(spark, f"{output}/landing")
    queries = [
        start_polling(zone, markers_df, LiveFeed(), 3),
        start_landing_zone_scan(environment, zone, 0.5),
    ]
    deadline = time.monotonic() + 180
    try:
        while environment.reopened().version < 2:
            assert (
                all(query.isActive for query in queries) and time.monotonic() < deadline
            )
            time.sleep(0.5)
    finally:
        for query in queries:
            query.stop()

    final_env = environment.reopened()
    accepted_poll_ids = values(final_env.read(POLL_LOG).filter("ok"), "poll_id")
    assert (
        len(accepted_poll_ids) >= 2
        and values(final_env.history(), "poll_id") == accepted_poll_ids
    )
