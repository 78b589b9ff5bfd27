"""Poll ingestion. A live feed cannot be replayed, so raw pages are stored before any processing."""

from __future__ import annotations

import time
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tidebook.functions.clock import POLL_INTERVAL, round_to_second
from tidebook.schemas import MARKER_KEY
from tidebook.scratch import Scratch
from tidebook.sources.feed import Feed
from tidebook.sources.landing_zone import LandingZone
from tidebook.streaming.runner import start_foreach_batch

POLLS_PER_LANDING = 64


def ingest_polls(
    zone: LandingZone, due_df: DataFrame, feed: Feed, more_to_come: bool = False
) -> None:
    """Fetch and store the markers in ``due_df`` that have not been ingested yet, oldest first.

    Pages are stored raw, including malformed ones; validation is left to the scanner. If
    ``more_to_come`` is set, the latest poll may still be missing markers, so it is withheld from
    the scanners until a newer poll is due.
    """
    poll_id = col("poll_id")
    with Scratch(zone.spark) as scratch:
        due_df, pending_ids = scratch.save(due_df), zone.newest_poll()
        last_due_ids = [row.poll_id for row in due_df.orderBy(poll_id.desc()).take(1)]
        latest_id = max(pending_ids + last_due_ids, default=None)

        def announce_complete_polls(poll_ids: list[int]) -> None:
            zone.announce(
                [poll for poll in poll_ids if poll != latest_id or not more_to_come]
            )

        # Do this first, because a retry of the batch could not tell which poll was pending.
        if pending_ids and due_df.filter(poll_id.isin(pending_ids)).isEmpty():
            announce_complete_polls(pending_ids)
        poll_iter = due_df.select(poll_id).distinct().orderBy(poll_id).toLocalIterator()
        while poll_ids := [row.poll_id for row in islice(poll_iter, POLLS_PER_LANDING)]:
            in_chunk = poll_id.isin(poll_ids)
            markers_df = due_df.filter(in_chunk).join(
                zone.markers().filter(in_chunk), MARKER_KEY, "left_anti"
            )
            if not markers_df.isEmpty():
                zone.land(markers_df, feed.fetch(markers_df, scratch))
            announce_complete_polls(poll_ids)


def start_ingestion(
    zone: LandingZone,
    due_df: DataFrame,
    feed: Feed,
    poll_interval: float | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Ingest a stream of due markers, in which a poll may span several micro-batches.

    With ``poll_interval=None``, process all available markers, treat the last poll as complete
    too, and return the terminated query.
    """

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        ingest_polls(zone, batch_df, feed, more_to_come=True)

    query = start_foreach_batch(
        due_df, ingest_batch, f"{zone.location}/progress/landing", poll_interval
    )
    if poll_interval is None:
        query.awaitTermination()
        zone.announce(zone.newest_poll())
    return query


def start_polling(
    zone: LandingZone,
    regions_df: DataFrame,
    feed: Feed,
    poll_interval: float | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Poll and ingest the given regions every ``poll_interval`` seconds, or once if ``None``.

    ``regions_df`` has the columns ``region_id``, ``region_ord`` and ``start_href``. Each poll is
    stored with its start time, and its id is that time in milliseconds.
    """
    ticks_df = (
        zone.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )

    def run_poll(*_: object) -> None:
        now = time.time()
        poll_cols = {"poll_id": lit(int(now * 1000)), "frame_time": lit(now)}
        ingest_polls(zone, regions_df.withColumns(poll_cols), feed)

    return start_foreach_batch(
        ticks_df, run_poll, f"{zone.location}/progress/polling", poll_interval
    )


def build_landing_report(zone: LandingZone) -> DataFrame:
    """Return each ingested marker's time in whole seconds, page count and total page size."""
    datetime = round_to_second(col("frame_time")).alias("datetime")
    return zone.markers().select(*MARKER_KEY, datetime, "page_count", "body_bytes")
