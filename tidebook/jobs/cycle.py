"""The poll cycle: validate each poll, update the book, append its frame, and log the outcome."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tidebook.operators.ingest import get_latest_markers
from tidebook.operators.keyset import KeySet
from tidebook.operators.skew import lookup_join
from tidebook.operators.verdicts import PollValidationResult, judge_polls
from tidebook.schemas import MARKER_KEY
from tidebook.scratch import Scratch
from tidebook.session import run_concurrently
from tidebook.sources.environment import POLL_LOG, REGION_LOG, Environment

POLLS_PER_PASS = 64

log = logging.getLogger(__name__)


def apply_polls(
    environment: Environment,
    markers: DataFrame,
    pages: DataFrame,
    polls_per_publish: int = POLLS_PER_PASS,
    first_pass: int = POLLS_PER_PASS,
) -> None:
    """Apply unprocessed polls to the environment in ``poll_id`` order.

    An accepted poll appends a frame for the regions it lists. It also overwrites their orders,
    except in regions already loaded by a newer poll. A poll with a feed or data error is logged and
    skipped; any other error fails the job. A poll redelivered with additional regions is
    revalidated in full.

    Each pass validates up to ``POLLS_PER_PASS`` polls. The book, frames and log rows of up to
    ``polls_per_publish`` accepted polls are committed atomically, so the log records exactly which
    polls were applied and reruns are idempotent.

    An interruption loses the work of the current pass. A run that expects an early interruption can
    start with only ``first_pass`` polls; the pass size then doubles after each pass.
    """
    if polls_per_publish < 1:
        raise ValueError("polls_per_publish must be at least 1.")
    if first_pass < 1:
        raise ValueError("first_pass must be at least 1.")
    pass_size = min(first_pass, POLLS_PER_PASS)

    def run_next_pass() -> int:
        return _apply_next_polls(
            environment, markers, pages, pass_size, polls_per_publish
        )

    while environment.retrying(run_next_pass) == pass_size:
        pass_size = min(2 * pass_size, POLLS_PER_PASS)


def batch_polls_by_arrival(markers: DataFrame, pages: DataFrame) -> Iterator[list[int]]:
    """Yield poll IDs ordered by their last page's arrival time, in batches of ascending IDs."""
    completion_times = pages.groupBy("poll_id").agg(
        F.max("landed_at").alias("complete_at")
    )
    polls = (
        markers.select("poll_id").distinct().join(completion_times, "poll_id", "left")
    )
    batch: list[int] = []
    for (poll_id,) in (
        polls.orderBy("complete_at", "poll_id").select("poll_id").toLocalIterator()
    ):
        if batch and (poll_id < batch[-1] or len(batch) == POLLS_PER_PASS):
            yield batch
            batch = []
        batch.append(poll_id)
    if batch:
        yield batch


def build_poll_report(environment: Environment) -> DataFrame:
    """Report the validation result and history and book row counts per logged poll and region."""
    history_counts = (
        environment.history()
        .groupBy(*MARKER_KEY)
        .agg(count("*").alias("frame_rows"), F.sum("all_count").alias("framed_orders"))
    )
    book_counts = (
        environment.book().groupBy(*MARKER_KEY).agg(count("*").alias("book_rows"))
    )
    return (
        environment.read(REGION_LOG)
        .select(*MARKER_KEY, "replaced")
        .join(environment.read(POLL_LOG).select("poll_id", "ok", "reason"), "poll_id")
        .join(history_counts, MARKER_KEY, "left")
        .join(book_counts, MARKER_KEY, "left")
        .fillna(0)
    )


def _apply_next_polls(
    environment: Environment,
    markers: DataFrame,
    pages: DataFrame,
    pass_size: int,
    polls_per_publish: int,
) -> int:
    """Validate and publish the oldest pending polls, and return the number processed."""
    processed_polls = environment.read(POLL_LOG).select("poll_id", "region_count")
    pending_polls = (
        markers.groupBy("poll_id")
        .count()
        .join(processed_polls, "poll_id", "left")
        .filter(col("count") > coalesce("region_count", lit(0)))
        .orderBy("poll_id")
        .take(pass_size)
    )
    if not pending_polls:
        return 0
    poll_ids = [row.poll_id for row in pending_polls]
    reprocess_ids = {row.poll_id for row in pending_polls if row.region_count}
    with Scratch(environment.spark) as scratch:
        superseded_markers = _find_superseded_markers(
            environment, markers, poll_ids, scratch
        )
        validation = judge_polls(
            poll_ids, markers, pages, environment.book(), scratch, superseded_markers
        )
        accepted_indices = [
            index
            for index, poll_id in enumerate(poll_ids)
            if poll_id not in validation.reasons
        ]
        commit_boundaries = accepted_indices[polls_per_publish::polls_per_publish]
        for start, end in zip([0, *commit_boundaries], [*commit_boundaries, None]):
            if rollback_ids := reprocess_ids.intersection(poll_ids[start:end]):
                _roll_back_polls(environment, sorted(rollback_ids))
            marker_count = sum(row["count"] for row in pending_polls[start:end])
            _publish_polls(environment, validation, poll_ids[start:end], marker_count)
    return len(pending_polls)


def _find_superseded_markers(
    environment: Environment, markers: DataFrame, poll_ids: list[int], scratch: Scratch
) -> DataFrame | None:
    """Return markers of ``poll_ids`` superseded by a newer accepted poll; ``None`` if none is late."""
    is_accepted = col("kept_count").isNotNull()
    newer_entries = environment.read(REGION_LOG).filter(
        is_accepted & (col("poll_id") > poll_ids[0])
    )
    if newer_entries.isEmpty():
        return None
    latest_markers = get_latest_markers(newer_entries).withColumnRenamed(
        "poll_id", "newest"
    )
    candidates = markers.filter(col("poll_id").isin(poll_ids)).join(
        latest_markers, "region_id"
    )
    return scratch.save(
        candidates.filter(col("poll_id") < col("newest")).select(MARKER_KEY)
    )


def _roll_back_polls(environment: Environment, poll_ids: list[int]) -> None:
    """Remove the frames and log rows of polls that were processed while still incomplete."""
    poll_filter = col("poll_id").isin(poll_ids)
    environment.withdraw_frames(
        KeySet(environment.read(POLL_LOG).filter(poll_filter), "poll_id")
    )
    for table in (POLL_LOG, REGION_LOG):
        environment.replace(table, environment.read(table).filter(~poll_filter))


def _publish_polls(
    environment: Environment,
    validation: PollValidationResult,
    poll_ids: list[int],
    marker_count: int,
) -> None:
    """Write all changes for ``poll_ids`` and publish them atomically."""
    poll_filter = col("poll_id").isin(poll_ids)
    writes = [
        lambda: environment.append_log(
            POLL_LOG, validation.poll_log.filter(poll_filter)
        ),
        lambda: environment.append_log(
            REGION_LOG, validation.region_log.filter(poll_filter)
        ),
    ]
    if set(poll_ids) - validation.reasons.keys():
        latest_markers = get_latest_markers(validation.markers.filter(poll_filter))
        orders = validation.orders.filter(poll_filter)
        latest_orders = lookup_join(
            orders, latest_markers, MARKER_KEY, spread_by=["id"], at_most=marker_count
        )
        writes.append(
            lambda: environment.replace_regions(latest_markers, latest_orders)
        )
        writes.append(
            lambda: environment.append_history(validation.frames.filter(poll_filter))
        )
    run_concurrently(environment.spark, *writes)
    environment.publish()
    for poll_id in poll_ids:
        if reason := validation.reasons.get(poll_id):
            log.warning("%s: skipped poll %d: %s", environment.name, poll_id, reason)
        else:
            log.info("%s: accepted poll %d", environment.name, poll_id)
