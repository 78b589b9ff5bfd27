"""Validate a batch of polls and build frames from its captured pages before anything is stored."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from tidebook.operators.chains import (
    resolve_page_positions,
    join_items_to_positions,
    get_unmatched_pages,
)
from tidebook.operators.conflicts import (
    find_conflicting_polls,
    find_conflict_candidates,
)
from tidebook.operators.frames import build_poll_frames
from tidebook.operators.ingest import ORDER_KEY
from tidebook.operators.repeats import split_duplicate_candidates
from tidebook.operators.skew import broadcast_if_small, first_rows, lookup_join
from tidebook.schemas import MARKER_KEY, ORDER_BOOK
from tidebook.scratch import Scratch
from tidebook.session import SPLIT_BYTES, run_concurrently, small_splits


@dataclass(frozen=True)
class PollValidationResult:
    """The result of validating a batch of polls.

    ``reasons`` maps each rejected poll to its failure reason. ``markers``, ``orders`` and
    ``frames`` contain accepted polls only; the first two are further limited to the regions those
    polls replace. ``poll_log`` and ``region_log`` cover all polls. Filtering ``orders`` on
    ``poll_id`` reads only the data of the matching polls.
    """

    reasons: dict[int, str]
    markers: DataFrame
    orders: DataFrame
    frames: DataFrame
    poll_log: DataFrame
    region_log: DataFrame


def judge_polls(
    poll_ids: list[int],
    markers_df: DataFrame,
    pages_df: DataFrame,
    book_df: DataFrame,
    scratch: Scratch,
    stale_markers_df: DataFrame | None = None,
) -> PollValidationResult:
    """Determine which of ``poll_ids`` can be applied to ``book_df``, in ascending order.

    A poll replaces the regions it lists, except those in ``stale_markers_df``, which a newer poll
    has already loaded. Its frame still covers all of them. A poll is rejected in full, with the
    first reason that applies:

    * 'bad_feed': a region's page chain is incomplete;
    * 'bad_order': an item is missing a field, or a retained item has a value the book cannot store;
    * 'key_conflict': a retained id is by then stored under a region that the poll does not replace;
    * 'overflow': a price statistic in its frame is too large for the history table.

    All polls share each pass over the data, and only poll ids are collected to the driver.
    """
    markers_df = markers_df.filter(col("poll_id").isin(poll_ids))
    pages_df = pages_df.filter(col("poll_id").isin(poll_ids))
    chains_df, positions_df, items_df, page_sizes_df = resolve_page_positions(
        markers_df, pages_df, scratch
    )
    bad_feed_ids = _collect_poll_ids(chains_df, col("chain_status") != "complete")
    is_complete = ~col("poll_id").isin(sorted(bad_feed_ids))
    orders_df = _deduplicate_orders(
        items_df.filter(is_complete),
        page_sizes_df.filter(is_complete),
        positions_df,
        scratch,
    )
    fresh_markers_df, fresh_orders_df = markers_df, orders_df
    if stale_markers_df is not None:
        fresh_markers_df = markers_df.join(stale_markers_df, MARKER_KEY, "left_anti")
        fresh_orders_df = lookup_join(
            orders_df, stale_markers_df, MARKER_KEY, ["id"], "left_anti"
        )

    def build_frames_and_find_overflows() -> tuple[DataFrame, set[int]]:
        saved_df = scratch.save(build_poll_frames(orders_df, markers_df, scratch))
        return saved_df, _collect_poll_ids(saved_df, col("overflow"))

    bad_order_ids, conflict_candidates, (frames_df, overflow_ids) = run_concurrently(
        markers_df.sparkSession,
        lambda: _collect_poll_ids(orders_df, col("defective")),
        lambda: find_conflict_candidates(
            fresh_orders_df, fresh_markers_df, book_df, len(poll_ids), scratch
        ),
        build_frames_and_find_overflows,
    )
    conflict_ids = find_conflicting_polls(
        conflict_candidates, set(poll_ids) - bad_feed_ids - bad_order_ids - overflow_ids
    )
    failures = dict(
        bad_feed=bad_feed_ids,
        bad_order=bad_order_ids,
        key_conflict=conflict_ids,
        overflow=overflow_ids,
    )
    reasons = {
        poll_id: reason for reason, ids in reversed(failures.items()) for poll_id in ids
    }
    is_accepted = ~col("poll_id").isin(sorted(reasons))
    region_log_df = scratch.save(
        _build_region_log(chains_df, orders_df, fresh_markers_df, is_accepted)
    )
    return PollValidationResult(
        reasons=reasons,
        markers=fresh_markers_df.filter(is_accepted),
        orders=fresh_orders_df.filter(is_accepted).drop("defective"),
        frames=frames_df.filter(is_accepted).drop("overflow"),
        poll_log=_build_poll_log(region_log_df, failures),
        region_log=region_log_df,
    )


def compute_region_health(region_log_df: DataFrame) -> DataFrame:
    """Summarize total polls, accepted polls, failed fetches and order counts per region.

    One incomplete chain rejects a poll for all regions, so ``broken_count`` separates regions that
    cause gaps from those only affected by them. The last three columns cover accepted polls only.
    """
    is_accepted = col("kept_count").isNotNull()
    return region_log_df.groupBy("region_id").agg(
        count("*").alias("poll_count"),
        count_if(is_accepted).alias("accepted_count"),
        count_if(col("chain_status") != "complete").alias("broken_count"),
        F.max(when(is_accepted, col("poll_id"))).alias("last_poll"),
        F.sum("kept_count").alias("kept_count"),
        F.sum("duplicate_count").alias("duplicate_count"),
    )


def _deduplicate_orders(
    items_df: DataFrame,
    page_sizes_df: DataFrame,
    positions_df: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Keep the first item per poll and id in page chain order, and materialize the result.

    Items that invalidate their poll are flagged ``defective``. A missing field invalidates a poll
    even in a duplicate, so incomplete items take precedence over earlier ones. Items with a unique
    id need neither a position lookup nor a shuffle.
    """
    arrival_order = ("region_ord", "region_id", "page_no", "item_pos")
    is_defective = col("incomplete") | col("unstorable")
    columns = ["poll_id", *ORDER_BOOK.columns, is_defective.alias("defective")]
    total_items = page_sizes_df.agg(F.sum("item_count")).first()[0] or 0
    candidates_df, unique_df = split_duplicate_candidates(
        items_df, ORDER_KEY, scratch, total_items
    )
    first_items_df = first_rows(
        join_items_to_positions(candidates_df, positions_df),
        ORDER_KEY,
        desc("incomplete"),
        *arrival_order,
    )
    deduplicated_df = first_items_df.select(columns)
    if unique_df is not None:
        unmatched_pages_df = broadcast_if_small(
            scratch.save(get_unmatched_pages(page_sizes_df, positions_df))
        )
        deduplicated_df = (
            unique_df.join(unmatched_pages_df, "page_id", "left_anti")
            .select(columns)
            .union(deduplicated_df)
        )
    with small_splits(items_df.sparkSession, SPLIT_BYTES):
        return scratch.save_by(deduplicated_df, "poll_id")


def _collect_poll_ids(df: DataFrame, condition: Column) -> set[int]:
    return {
        row.poll_id
        for row in df.filter(condition).select("poll_id").distinct().collect()
    }


def _build_region_log(
    chains_df: DataFrame,
    orders_df: DataFrame,
    fresh_markers_df: DataFrame,
    is_accepted: Column,
) -> DataFrame:
    fetched_counts_df = chains_df.groupBy(*MARKER_KEY, "chain_status").agg(
        coalesce(F.sum("item_count"), lit(0)).alias("fetched_count")
    )
    return (
        fetched_counts_df.join(
            orders_df.groupBy(*MARKER_KEY).count(), MARKER_KEY, "left"
        )
        .withColumn("kept_count", when(is_accepted, coalesce("count", lit(0))))
        .withColumn("duplicate_count", col("fetched_count") - col("kept_count"))
        .drop("count")
        .join(
            fresh_markers_df.select(*MARKER_KEY, is_accepted.alias("replaced")),
            MARKER_KEY,
            "left",
        )
        .fillna({"replaced": False})
    )


def _build_poll_log(
    region_log_df: DataFrame, failures: dict[str, set[int]]
) -> DataFrame:
    reason = coalesce(
        *(
            when(col("poll_id").isin(sorted(ids)), name)
            for name, ids in failures.items()
        )
    )
    return region_log_df.groupBy(
        "poll_id", reason.isNull().alias("ok"), reason.alias("reason")
    ).agg(
        count("*").alias("region_count"),
        F.sum("kept_count").alias("kept_count"),
        F.sum("duplicate_count").alias("duplicate_count"),
    )
