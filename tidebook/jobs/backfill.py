"""Backfill history frames from archived polls and correct them when late data arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit, max_by, min_by, when

from tidebook.functions.numbers import any_of, is_distinct_from
from tidebook.jobs.history import find_missing_frames
from tidebook.jobs.intake import ChangedPolls, IngestionState
from tidebook.operators.frames import build_poll_frames
from tidebook.operators.keyset import KeySet
from tidebook.schemas import (
    BIGINT,
    MARKET_KEY,
    MARKET_TYPES,
    STATISTIC_TYPES,
    STRING,
    TableSchema,
)
from tidebook.scratch import Scratch
from tidebook.session import run_concurrently
from tidebook.sources.environment import Environment

COMPARED_COLUMNS = ["all_count", "all_volume", "max_buy", "min_sell"]
_ROW_KEY = ["poll_id", *MARKET_KEY]
_OLD_NEW_COLUMN_TYPES = {
    f"{prefix}_{name}": STATISTIC_TYPES[name]
    for name in COMPARED_COLUMNS
    for prefix in ("old", "new")
}

BACKFILL_LOG = TableSchema("backfill_log", dict(poll_id=BIGINT, reason=STRING))
CORRECTIONS = TableSchema(
    "history_corrections",
    dict(
        version=BIGINT,
        poll_id=BIGINT,
        **MARKET_TYPES,
        action=STRING,
        **_OLD_NEW_COLUMN_TYPES,
    ),
)


def backfill(
    environment: Environment, markers: DataFrame, raw_orders: DataFrame
) -> None:
    """Build frames for all new or changed polls in a batch in one pass, without reading the book.

    ``BACKFILL_LOG`` has one row per poll, with a null reason on success and 'no_marker',
    'bad_order' or 'overflow' otherwise. If late-arriving rows change a previously processed poll,
    its frame is replaced or removed in the same commit and the changes are logged to
    ``CORRECTIONS``. Other polls are unaffected.
    """
    with Scratch(environment.spark) as scratch:
        changed = IngestionState(environment, "backfill").take(
            raw_orders, markers, scratch=scratch
        )
        if not changed:
            return
        previous_log = environment.read(BACKFILL_LOG)
        restated_polls = KeySet(changed.polls.select(previous_log), "poll_id")
        old_history = restated_polls.select(environment.history())
        if restated_polls:
            environment.withdraw_frames(restated_polls)
        frames = build_poll_frames(
            changed.unclean.exclude(changed.orders), changed.markers, scratch
        )
        outcomes = scratch.save(_get_poll_outcomes(changed, frames))
        valid_frames = KeySet(
            outcomes.filter(col("reason").isNull()), "poll_id"
        ).select(frames)
        missing_frames = find_missing_frames(environment, valid_frames, scratch)
        updated_log = changed.polls.exclude(previous_log).union(outcomes)
        run_concurrently(
            environment.spark,
            lambda: environment.append_history(missing_frames),
            lambda: environment.replace(BACKFILL_LOG, updated_log),
        )
    if restated_polls:
        corrections = _diff_history(
            old_history, restated_polls.select(environment.history())
        )
        version = lit(environment.version + 1)
        environment.append_log(CORRECTIONS, corrections.withColumn("version", version))
    environment.publish()


def compute_net_corrections(environment: Environment) -> DataFrame:
    """Return the net change between the original and current history per poll and market."""
    agg_by_prefix = {"old": min_by, "new": max_by}
    agg_exprs = (
        agg_by_prefix[name[:3]](name, "version").alias(name)
        for name in _OLD_NEW_COLUMN_TYPES
    )
    return _classify_changes(
        environment.read(CORRECTIONS).groupBy(*_ROW_KEY).agg(*agg_exprs)
    )


def _diff_history(old_history: DataFrame, new_history: DataFrame) -> DataFrame:
    old_df, new_df = (
        frames.select(
            *_ROW_KEY,
            *(col(name).alias(f"{prefix}_{name}") for name in COMPARED_COLUMNS),
        )
        for prefix, frames in (("old", old_history), ("new", new_history))
    )
    return _classify_changes(old_df.join(new_df, _ROW_KEY, "full"))


def _classify_changes(comparison_df: DataFrame) -> DataFrame:
    action = (
        when(col("old_all_count").isNull(), "insert")
        .when(col("new_all_count").isNull(), "delete")
        .otherwise("update")
    )
    is_changed = any_of(
        is_distinct_from(col(f"old_{name}"), col(f"new_{name}"))
        for name in COMPARED_COLUMNS
    )
    return comparison_df.filter(is_changed).select(
        *_ROW_KEY, action.alias("action"), *_OLD_NEW_COLUMN_TYPES
    )


def _get_poll_outcomes(changed: ChangedPolls, frames: DataFrame) -> DataFrame:
    def tag_polls(df: DataFrame, finding: str) -> DataFrame:
        return df.select("poll_id", lit(finding).alias("finding"))

    def has_finding(finding: str) -> Column:
        return bool_or(col("finding") == finding)

    reason = (
        when(~has_finding("marker"), "no_marker")
        .when(has_finding("bad_order"), "bad_order")
        .when(has_finding("overflow"), "overflow")
    )
    return (
        tag_polls(changed.polls.keys, "delivered")
        .union(tag_polls(changed.markers, "marker"))
        .union(tag_polls(changed.unclean.keys, "bad_order"))
        .union(tag_polls(frames.filter("overflow"), "overflow"))
        .groupBy("poll_id")
        .agg(reason.alias("reason"))
    )
