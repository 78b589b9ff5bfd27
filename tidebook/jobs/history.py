"""Jobs that append frames to an environment's history or downsample it."""

from __future__ import annotations

import logging
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidebook.functions.clock import DAY, HOUR, floor_to, current_epoch_seconds, utc_day
from tidebook.operators.frames import book_frame
from tidebook.operators.keyset import KeySet
from tidebook.operators.regions import parse_region_config
from tidebook.operators.skew import lookup_join
from tidebook.operators.upkeep import get_hourly_last_frames
from tidebook.schemas import HISTORY_KEY, MARKET_KEY
from tidebook.scratch import Scratch
from tidebook.session import run_concurrently
from tidebook.sources.environment import HISTORY, DOWNSAMPLED_HISTORY, Environment

FRAME_KEY = ["region_id", "datetime"]

AppendOutcome = Literal["stored", "already_stored", "no_markets", "overflow"]

log = logging.getLogger(__name__)


def append_frames(environment: Environment, frames: DataFrame) -> bool:
    """Append frames missing from the history, regardless of age; return whether any were added.

    ``frames`` must contain complete frames for each region. Rows are deduplicated before writing.
    """
    with Scratch(environment.spark) as scratch:
        existing_keys = _get_stored_frame_keys(environment, frames, scratch)
        if (
            frames.select(FRAME_KEY)
            .distinct()
            .join(existing_keys, FRAME_KEY, "left_anti")
            .isEmpty()
        ):
            return False
        environment.append_history(
            _exclude_frames(frames.dropDuplicates(HISTORY_KEY), existing_keys)
        )
    environment.publish()
    return True


def find_missing_frames(
    environment: Environment, frames: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the rows of ``frames`` whose region and timestamp are not yet in the history."""
    return _exclude_frames(frames, _get_stored_frame_keys(environment, frames, scratch))


def record_frame(environment: Environment, frame: DataFrame) -> AppendOutcome:
    """Append the output of ``book_frame``. If it is skipped, the reason is logged and returned."""
    if overflow_market := frame.filter("overflow").select(*MARKET_KEY).first():
        log.warning(
            "%s: frame not stored; price too large in %s",
            environment.name,
            overflow_market,
        )
        return "overflow"
    if append_frames(environment, frame.drop("overflow")):
        log.info("%s: frame stored", environment.name)
        return "stored"
    outcome = "no_markets" if frame.isEmpty() else "already_stored"
    log.warning("%s: frame not stored: %s", environment.name, outcome)
    return outcome


def record_book_frame(
    environment: Environment, frame_time: int | None = None
) -> tuple[int, AppendOutcome]:
    """Record a frame of the full book at ``frame_time`` (default: now); return time and outcome."""
    frame_time = current_epoch_seconds() if frame_time is None else frame_time
    with Scratch(environment.spark) as scratch:
        frame = book_frame(environment.book(), frame_time, scratch)
        return frame_time, record_frame(environment, frame)


def record_configured_frames(
    root: str, config: DataFrame, book: DataFrame, frame_time: float, scratch: Scratch
) -> DataFrame:
    """Record and return a frame of the configured regions for each environment under ``root``.

    An environment whose region list has an unparseable entry is logged and skipped. The book is
    aggregated once for all environments.
    """
    region_config = scratch.save(
        parse_region_config(config).drop("entry_id", "region_ord").distinct()
    )
    valid_regions = region_config.filter("usable").drop("usable")
    frame = book_frame(
        KeySet(valid_regions, "region_id").select(book), frame_time, scratch
    )
    frames = scratch.save(
        lookup_join(frame, valid_regions, ["region_id"], spread_by=MARKET_KEY)
    )
    for env_name, is_usable in (
        region_config.select("environment", "usable").distinct().toLocalIterator()
    ):
        if is_usable:
            env_frame = frames.filter(col("environment") == env_name).drop(
                "environment"
            )
            record_frame(Environment(book.sparkSession, root, env_name), env_frame)
        else:
            log.warning(
                "%s: refused; its region list has an unreadable entry", env_name
            )
    return frames


def downsample_history(
    environment: Environment, full_resolution_seconds: int = DAY
) -> None:
    """Downsample history older than ``full_resolution_seconds`` to the last frame per market and hour.

    Age is measured from the latest frame. Previously downsampled hours are rewritten only if late
    frames have arrived for them. The old files remain active until the new ones are fully written,
    so an interruption loses no data.
    """
    time_col = col("datetime")
    raw_history = environment.read(HISTORY)
    earliest_hour, latest_time = raw_history.agg(
        floor_to(F.min(time_col), HOUR), F.max(time_col)
    ).first()
    if latest_time is None:
        return
    cutoff = (latest_time - full_resolution_seconds) // HOUR * HOUR
    downsampled_parts = set(environment.parts(DOWNSAMPLED_HISTORY))
    overlap = _filter_time_range(
        environment.read_parts(DOWNSAMPLED_HISTORY, downsampled_parts),
        earliest_hour,
        cutoff - 1,
    )
    parts_to_rewrite = {row.part for row in overlap.select("part").distinct().collect()}
    old_frames = raw_history.filter(time_col < cutoff).union(
        environment.read_parts(DOWNSAMPLED_HISTORY, parts_to_rewrite).drop("part")
    )
    recent_frames = raw_history.filter(time_col >= cutoff).dropDuplicates(HISTORY_KEY)
    new_downsampled_part, recent_part = run_concurrently(
        environment.spark,
        lambda: environment.append_history(
            get_hourly_last_frames(old_frames), DOWNSAMPLED_HISTORY
        ),
        lambda: environment.append_history(recent_frames),
    )
    environment.keep_only(
        DOWNSAMPLED_HISTORY,
        downsampled_parts - parts_to_rewrite | {new_downsampled_part},
    )
    environment.keep_only(HISTORY, [recent_part])
    environment.publish()


def _filter_time_range(history: DataFrame, start_time: int, end_time: int) -> DataFrame:
    """Filter history to an inclusive time range, with partition pruning on ``utc_day``."""
    partition_filter = col("utc_day").between(
        utc_day(lit(start_time)), utc_day(lit(end_time))
    )
    return history.filter(
        partition_filter & col("datetime").between(start_time, end_time)
    )


def _get_stored_frame_keys(
    environment: Environment, frames: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the history's distinct region and timestamp keys within the time range of ``frames``.

    The keys are materialized so that repeated counts and joins scan the history only once.
    """
    history = environment.history()
    if not environment.parts(HISTORY) and not environment.parts(DOWNSAMPLED_HISTORY):
        return history.select(FRAME_KEY)
    start_time, end_time = frames.agg(F.min("datetime"), F.max("datetime")).first()
    return scratch.save(
        _filter_time_range(history, start_time or 0, end_time or 0)
        .select(FRAME_KEY)
        .distinct()
    )


def _exclude_frames(frames: DataFrame, keys: DataFrame) -> DataFrame:
    return lookup_join(frames, keys, FRAME_KEY, spread_by=MARKET_KEY, how="left_anti")
