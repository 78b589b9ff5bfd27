"""Compact and vacuum an environment's storage without changing the data visible to readers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tidebook import filesystem
from tidebook.operators.keyset import KeySet
from tidebook.schemas import TableSchema
from tidebook.sources.environment import (
    BOOK,
    BOOK_REGIONS,
    HISTORY,
    DOWNSAMPLED_HISTORY,
    Environment,
)
from tidebook.sources.poll_store import get_tombstone_table
from tidebook.sources.store import GRACE_SECONDS, PartFolder

SMALL_PART_BYTES = 64 << 20
MERGE_EVERY = 32

log = logging.getLogger(__name__)


def vacuum(environment: Environment, grace: float = GRACE_SECONDS) -> list[str]:
    """Compact small parts and delete parts superseded more than ``grace`` seconds ago.

    A process deletes only the parts it wrote itself. Returns the paths of orphaned book and history
    parts written by other processes, to be removed when no writer is running.
    """
    environment.refresh()
    environment.retrying(lambda: compact_parts(environment))
    environment.expire(grace)
    referenced_parts = environment.parts_in_use(grace)
    orphaned_paths = [
        environment.part_path(table, part)
        for table in (BOOK, HISTORY, DOWNSAMPLED_HISTORY)
        for part in environment.parts_in_storage(table)
        if part not in referenced_parts
    ]
    for path in orphaned_paths:
        log.warning(
            "%s: unused, but written by another run: %s", environment.name, path
        )
    return orphaned_paths


def run_maintenance(environment: Environment, grace: float = GRACE_SECONDS) -> None:
    """Compact small parts if needed and expire superseded ones. Run after each scanner batch."""
    recent_parts = environment.parts(HISTORY)[-MERGE_EVERY:]
    if (
        sum(_is_small_part(environment, HISTORY, part) for part in recent_parts)
        == MERGE_EVERY
    ):
        environment.retrying(lambda: compact_parts(environment, dead_share=0.5))
    environment.expire(grace)


def compact_parts(environment: Environment, dead_share: float = 0.0) -> None:
    """Compact each table's small parts, and parts with logically deleted rows, into one part.

    A large book part is rewritten if more than ``dead_share`` of its orders have been superseded.
    The old parts stay visible until the new ones are published, and a rerun is a no-op.
    """
    _compact_book(environment, dead_share)
    for table in (HISTORY, DOWNSAMPLED_HISTORY):
        tombstoned = (
            environment.read(get_tombstone_table(table))
            .select("rows_part")
            .distinct()
            .collect()
        )
        if to_compact := _select_parts_to_compact(
            environment, table, {row.rows_part for row in tombstoned}
        ):
            environment.append_history(environment.read_parts(table, to_compact), table)
            environment.keep_only(table, set(environment.parts(table)) - to_compact)
            if tombstoned:
                environment.keep_only(get_tombstone_table(table), [])
    if any(map(environment.has_changed, (BOOK, HISTORY, DOWNSAMPLED_HISTORY))):
        environment.publish()


def summarize_visible_rows(environment: Environment) -> DataFrame:
    """Return the ``row_count`` and ``volume_sum`` visible to readers, per table and region."""
    return _count_rows_by_region(environment.book(), environment.history())


def stored_rows(environment: Environment) -> DataFrame:
    """Like :func:`summarize_visible_rows`, but over all stored data files, referenced or not."""
    storage = PartFolder(environment.spark, environment.location)
    book, history, downsampled = (
        storage.read_parts(table, storage.parts_in_storage(table))
        for table in (BOOK, HISTORY, DOWNSAMPLED_HISTORY)
    )
    return _count_rows_by_region(book, history.union(downsampled))


def _count_rows_by_region(book: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate each table separately, so counts of the same files in one query share a scan."""

    def summarize_table(
        table: TableSchema, df: DataFrame, volume_col: str
    ) -> DataFrame:
        totals = df.groupBy("region_id").agg(
            count("*").alias("row_count"), F.sum(volume_col).alias("volume_sum")
        )
        return totals.select(lit(table.name).alias("table_name"), "*")

    return summarize_table(BOOK, book, "volume").union(
        summarize_table(HISTORY, history, "all_volume")
    )


def _compact_book(environment: Environment, dead_share: float) -> None:
    region_index = environment.read(BOOK_REGIONS).select(
        "region_id", col("book_part").alias("part"), lit(True).alias("live")
    )
    parts = environment.parts(BOOK)
    large_parts = [
        part for part in parts if not _is_small_part(environment, BOOK, part)
    ]
    # Multiple small parts are always compacted, so there is no need to count their orders.
    parts_to_scan = large_parts if len(parts) - len(large_parts) > 1 else parts
    dead_count = F.sum(when(col("live").isNull(), col("count")))
    bloated_parts = (
        environment.read_parts(BOOK, parts_to_scan)
        .groupBy("part", "region_id")
        .count()
        .join(region_index, ["part", "region_id"], "left")
        .groupBy("part")
        .agg((dead_count > dead_share * F.sum("count")).alias("wasteful"))
        .filter("wasteful")
    )
    if to_compact := _select_parts_to_compact(
        environment, BOOK, {row.part for row in bloated_parts.collect()}
    ):
        regions = region_index.filter(col("part").isin(sorted(to_compact)))
        orders = KeySet(regions, "region_id").select(environment.book())
        environment.replace_regions(regions, orders.hint("rebalance", "region_id"))


def _is_small_part(environment: Environment, table: TableSchema, part: str) -> bool:
    return (
        filesystem.size(environment.spark, environment.part_path(table, part))
        < SMALL_PART_BYTES
    )


def _select_parts_to_compact(
    environment: Environment, table: TableSchema, bloated_parts: set[str]
) -> set[str]:
    parts = set(environment.parts(table))
    small_parts = {part for part in parts if _is_small_part(environment, table, part)}
    return (
        small_parts | (bloated_parts & parts)
        if bloated_parts & parts or len(small_parts) > 1
        else set()
    )
