"""Jobs that update an environment's order book from decoded order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidebook.operators.book import apply_changes, book_changes
from tidebook.operators.ingest import get_latest_valid_snapshots
from tidebook.operators.keyset import KeySet
from tidebook.operators.skew import lookup_join
from tidebook.schemas import BIGINT, FLOAT, INT, STRING, TableSchema
from tidebook.scratch import Scratch
from tidebook.session import run_concurrently
from tidebook.sources.environment import Environment

CHANGE_LOG = TableSchema(
    "book_changes",
    dict(
        region_id=BIGINT,
        id=STRING,
        action=STRING,
        old_price=FLOAT,
        new_price=FLOAT,
        old_volume=INT,
        new_volume=INT,
    ),
)


def replace_polled_regions(
    environment: Environment, markers: DataFrame, raw_orders: DataFrame
) -> None:
    """Overwrite each polled region with its latest valid snapshot, even if empty; keep the rest."""
    with Scratch(environment.spark) as scratch:
        environment.replace_regions(
            *get_latest_valid_snapshots(markers, raw_orders, scratch)
        )
    environment.publish()


def merge_polled_regions(
    environment: Environment, markers: DataFrame, raw_orders: DataFrame
) -> DataFrame:
    """Produce the same book as :func:`replace_polled_regions` using inserts, updates and deletes.

    The changes are appended to ``CHANGE_LOG`` in the same commit as the book, and returned.
    """
    with Scratch(environment.spark) as scratch:
        regions, snapshot = get_latest_valid_snapshots(markers, raw_orders, scratch)
        existing_orders = KeySet(regions, "region_id").select(environment.book())
        changes = scratch.save(book_changes(existing_orders, snapshot))
        merged_orders = lookup_join(
            apply_changes(existing_orders, changes), regions, ["region_id"], ["id"]
        )
        log_entries = changes.withColumns(
            {
                f"{prefix}_{name}": col(prefix)[name]
                for prefix in ("old", "new")
                for name in ("price", "volume")
            }
        )
        log_part, _ = run_concurrently(
            environment.spark,
            lambda: environment.append(CHANGE_LOG, log_entries),
            lambda: environment.replace_regions(regions, merged_orders),
        )
    environment.publish()
    return environment.read_parts(CHANGE_LOG, [log_part]).drop("part")
