"""Mirror an environment to a relational database for SQL clients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tidebook.functions.numbers import is_distinct_from
from tidebook.jobs.history import FRAME_KEY
from tidebook.operators.skew import lookup_join
from tidebook.schemas import BIGINT, MARKET_KEY, MARKET_HISTORY, ORDER_BOOK, TableSchema
from tidebook.scratch import Scratch
from tidebook.sources.database import Database
from tidebook.sources.environment import Environment

# Checksum of each region's frame at sync time, to detect changes without reading the mirror back.
MIRRORED_FRAMES = TableSchema(
    "mirrored_frames", dict(region_id=BIGINT, datetime=BIGINT, checksum=BIGINT)
)
MIRROR_TABLES = (ORDER_BOOK, MARKET_HISTORY, MIRRORED_FRAMES)


def sync_to_database(environment: Environment, database: Database) -> None:
    """Sync the environment's order book and history to the database.

    History is synced incrementally: only new or changed frames are written, regardless of age.
    Mirrored frames that have since been deleted or dropped by downsampling are deleted as well.

    The book and the history are each updated in one transaction, and a rerun writes no frames. The
    ``MIRROR_TABLES`` must exist; see ``Database.create``.
    """
    database.replace(ORDER_BOOK, environment.book())
    history = environment.history()
    mirrored = database.read(MIRRORED_FRAMES).withColumnRenamed("checksum", "mirrored")
    checksums = _compute_frame_checksums(history).join(mirrored, FRAME_KEY, "full")
    with Scratch(environment.spark) as scratch:
        changed = scratch.save(
            checksums.filter(is_distinct_from(col("checksum"), col("mirrored")))
        )
        if changed.isEmpty():
            return
        keys = changed.select(FRAME_KEY)
        database.replace_keys(
            keys,
            (
                MARKET_HISTORY,
                lookup_join(history, keys, FRAME_KEY, MARKET_KEY, "left_semi"),
            ),
            (MIRRORED_FRAMES, changed.filter(col("checksum").isNotNull())),
        )


def _compute_frame_checksums(history: DataFrame) -> DataFrame:
    """Compute a ``checksum`` for each region's frame, independent of row order."""
    # xxhash64 skips nulls, so include a null flag for each column in the hash.
    null_flags = (col(name).isNull() for name in MARKET_HISTORY.columns)
    hash_sum = F.sum(
        xxhash64(*MARKET_HISTORY.columns, *null_flags).cast("decimal(28,0)")
    )
    return history.groupBy(*FRAME_KEY).agg(
        (hash_sum % 2**62).cast("long").alias("checksum")
    )
