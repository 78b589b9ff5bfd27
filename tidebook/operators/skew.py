"""Skew-resistant joins and running sums for tables dominated by a few hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tidebook.scratch import Scratch

NUM_SALTS = 16
MAX_BROADCAST_ROWS = 250_000
HEAVY_ROWS = 1000
MAX_HOT_KEYS = 10_000


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Mark a narrow, saved table for broadcast if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    return (
        broadcast(lookup_df) if lookup_df.count() <= MAX_BROADCAST_ROWS else lookup_df
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Join ``df`` to a narrow ``lookup_df`` that is cheap to count.

    Uses a broadcast join if the lookup has at most ``MAX_BROADCAST_ROWS`` rows, and a salted join
    otherwise. The count is skipped if ``at_most``, a known upper bound, is within that limit.
    """
    is_known_small = at_most is not None and at_most <= MAX_BROADCAST_ROWS
    if is_known_small or lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df.hint("merge"), join_keys, spread_by, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Join ``df`` to a much smaller ``lookup_df`` on salted keys; supports inner and left joins.

    Each key's rows are spread over ``salts`` partitions by a hash of ``spread_by``, so task retries
    are deterministic. The salt also gives each input its own shuffle and keeps downstream stages
    from inheriting the key's partitioning. Adaptive query execution needs both to split a partition
    that is still skewed, and it broadcasts ``lookup_df`` if runtime statistics show it is small.
    """
    salted_df = df.withColumn("salt", salt(spread_by, salts))
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a narrow, materialized ``lookup_df`` that may have a similar row count.

    Broadcasts the lookup if it has at most ``MAX_BROADCAST_ROWS`` rows; otherwise salts hot keys.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return hot_key_salted_join(df, lookup_df, join_keys, spread_by, how)


def hot_key_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting only the hot keys of ``df``.

    Rows are first counted per key. Each hot key gets a number of salts that scales with its count,
    and only hot keys are replicated in ``lookup_df``. At most ``MAX_HOT_KEYS`` keys are salted,
    which bounds their broadcast and leaves any other key with only a tiny share of the rows.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_hot_key = least(ceil(col("count") / HEAVY_ROWS), lit(num_partitions))
    hot_keys_df = broadcast(
        df.groupBy(*join_keys)
        .count()
        .filter(col("count") > HEAVY_ROWS)
        .orderBy(desc("count"), *join_keys)
        .limit(MAX_HOT_KEYS)
        .select(*join_keys, salts_per_hot_key.alias("salt"))
    )
    salts = coalesce("salt", lit(1))
    salted_df = df.join(hot_keys_df, list(join_keys), "left").withColumn(
        "salt", pmod(xxhash64(*spread_by), salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, list(join_keys), "left").withColumn(
        "salt", explode(sequence(lit(0), salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")


def salt(columns: Sequence[str], salts: int = NUM_SALTS) -> Column:
    """Return a deterministic salt in ``[0, salts)`` from a hash of ``columns``."""
    return pmod(xxhash64(*columns), lit(salts)).cast("int")


def add_running_sums(
    df: DataFrame,
    group: Sequence[str],
    order: Column,
    block: Column,
    amounts: Sequence[str],
    needed: Column | None = None,
) -> DataFrame:
    """Add each amount's running sum (``cum_<amount>``) and group total (``total_<amount>``).

    To avoid processing a whole group in one task, ``block`` splits it into ranges of ``order`` and
    must be non-decreasing in ``order``. One window runs over the block sums, another within blocks.

    ``needed`` filters to the blocks the caller will use, so the others are never sorted. It can
    reference ``before_<amount>``, ``through_<amount>`` and ``total_<amount>``: the cumulative sums
    excluding and including the block, and the group total.
    """
    block_keys = [*group, "block"]
    # A non-nullable join key adds no IsNotNull filter, so both branches can reuse one shuffle.
    blocked_df = df.withColumn("block", coalesce(block, lit(0)))
    group_window = Window.partitionBy(*group).orderBy("block")
    windows = {
        "before": group_window.rowsBetween(Window.unboundedPreceding, -1),
        "through": group_window.rowsBetween(Window.unboundedPreceding, 0),
        "total": group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    offsets_df = (
        blocked_df.groupBy(*block_keys)
        .agg(*(F.sum(amount).alias(amount) for amount in amounts))
        .select(
            *block_keys,
            *(
                coalesce(F.sum(amount).over(window), lit(0)).alias(f"{prefix}_{amount}")
                for amount in amounts
                for prefix, window in windows.items()
            ),
        )
    )
    if needed is not None:
        offsets_df = offsets_df.filter(needed)
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return blocked_df.join(offsets_df, block_keys).select(
        *df.columns,
        *(
            (col(f"before_{a}") + F.sum(a).over(block_window)).alias(f"cum_{a}")
            for a in amounts
        ),
        *(f"total_{amount}" for amount in amounts),
    )


def first_rows(
    df: DataFrame, group: Sequence[Column | str], *order: Column | str
) -> DataFrame:
    """Return the first row of each group, sorted by ``order``.

    Spark also applies this limit before the shuffle, so a huge group shuffles one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") == 1).drop("place")


def split_by_group_size(
    df: DataFrame, group: Sequence[str], max_rows: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_rows`` rows and larger groups (``None`` if absent).

    This lets callers process each small group in a single task and distribute only the large ones.
    """
    large_keys_df = (
        df.groupBy(*group).count().filter(col("count") > max_rows).drop("count")
    )
    if large_keys_df.isEmpty():
        return df, None
    large_keys_df = scratch.save(large_keys_df)
    return df.join(large_keys_df, list(group), "left_anti"), df.join(
        large_keys_df, list(group), "left_semi"
    )
