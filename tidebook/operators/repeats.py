"""Deduplication of large tables without sorting or shuffling rows that have a unique key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    shiftright,
    xxhash64,
)

from tidebook.functions.numbers import any_of
from tidebook.operators.skew import first_rows
from tidebook.scratch import Scratch

ROWS_PER_TASK = 1_000_000
# A key seen at least HOT_KEY_THRESHOLD times in a sample of SAMPLE_SIZE rows is a known duplicate
# and is excluded from the full count.
SAMPLE_SIZE = 100_000
HOT_KEY_THRESHOLD = 100
# A Bloom filter has at most 2 ** BLOCK_BITS blocks of WORDS_PER_BLOCK 64-bit words (about 13 MB).
BLOCK_BITS = 18
WORDS_PER_BLOCK = 6


class BloomFilter:
    """A Bloom filter of key ``hashes`` from :func:`key_hashes`, small enough to broadcast.

    It has no false negatives, and a false positive rate of about 1% at ten million keys. With
    ``scratch`` it is materialised eagerly; otherwise it is rebuilt whenever its results are read.
    """

    def __init__(self, hashes: DataFrame, scratch: Scratch | None = None) -> None:
        block, bits = _get_bloom_position(col("key_hash"))
        one = lit(1).cast("long")
        blocks = hashes.groupBy(block.alias("filter_block")).agg(
            *(
                bit_or(call_function("shiftleft", one, bit)).alias(word)
                for word, bit in bits
            )
        )
        self._blocks = scratch.save(blocks) if scratch else blocks

    def split(self, rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches on ``key`` and definite non-matches."""
        block, bits = _get_bloom_position(xxhash64(*key))
        probed = rows.withColumn("filter_block", block).join(
            broadcast(self._blocks), "filter_block", "left"
        )
        is_absent = any_of(
            bit_get(coalesce(word, lit(0)), bit) == 0 for word, bit in bits
        )
        return probed.filter(~is_absent).select(rows.columns), probed.filter(
            is_absent
        ).select(rows.columns)


def key_hashes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``key_hash`` of each row. Equal keys hash equally, even if they contain nulls."""
    return rows.select(xxhash64(*key).alias("key_hash"))


def split_duplicate_candidates(
    rows: DataFrame,
    key: Sequence[str],
    scratch: Scratch | None = None,
    total: int | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into possible duplicates on ``key`` and rows whose key is known to be unique.

    A table small enough to sort in one task is returned whole as ``(rows, None)``. Checking the
    size triggers a count, unless the caller passes the row count as ``total``.
    """
    if total is None:
        total = rows.count()
    if total <= ROWS_PER_TASK:
        return rows, None
    return BloomFilter(
        _find_duplicate_hashes(key_hashes(rows, key), total), scratch
    ).split(rows, key)


def first_per_key(
    rows: DataFrame,
    key: Sequence[str],
    *order: Column | str,
    scratch: Scratch | None = None,
    total: int | None = None,
) -> DataFrame:
    """Deduplicate on ``key`` like :func:`first_rows`, for a table that is cheap to scan repeatedly.

    Only hashes are shuffled to find duplicate keys. Candidate rows are sorted in evenly sized
    partitions and compared on the full key, so hash collisions cannot drop rows. All other rows
    keep their partition and order. With ``scratch``, rereading the result needs no shuffle.
    Passing the row count as ``total`` saves one scan.
    """
    candidates, unique_rows = split_duplicate_candidates(rows, key, scratch, total)
    if unique_rows is None:
        return first_rows(candidates, key, *order)
    rebalanced = candidates.withColumn("key_hash", xxhash64(*key)).hint(
        "rebalance", "key_hash"
    )
    deduplicated = first_rows(rebalanced.drop("key_hash"), key, *order)
    return unique_rows.union(scratch.save(deduplicated) if scratch else deduplicated)


def _find_duplicate_hashes(hashes: DataFrame, row_count: int) -> DataFrame:
    """Return hashes that occur more than once, detecting hot keys by sampling to avoid skew."""
    spark = hashes.sparkSession
    sample_counts = (
        hashes.sample(min(1.0, SAMPLE_SIZE / row_count), seed=0)
        .groupBy("key_hash")
        .count()
    )
    hot_hashes = [
        row.key_hash
        for row in sample_counts.filter(col("count") >= HOT_KEY_THRESHOLD).collect()
    ]
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )
    # Repartition first: map-side aggregation would hold all the keys of an input split in memory.
    repartitioned = hashes.filter(~col("key_hash").isin(hot_hashes)).repartition(
        num_partitions, "key_hash"
    )
    duplicates = (
        repartitioned.groupBy("key_hash").count().filter(col("count") > 1).drop("count")
    )
    return duplicates.union(
        spark.range(1).select(explode(lit(hot_hashes).cast("array<long>")))
    )


def _get_bloom_position(key_hash: Column) -> tuple[Column, list[tuple[str, Column]]]:
    """Return a hash's block index and a (column name, bit index) pair per word of the block."""

    def extract_bits(offset: int, width: int) -> Column:
        return shiftright(key_hash, offset).bitwiseAND(2**width - 1)

    bits = [
        extract_bits(BLOCK_BITS + 6 * word, 6).cast("int")
        for word in range(WORDS_PER_BLOCK)
    ]
    return extract_bits(0, BLOCK_BITS), [
        (f"filter_word_{word}", bit) for word, bit in enumerate(bits)
    ]
