"""Split a corpus into shards of near-equal byte size using histogram sort.

See Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993). Documents are sorted
by a 128-bit key: a hash of the text, then ``doc_id``. This randomizes the corpus order and keeps
identical texts adjacent, while still allowing a splitter to fall inside a group of duplicates that
is too large for one shard.
"""

from __future__ import annotations

from bisect import bisect_left
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from tidebook.llm.tasks import (
    array_literal,
    count_below,
    get_shuffle_partitions,
    pack_row_struct,
)
from tidebook.scratch import Scratch

SIGN_OFFSET = 1 << 63
PROBES_PER_SPLITTER = 32


class SplitPoint(NamedTuple):
    """The exact cumulative byte size and row count for all keys up to and including ``key``."""

    key: int
    size: int
    rows: int


class HistogramBin(NamedTuple):
    """The documents between two split points; ``least`` is their minimum key."""

    before: SplitPoint
    least: int
    after: SplitPoint


START_SPLIT_POINT = SplitPoint(-1, 0, 0)


def document_size_bytes() -> Column:
    """Return a document's size in UTF-8 bytes, plus one for the end-of-document marker."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def shard_by_bytes(
    docs: DataFrame, n_shards: int = 16, tolerance: float = 0.005
) -> DataFrame:
    """Add ``shard`` and ``slot``, the document's consecutive 0-based position within its shard.

    Each splitter is within ``tolerance`` (a fraction of the shard size) of its target, or as close
    as document boundaries allow. Shards are subdivided into range partitions, totalling roughly the
    session's shuffle partition count, so that no task sorts a whole shard. The histograms give each
    range's exact row count, so documents are shuffled once and numbered without a second pass.

    Null text has size 1, and a null id sorts first. Duplicate rows get adjacent slots in the same
    shard. If there are fewer documents than shards, some shards are empty. Existing ``shard`` or
    ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("shards must be positive")
    spark = docs.sparkSession
    ranges_per_shard = -(-get_shuffle_partitions(spark) // n_shards)
    doc_id = coalesce(col("doc_id").cast("long"), lit(-SIGN_OFFSET))
    sort_key = struct(xxhash64("text").alias("high"), doc_id.alias("low")).alias("key")
    with Scratch(spark) as scratch:
        sizes = scratch.save(docs.select(sort_key, document_size_bytes().alias("size")))
        splits = [
            START_SPLIT_POINT,
            *find_splitters(sizes, n_shards, ranges_per_shard, tolerance),
        ]

    slot_offsets = [
        split.rows - splits[i - i % ranges_per_shard].rows
        for i, split in enumerate(splits)
    ]
    row_number = F.row_number().over(Window.partitionBy("range").orderBy("key"))
    return (
        pack_row_struct(docs.drop("shard", "slot"), sort_key)
        .withColumn("range", _range_partition_id([split.key for split in splits[1:]]))
        .repartitionById(len(splits), "range")
        .select(
            "row.*",
            floor(col("range") / ranges_per_shard).cast("int").alias("shard"),
            (array_literal(slot_offsets)[col("range")] + row_number - 1).alias("slot"),
        )
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard and sorted by slot. ``path`` must not already exist."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def find_splitters(
    sizes: DataFrame, n_shards: int, ranges_per_shard: int, tolerance: float
) -> list[SplitPoint]:
    """Find the split points that divide ``sizes`` into ``n_shards * ranges_per_shard`` ranges.

    ``sizes`` must have ``key`` and ``size`` columns. Each pass computes the exact cumulative bytes
    at a set of probe keys. If no probe is close enough to a splitter's target, the bin containing
    the target is refined with new probes. Only the histogram is collected to the driver.
    """
    n_ranges = n_shards * ranges_per_shard
    bins = _compute_histogram(sizes, [])
    if not bins:
        return [START_SPLIT_POINT] * (n_ranges - 1)
    total_bytes = bins[-1].after.size
    splitters: dict[int, SplitPoint] = {}
    while True:
        probes: set[int] = set()
        for idx in set(range(1, n_ranges)) - splitters.keys():
            target = total_bytes * idx / n_ranges
            # Splits within a shard only balance task load, so they can use a looser tolerance.
            max_error = (
                total_bytes / n_ranges / 4
                if idx % ranges_per_shard
                else total_bytes / n_shards * tolerance
            )
            lower, min_key, upper = bins[
                bisect_left(bins, target, key=lambda b: b.after.size)
            ]
            nearest = lower if target - lower.size <= upper.size - target else upper
            if (
                abs(nearest.size - target) <= min(max_error, total_bytes / n_ranges / 4)
                or min_key == upper.key
            ):
                splitters[idx] = nearest
            else:
                bin_width, n_steps = upper.key - min_key, PROBES_PER_SPLITTER
                probes.update(
                    min_key + bin_width * step // n_steps for step in range(n_steps + 1)
                )
                probes.add(lower.key)
        if not probes:
            return sorted(splitters.values())
        bins = _compute_histogram(sizes, sorted(probes))


def _compute_histogram(sizes: DataFrame, probes: list[int]) -> list[HistogramBin]:
    """Return the non-empty bins delimited by the probe keys, in key order."""
    bin_stats = sizes.groupBy(_range_partition_id(probes).alias("range")).agg(
        F.sum("size"), count("*"), F.min("key"), F.max("key")
    )
    bins, lower = [], START_SPLIT_POINT
    for _, n_bytes, n_rows, min_key, max_key in sorted(bin_stats.collect()):
        upper = SplitPoint(
            _key_to_int(max_key), lower.size + n_bytes, lower.rows + n_rows
        )
        bins.append(HistogramBin(lower, _key_to_int(min_key), upper))
        lower = upper
    return bins


def _key_to_int(key: Row) -> int:
    return (key.high + SIGN_OFFSET) << 64 | (key.low + SIGN_OFFSET)


def _range_partition_id(sorted_bounds: list[int]) -> Column:
    """Return the row's range id: the number of integer-encoded bounds less than its ``key``."""
    halves = [
        divmod(bound, 1 << 64)
        for bound in sorted_bounds
        if bound != START_SPLIT_POINT.key
    ]
    keys = [
        {"high": high - SIGN_OFFSET, "low": low - SIGN_OFFSET} for high, low in halves
    ]
    n_below = count_below(col("key"), keys, "struct<high: long, low: long>")
    return n_below + (len(sorted_bounds) - len(keys))
