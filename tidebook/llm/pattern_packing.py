"""Pack pieces into sequences by fitting packing patterns to their length histogram.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The fit only
uses a histogram of at most ``classes`` bins, so its cost is independent of corpus size.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    expr,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tidebook.llm.best_fit import best_fit_decreasing
from tidebook.llm.tasks import array_literal, get_shuffle_partitions, pack_row_struct
from tidebook.operators.skew import add_running_sums
from tidebook.scratch import Scratch

SLOTS_SCHEMA = (
    "size long, first_rank long, end_rank long, per_sequence long, first_sequence long"
)


def pack_by_patterns(
    pieces: DataFrame,
    capacity: int = 4096,
    classes: int = 512,
    depth: int = 12,
    pool_pieces: int = 20_000,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is between 1 and ``capacity``.

    1. Round lengths up to one of ``classes`` size classes and build a histogram.
    2. Enumerate patterns of at most ``depth`` pieces that fill a sequence, and use non-negative
       least squares to find the repeat counts that best match the histogram.
    3. Round the repeat counts, and assign the pieces of each size to pattern slots by rank.
    4. Pack the unassigned pieces with best-fit decreasing, in pools of ``pool_pieces``.

    Existing ``sequence_id`` and ``offset`` columns are overwritten, and other columns pass through
    unchanged, including nulls. Every row, including duplicates, is placed exactly once. Ties are
    broken by row hash, so the result is deterministic. Empty input gives an empty result, and a null
    or out-of-range length raises ``ValueError``.
    """
    spark = pieces.sparkSession
    scratch = Scratch(pieces.sparkSession)
    classes = min(classes, capacity)
    length = col("length").cast("long")
    size = when(length.between(1, capacity), ceil(length * classes / capacity))
    sized_pieces = scratch.save(
        pack_row_struct(pieces.drop("sequence_id", "offset"), size.alias("size"))
    )
    counts = dict(sized_pieces.groupBy("size").count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    histogram = np.array([counts.get(size, 0) for size in range(classes + 1)])
    slots, assigned_counts, num_sequences = _allocate_slots(
        plan_patterns(histogram, depth), classes
    )

    ranked = scratch.save(_rank_within_size(sized_pieces))
    # Small enough to broadcast: at most three rows per pattern, and at most `classes` patterns in use.
    slots_df = spark.range(1).select(
        inline(array_literal(slots, f"struct<{SLOTS_SCHEMA}>"))
    )
    rank = col("rank")
    repeat_index = expr("(rank - first_rank) div per_sequence")
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    pattern_packed = (
        ranked.join(broadcast(slots_df), "size")
        .filter((rank >= col("first_rank")) & (rank < col("end_rank")))
        .withColumn("sequence_id", col("first_sequence") + repeat_index)
        .withColumn(
            "offset", F.sum("row.length").over(sequence_window) - col("row.length")
        )
        .select("row", "sequence_id", "offset")
    )

    # Number leftovers consecutively and assign them round-robin, so each size is spread across pools.
    leftover_counts = histogram - assigned_counts
    num_pools = max(1, -(-int(leftover_counts.sum()) // pool_pieces))
    size_index = col("size").cast("int")
    leftover_index = (
        rank
        + array_literal((np.cumsum(leftover_counts) - histogram).tolist())[size_index]
    )
    leftovers = ranked.filter(
        rank >= array_literal(assigned_counts.tolist())[size_index]
    ).select(
        "row",
        leftover_index.alias("number"),
        (leftover_index % num_pools).alias("pool"),
    )
    best_fit_packed = _pack_leftovers(
        leftovers, capacity, num_sequences, pool_pieces, pattern_packed.schema
    )
    return pattern_packed.unionByName(best_fit_packed).select(
        "row.*", "sequence_id", "offset"
    )


def plan_patterns(histogram: np.ndarray, depth: int) -> list[tuple[Counter, int]]:
    """Return ``(pieces per size, repeat count)`` pairs that together never exceed ``histogram``."""
    sizes, copies = enumerate_patterns(histogram > 0, depth)
    selected, repeats = fit_repeats(sizes, copies, histogram.astype(float))
    patterns = [
        _count_pieces_per_size(sizes[pattern], copies[pattern]) for pattern in selected
    ]
    available = histogram.copy()
    allocated = np.zeros(len(selected), np.int64)
    # Allocate the floored counts first, so rounding up cannot use pieces that another pattern needs.
    for target_repeats in (np.floor(repeats + 1e-6), np.round(repeats)):
        for index in np.argsort(allocated - repeats, kind="stable"):
            max_extra = min(
                available[size] // per_sequence
                for size, per_sequence in patterns[index].items()
            )
            extra = min(int(target_repeats[index]) - allocated[index], max_extra)
            allocated[index] += extra
            for size, per_sequence in patterns[index].items():
                available[size] -= extra * per_sequence
    return [
        (pattern, int(count)) for pattern, count in zip(patterns, allocated) if count
    ]


def enumerate_patterns(
    size_mask: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate patterns that fill a sequence with up to two pieces plus copies of a smaller size.

    Only sizes set in ``size_mask`` are used. Returns three sizes and three copy counts per pattern;
    size 0 with a count of 0 marks an unused entry.
    """
    max_size = len(size_mask) - 1
    is_allowed = np.append(True, size_mask[1:])
    second, third = (
        grid.ravel() for grid in np.meshgrid(*[np.flatnonzero(is_allowed)] * 2)
    )
    batches = []
    for third_copies in range(1, depth + 1):
        first = max_size - second - third_copies * third
        # Keep only the canonical form of each pattern, with all copies of its smallest size in `third`.
        is_canonical = (
            (third > 0) & (first >= second) & ((first > third) | (first == 0))
        )
        is_canonical &= (second > third) | (second == 0)
        batch = np.column_stack([first, second, third, first > 0, second > 0])[
            is_canonical
        ]
        batch = batch[
            is_allowed[batch[:, 0]] & (batch[:, 3:].sum(axis=1) + third_copies <= depth)
        ]
        batches.append(np.column_stack([batch, np.full(len(batch), third_copies)]))
    patterns = np.asfortranarray(np.concatenate(batches))
    return patterns[:, :3], patterns[:, 3:]


def fit_repeats(
    sizes: np.ndarray, copies: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active patterns and their repeats, using Lawson-Hanson non-negative least squares.

    The inverse Gram matrix is updated incrementally as patterns enter or leave the active set.
    """
    active = np.empty(0, np.int64)
    repeats = np.empty(0)
    gram_inv = np.empty((0, 0))
    weights = copies.astype(float)

    def compute_histogram(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
        piece_counts = weights[patterns] * counts[:, None]
        return np.bincount(
            sizes[patterns].ravel(), piece_counts.ravel(), len(histogram)
        )

    def dot_patterns(patterns: np.ndarray | slice, vector: np.ndarray) -> np.ndarray:
        return sum(vector[sizes[patterns, i]] * weights[patterns, i] for i in range(3))

    inverse_norms = 1 / np.linalg.norm(weights, axis=1)
    for _ in range(10 * len(histogram) if len(sizes) else 0):
        gains = (
            dot_patterns(slice(None), histogram - compute_histogram(active, repeats))
            * inverse_norms
        )
        entering = gains.argmax(keepdims=True)
        column = compute_histogram(entering, np.ones(1))
        gram_column = dot_patterns(active, column)
        projection_coeffs = gram_inv @ gram_column
        schur_complement = column @ column - gram_column @ projection_coeffs
        if gains[entering[0]] <= 1e-6 * histogram.max() or schur_complement < 1e-9:
            break
        update_vector = np.append(projection_coeffs, -1)
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            update_vector, update_vector / schur_complement
        )
        active = np.append(active, entering)
        repeats = np.append(repeats, 0)
        while (solution := gram_inv @ dot_patterns(active, histogram)).min() < 0:
            negative_idx = np.flatnonzero(solution < 0)
            step_sizes = repeats[negative_idx] / (
                repeats[negative_idx] - solution[negative_idx]
            )
            leaving = negative_idx[step_sizes.argmin()]
            repeats = np.delete(
                repeats + step_sizes.min() * (solution - repeats), leaving
            )
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            gram_inv = np.delete(np.delete(gram_inv, leaving, 0), leaving, 1)
            active = np.delete(active, leaving)
        repeats = solution
    return active, repeats


def _count_pieces_per_size(sizes: np.ndarray, copies: np.ndarray) -> Counter:
    return Counter(np.repeat(sizes, copies).tolist())


def _allocate_slots(
    plan: list[tuple[Counter, int]], classes: int
) -> tuple[list[dict], np.ndarray, int]:
    """Return a plan's ``SLOTS_SCHEMA`` rows, assigned piece counts by size, and sequence count."""
    slots = []
    assigned_counts = np.zeros(classes + 1, np.int64)
    num_sequences = 0
    for pattern, repeats in plan:
        for size, per_sequence in pattern.items():
            first_rank = int(assigned_counts[size])
            assigned_counts[size] += per_sequence * repeats
            slots.append(
                {
                    "size": size,
                    "first_rank": first_rank,
                    "end_rank": first_rank + per_sequence * repeats,
                    "per_sequence": per_sequence,
                    "first_sequence": num_sequences,
                }
            )
        num_sequences += repeats
    return slots, assigned_counts, num_sequences


def _rank_within_size(sized_pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each size, without shuffling a whole size to one task."""
    hashed = sized_pieces.withColumns({"draw": xxhash64("row"), "one": lit(1)})
    bucket = pmod("draw", lit(get_shuffle_partitions(sized_pieces.sparkSession)))
    numbered = add_running_sums(hashed, ["size"], col("draw"), bucket, ["one"])
    return numbered.select("row", "size", (col("cum_one") - 1).alias("rank"))


def _pack_leftovers(
    leftovers: DataFrame,
    capacity: int,
    first_sequence_id: int,
    pool_pieces: int,
    schema: StructType,
) -> DataFrame:
    def pack_pool(pool):
        pool = pool.sort_by("number")
        rows = pool["row"].combine_chunks()
        bins, offsets = best_fit_decreasing(rows.field("length").to_numpy(), capacity)
        base_id = first_sequence_id + pool["pool"][0].as_py() * pool_pieces
        return pa.table({"row": rows, "sequence_id": base_id + bins, "offset": offsets})

    return leftovers.groupBy("pool").applyInArrow(pack_pool, schema)
