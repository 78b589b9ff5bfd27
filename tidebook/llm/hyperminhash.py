"""HyperMinHash sketches of word-shingle sets, computed per batch of texts.

See Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017). The top bits of a shingle's hash
select a bucket. Each bucket stores its minimum hash as a 16-bit float: the number of leading zeros
and the ten bits after the first set bit. A register value of 0 marks an empty bucket.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidebook.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    dictionary_encode_lists,
    parent_row_indices,
    concat_ranges,
    run_starts,
    mix64,
)

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
FLOAT_BITS = 53


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``shingle_size`` words.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A text shorter than
    ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    codes, bounds, vocabulary = dictionary_encode_lists(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    word_counts = np.diff(bounds)
    # Zero-pad each text so that short texts still fill one shingle.
    starts = lengths_to_bounds(word_counts + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes[codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + len(hashes)]
    hashes = mix64(hashes)
    ends = starts[:-1] + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(hashes[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [shingles[run_starts(shingles)] for shingles in sorted_shingles]


def registers(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Build a sketch, one row of ``BUCKETS`` registers, for each sorted shingle set."""
    hashes = np.concatenate(shingle_sets)
    bounds = lengths_to_bounds([len(shingles) for shingles in shingle_sets])
    register_indices = parent_row_indices(bounds) * BUCKETS + (
        hashes >> (64 - BUCKET_BITS)
    ).astype(np.int64)
    min_indices = run_starts(register_indices)
    hash_suffixes = np.maximum(
        hashes[min_indices] << BUCKET_BITS >> (64 - FLOAT_BITS), 1
    )
    fraction, exponent = np.frexp(hash_suffixes.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    sketches = np.zeros((len(shingle_sets), BUCKETS), "<u2")
    sketches.ravel()[register_indices[min_indices]] = (
        FLOAT_BITS - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return sketches


def rows_per_band(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band size with false negative rate <= ``miss_rate`` at ``similarity``."""
    band_sizes = range(1, BUCKETS + 1)
    valid_sizes = (
        rows
        for rows in band_sizes
        if (1 - similarity**rows) ** (BUCKETS // rows) <= miss_rate
    )
    return max(valid_sizes, default=1)


def compute_band_keys(sketches: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of ``band_size`` registers, seeded with the band index."""
    num_bands = BUCKETS // band_size
    bands = _densify(sketches)[:, : num_bands * band_size].reshape(
        len(sketches), num_bands, band_size
    )
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(band_size):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def _densify(sketches: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own pseudorandom probe order.

    Otherwise short texts would collide on empty bands. See Shrivastava, "Optimal Densification
    for Fast and Accurate Minwise Hashing" (2017). Each value is tagged with its source bucket.
    """
    random_keys = mix64(np.arange(BUCKETS * BUCKETS, dtype=np.uint64) + GOLDEN_GAMMA)
    probe_order = random_keys.reshape(BUCKETS, BUCKETS).argsort(axis=1)
    tagged = np.where(
        sketches > 0, sketches + (np.arange(BUCKETS, dtype=np.uint32) << 16), 0
    )
    dense = tagged.copy()
    row, bucket = np.nonzero((sketches == 0) & sketches.any(axis=1, keepdims=True))
    for start, end in pairwise([0, 1, 4, 16, 64, BUCKETS]):
        candidates = tagged[row[:, None], probe_order[bucket, start:end]]
        fill_values = candidates[np.arange(len(row)), (candidates > 0).argmax(axis=1)]
        dense[row, bucket] = fill_values
        row = row[fill_values == 0]
        bucket = bucket[fill_values == 0]
    return dense


def register_match_rate(
    sketch: np.ndarray, other_sketches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the match rate over buckets occupied in either sketch, and the count of those buckets."""
    num_occupied = np.count_nonzero(other_sketches | sketch, axis=1)
    return (
        1
        - np.count_nonzero(other_sketches != sketch, axis=1)
        / np.maximum(num_occupied, 1),
        num_occupied,
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum hash is approximately exponentially distributed. Two minima collide when
    they have the same exponent and the same quantized mantissa.
    """
    rate = size / BUCKETS
    other_rates = other_sizes[:, None] / BUCKETS
    joint_rate = rate + other_rates
    lower_bounds = 0.5 ** np.arange(1, 33)
    survival = np.exp(-joint_rate * lower_bounds)
    collision_prob = (
        rate
        * other_rates
        / joint_rate
        * (survival - survival**2)
        * lower_bounds
        / (1 << MANTISSA_BITS)
    )
    return BUCKETS * collision_prob.sum(axis=1)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate a non-empty set's Jaccard similarity to others, corrected for chance collisions."""
    match_rate, num_occupied = register_match_rate(sketch, other_sketches)
    return match_rate - expected_collisions(size, other_sizes) / num_occupied
