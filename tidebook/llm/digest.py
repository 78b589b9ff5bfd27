"""Similarity digests built from statistically improbable features.

Based on Roussev, "Data Fingerprinting with Similarity Digests" (2010), with windows sized for text.
Each byte window is ranked by how unusual its entropy is. A window that is the rarest in many
overlapping neighbourhoods becomes a feature, and features are added to a sequence of small Bloom
filters. Digests are corpus-independent, so they can be compared across runs.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tidebook.llm.arrays import (
    POSITION_BITS,
    WINDOWS_PER_STEP,
    lengths_to_bounds,
    flatten_utf8,
    run_starts,
    mix64,
    window_argmin,
    window_hashes,
)

WINDOW = 32
NEIGHBOURHOOD = 32
MIN_VOTES = 8
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Entropy is measured in thousandths of a window's maximum. Prose clusters around the typical value.
# Windows below the floor are repeated characters and separator lines, which unrelated texts share.
TYPICAL_ENTROPY = 700
ENTROPY_FLOOR = 300

FIXED_POINT = 1 << 16
FILTER_PAIRS_PER_STEP = 1 << 16


def compute_digests(texts: pa.Array) -> list[bytes]:
    """Return each text's concatenated Bloom filters. Only null or empty texts have no filters."""
    data, bounds = flatten_utf8(texts)
    features = [
        _extract_features(data[start:end]) for start, end in pairwise(bounds.tolist())
    ]
    counts = np.array([len(text_features) for text_features in features])
    filter_bounds = lengths_to_bounds(-(-counts // FEATURES_PER_FILTER))
    feature_indices = np.arange(counts.sum()) - np.repeat(
        lengths_to_bounds(counts)[:-1], counts
    )
    filter_indices = (
        np.repeat(filter_bounds[:-1], counts) + feature_indices // FEATURES_PER_FILTER
    )
    hashes = mix64(np.concatenate(features))
    bits = np.zeros((filter_bounds[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, FILTER_BITS)
        bits[filter_indices, bit_indices] = True
    filters = np.packbits(bits, axis=1)
    return [
        filters[start:end].tobytes() for start, end in pairwise(filter_bounds.tolist())
    ]


def likeness(first: bytes, second: bytes) -> float:
    """Return the symmetric similarity of two digests, from 0 (unrelated) to 1 (identical).

    A pair of filters is scored by its bit overlap beyond chance, normalized so identical filters
    score 1. Each filter's best score against the other digest is averaged, weighted by popcount.
    """
    if first == second or not first or not second:
        return float(first == second)
    left, right = (
        np.frombuffer(digest, (np.uint64, FILTER_BITS // 64))
        for digest in (first, second)
    )
    left_bits, right_bits = (
        np.bitwise_count(filters).sum(axis=1) for filters in (left, right)
    )
    left_best = np.zeros(len(left))
    right_best = np.zeros(len(right))
    step = max(1, FILTER_PAIRS_PER_STEP // len(right))
    for chunk in (slice(start, start + step) for start in range(0, len(left), step)):
        overlap = np.bitwise_count(left[chunk, None] & right).sum(axis=2)
        product = left_bits[chunk, None] * right_bits
        scores = (overlap - product / FILTER_BITS) / (
            np.sqrt(product) - product / FILTER_BITS
        )
        left_best[chunk] = scores.max(axis=1, initial=0)
        right_best = np.maximum(right_best, scores.max(axis=0))
    weighted_sum = left_best @ left_bits + right_best @ right_bits
    return min(1.0, float(weighted_sum / (left_bits.sum() + right_bits.sum())))


def window_entropies(data: np.ndarray) -> np.ndarray:
    """Return the entropy of each sliding window, in thousandths of the maximum.

    Entropy is updated incrementally from the counts of the bytes entering and leaving the window.
    The sums use integer arithmetic, so a window's value does not depend on its position.
    """
    padded = np.full(len(data) + 2 * (WINDOW - 1), -1, np.int16)
    padded[WINDOW - 1 : 1 - WINDOW] = data
    shifted = np.ndarray((2 * WINDOW - 1, len(data)), np.int16, padded, strides=(2, 2))
    matches = (shifted == shifted[WINDOW - 1]).view(np.uint8)
    entering_counts = matches[: WINDOW - 1].sum(axis=0, dtype=np.uint8)
    leaving_counts = matches[WINDOW:, :-WINDOW].sum(axis=0, dtype=np.uint8)
    deltas = _GROWTH.take(entering_counts)
    deltas[WINDOW:] -= _GROWTH.take(leaving_counts)
    return 1000 - deltas.cumsum()[WINDOW - 1 :] * 1000 // _GROWTH.sum()


def _extract_features(data: np.ndarray) -> np.ndarray:
    """Return the hashes of a text's distinct features, in order of first appearance."""
    if len(data) <= WINDOW:
        return window_hashes(data, len(data)) if len(data) else np.empty(0, np.uint64)
    num_windows = len(data) - WINDOW + 1
    width = min(NEIGHBOURHOOD, num_windows)
    candidates = []
    hashes = []
    for offset in range(0, num_windows - width + 1, WINDOWS_PER_STEP):
        chunk = data[offset : offset + WINDOWS_PER_STEP + width + WINDOW - 2]
        rarest = window_argmin(_PRECEDENCE.take(window_entropies(chunk)), width)
        starts = run_starts(rarest)
        candidates.append(np.stack([offset + starts, offset + rarest[starts]]))
        hashes.append(window_hashes(chunk, WINDOW)[rarest[starts]])
    starts, positions = np.concatenate(candidates, axis=1)
    runs = run_starts(positions)
    votes = np.append(starts[runs[1:]], num_windows - width + 1) - starts[runs]
    features = np.concatenate(hashes)[runs[votes >= min(MIN_VOTES, votes.max())]]
    return np.fromiter(dict.fromkeys(features.tolist()), np.uint64)


def _entropy_delta_table() -> np.ndarray:
    """Build a fixed-point table of the increase in ``c * log2(c)`` as count ``c`` grows by one."""
    counts = np.arange(WINDOW + 1)
    return np.diff(
        np.round(counts * np.log2(np.maximum(counts, 1)) * FIXED_POINT).astype(np.int64)
    )


def _entropy_precedence_table() -> np.ndarray:
    """Build a sort key per entropy value: rarer values first, those below the floor last."""
    entropy = np.arange(1001)
    ranks = np.where(
        entropy < ENTROPY_FLOOR, 2000 - entropy, 1000 - abs(entropy - TYPICAL_ENTROPY)
    )
    return ranks.astype(np.uint64) << POSITION_BITS


_GROWTH = _entropy_delta_table()
_PRECEDENCE = _entropy_precedence_table()
