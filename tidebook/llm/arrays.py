"""Shared NumPy and Arrow helpers for processing a batch of rows inside a task.

Variable-length rows are stored as one flat array plus offsets, called *bounds*: row ``i`` is
``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Number of sliding windows per chunk, sized to keep the working set in the CPU cache.
WINDOWS_PER_STEP = 1 << 15
POSITION_BITS = 24


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def to_list_array(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), flat)


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of ``texts`` and their bounds, treating nulls as empty strings."""
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, filled.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def dictionary_encode_lists(
    lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode each list's non-empty strings; return the codes, bounds and dictionary."""
    flat = lists.flatten()
    non_empty = pc.binary_length(flat).to_numpy() > 0
    bounds = lengths_to_bounds(non_empty)[
        lengths_to_bounds(pc.fill_null(lists.value_lengths(), 0).to_numpy())
    ]
    encoded = flat.filter(non_empty).dictionary_encode()
    return encoded.indices.to_numpy(), bounds, encoded.dictionary


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixer with full avalanche."""
    mixed = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` bytes in ``data``.

    Requires ``len(data) >= width``. Each step combines two window hashes, up to doubling the width.
    """
    span = 8 if width >= 8 else 1
    hashes = (
        np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1) * GOLDEN_GAMMA
    )
    hashes ^= hashes >> 32
    while span < width:
        step = min(span, width - span)
        combined = hashes[:-step] * MIX_MULTIPLIERS[0]
        combined += hashes[step:]
        combined ^= combined >> 29
        hashes, span = combined, span + step
    hashes *= MIX_MULTIPLIERS[1]
    return hashes


def window_argmin(keys: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` 64-bit keys.

    The low ``POSITION_BITS`` bits of each key are ignored, since they are used to store its index.
    """
    index_mask = np.uint64((1 << POSITION_BITS) - 1)
    minima = keys & ~index_mask
    minima |= np.arange(len(keys), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & index_mask).view(np.int64)
