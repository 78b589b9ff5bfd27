"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidebook.llm.arrays import (
    dictionary_encode_lists,
    flatten_utf8,
    parent_row_indices,
    run_starts,
)

# ASCII character classes, each measured as a fraction of the text's bytes.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "prose_punctuation": ".,;:?'\"()-",
    "symbols": "!#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    *CHARACTER_CLASSES,
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_lines",
)
SHORT_WORD_BYTES = 3


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, with columns in ``STATISTIC_NAMES`` order.

    To make the features closer to normally distributed, sizes are log-transformed and ratios use
    the variance-stabilizing arcsine square root transform. Null or empty text gives all zeros.
    """
    data, bounds = flatten_utf8(texts)
    n_rows, n_bytes = len(texts), np.diff(bounds)
    byte_counts = np.bincount(
        parent_row_indices(bounds) * 256 + data, minlength=n_rows * 256
    ).reshape(n_rows, 256)

    word_ids, word_bounds, vocabulary = dictionary_encode_lists(
        pc.ascii_split_whitespace(texts)
    )
    n_words = np.diff(word_bounds)
    row_idx = parent_row_indices(word_bounds)
    word_lengths = pc.binary_length(vocabulary).to_numpy()[word_ids]
    n_distinct_words, mode_counts = _distinct_and_mode_counts(word_ids, row_idx, n_rows)
    is_adjacent_duplicate = (word_ids[1:] == word_ids[:-1]) & (
        row_idx[1:] == row_idx[:-1]
    )

    line_ids, line_bounds, _ = dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    n_lines = np.diff(line_bounds)
    n_distinct_lines, _ = _distinct_and_mode_counts(
        line_ids, parent_row_indices(line_bounds), n_rows
    )

    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(
                np.bincount(row_idx, word_lengths, n_rows) / np.maximum(n_words, 1)
            ),
            np.log1p(n_words / np.maximum(n_lines, 1)),
            *(
                _arcsine_sqrt_ratio(
                    byte_counts[:, list(chars.encode())].sum(axis=1), n_bytes
                )
                for chars in CHARACTER_CLASSES.values()
            ),
            _arcsine_sqrt_ratio(
                np.bincount(row_idx, word_lengths <= SHORT_WORD_BYTES, n_rows), n_words
            ),
            _arcsine_sqrt_ratio(n_distinct_words, n_words),
            _arcsine_sqrt_ratio(mode_counts, n_words),
            _arcsine_sqrt_ratio(
                np.bincount(row_idx[1:], is_adjacent_duplicate, n_rows), n_words
            ),
            _arcsine_sqrt_ratio(n_lines - n_distinct_lines, n_lines),
        ]
    )


def _distinct_and_mode_counts(
    codes: np.ndarray, row_idx: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's number of distinct codes and the count of its most frequent code."""
    keys = np.sort(row_idx << 32 | codes)
    starts = run_starts(keys)
    mode_counts = np.zeros(n_rows, np.int64)
    np.maximum.at(mode_counts, keys[starts] >> 32, np.diff(starts, append=len(keys)))
    return np.bincount(keys[starts] >> 32, minlength=n_rows), mode_counts


def _arcsine_sqrt_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(numerator / np.maximum(denominator, 1)))
