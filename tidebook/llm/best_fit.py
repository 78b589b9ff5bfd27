"""Best-fit-decreasing bin packing, using a segment tree over the bins' free space.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np


class FreeSpaceTree:
    """Segment tree of open bins keyed by free space. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        node = self._leaves + free_space
        while node and self._largest[node] < free_space:
            self._largest[node] = free_space
            node //= 2

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits ``length``; return its id and free space, or ``None``."""
        max_free = self._largest
        if max_free[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (max_free[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            max_free[node] = 0
            while node := node // 2:
                max_free[node] = max(max_free[2 * node], max_free[2 * node + 1])
        return bin_id, free_space


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin id and offset. Equal lengths are packed in input order."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    tree, num_bins = FreeSpaceTree(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = tree.take(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > length:
            tree.add(bin_id, free_space - length)
    return bins, offsets
