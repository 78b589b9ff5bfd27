"""Find maximal repeats in a small set of text fragments using an enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
All fragments contain the same *anchor* string, each at its own byte offset (``lead``). Any repeat
that meets the minimum length has that anchor at the same relative offset in every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise


def common_prefix_length(first: bytes, second: bytes) -> int:
    length = min(len(first), len(second))
    difference = int.from_bytes(first[:length], "big") ^ int.from_bytes(
        second[:length], "big"
    )
    return length - (difference.bit_length() + 7) // 8


def iter_lcp_intervals(lcp: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield the internal nodes of the LCP interval tree in post-order, using a stack.

    ``lcp[i]`` is the length of the longest common prefix (LCP) of suffixes ``i - 1`` and ``i``, and
    is 0 at both ends. Each node is ``(depth, first, last)``, where suffixes ``first`` through
    ``last`` share a prefix of length ``depth``.
    """
    stack = [(0, 0)]
    for index, depth in enumerate(lcp):
        first = index - 1
        while depth < stack[-1][0]:
            interval_depth, first = stack.pop()
            yield interval_depth, first, index - 1
        if depth > stack[-1][0]:
            stack.append((depth, first))


def find_maximal_repeats(
    fragments: Sequence[bytes],
    anchor_offsets: Sequence[int],
    is_recurring: Sequence[bool],
    min_length: int,
) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    """Yield each maximal repeat of at least ``min_length`` bytes with its (fragment, offset) pairs.

    Fragments must be distinct; one flagged in ``is_recurring`` occurs several times and is itself a
    repeat. Every LCP interval is right-maximal, and is reported if it is also left-maximal: its
    suffixes are not all preceded by the same byte, or one of them starts its fragment.
    """
    left_extensions = _find_left_extension_lengths(
        fragments, anchor_offsets, is_recurring
    )
    suffixes = sorted(
        (fragment[anchor_offset - extension :], fragment_idx, anchor_offset - extension)
        for fragment_idx, (fragment, anchor_offset) in enumerate(
            zip(fragments, anchor_offsets)
        )
        for extension in left_extensions
        if 0 <= anchor_offset - extension <= len(fragment) - min_length
    )
    prefix_lengths = (
        (
            common_prefix_length(prev, curr)
            if prev[:min_length] == curr[:min_length]
            else 0
        )
        for (prev, _, _), (curr, _, _) in pairwise(suffixes)
    )
    lcp = [0, *prefix_lengths, 0]
    preceding_bytes = [
        fragments[fragment_idx][offset - 1] if offset else -1
        for _, fragment_idx, offset in suffixes
    ]
    cumulative_changes = [
        0,
        *accumulate(
            prev != curr or prev < 0 for prev, curr in pairwise(preceding_bytes)
        ),
    ]
    for depth, first, last in iter_lcp_intervals(lcp):
        if cumulative_changes[last] > cumulative_changes[first]:
            yield suffixes[first][0][:depth], [
                suffix[1:] for suffix in suffixes[first : last + 1]
            ]
    for index, (suffix, fragment_idx, offset) in enumerate(suffixes):
        if (
            offset == 0
            and is_recurring[fragment_idx]
            and max(lcp[index : index + 2]) < len(suffix)
        ):
            yield suffix, [(fragment_idx, 0)]


def _find_left_extension_lengths(
    fragments: Sequence[bytes],
    anchor_offsets: Sequence[int],
    is_recurring: Sequence[bool],
) -> set[int]:
    """Return the distances before the anchor at which a maximal repeat can start.

    Only suffixes starting at these distances need to be sorted. Each distance is how far a pair of
    fragments matches to the left of the anchor. Once the prefixes before the anchor are reversed
    and sorted, comparing adjacent pairs is enough to find them all.
    """
    reversed_prefixes = sorted(
        fragment[:offset][::-1] for fragment, offset in zip(fragments, anchor_offsets)
    )
    lengths = {
        common_prefix_length(prev, curr) for prev, curr in pairwise(reversed_prefixes)
    }
    return lengths | {
        offset for offset, recurs in zip(anchor_offsets, is_recurring) if recurs
    }
