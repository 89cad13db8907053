"""Two algorithms for aligning a pair of line sequences. Each returns the indices of the matched lines in ``own``."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np

SplitPoints = list[tuple[int, int]]


def _align(
    own: Sequence[int],
    other: Sequence[int],
    split_fn: Callable[[Sequence[int], Sequence[int]], SplitPoints],
) -> list[int]:
    """Match the common prefix and suffix, then split the remainder with ``split_fn`` and repeat on each segment."""
    matched = []
    stack = [(0, len(own), 0, len(other))]
    while stack:
        start, end, other_start, other_end = stack.pop()
        while (
            start < end and other_start < other_end and own[start] == other[other_start]
        ):
            matched.append(start)
            start, other_start = start + 1, other_start + 1
        while (
            start < end
            and other_start < other_end
            and own[end - 1] == other[other_end - 1]
        ):
            end, other_end = end - 1, other_end - 1
            matched.append(end)
        if (
            start < end
            and other_start < other_end
            and (splits := split_fn(own[start:end], other[other_start:other_end]))
        ):
            bounds = [
                (start, other_start),
                *((start + i, other_start + j) for i, j in splits),
                (end, other_end),
            ]
            stack += [
                (i, next_i, j, next_j) for (i, j), (next_i, next_j) in pairwise(bounds)
            ]
    return sorted(matched)


def _find_anchors(own: Sequence[int], other: Sequence[int]) -> SplitPoints:
    """Use patience sorting to find the longest common subsequence of lines that occur exactly once on each side."""
    own_counts = Counter(own)
    other_counts = Counter(other)
    other_index = {
        line: j
        for j, line in enumerate(other)
        if other_counts[line] == own_counts[line] == 1
    }
    pile_tops, chains = [], []
    for i, line in enumerate(own):
        if line in other_index:
            pile = bisect_left(pile_tops, other_index[line])
            pile_tops[pile : pile + 1] = [other_index[line]]
            chains[pile : pile + 1] = [
                ((i, other_index[line]), chains[pile - 1] if pile else None)
            ]
    anchors = []
    chain = chains[-1] if chains else None
    while chain:
        anchor, chain = chain
        anchors.append(anchor)
    return anchors[::-1]


def patience_diff(own: Sequence[int], other: Sequence[int]) -> list[int]:
    """Anchor on lines that are unique on both sides, extend the matches from there, and repeat between anchors."""
    return _align(own, other, _find_anchors)


def _lcs_lengths(own: Sequence[int], other: np.ndarray) -> np.ndarray:
    """Compute the length of the longest common subsequence of ``own`` and each prefix of ``other``."""
    lengths = np.zeros(len(other) + 1, np.int32)
    for line in own:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (other == line))
        )
    return lengths


def _find_midpoint(own: Sequence[int], other: Sequence[int]) -> SplitPoints:
    """Find a split point halfway through ``own`` that preserves a longest common subsequence."""
    if len(own) == 1:
        return [(0, other.index(own[0]))] if own[0] in other else []
    mid, other_lines = len(own) // 2, np.array(other)
    total_lengths = (
        _lcs_lengths(own[:mid], other_lines)
        + _lcs_lengths(own[mid:][::-1], other_lines[::-1])[::-1]
    )
    return [(mid, int(total_lengths.argmax()))] if total_lengths.any() else []


def longest_common_subsequence(own: Sequence[int], other: Sequence[int]) -> list[int]:
    """Run Hirschberg's linear-space algorithm on the lines present in both sequences."""
    common = set(own) & set(other)
    own_indices = [i for i, line in enumerate(own) if line in common]
    matched = _align(
        [own[i] for i in own_indices],
        [line for line in other if line in common],
        _find_midpoint,
    )
    return [own_indices[i] for i in matched]
