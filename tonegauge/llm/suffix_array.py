"""An enhanced suffix array over one shard's segments, with LCP interval tree traversal."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tonegauge.llm.arrays import runs
from tonegauge.llm.blocks import TextBlock


class MaximalRepeat(NamedTuple):
    """A maximal repeat: the common prefix of the suffix array interval ``[low, high)``.

    ``heads`` holds the earliest position of each child interval. Every other occurrence is also a
    later occurrence of a longer repeat.
    """

    length: int
    low: int
    high: int
    heads: list[int]


class SuffixArray:
    """A generalized suffix array over byte strings; matches never cross string boundaries.

    ``suffixes`` holds the sorted suffix positions, ``common[i]`` the longest common prefix (LCP)
    length of suffixes ``i`` and ``i + 1``, and ``offsets`` the start position of each string.
    """

    def __init__(self, segments: pa.Array):
        block = TextBlock(segments)
        self.offsets = block.offsets
        self._symbols = block.data.astype(np.int32) + 1
        self._symbols[block.offsets[1:] - 1] = 257 + np.arange(len(segments))
        self.suffixes, levels = _sort_suffixes(self._symbols)
        self.common = _compute_lcp(self.suffixes, levels)

    def maximal_repeats(self, min_length: int) -> Iterator[MaximalRepeat]:
        """Yield repeats of at least ``min_length`` that cannot be extended in either direction.

        Traverses the LCP interval tree bottom-up in one pass, using a stack of open intervals.
        Every interval is right-maximal by construction. It is reported if it is also left-diverse,
        meaning the symbols preceding its suffixes are not all the same.
        """
        lcp = np.where(self.common >= min_length, self.common, 0)
        preceding_symbols = self._symbols[self.suffixes - 1]
        change_counts = np.concatenate(
            [[0], np.cumsum(preceding_symbols[1:] != preceding_symbols[:-1])]
        )
        indices = _find_left_diverse_candidates(lcp, change_counts)
        columns = (
            indices,
            self.suffixes[indices],
            lcp[indices],
            change_counts[indices],
        )

        stack: list[tuple[int, int, int, list[int]]] = []
        for index, head, lcp_length, n_changes in zip(
            *(column.tolist() for column in columns)
        ):
            low, changes_at_low = index, n_changes
            while stack and stack[-1][0] > lcp_length:
                length, low, changes_at_low, heads = stack.pop()
                heads.append(head)
                head = min(heads)
                if n_changes > changes_at_low:
                    yield MaximalRepeat(length, low, index + 1, heads)
            if stack and stack[-1][0] == lcp_length:
                stack[-1][3].append(head)
            elif lcp_length:
                stack.append((lcp_length, low, changes_at_low, [head]))


def _sort_suffixes(
    symbols: np.ndarray,
) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Sort suffixes by prefix doubling, packing as many ranks as fit into each sort key.

    Returns the suffix array and the (prefix width, ranks) pair of each round.
    """
    ranks, width, levels = symbols, 1, []
    while True:
        levels.append((width, ranks))
        rank_bits = int(ranks.max()).bit_length()
        keys = np.zeros(len(ranks), np.int64)
        for slot in range(63 // rank_bits):
            shifted_ranks = ranks[slot * width :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        width *= 63 // rank_bits
        order = np.argsort(keys)
        ranks = np.empty(len(keys), np.int32)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) != 0, dtype=np.int32)
        if ranks[order[-1]] == len(ranks):
            return order, levels


def _compute_lcp(
    suffixes: np.ndarray, levels: list[tuple[int, np.ndarray]]
) -> np.ndarray:
    """Compute the LCP array by comparing adjacent suffixes' ranks at decreasing prefix widths."""
    left = suffixes[:-1].copy()
    right = suffixes[1:].copy()
    for width, ranks in reversed(levels):
        matches = np.flatnonzero(ranks[left] == ranks[right])
        while len(matches):
            left[matches] += width
            right[matches] += width
            matches = matches[ranks[left[matches]] == ranks[right[matches]]]
    return np.append(left - suffixes[:-1], 0)


def _find_left_diverse_candidates(
    lcp: np.ndarray, change_counts: np.ndarray
) -> np.ndarray:
    """Return the indices in top-level LCP intervals that may contain a left-diverse interval."""
    starts, lengths = runs(np.concatenate([[0], np.cumsum(lcp[:-1] == 0)]))
    return np.flatnonzero(
        np.repeat(change_counts[starts + lengths - 1] > change_counts[starts], lengths)
    )
