"""A signature tree that finds similar sets within one tile by dual-tree traversal."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

FAN_OUT = 4
# Number of 64-bit bitmap words intersected per traversal batch.
_WORDS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class _Level:
    """A tree level: each node has the OR of its sets' bitmaps, size range and maximum popcount."""

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    max_bits: np.ndarray

    def parents(self) -> "_Level":
        return _Level(
            _reduce_children(np.bitwise_or, self.bitmaps),
            _reduce_children(np.minimum, self.min_size),
            _reduce_children(np.maximum, self.max_size),
            _reduce_children(np.maximum, self.max_bits),
        )


class SignatureTree:
    """Finds pairs of sets with a Jaccard similarity of at least ``threshold_percent / 100``.

    Sets are given as distinct (``set_ids``, ``tokens``) pairs, both zero-based. Each token shared
    by two or more sets gets its own bit, so the upper bound on the overlap of two nodes is exact
    at the leaves. Leaves are ordered so that sets with common tokens are close together.
    """

    def __init__(
        self,
        set_ids: np.ndarray,
        tokens: np.ndarray,
        n_sets: int,
        threshold_percent: int,
    ):
        self._percent = threshold_percent
        sizes = np.bincount(set_ids, minlength=n_sets)
        is_shared = np.bincount(tokens) > 1
        n_bits = int(is_shared.sum())
        set_ids = set_ids[is_shared[tokens]]
        bits = tokens[is_shared[tokens]]
        bits = (np.cumsum(is_shared) - 1)[bits]
        bitmaps = np.zeros((n_sets, n_bits // 64 + 1), np.uint64)
        word_indices = set_ids * bitmaps.shape[1] + (bits >> 6)
        np.add.at(
            bitmaps.ravel(), word_indices, np.uint64(1) << (bits & 63).astype(np.uint64)
        )

        n_shared = np.bincount(set_ids, minlength=n_sets)
        mean_bit = np.bincount(set_ids, bits, n_sets) // np.maximum(n_shared, 1)
        self._order = np.lexsort((sizes, mean_bit))
        leaves = (values[self._order] for values in (bitmaps, sizes, sizes, n_shared))
        self._levels = [_Level(*leaves)]
        while len(self._levels[-1].bitmaps) > 1:
            self._levels.append(self._levels[-1].parents())

    def similar_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each similar pair once, in batches of (left set, right set, intersection size)."""
        return self._traverse(np.arange(len(self._order)))

    def connect(self, labels: np.ndarray) -> np.ndarray:
        """Return the smallest label in each set's connected component.

        Sets are connected if they are similar or have equal ``labels``. Already connected node
        pairs are skipped, which avoids an all-pairs comparison on a tile of near-duplicates.
        """
        unique_labels, groups = np.unique(labels, return_inverse=True)
        for left, right, _ in self._traverse(groups):
            _union_groups(groups, left, right)
        return unique_labels[groups]

    def _traverse(
        self, groups: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse node pairs depth-first. The caller may merge ``groups`` between batches."""
        batch_size = max(1, _WORDS_PER_BATCH // self._levels[0].bitmaps.shape[1])
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        groups_by_level = self._sole_groups(groups)
        while stack:
            height, left, right = stack.pop()
            node_groups = groups_by_level[height]
            is_unconnected = (node_groups[left] != node_groups[right]) | (
                node_groups[left] < 0
            )
            left, right, overlap = self._prune(
                self._levels[height], left[is_unconnected], right[is_unconnected]
            )
            if height:
                left, right = self._child_pairs(
                    left, right, len(self._levels[height - 1].bitmaps)
                )
                for i in range(0, len(left), batch_size):
                    stack.append(
                        (
                            height - 1,
                            left[i : i + batch_size],
                            right[i : i + batch_size],
                        )
                    )
            elif len(left):
                yield self._order[left], self._order[right], overlap
                groups_by_level = self._sole_groups(groups)

    def _prune(self, level: _Level, left: np.ndarray, right: np.ndarray):
        """Keep the node pairs whose overlap upper bound could meet the similarity threshold."""
        popcounts = np.bitwise_count(level.bitmaps[left] & level.bitmaps[right])
        overlap = popcounts.sum(axis=1, dtype=np.int64)
        for nodes in (left, right):
            overlap = np.minimum(
                overlap, np.minimum(level.max_size, level.max_bits)[nodes]
            )
        sizes = sum(
            np.maximum(level.min_size[nodes], overlap) for nodes in (left, right)
        )
        is_candidate = (overlap > 0) & (
            100 * overlap >= self._percent * (sizes - overlap)
        )
        return left[is_candidate], right[is_candidate], overlap[is_candidate]

    @staticmethod
    def _child_pairs(left: np.ndarray, right: np.ndarray, n_children: int):
        left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT * FAN_OUT), FAN_OUT)
        left = left[:, None] * FAN_OUT + left_offsets
        right = right[:, None] * FAN_OUT + right_offsets
        is_valid = (left <= right) & (right < n_children)
        return left[is_valid], right[is_valid]

    def _sole_groups(self, groups: np.ndarray) -> list[np.ndarray]:
        """Return each node's group id per level, or -1 if its sets span multiple groups."""
        levels = [groups[self._order]]
        while len(levels[-1]) > 1:
            min_group = _reduce_children(np.minimum, levels[-1])
            max_group = _reduce_children(np.maximum, levels[-1])
            levels.append(np.where(min_group == max_group, min_group, -1))
        return levels


def _reduce_children(combine: np.ufunc, children: np.ndarray) -> np.ndarray:
    return combine.reduceat(children, np.arange(0, len(children), FAN_OUT))


def _union_groups(groups: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the groups of each pair of sets in place, keeping the smallest group id."""
    while (groups[left] != groups[right]).any():
        parents = np.arange(len(groups))
        endpoints = groups[left], groups[right]
        np.minimum.at(parents, np.maximum(*endpoints), np.minimum(*endpoints))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        groups[:] = parents[groups]
