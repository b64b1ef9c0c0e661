"""NumPy utilities for executor-side processing."""

from collections.abc import Iterator

import numpy as np

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each n-gram of ``hashes``, indexed by start position."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = np.full(count, n, np.uint64)
    for offset in range(n):
        ngram_hashes = ngram_hashes * GOLDEN_RATIO_64 + hashes[offset : offset + count]
    return mix64(ngram_hashes)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive ``(start, length)`` slices exceeding ``limit`` by at most their last item."""
    starts, lengths = runs(counts_to_offsets(sizes)[:-1] // limit)
    return zip(starts.tolist(), lengths.tolist())


class HashKeySet:
    """A set of 64-bit hashes with a bitmap prefilter that rejects most misses in one lookup."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        n_bits = len(self.keys).bit_length() + 3
        self._shift = np.uint64(64 - n_bits)
        self._present = np.zeros(1 << n_bits, bool)
        self._present[self.keys >> self._shift] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching ``probes`` and their indices in ``keys``."""
        candidates = np.flatnonzero(self._present[probes >> self._shift])
        key_indices = np.minimum(
            np.searchsorted(self.keys, probes[candidates]), len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == probes[candidates]
        return candidates[is_match], key_indices[is_match]
