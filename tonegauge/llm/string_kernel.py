"""The gap-weighted subsequence kernel between short strings and a fixed list of landmarks.

Two strings are similar if they share subsequences. Each occurrence is weighted by ``decay`` raised
to the number of skipped characters (Lodhi et al., "Text classification using string kernels",
2002). Inserting a character therefore down-weights a word's subsequences without removing any.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from tonegauge.llm.arrays import runs

# Strings are padded on both sides so that their start and end contribute to the kernel.
_PAD_CHAR = " "
_CODE_POINT_BITS = 21
_CELLS_PER_BATCH = 1 << 19


class SubsequenceKernel:
    """Cosine similarity of strings to ``landmarks`` over subsequences of ``order`` characters."""

    def __init__(self, landmarks: Sequence[str], order: int, decay: float):
        if not 1 <= order <= 3:
            raise ValueError("subsequences have one, two or three characters")
        self.landmarks = list(landmarks)
        self._order = order
        self._decay = decay
        batches = list(_batch_by_length(self.landmarks, len(self.landmarks)))
        keys = [self._occurrences(code_points)[0].ravel() for _, code_points in batches]
        self._known = np.unique(np.concatenate(keys))
        self._vectors = np.zeros((len(self._known), len(self.landmarks)), np.float32)
        for indices, code_points in batches:
            self._vectors[:, indices] = self._unit_vectors(code_points).T

    def steps(self, strings: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (string indices, cosine similarities to landmarks) in memory-bounded batches."""
        for indices, code_points in _batch_by_length(
            strings, max(1, _CELLS_PER_BATCH // len(self._known))
        ):
            yield indices, self._unit_vectors(code_points) @ self._vectors

    def cosines(self, strings: Sequence[str]) -> np.ndarray:
        """Return cosine similarities with one row per string and one column per landmark."""
        matrix = np.zeros((len(strings), len(self.landmarks)), np.float32)
        for indices, similarities in self.steps(strings):
            matrix[indices] = similarities
        return matrix

    def _occurrences(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the integer key and gap weight of every subsequence of equal-length strings."""
        positions = np.array(
            list(combinations(range(code_points.shape[1]), self._order))
        )
        keys = np.zeros((len(code_points), len(positions)), np.int64)
        for column in positions.T:
            keys = (keys << _CODE_POINT_BITS) | code_points[:, column]
        return keys, self._decay ** (
            positions[:, -1] - positions[:, 0] + 1 - self._order
        )

    def _unit_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Project each string's normalized feature vector onto the landmarks' subsequences."""
        keys, weights = self._occurrences(code_points)
        n_features = len(self._known)
        columns = np.minimum(np.searchsorted(self._known, keys), n_features - 1)
        values = (self._known[columns] == keys) * (
            weights / self._lengths(code_points)[:, None]
        )
        vectors = np.zeros((len(code_points), n_features), np.float32)
        flat_indices = np.arange(len(code_points))[:, None] * n_features + columns
        np.add.at(
            vectors.ravel(), flat_indices.ravel(), values.astype(np.float32).ravel()
        )
        return vectors

    def _lengths(self, code_points: np.ndarray) -> np.ndarray:
        """Compute each string's norm, ``sqrt(K(s, s))``, with the standard kernel recurrence."""
        positions = np.arange(code_points.shape[1])
        gaps = positions[None, :] - positions[:, None] - 1
        gap_weights = np.triu(self._decay ** np.maximum(gaps, 0), 1).astype(np.float32)
        partial_kernel = matches = (
            code_points[:, :, None] == code_points[:, None, :]
        ).astype(np.float32)
        for _ in range(self._order - 1):
            partial_kernel = matches * (gap_weights.T @ partial_kernel @ gap_weights)
        return np.sqrt(partial_kernel.sum(axis=(1, 2)))


def nystroem_map(gram: np.ndarray) -> np.ndarray:
    """Compute the Nystroem map from kernel values to features, given the landmarks' Gram matrix.

    Dot products of these features approximate the kernel and are exact for landmarks.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float64))
    above_tolerance = eigenvalues > 1e-6 * eigenvalues[-1]
    return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def _batch_by_length(
    strings: Sequence[str], batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch non-empty strings by length, yielding their indices and padded code points."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    order = np.argsort(lengths, kind="stable")
    for run_start, run_length in zip(*runs(lengths[order])):
        for start in range(run_start, run_start + run_length, batch_size):
            indices = order[start : min(start + batch_size, run_start + run_length)]
            padded = (
                _PAD_CHAR
                + (2 * _PAD_CHAR).join([strings[i] for i in indices.tolist()])
                + _PAD_CHAR
            )
            code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
            yield indices, code_points.reshape(len(indices), -1)
