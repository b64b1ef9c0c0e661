"""Smith-Waterman local alignment of two word sequences, in linear memory."""

from typing import NamedTuple

import numpy as np

# Per-word match score, mismatch penalty and gap (insertion or deletion) penalty.
MATCH, MISMATCH, GAP = 2, 1, 1


class Alignment(NamedTuple):
    """The best alignment score and its word span ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, finding its start by aligning backwards from its end."""
    score, query_end, end = _find_max_score_cell(query, passage)
    _, _, length = _find_max_score_cell(query[:query_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _find_max_score_cell(
    query: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the score matrix's maximum and the row and column of its first occurrence."""
    # Adding the cumulative gap penalties turns the dependency along a row into a running maximum.
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_idx, word in enumerate(query, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, -MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] - GAP), 0)
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        col_idx = int(row.argmax())
        if row[col_idx] > best[0]:
            best = int(row[col_idx]), row_idx, col_idx
    return best
