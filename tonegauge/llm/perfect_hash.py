"""A minimal perfect hash function over SHA-256 digests, built as a cascade of bit arrays.

At each level, the remaining digests are hashed into twice as many cells. A digest with no collision
sets its cell's bit; colliding digests move to the next level. A digest's slot is its bit's rank
(the number of preceding set bits), so ``n`` digests map to slots 0 to ``n`` - 1, using about 3.3
bits each.
(Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal perfect hashing", 2017.)
"""

from dataclasses import dataclass

import numpy as np

from tonegauge.llm.arrays import mix64, counts_to_offsets

_CELLS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Per-level cell counts and concatenated bit arrays. Digests are rows of four 64-bit ints."""

    level_cells: list[int]
    bits: bytes

    @classmethod
    def build(cls, digests: np.ndarray) -> "PerfectHash":
        """Build the hash function for ``digests``, which must be distinct."""
        level_cells, bits = [], b""
        while len(digests):
            if len(level_cells) == 200:
                raise ValueError("the digests are not distinct")
            n_cells = 64 * (_CELLS_PER_KEY * len(digests) // 64 + 1)
            cells = _hash_to_cells(digests, len(level_cells), n_cells)
            is_singleton = np.bincount(cells, minlength=n_cells) == 1
            level_cells.append(n_cells)
            bits += np.packbits(is_singleton, bitorder="little").tobytes()
            digests = digests[~is_singleton[cells]]
        return cls(level_cells, bits)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Look up each digest's slot. Unknown digests map to -1 or to a known digest's slot."""
        words = np.frombuffer(self.bits, "<u8")
        rank_offsets = counts_to_offsets(np.bitwise_count(words))
        slots = np.full(len(digests), -1)
        pending = np.arange(len(digests))
        first_cell = 0
        for level, n_cells in enumerate(self.level_cells):
            word, bit = np.divmod(
                first_cell + _hash_to_cells(digests[pending], level, n_cells), 64
            )
            bit_mask = np.uint64(1) << bit.astype(np.uint64)
            found = (words[word] & bit_mask) != 0
            rank = rank_offsets[word] + np.bitwise_count(
                words[word] & (bit_mask - np.uint64(1))
            )
            slots[pending[found]] = rank[found]
            pending = pending[~found]
            first_cell = first_cell + n_cells
        return slots


def _hash_to_cells(digests: np.ndarray, level: int, n_cells: int) -> np.ndarray:
    hashes = np.full(len(digests), level, np.uint64)
    for digest_word in digests.T:
        hashes = mix64(hashes + digest_word)
    return (hashes % np.uint64(n_cells)).astype(np.int64)
