"""Texts packed into a single byte buffer for vectorized tokenization and hashing within a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonegauge.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_group_indices,
    mix64,
    counts_to_offsets,
    slices_by_size,
)

# Small enough for the working arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 18

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about ``limit`` bytes of ``column``."""
    for batch in batches:
        for start, length in slices_by_size(
            pc.binary_length(batch[column]).to_numpy() + 1, limit
        ):
            yield batch.slice(start, length)


class TextBlock:
    """A buffer of non-null, newline-terminated UTF-8 texts; text ``i`` starts at ``offsets[i]``."""

    def __init__(self, texts: pa.Array):
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        lines = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, newline
        )
        self.offsets = counts_to_offsets(pc.binary_length(lines).to_numpy())
        self.data = np.frombuffer(lines.buffers()[2] or b"", np.uint8, self.offsets[-1])

    def eight_bytes(self) -> np.ndarray:
        """Return the eight bytes starting at each byte offset as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def words(self, in_word: np.ndarray | None = None) -> "Words":
        """Tokenize into maximal runs of the ``in_word`` mask; split on ASCII whitespace by default."""
        if in_word is None:
            in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        return Words(self, in_word, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in a block. Text ``i`` starts at word index ``offsets[i]``."""

    block: TextBlock
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across blocks."""
        chunks = self.block.eight_bytes()
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
        long_word_idx = np.flatnonzero(lengths > 8)
        group_idx, chunk_idx = expand_group_indices((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[group_idx]
        byte_offsets = 8 * (chunk_idx + 1)
        tail_chunks = chunks[self.starts[word_idx] + byte_offsets]
        tail_chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        np.add.at(
            hashes, word_idx, mix64(mix64(tail_chunks) + byte_offsets.astype(np.uint64))
        )
        return mix64(hashes)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as 1-based IDs, valid only within this block."""
        offsets_and_data = (
            counts_to_offsets(self.ends - self.starts),
            self.block.data[self.in_word],
        )
        buffers = [None, *map(pa.py_buffer, offsets_and_data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)
        return words.dictionary_encode().indices.to_numpy() + 1
