"""Build word shingle sets for a batch of texts.

Letters A-Z are lowercased and words are split on ASCII whitespace. A text shorter than the shingle
size produces a single shingle of all its words; a text without words produces none.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tonegauge.llm.arrays import (
    expand_group_indices,
    hash_ngrams,
    counts_to_offsets,
    runs,
)
from tonegauge.llm.blocks import TextBlock, Words


def hashed_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, 64-bit shingle hash) pairs; hashes are stable across batches."""
    words = TextBlock(pc.ascii_lower(texts)).words()
    padded_values, text_indices, positions = _build_padded_layout(
        words, words.hashes(), n_words
    )
    hashes = hash_ngrams(padded_values, n_words)[positions]
    for start, length in zip(*runs(text_indices)):
        hashes[start : start + length].sort()
    distinct_indices, _ = runs(text_indices, hashes)
    return text_indices[distinct_indices], hashes[distinct_indices]


def numbered_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, shingle id) pairs; ids are collision-free within the batch."""
    words = TextBlock(pc.ascii_lower(texts)).words()
    padded_values, text_indices, positions = _build_padded_layout(
        words, words.numbers(), n_words
    )
    windows = np.ascontiguousarray(
        sliding_window_view(padded_values, n_words)[positions]
    )
    shingle_type = pa.binary(n_words * windows.itemsize)
    shingles = pa.Array.from_buffers(
        shingle_type, len(windows), [None, pa.py_buffer(windows)]
    )
    pairs = np.sort(
        (text_indices << 32) | shingles.dictionary_encode().indices.to_numpy()
    )
    pairs = pairs[runs(pairs)[0]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _build_padded_layout(words: Words, values: np.ndarray, n_words: int):
    """Return word values zero-padded after each text, and each shingle's text index and offset."""
    counts = words.counts()
    padded_offsets = counts_to_offsets(counts + n_words)
    padded_values = np.zeros(padded_offsets[-1], values.dtype)
    padded_values[np.arange(len(values)) + words.owners() * n_words] = values
    text_indices, shingle_indices = expand_group_indices(
        np.maximum(counts - n_words + 1, counts > 0)
    )
    return padded_values, text_indices, padded_offsets[text_indices] + shingle_indices
