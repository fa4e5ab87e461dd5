"""Vectorised word splitting and hashing for text columns, with no per-word Python overhead.

Operators identify each word or n-gram by a 64-bit hash.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedwright.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    get_bytes_and_offsets,
)

# Text is processed in slices of about this size to bound memory usage per task.
SLICE_BYTES = 2**20

_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Lookup tables of word bytes. All non-ASCII bytes match, so multi-byte characters are never split.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class Words(NamedTuple):
    """Word spans for a batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    ``offsets`` holds each text's start offset in ``data``, and ``counts`` its number of words.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.starts, self.offsets))

    def hashes(self) -> np.ndarray:
        """Hash the full contents of each word in 8-byte chunks."""
        byte_8grams = sliding_uint64(self.data)
        sizes = self.ends - self.starts
        hashes = mix64(byte_8grams[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_word_idx = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = byte_8grams[self.starts[word_idx] + chunk_offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - chunk_offsets, 8)]
        chunks = mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_word_idx] += np.add.reduceat(
            chunks, sizes_to_offsets(n_extra_chunks)[:-1]
        )
        return hashes + sizes.view(np.uint64) * GOLDEN_GAMMA


def split_words(texts: pa.Array, alphabet: bytes = NON_SPACE) -> Words:
    """Split each text into maximal runs of ``alphabet`` bytes. Null texts produce no words."""
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts, empty, space)
    )
    is_word_byte = np.frombuffer(data.tobytes().translate(alphabet), bool)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    return Words(data, offsets, boundaries[0::2].copy(), boundaries[1::2].copy())


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def chain(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(earlier * GOLDEN_GAMMA + later)


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text. An oversized text gets its own slice."""
    return iter_chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``column``, or one oversized row."""
    for batch in batches:
        for rows in slice_texts_by_bytes(batch[column], max_bytes):
            yield batch[rows]
