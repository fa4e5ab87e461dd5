"""Hashed word-shingle sets for documents, and their prefixes for prefix filtering."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedwright.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from feedwright.llm.tasks import Batches, distributed_bincount
from feedwright.llm.words import chain, split_batches_by_bytes, split_words

# Add one prefix key per this many shingles; each one guarantees similar sets another shared key.
SHINGLES_PER_EXTRA_KEY = 32

_WORD_COUNTERS = 2**20
_SHINGLE_COUNTERS = 2**22
_SHINGLE_BITS = 54


class ShingledTexts:
    """The ``width``-word shingles of a batch of texts. A shorter text with any words has one."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = split_words(pc.ascii_lower(texts))
        word_counts = words.counts
        self.words = words.hashes()
        self.counts = np.maximum(word_counts - width + 1, word_counts > 0)
        # Pad short texts so that no shingle crosses into the next text.
        self._width = width
        padding = np.maximum(width - word_counts, 0)
        self._blanks = np.repeat(np.cumsum(word_counts), padding)
        self._starts = concat_ranges(
            sizes_to_offsets(word_counts + padding)[:-1], self.counts
        )
        self.hashes = self.fold(self.words, chain)

    def fold(
        self, values: np.ndarray, combine: Callable[..., np.ndarray]
    ) -> np.ndarray:
        """Reduce per-word values to one value per shingle using ``combine``."""
        acc = values = np.insert(values, self._blanks, 0)
        for step in range(1, self._width):
            acc = combine(acc[:-1], values[step:])
        return acc[self._starts]


def to_sorted_sets(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct values and distinct count. Sorts ``values`` in place."""
    for start, end in pairwise(sizes_to_offsets(counts).tolist()):
        values[start:end].sort()
    text_idx = sizes_to_parent_indices(counts)
    is_first = run_start_mask(values, text_idx)
    return values[is_first], counts - np.bincount(
        text_idx[~is_first], minlength=len(counts)
    )


@dataclass(frozen=True)
class ShingleFrequencyOrder:
    """A global shingle ordering, rarest first, based on approximate corpus frequencies.

    The prefix filter is exact under any ordering; this one reduces false-positive candidate pairs.
    Shingles from frequently repeated passages exceed the counters' noise floor and sort last. The
    rest are too rare to count in a fixed-size table, so they are ordered by word frequency.
    """

    word_levels: np.ndarray
    shingle_levels: np.ndarray

    @classmethod
    def measure(cls, texts: DataFrame, width: int) -> ShingleFrequencyOrder:
        def iter_counter_indices(batches: Batches) -> Iterator[np.ndarray]:
            for batch in split_batches_by_bytes(batches):
                shingled = ShingledTexts(batch["text"], width)
                yield _counter_index(shingled.words, _WORD_COUNTERS)
                yield _counter_index(
                    shingled.hashes, _SHINGLE_COUNTERS
                ) + _WORD_COUNTERS

        counts = distributed_bincount(
            texts, iter_counter_indices, _WORD_COUNTERS + _SHINGLE_COUNTERS
        )
        word_counts, shingle_counts = np.split(
            counts.astype(np.float32), [_WORD_COUNTERS]
        )
        noise_floor = np.median(shingle_counts)
        excess = np.maximum(shingle_counts - noise_floor, 1) / (
            2 * np.sqrt(noise_floor) + 4
        )
        return cls(
            np.clip(
                np.log2(word_counts + 1) - np.log2(word_counts.min() + 1), 0, 24
            ).astype(np.uint8),
            np.clip(np.log2(excess), 0, 7).astype(np.uint8),
        )

    def prefixes(
        self, shingled: ShingledTexts, set_sizes: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix keys and prefix length of each shingle set.

        Two similar sets share at least ``1 + n // SHINGLES_PER_EXTRA_KEY`` keys, where ``n`` is
        the size of the smaller set.
        """
        shingle_levels = self.shingle_levels[
            _counter_index(shingled.hashes, _SHINGLE_COUNTERS)
        ]
        word_levels = self.word_levels[
            _counter_index(shingled.words, _WORD_COUNTERS)
        ].astype(np.uint16)
        levels = shingle_levels.astype(np.uint16) << 7 | np.minimum(
            shingled.fold(word_levels, np.add), 127
        )
        keys = levels.astype(np.uint64) << _SHINGLE_BITS | shingled.hashes >> (
            64 - _SHINGLE_BITS
        )
        keys, counts = to_sorted_sets(keys, shingled.counts)
        min_overlap = -(-set_sizes * threshold.numerator // threshold.denominator)
        lengths = np.minimum(
            set_sizes - min_overlap + 1 + set_sizes // SHINGLES_PER_EXTRA_KEY, counts
        )
        return keys[concat_ranges(sizes_to_offsets(counts)[:-1], lengths)], lengths


def _counter_index(hashes: np.ndarray, n_counters: int) -> np.ndarray:
    return (hashes & (n_counters - 1)).view(np.int64)
