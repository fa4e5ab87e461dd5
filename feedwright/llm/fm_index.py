"""An FM-index over symbol sequences (Ferragina and Manzini, 2000), with vectorized search."""

from __future__ import annotations

import numpy as np

from feedwright.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)
from feedwright.llm.suffixes import SEPARATOR, build_suffix_array

SAMPLE_RATE = 8

_ONE = np.uint64(1)


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.concatenate((bits, np.zeros(64 - len(bits) % 64, bool)))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        word = self._words[positions >> 6]
        mask = _ONE << (positions & 63).view(np.uint64)
        return word & mask != 0, self._before[positions >> 6] + np.bitwise_count(
            word & (mask - _ONE)
        )


class WaveletMatrix:
    """A wavelet matrix for rank queries over a sequence, with one bit vector per symbol bit.

    Each level stably partitions the sequence by one bit, least significant first. The sequence is
    sorted after the last level, so a traversal from position ``i`` ends at the number of smaller
    symbols plus the symbol's rank at ``i``.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int) -> None:
        self._levels = []
        for level in range(max(alphabet - 1, 1).bit_length()):
            bits = symbols >> level & 1 == 1
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map ``positions`` to sorted order for ``symbols`` (default: the symbols stored there)."""
        for level, bit_vector in enumerate(self._levels):
            bits, ranks = bit_vector.read(positions)
            go_right = bits if symbols is None else symbols >> level & 1
            positions = np.where(go_right, bit_vector.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """A phrase search index over a ``SEPARATOR``-terminated text of symbols below ``alphabet``."""

    def __init__(self, text: np.ndarray, alphabet: int) -> None:
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        # LF-mapping must not cross a separator, so also sample the position after each one.
        is_sampled = (suffix_array % SAMPLE_RATE == 0) | (bwt == SEPARATOR)
        self._size = len(text)
        self._tree = WaveletMatrix(bwt, alphabet)
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def occurrences(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return phrase indices and text positions of matches for ``symbols[end - length:end]``."""
        low, high = self._search(symbols, ends, lengths)
        return sizes_to_parent_indices(high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the suffix array range matching each phrase, using backward search."""
        bounds = np.repeat([[0], [self._size]], len(ends), axis=1)
        active, n_consumed = np.arange(len(ends)), 0
        while len(active):
            n_consumed += 1
            new_bounds = self._tree.sorted_place(
                bounds[:, active], symbols[ends[active] - n_consumed]
            )
            bounds[:, active] = new_bounds
            active = active[
                (new_bounds[0] < new_bounds[1]) & (lengths[active] > n_consumed)
            ]
        return bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled, sample_indices = self._sampled.read(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self._tree.sorted_place(rows[~is_sampled])
        return positions
