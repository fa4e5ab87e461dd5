"""A run-length Burrows-Wheeler index of byte strings (Gagie, Navarro and Prezza, 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from feedwright.llm.arrays import merge_spans, sizes_to_offsets, run_start_mask
from feedwright.llm.suffixes import SEPARATOR, build_suffix_array
from feedwright.llm.words import sliding_uint64


class RunLengthIndex:
    """A run-length encoded BWT, with the suffix array sampled at both ends of each run.

    More repetitive input produces fewer runs. Positions are offsets into the concatenated strings,
    with one separator after each string.
    """

    def __init__(self, data: np.ndarray, sizes: np.ndarray) -> None:
        self.starts = sizes_to_offsets(sizes + 1)[:-1]
        self._sizes = sizes
        text = np.insert(data.astype(np.uint16) + 1, np.cumsum(sizes), SEPARATOR)
        self._bytes = sliding_uint64(text.astype(np.uint8))
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]

        self.first_rows = np.flatnonzero(run_start_mask(bwt) | (bwt == SEPARATOR))
        run_lengths = np.diff(self.first_rows, append=len(text))
        self._last_rows = self.first_rows + run_lengths - 1
        self._first_samples = suffix_array[self.first_rows]
        self._last_samples = suffix_array[self._last_rows]
        # LF mapping: prepending a run's symbol shifts all of its rows by the same offset.
        runs_by_symbol = np.argsort(bwt[self.first_rows], kind="stable")
        self._moves = -self.first_rows
        self._moves[runs_by_symbol] += sizes_to_offsets(run_lengths[runs_by_symbol])[
            :-1
        ]

    def matching_statistics(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield positions and the length of the longest repeated substring starting at each.

        All strings are scanned backwards in lockstep. A suffix shares its longest common prefix
        (LCP) with its predecessor or successor in sorted order. Inside a run, both neighbours are
        preceded by the same symbol as the suffix, so both LCPs grow by one. A neighbour changes
        only at a run boundary, where the suffix array samples identify the new one.
        """
        boundary_lcps = self._matches_across_runs()
        # Suffixes that start with a separator occupy the first rows, in input order.
        rows, remaining, positions = (
            np.arange(len(self._sizes)),
            self._sizes,
            self.starts + self._sizes,
        )
        prev_lcp = next_lcp = np.zeros(len(rows), np.int64)
        while remaining.any():
            if not remaining.all():
                state = (rows, remaining, positions, prev_lcp, next_lcp)
                rows, remaining, positions, prev_lcp, next_lcp = (
                    array[remaining > 0] for array in state
                )
            run = np.searchsorted(self.first_rows, rows, "right") - 1
            prev_lcp = np.where(
                rows == self.first_rows[run], boundary_lcps[0, run], prev_lcp + 1
            )
            next_lcp = np.where(
                rows == self._last_rows[run], boundary_lcps[1, run], next_lcp + 1
            )
            rows, remaining, positions = (
                rows + self._moves[run],
                remaining - 1,
                positions - 1,
            )
            yield positions, np.maximum(prev_lcp, next_lcp)

    def long_matches(
        self, min_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return string indices, starts and ends of merged repeats of at least ``min_length``."""
        match_starts = [np.empty(0, np.int64)]
        match_starts += [
            positions[lengths >= min_length]
            for positions, lengths in self.matching_statistics()
        ]
        starts = np.concatenate(match_starts)
        starts, ends = merge_spans(starts, starts + min_length)
        string_indices = np.searchsorted(self.starts, starts, "right") - 1
        return (
            string_indices,
            starts - self.starts[string_indices],
            ends - self.starts[string_indices],
        )

    def _matches_across_runs(self) -> np.ndarray:
        """Return the LCP lengths across each run's start and end boundaries after one LF step."""
        lf_order = np.argsort(self.first_rows + self._moves)[len(self._sizes) :]
        prev_runs, next_runs = lf_order[:-1], lf_order[1:]
        lcps = np.zeros((2, len(self._moves)), np.int64)
        lcps[0, next_runs] = lcps[1, prev_runs] = self._common_length(
            self._last_samples[prev_runs] - 1, self._first_samples[next_runs] - 1
        )
        return lcps

    def _common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ends = np.repeat(self.starts + self._sizes, self._sizes + 1)
        max_lengths = np.minimum(ends[left] - left, ends[right] - right)
        lengths = np.zeros(len(left), np.int64)
        active_pairs = np.arange(len(left))
        offset = 0
        while len(active_pairs):
            diff_bits = (
                self._bytes[left[active_pairs] + offset]
                ^ self._bytes[right[active_pairs] + offset]
            )
            lengths[active_pairs] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
            offset += 8
            active_pairs = active_pairs[
                (diff_bits == 0) & (max_lengths[active_pairs] > offset)
            ]
        return np.minimum(lengths, max_lengths)
