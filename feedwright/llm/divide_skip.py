"""T-occurrence search in inverted lists with DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from heapq import heappop, heappush

import numpy as np

from feedwright.llm.arrays import (
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    run_start_mask,
)

# Sorted ids of the sets containing a token, and a weight: the number of tokens sharing this list.
Posting = tuple[list[int], int]

# The paper's coefficient for choosing how many posting lists are treated as long.
_MU = 0.0085
_BITMAP_BITS = 2048


def divide_skip(
    postings: Sequence[Posting], min_count: int, candidate_ids: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield ``(set_id, count)`` in id order for candidates with at least ``min_count`` occurrences.

    ``postings`` must be sorted longest first. Long lists are excluded from the merge only while
    their total weight stays below ``min_count``. The short lists are merged, and the remaining
    candidates are looked up in the long lists by binary search.
    """
    total_weight = sum(weight for _, weight in postings)
    if total_weight < min_count:
        return
    max_long_weight = min(
        min_count - 1, min_count / (_MU * math.log2(len(postings[0][0])) + 1)
    )
    n_long = long_weight = 0
    while long_weight + postings[n_long][1] <= max_long_weight:
        long_weight += postings[n_long][1]
        n_long += 1
    for set_id, count in merge_skip(
        postings[n_long:], min_count - long_weight, candidate_ids
    ):
        upper_bound = count + long_weight
        for set_ids, weight in reversed(postings[:n_long]):
            position = bisect_left(set_ids, set_id)
            if position == len(set_ids) or set_ids[position] != set_id:
                upper_bound -= weight
                if upper_bound < min_count:
                    break
        else:
            yield set_id, upper_bound


def merge_skip(
    postings: Sequence[Posting], min_count: int, candidate_ids: list[int]
) -> Iterator[tuple[int, int]]:
    """Heap-merge posting lists, skipping non-candidates and ids that cannot reach ``min_count``."""
    heap: list[tuple[int, int]] = []
    to_advance, target_id = range(len(postings)), 0
    while (position := bisect_left(candidate_ids, target_id)) < len(candidate_ids):
        target_id = candidate_ids[position]
        for posting_index in to_advance:
            set_ids = postings[posting_index][0]
            if (position := bisect_left(set_ids, target_id)) < len(set_ids):
                heappush(heap, (set_ids[position], posting_index))
        if heap and heap[0][0] < target_id:
            to_advance = [heappop(heap)[1]]
            continue
        # Pop lists until their weight reaches min_count; no id below the last one can qualify.
        to_advance, count, set_id = [], 0, target_id
        while heap and (count < min_count or heap[0][0] == target_id):
            set_id, posting_index = heappop(heap)
            to_advance.append(posting_index)
            count += postings[posting_index][1]
        if count < min_count:
            return
        if set_id == target_id:
            yield set_id, count
        target_id = max(set_id, target_id + 1)


class InvertedIndex:
    """Inverted index of shared tokens over non-empty sets of token hashes, sorted by size.

    Near duplicates have the same posting list for most tokens, so identical lists are
    deduplicated and stored with a weight.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray) -> None:
        self._sizes = sizes
        set_ids = sizes_to_parent_indices(sizes)
        # Each token flips one bit, so Hamming distance is a lower bound on symmetric difference.
        bits = (tokens % _BITMAP_BITS).view(np.int64)
        self._bitmaps = np.zeros((len(sizes), _BITMAP_BITS // 64), np.int64)
        word_indices = (set_ids * _BITMAP_BITS + bits) // 64
        np.bitwise_xor.at(self._bitmaps.ravel(), word_indices, 1 << bits % 64)

        order = np.argsort(tokens)
        set_ids = set_ids[order]
        starts = np.flatnonzero(run_start_mask(tokens[order]))
        lengths = np.diff(starts, append=len(set_ids))
        digests = np.add.reduceat(mix64(set_ids.view(np.uint64) + 1), starts)
        shared_tokens = np.flatnonzero(lengths > 1)
        _, first_indices, weights = np.unique(
            digests[shared_tokens], return_index=True, return_counts=True
        )
        offsets = sizes_to_offsets(lengths)
        self._postings: list[list[Posting]] = [[] for _ in sizes]
        for posting_index in np.argsort(-lengths[shared_tokens[first_indices]]):
            token = shared_tokens[first_indices[posting_index]]
            sorted_ids = np.sort(set_ids[offsets[token] : offsets[token + 1]]).tolist()
            posting = sorted_ids, int(weights[posting_index])
            for set_id in sorted_ids:
                self._postings[set_id].append(posting)

    def roots(
        self, threshold: Fraction, groups: np.ndarray, partition_ids: np.ndarray
    ) -> np.ndarray:
        """Return group labels after merging similar sets that have different ``partition_ids``.

        Each set is compared with those before it in size order, skipping any already in its group.
        """
        numerator = threshold.numerator
        denominator = threshold.denominator
        groups, sizes = groups.copy(), self._sizes
        candidate_starts = np.searchsorted(sizes * denominator, sizes * numerator)
        for query, start in enumerate(candidate_starts.tolist()):
            eligible = (groups[start:query] != groups[query]) & (
                partition_ids[start:query] != partition_ids[query]
            )
            candidates = start + np.flatnonzero(eligible)
            size_sums = sizes[candidates] + sizes[query]
            min_overlaps = -(-size_sums * numerator // (numerator + denominator))
            bitmap_diff = (self._bitmaps[candidates] ^ self._bitmaps[query]).view(
                np.uint64
            )
            active = (
                np.bitwise_count(bitmap_diff).sum(axis=1)
                <= size_sums - 2 * min_overlaps
            )
            while active.any():
                candidates = candidates[active]
                min_overlaps = min_overlaps[active]
                match = self._first_match(
                    query, dict(zip(candidates.tolist(), min_overlaps.tolist()))
                )
                if match is None:
                    break
                groups[groups == groups[query]] = groups[match]
                active = (candidates > match) & (groups[candidates] != groups[query])
        return groups

    def _first_match(self, query: int, min_overlaps: dict[int, int]) -> int | None:
        matches = divide_skip(
            self._postings[query], min(min_overlaps.values()), list(min_overlaps)
        )
        return next(
            (set_id for set_id, overlap in matches if overlap >= min_overlaps[set_id]),
            None,
        )
