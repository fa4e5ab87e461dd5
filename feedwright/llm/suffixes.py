"""Suffix array construction for the two text indexes."""

from __future__ import annotations

import numpy as np

from feedwright.llm.arrays import run_start_mask

SEPARATOR = 0


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text`` by prefix doubling.

    ``text`` must contain non-negative symbols and end with ``SEPARATOR``. Separators are treated
    as distinct symbols ordered by position, so a common prefix never spans a separator.
    """
    size = len(text)
    position_bits = len(text).bit_length()
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_len = max((64 - position_bits) // symbol_bits, 1)
    positions = np.arange(size)
    separator_distance = (
        np.minimum.accumulate(np.where(text, size, positions)[::-1])[::-1] - positions
    )

    padded = np.concatenate((text, np.zeros(prefix_len, text.dtype))).astype(np.uint64)
    keys = np.zeros(size, np.uint64)
    for step in range(prefix_len):
        keys <<= np.uint64(symbol_bits)
        keys |= padded[step : step + size]
    bits_to_clear = (
        np.maximum(prefix_len - separator_distance, 0) * symbol_bits
    ).astype(np.uint64)
    keys, suffixes = _sort_with_indices(
        keys >> bits_to_clear << bits_to_clear, prefix_len * symbol_bits
    )
    is_group_start = run_start_mask(keys) | (separator_distance[suffixes] < prefix_len)

    # Each round re-sorts only the suffixes that are still tied.
    ranks = np.empty(size, np.int32)
    rows = positions
    tied = suffixes
    while True:
        group_ranks = np.maximum.accumulate(np.where(is_group_start, rows, 0))
        ranks[tied] = group_ranks
        unresolved_idx = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if not len(unresolved_idx):
            return suffixes
        rows = rows[unresolved_idx]
        tied = tied[unresolved_idx]
        keys = group_ranks[unresolved_idx] << position_bits | ranks[tied + prefix_len]
        keys, order = _sort_with_indices(keys.view(np.uint64), 2 * position_bits)
        suffixes[rows] = tied = tied[order]
        is_group_start = run_start_mask(keys)
        prefix_len = 2 * prefix_len


def _sort_with_indices(
    keys: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Key and index are packed into 64 bits when they fit, as a plain sort is faster than argsort.
    """
    index_bits = np.uint64(len(keys).bit_length())
    if key_bits + index_bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys), dtype=np.uint64))
    return packed >> index_bits, (packed & ((1 << index_bits) - 1)).view(np.int64)
