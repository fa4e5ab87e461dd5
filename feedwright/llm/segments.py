"""Segment texts so that identical byte windows can be grouped cheaply.

A window's *anchor* is its minimiser: the minimum hash of its fixed-length substrings (Schleimer,
Wilkerson and Aiken, 2003). Identical windows have the same anchor, and adjacent windows usually
do too. A *segment* is a run of windows sharing an anchor; each window is in exactly one segment.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import xxhash

from feedwright.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    mix64,
    sizes_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from feedwright.llm.words import sliding_uint64

MIN_ANCHOR_BYTES = 8
_WINDOWS_PER_BATCH = 2**15


class Segments(NamedTuple):
    """Per-segment text index, byte offset within the text, length, anchor and content hash."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Segments:
    """Split the texts starting at ``offsets`` in ``data`` into segments."""
    boundaries, anchors = _find_segment_boundaries(data, window_bytes, anchor_bytes)
    window_stops = np.maximum(offsets[1:] - window_bytes + 1, offsets[:-1])
    split_points = distinct(np.concatenate((boundaries, offsets, window_stops)))
    text_idx = np.searchsorted(offsets, split_points[:-1], "right") - 1
    in_bounds = split_points[:-1] < window_stops[text_idx]
    text_idx = text_idx[in_bounds]
    starts = split_points[:-1][in_bounds]
    ends = split_points[1:][in_bounds]

    # Split long runs, since periodic text can keep the same anchor indefinitely.
    segments_per_run = -(-(ends - starts) // window_bytes)
    run_idx = sizes_to_parent_indices(segments_per_run)
    text_idx = text_idx[run_idx]
    starts = starts[run_idx] + concat_ranges(0, segments_per_run) * window_bytes
    ends = np.minimum(starts + window_bytes, ends[run_idx]) + window_bytes - 1

    view = memoryview(data)
    spans = zip(starts.tolist(), ends.tolist())
    digests = np.fromiter(
        (xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans), np.uint64
    )
    anchors = anchors[np.searchsorted(boundaries, starts, "right") - 1]
    return Segments(
        text_idx, starts - offsets[text_idx], ends - starts, anchors, digests
    )


def _find_segment_boundaries(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of the windows that must start a new segment.

    If an anchor's substring repeats nearby, a single run may contain duplicate windows. Such a run
    is split in two so that its anchor is not treated as unique.
    """
    byte_8grams = sliding_uint64(data)[: max(len(data) - 7, 0)]
    indices = np.arange(_WINDOWS_PER_BATCH + window_bytes, dtype=np.uint64)
    position_mask = np.uint64(2 ** len(indices).bit_length() - 1)
    batch_results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for start in range(0, len(data) - window_bytes + 1, _WINDOWS_PER_BATCH):
        hashes = mix64(
            byte_8grams[start : start + _WINDOWS_PER_BATCH + window_bytes - 8].copy()
        )
        hashes = _widen_windows(
            hashes,
            8,
            anchor_bytes,
            lambda left, right: (left ^ left >> 32) * GOLDEN_GAMMA + right,
        )
        packed = hashes & ~position_mask | indices[: len(hashes)]
        minimisers = _widen_windows(
            packed, anchor_bytes, window_bytes, np.minimum, overlap=anchor_bytes - 1
        )
        boundaries = np.flatnonzero(run_start_mask(minimisers))
        positions = (minimisers[boundaries] & position_mask).view(np.int64)
        batch_results.append((start + boundaries, start + positions, hashes[positions]))
    boundaries, positions, anchors = map(np.concatenate, zip(*batch_results))
    boundaries = boundaries[run_start_mask(positions)]
    anchors = anchors[run_start_mask(positions)]
    is_first = run_start_mask(anchors)
    is_first_or_second = is_first | np.roll(is_first, 1)
    return boundaries[is_first_or_second], anchors[is_first_or_second]


def _widen_windows(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    overlap: int = 0,
) -> np.ndarray:
    """Extend sliding-window values from ``width`` to ``target_width`` bytes by doubling."""
    while width < target_width:
        step = min(width - overlap, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
