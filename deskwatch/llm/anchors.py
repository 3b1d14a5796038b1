"""Anchors (minimizers): a lossless prefilter that rules out most windows of a text as duplicates.

A window's anchor is its fixed-width substring with the minimum hash, as in Schleimer et al.,
"Winnowing" (2003). Identical windows have identical anchors, so a window whose anchor is unique in
the corpus cannot be a duplicate. Adjacent windows usually share an anchor, so there are far fewer
anchors to count than windows.
"""

from typing import NamedTuple

import numpy as np

from deskwatch.llm.arrays import (
    segment_indices,
    run_boundary_masks,
    window_hashes,
    window_minima,
)

_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class AnchoredRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. Positions are relative to each text."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor_at: np.ndarray
    anchor: np.ndarray


def find_anchored_runs(
    symbols: np.ndarray, offsets: np.ndarray, window: int, width: int
) -> AnchoredRuns:
    """Assign every window of the texts starting at ``offsets`` to exactly one run."""
    lengths = np.diff(offsets)
    window_counts = np.maximum(lengths - window + 1, 0)
    mask_run_lengths = np.column_stack([window_counts, lengths - window_counts]).ravel()
    is_window_start = np.repeat(np.tile([True, False], len(lengths)), mask_run_lengths)

    chunk_runs = [np.empty((4, 0), np.int64)]
    for start in range(0, len(symbols) - window + 1, _CHUNK_SIZE):
        hashes = window_hashes(symbols[start : start + _CHUNK_SIZE + window - 1], width)
        packed = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        min_positions = (
            window_minima(packed, window - width + 1) & _POSITION_MASK
        ).view(np.int64)
        is_valid = is_window_start[start : start + len(min_positions)]
        first, last = (
            np.flatnonzero(mask & is_valid)
            for mask in run_boundary_masks(min_positions, is_valid)
        )
        anchor_pos = min_positions[first]
        chunk_runs.append(
            np.stack(
                [
                    first + start,
                    last + start,
                    anchor_pos + start,
                    hashes[anchor_pos].view(np.int64),
                ]
            )
        )
    first, last, anchor_pos, anchor_hashes = np.concatenate(chunk_runs, axis=1)

    is_first, is_last = run_boundary_masks(anchor_pos)
    text_idx = segment_indices(offsets, first[is_first])
    positions = (
        pos - offsets[text_idx]
        for pos in (first[is_first], last[is_last], anchor_pos[is_first])
    )
    return AnchoredRuns(text_idx, *positions, anchor_hashes[is_first].view(np.uint64))
