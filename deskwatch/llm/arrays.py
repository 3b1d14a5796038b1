"""NumPy utilities for hashing, ragged ranges and runs."""

from collections.abc import Iterable

import numpy as np

# The constants of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + _INCREMENT
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of integers to a single value."""
    return mix64(mix64(first) + second.astype(np.uint64, copy=False))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values, in O(log width) passes."""
    hashes = values.astype(np.uint64, copy=False)
    for step in _doubling_steps(width):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    return mix64(hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> list[int]:
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start, ..., start + length - 1`` into one array."""
    shifts = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return shifts + np.arange(len(shifts))


def segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def run_boundary_masks(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first and last row of each run of rows equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return is_boundary[:-1], is_boundary[1:]


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort half-open spans and merge those that overlap or are adjacent."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def complement_slices(spans: list[tuple[int, int]], length: int) -> list[slice]:
    """Return the slices of a sequence that are not covered by the sorted, disjoint spans."""
    bounds = [0, *(bound for span in spans for bound in span), length]
    return list(map(slice, bounds[::2], bounds[1::2]))
