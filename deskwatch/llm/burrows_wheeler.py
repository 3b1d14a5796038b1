"""Suffix array and longest common prefix (LCP) array construction for a block of bytes."""

import numpy as np

from deskwatch.llm.arrays import concat_ranges, run_boundary_masks

# Three block indices are packed into one integer, which NumPy sorts much faster than rows.
_INDEX_BITS = 21
_INDEX_MASK = (1 << _INDEX_BITS) - 1
MAX_BLOCK_BYTES = _INDEX_MASK

_SYMBOL_BITS = 9
_INITIAL_DEPTH = 4


def encode_with_sentinel(block: bytes) -> np.ndarray:
    """Encode bytes as symbols from 1 to 256 and append a 0 sentinel."""
    return np.append(np.frombuffer(block, np.uint8).astype(np.uint16) + 1, np.uint16(0))


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes of ``encode_with_sentinel`` output by prefix doubling on ties only."""
    size = len(symbols)
    padded = np.append(symbols, np.zeros(_INITIAL_DEPTH, np.uint16))
    keys = np.zeros(size, np.int64)
    for offset in range(_INITIAL_DEPTH):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size]

    order = np.empty(size, np.int32)
    ranks = np.empty(size, np.int32)
    slots = suffixes = np.arange(size)
    depth = _INITIAL_DEPTH
    while len(slots):
        packed = np.sort(keys << _INDEX_BITS | suffixes)
        suffixes = packed & _INDEX_MASK
        is_first, is_last = run_boundary_masks(packed >> _INDEX_BITS)
        bucket_starts = np.maximum.accumulate(slots * is_first)
        order[slots], ranks[suffixes] = suffixes, bucket_starts
        tied = np.flatnonzero(~(is_first & is_last))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = bucket_starts[tied] << _INDEX_BITS | ranks[suffixes + depth]
        depth *= 2
    return order


def lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    This needs only the Burrows-Wheeler transform (Beller et al., "Computing the longest common
    prefix array based on the Burrows-Wheeler transform", 2013). Suffixes with a common prefix form
    an interval. Pass ``n`` extends every active interval backwards by each symbol that precedes
    it. If a new interval ends at a boundary that no earlier pass has set, the LCP there is exactly
    ``n``, and only those intervals stay active. The search stops at ``max_lcp``: any boundary still
    unset lies inside a long repeat.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    first_symbols = bwt[symbol_order]
    shifted_lf_mapping = np.empty(size, np.int64)
    shifted_lf_mapping[symbol_order] = np.arange(size) << _INDEX_BITS

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for length in range(max_lcp):
        widths = ends - starts
        packed = np.sort(
            shifted_lf_mapping[concat_ranges(starts, widths)]
            | np.repeat(starts, widths)
        )
        rows = packed >> _INDEX_BITS
        is_first, is_last = run_boundary_masks(
            packed & _INDEX_MASK, first_symbols[rows]
        )
        starts = rows.compress(is_first)
        ends = rows.compress(is_last) + 1
        unset = np.flatnonzero(lcp[ends] == max_lcp)
        if not len(unset):
            break
        starts, ends = starts[unset], ends[unset]
        lcp[ends] = length
    return lcp[:-1]
