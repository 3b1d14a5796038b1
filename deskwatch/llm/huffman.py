"""Canonical, length-limited Huffman coding of token ids, vectorized with NumPy."""

import numpy as np

from deskwatch.llm.arrays import lengths_to_offsets

# A code must fit in the four bytes that the decoder reads, at any bit offset in the first byte.
MAX_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` for these counts, with 0 for unused ids.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). When counts are tied, the
    smaller id gets the longer code.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"cannot give {len(used_ids)} ids codes of at most {max_bits} bits"
        )
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    leaves = counts[used_ids]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    num_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code with the given lengths, assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        used_ids = np.flatnonzero(lengths)
        used_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._table_bits = int(lengths.max(initial=1))
        rows_per_code = 1 << (self._table_bits - lengths[used_ids].astype(np.int64))
        # Each code is left-aligned in 64 bits and fills every lookup table row it is a prefix of.
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[used_ids] = lengths_to_offsets(rows_per_code)[:-1].astype(
            np.uint64
        ) << (64 - self._table_bits)
        self._id_table = np.repeat(used_ids, rows_per_code).astype(np.uint32)
        self._length_table = lengths[self._id_table]

    def encode(self, ids: np.ndarray, block_tokens: int) -> tuple[bytes, np.ndarray]:
        """Return the packed codes, MSB first, and the starting bit offset of each block of ids."""
        bit_offsets = lengths_to_offsets(self.lengths.take(ids))
        starts = bit_offsets[:-1]
        shifted = self._codes.take(ids) >> (starts & 31).view(np.uint64)
        word_pairs = np.zeros(bit_offsets[-1] // 32 + 2, np.uint64)
        np.add.at(word_pairs, starts >> 5, shifted)
        words = (word_pairs >> 32).astype(">u4")
        words[1:] |= word_pairs[:-1].astype(np.uint32)
        return words.tobytes()[: (bit_offsets[-1] + 7) // 8], starts[::block_tokens]

    def decode(
        self, packed: bytes, checkpoints: np.ndarray, block_tokens: int
    ) -> np.ndarray:
        """Decode ``block_tokens`` ids from each checkpoint. Ids past the last token are padding.

        Blocks are independent, so they are decoded in lockstep with one table lookup per step.
        """
        data = np.frombuffer(bytes(packed) + bytes(4), np.uint8)
        word_at_byte = np.ndarray(len(data) - 3, ">u4", data, strides=1).astype(
            np.uint32
        )
        ids = np.empty((block_tokens, len(checkpoints)), np.uint32)
        bit_offsets = checkpoints.astype(np.int64)
        mask = (1 << self._table_bits) - 1
        for step_ids in ids:
            lookahead = word_at_byte.take(bit_offsets >> 3, mode="clip")
            table_rows = (
                lookahead >> (32 - self._table_bits - (bit_offsets & 7))
            ) & mask
            step_ids[:] = self._id_table.take(table_rows)
            bit_offsets += self._length_table.take(table_rows)
        return ids.T.ravel()
