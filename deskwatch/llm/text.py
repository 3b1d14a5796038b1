"""Vectorized word and character operations on batches of texts, using NumPy.

Texts are passed to tasks as UTF-8 bytes. A word is a maximal run of bytes other than ASCII
whitespace, matching ``bytes.split``.
"""

import unicodedata
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from deskwatch.llm.arrays import combine, mix64, lengths_to_offsets, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DROPPED_CHAR = "\0"

# Unicode has no letters or digits at or above this code point.
_TABLE_SIZE = 0x34000
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's 64-bit hash and length, and each text's offset into those arrays."""
    joined, starts, lengths, offsets = find_words(texts)
    return hash_words(joined, starts, lengths), lengths, offsets


def find_words(
    texts: Sequence[bytes],
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the joined, padded texts, each word's start and length, and each text's word offset."""
    joined = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    is_word_byte = (data != 32) & (data - 9 > 4)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return joined, starts, lengths, offsets


def hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the words located by ``find_words``, in 8-byte chunks."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return combine(
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
            remaining,
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, extra_chunks)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
    )
    return mix64(hashes)


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and text index of every window of ``width`` items within a single text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


class TextNormalizer:
    """Normalizes texts by applying NFKC, then case folding, then ``rule`` to each character.

    The rule returns a single character, or ``DROPPED_CHAR`` to remove it. Invisible formatting
    characters are always removed.
    """

    def __init__(self, rule: Callable[[str], str]):
        characters = map(chr, range(_TABLE_SIZE))
        mapped = (
            DROPPED_CHAR if unicodedata.category(c) == "Cf" else rule(c)
            for c in characters
        )
        self._table = np.fromiter(map(ord, mapped), np.uint32)

    def __call__(self, texts: Sequence[bytes]) -> list[str]:
        decoded = (text.decode(errors="replace") for text in texts)
        normalized = [
            unicodedata.normalize("NFKC", text).casefold() for text in decoded
        ]
        points, offsets = code_points(normalized)
        mapped = str(self._table.take(points, mode="clip"), "utf-32-le")
        return [
            mapped[start:end].replace(DROPPED_CHAR, "")
            for start, end in pairwise(offsets.tolist())
        ]


def is_letter(character: str) -> bool:
    """Return True for letters and for combining marks, which many scripts use for vowels."""
    return unicodedata.category(character)[0] in "LM"


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts as one array, and each text's offset into it."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets([len(text) for text in texts])
