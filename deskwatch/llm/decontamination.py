"""Benchmark contamination detection using SimHash over item-sized sliding windows.

Every window of every document gets a 64-bit SimHash of its words. A multi-index table returns all
item fingerprints within a Hamming radius (Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing", 2012), and each candidate is then verified against the actual words.

Items vary in length, so window sizes follow a geometric progression. Each item is indexed by all
its windows of a size just below its own length. A copy therefore always has a window at distance 0,
even if a few words are truncated at one end; the radius catches copies edited in the middle.

Case, punctuation and Unicode compatibility forms are ignored. Documents are never shuffled.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.arrays import lengths_to_offsets, segment_indices, concat_ranges
from deskwatch.llm.tasks import Columns, as_columns, map_batches, broadcast_value
from deskwatch.llm.text import TextNormalizer, is_letter, to_utf8_bytes, word_hashes
from deskwatch.sources.scratch import materialize

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_WINDOW_GROWTH_FACTOR = 1.2
_WINDOW_FRACTION = 0.9
_MAX_WORD_WEIGHT = 4
_CHUNK_SIZE = 1 << 13
_LEAK_SCHEMA = "doc_id bigint, item_id bigint, first_word bigint, similarity double"


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int = 7,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return the best match for each document and item it contains, breaking ties by position.

    A match is a window of the item's length whose weighted Jaccard similarity to the item is at
    least ``threshold``. A shingle's weight is its byte length times its count, and a text shorter
    than ``shingle_words`` forms a single shingle. Null texts and texts without words never match.
    Rows of both tables are evaluated independently, regardless of id. Other columns are ignored.

    Args:
        radius: the maximum Hamming distance between the fingerprints of a candidate pair.
        block_bytes: the approximate amount of benchmark text to index and broadcast at once. A
            larger benchmark takes one pass over the documents per block.

    Returns:
        ``doc_id``, ``item_id``, ``first_word`` of the match and its ``similarity``.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    )
    items = benchmark.select(
        F.col("item_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    )
    (total_bytes,) = items.agg(F.sum(F.length("text") + 8)).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def find_block_leaks(block: int) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        index = broadcast_value(
            spark, _ItemIndex(block_items.distinct().toArrow(), _folding(), radius)
        )
        search = partial(
            _search, index=index, shingle_words=shingle_words, threshold=threshold
        )
        return map_batches(texts, search, _LEAK_SCHEMA, batch_bytes=1 << 20)

    return reduce(DataFrame.union, map(find_block_leaks, range(num_blocks)))


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return ``contaminated``, the best ``similarity`` and ``leaks`` per non-null ``doc_id``."""
    leak = F.struct("item_id", "first_word", "similarity")
    leaks_by_doc = find_leaks(documents, benchmark, **options).groupBy("doc_id")
    leaks_by_doc = leaks_by_doc.agg(
        F.max("similarity").alias("best"), F.collect_set(leak).alias("leaks")
    )
    doc_ids = documents.select("doc_id").dropna().distinct()
    return doc_ids.join(leaks_by_doc, "doc_id", "left").select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("best", F.lit(0.0)).alias("similarity"),
        F.coalesce(F.sort_array("leaks"), F.array()).alias("leaks"),
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop all rows whose ``doc_id`` is contaminated or null, leaving the rest unchanged."""
    contaminated_ids = materialize(
        find_leaks(documents, benchmark, **options).select("doc_id")
    )
    return documents.dropna(subset="doc_id").join(
        contaminated_ids, "doc_id", "left_anti"
    )


def weighted_similarity(
    left: Sequence[bytes], right: Sequence[bytes], shingle_words: int
) -> float:
    """Compute the weighted Jaccard similarity of the shingles of two non-empty word sequences."""

    def compute_shingle_weights(words: Sequence[bytes]) -> Counter:
        weights = Counter()
        for start in range(max(len(words) - shingle_words, 0) + 1):
            shingle = b" ".join(words[start : start + shingle_words])
            weights[shingle] += len(shingle)
        return weights

    left_weights = compute_shingle_weights(left)
    right_weights = compute_shingle_weights(right)
    intersection = (left_weights & right_weights).total()
    return intersection / (left_weights.total() + right_weights.total() - intersection)


def window_fingerprints(
    hashes: np.ndarray, lengths: np.ndarray, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """For each size, yield the SimHash of every window of that many words.

    Short words have lower weight. A window's 64 bit counters are a difference of prefix sums. They
    use the narrowest dtype that fits a window and are summed eight bytes at a time; carries between
    counters cancel out in the difference.
    """
    counter_dtype = np.min_scalar_type(max(sizes) * _MAX_WORD_WEIGHT)
    weights = np.minimum(lengths, _MAX_WORD_WEIGHT).astype(np.uint64)
    bits = (
        np.unpackbits(hashes.view(np.uint8))
        .astype(counter_dtype, copy=False)
        .reshape(-1, 64)
    )
    bit_sums = np.zeros((len(hashes) + 1, 8 * counter_dtype.itemsize), np.uint64)
    np.cumsum(bits.view(np.uint64) * weights[:, None], axis=0, out=bit_sums[1:])
    weight_sums = lengths_to_offsets(weights)
    for size in sizes:
        half_weight = ((weight_sums[size:] - weight_sums[:-size]) >> 1).astype(
            counter_dtype
        )
        majority = (bit_sums[size:] - bit_sums[:-size]).view(
            counter_dtype
        ) > half_weight[:, None]
        yield np.packbits(majority).view(np.uint64)


class HammingIndex:
    """A multi-index hash table for finding all fingerprints within ``radius`` bits of a query.

    Two such fingerprints differ by at most a quarter of the radius in one of their four blocks.
    Each fingerprint is therefore indexed under all values within that distance of each of its
    blocks, and a query needs only four lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        values = np.arange(_BLOCK_VALUES)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        slots = (self._slots(fingerprints)[:, None] ^ flip_masks).ravel()
        self._fingerprints = fingerprints
        self._radius = radius
        self._entries = (
            np.argsort(slots) // len(flip_masks) % len(fingerprints)
        ).astype(np.int32)
        counts = np.bincount(slots, minlength=_BLOCKS * _BLOCK_VALUES)
        self._occupied = counts > 0
        self._offsets = lengths_to_offsets(counts).astype(np.int32)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of matches. A pair may appear up to 4 times."""
        slots = self._slots(queries)
        hits = np.flatnonzero(self._occupied.take(slots))
        starts = self._offsets[slots[hits]]
        counts = self._offsets[slots[hits] + 1] - starts
        query_idx = np.repeat(hits % len(queries), counts)
        entry_idx = self._entries[concat_ranges(starts, counts)]
        within_radius = (
            np.bitwise_count(queries[query_idx] ^ self._fingerprints[entry_idx])
            <= self._radius
        )
        return query_idx[within_radius], entry_idx[within_radius]

    @staticmethod
    def _slots(fingerprints: np.ndarray) -> np.ndarray:
        blocks = (
            fingerprints.view(np.uint16)
            .reshape(-1, _BLOCKS)
            .T.astype(np.int64, order="C")
        )
        return (blocks + _BLOCK_VALUES * np.arange(_BLOCKS)[:, None]).ravel()


class _ItemIndex:
    """One block of benchmark items, with a Hamming index for each window size."""

    def __init__(self, items: pa.Table, folding: TextNormalizer, radius: int):
        self.folding = folding
        self.ids = items["item_id"].to_pylist()
        self.texts = [text.encode() for text in folding(items["text"].to_pylist())]
        hashes, lengths, offsets = word_hashes(self.texts)
        by_size = defaultdict(dict)
        for item_idx in np.flatnonzero(np.diff(offsets)).tolist():
            word_slice = slice(offsets[item_idx], offsets[item_idx + 1])
            size = _window_size(word_slice.stop - word_slice.start)
            (by_size[size][item_idx],) = window_fingerprints(
                hashes[word_slice], lengths[word_slice], [size]
            )

        self._by_size = {}
        for size, item_fingerprints in by_size.items():
            counts = np.array(
                [len(fingerprints) for fingerprints in item_fingerprints.values()]
            )
            index = HammingIndex(
                np.concatenate(list(item_fingerprints.values())), radius
            )
            self._by_size[size] = (
                index,
                np.repeat(list(item_fingerprints), counts),
                concat_ranges(0, counts),
            )

    def candidates(self, texts: Sequence[bytes]) -> set[tuple[int, int, int]]:
        """Return candidate matches as (text index, item index, start word in the text) tuples."""
        hashes, lengths, offsets = word_hashes(texts)
        sizes, matches = list(self._by_size), set()
        for chunk_start in range(0, len(hashes) if sizes else 0, _CHUNK_SIZE):
            chunk = slice(chunk_start, chunk_start + _CHUNK_SIZE + max(sizes) - 1)
            for size, queries in zip(
                sizes, window_fingerprints(hashes[chunk], lengths[chunk], sizes)
            ):
                index, item_idx, window_offsets = self._by_size[size]
                window_idx, entry_idx = index.search(queries[:_CHUNK_SIZE])
                text_idx = segment_indices(offsets, window_idx + chunk_start)
                starts = (
                    window_idx
                    + chunk_start
                    - offsets[text_idx]
                    - window_offsets[entry_idx]
                )
                in_bounds = window_idx + chunk_start + size <= offsets[text_idx + 1]
                matches.update(
                    zip(
                        *(
                            column[in_bounds].tolist()
                            for column in (text_idx, item_idx[entry_idx], starts)
                        )
                    )
                )
        return matches


@cache
def _folding() -> TextNormalizer:
    return TextNormalizer(lambda c: c if is_letter(c) or c.isdigit() else " ")


def _window_size(item_words: int) -> int:
    """Return the largest size in the progression within ``_WINDOW_FRACTION`` of the item length."""
    size = 1
    while (next_size := math.ceil(size * _WINDOW_GROWTH_FACTOR)) <= math.ceil(
        item_words * _WINDOW_FRACTION
    ):
        size = next_size
    return size


def _search(
    batch: pa.RecordBatch, index: Broadcast, shingle_words: int, threshold: float
) -> Columns:
    item_index = index.value
    texts = [text.encode() for text in item_index.folding(batch["text"].to_pylist())]
    split_words, best_matches = cache(bytes.split), {}
    for text_pos, item_pos, start in sorted(item_index.candidates(texts)):
        best_similarity, _ = best_matches.get((text_pos, item_pos), (0, None))
        if best_similarity < 1:
            item_words = split_words(item_index.texts[item_pos])
            window = split_words(texts[text_pos])[
                max(start, 0) : start + len(item_words)
            ]
            similarity = weighted_similarity(window, item_words, shingle_words)
            if similarity >= threshold and similarity > best_similarity:
                best_matches[text_pos, item_pos] = similarity, max(start, 0)
    doc_ids = batch["doc_id"].to_pylist()
    leaks = [
        (doc_ids[text_pos], item_index.ids[item_pos], start, similarity)
        for (text_pos, item_pos), (similarity, start) in best_matches.items()
    ]
    return as_columns(leaks, ["doc_id", "item_id", "first_word", "similarity"])
