"""Remove long repeated byte sequences using block-wise suffix arrays.

Texts are split into overlapping segments, each consisting of the windows that share an anchor.
Identical windows have identical anchors, so shuffling by anchor co-locates them in one block
wherever they occur in the corpus. For each block, a suffix array and a Burrows-Wheeler transform
are built, and a breadth-first search finds the intervals of suffixes that share a prefix of at
least the minimum length.

All optimizations are lossless: segments with a unique anchor contain no repeats and are filtered
out, identical texts and segments are processed once with their count, and anchors whose segments
would overflow a block are widened until they fit.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.anchors import find_anchored_runs
from deskwatch.llm.arrays import (
    complement_slices,
    merge_spans,
    lengths_to_offsets,
    run_boundary_masks,
)
from deskwatch.llm.burrows_wheeler import (
    MAX_BLOCK_BYTES,
    lcp_array,
    suffix_array,
    encode_with_sentinel,
)
from deskwatch.llm.corpus import (
    KEY_OCCURRENCE_SCHEMA,
    distinct_texts,
    mark_repeated,
    build_key_occurrences,
    find_exact_duplicates,
)
from deskwatch.llm.tasks import Columns, map_batches, map_partitions, map_rows
from deskwatch.llm.text import window_starts
from deskwatch.operators.salting import salted_join
from deskwatch.sources.scratch import materialize, materialize_and_count

_ANCHOR_BYTES = 96
_PIECES_PER_SPLIT = 8
_BANDS_PER_WINDOW = 16
_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>, kept binary"
)


def remove_repeated_bytes(
    documents: DataFrame, min_length: int = 400, block_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every sequence of ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They are matched against the original input
    and may overlap or be in the same document, but never cross a document boundary. Null texts are
    treated as empty, and texts shorter than ``min_length`` are unchanged. Rows with a null id are
    dropped; for duplicate ids, the maximum text is used. Other columns are ignored.

    Args:
        block_bytes: approximate amount of text per suffix array. Does not affect the result.

    Returns:
        One row per document: ``doc_id``, ``n_bytes`` (UTF-8 length), ``n_removed``, ``removed``
        (maximal half-open spans) and ``kept`` (the remaining bytes). A span boundary may split a
        multi-byte character.
    """
    if not 1 <= 2 * min_length <= block_bytes <= MAX_BLOCK_BYTES // 2:
        raise ValueError(
            f"need 1 <= 2 * min_length <= block_bytes <= {MAX_BLOCK_BYTES // 2}"
        )
    texts, _ = find_exact_duplicates(documents)
    anchor_width = min(_ANCHOR_BYTES, math.ceil(min_length / 2))
    segments = _find_candidate_segments(distinct_texts(texts), min_length, anchor_width)
    segments = _split_oversized_groups(segments, min_length, anchor_width, block_bytes)

    segment_counts = segments.groupBy("anchor", "anchor_at", "digest", "bytes").count()
    repeats = map_partitions(
        segment_counts.repartition("anchor").sortWithinPartitions("anchor"),
        lambda batches: (
            _search(block, min_length)
            for block in _pack_blocks(batches, min_length, block_bytes)
        ),
        "digest binary, start int, end int",
    )
    positions = segments.select("doc_id", "first", "digest")
    doc_repeats = salted_join(
        positions, repeats, ["digest"], F.struct("doc_id", "first")
    )
    span = F.array(F.col("first") + F.col("start"), F.col("first") + F.col("end"))
    spans = materialize(
        doc_repeats.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
    )

    has_copy = F.col("original").isNotNull().alias("has_copy")
    annotated = texts.join(spans, "doc_id", "left").select(
        "doc_id", "text", has_copy, "spans"
    )
    return map_rows(
        annotated, partial(_remove_byte_spans, min_length=min_length), _RESULT_SCHEMA
    )


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_width: int
) -> DataFrame:
    """Return segments with a repeated anchor: ``doc_id``, ``first``, ``anchor_at``, ``bytes``."""

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        contents = batch["text"].to_pylist()
        offsets = lengths_to_offsets([len(text) for text in contents])
        runs = find_anchored_runs(
            np.frombuffer(b"".join(contents), np.uint8), offsets, window, anchor_width
        )
        occurrences = build_key_occurrences(
            runs.anchor, batch["doc_id"].to_numpy()[runs.text]
        )
        return {
            **occurrences,
            "first": runs.first,
            "last": runs.last,
            "anchor_at": runs.anchor_at,
        }

    def extract_segments(
        doc_id: int, text: bytes, runs: list[list[int]]
    ) -> Iterator[tuple]:
        for first, last, anchor_offset in sorted(runs):
            yield doc_id, first, anchor_offset - first, text[first : last + window]

    runs = map_batches(
        texts,
        extract_anchors,
        f"{KEY_OCCURRENCE_SCHEMA}, first int, last int, anchor_at int",
    )
    runs_agg = F.collect_list(F.array("first", "last", "anchor_at")).alias("runs")
    candidates = mark_repeated(runs).filter("repeated").groupBy("doc_id").agg(runs_agg)
    return map_rows(
        texts.join(candidates, "doc_id"),
        extract_segments,
        "doc_id bigint, first int, anchor_at int, bytes binary",
    )


def _split_oversized_groups(
    segments: DataFrame, window: int, anchor_width: int, block_bytes: int
) -> DataFrame:
    """Add ``digest`` and ``anchor``, splitting until each anchor's distinct segments fit a block."""
    completed = []
    while True:
        anchor = F.xxhash64(
            F.substring("bytes", F.col("anchor_at") + 1, F.lit(anchor_width))
        )
        keys = {"anchor": anchor, "digest": F.unhex(F.sha2("bytes", 256)).substr(1, 16)}
        segments = materialize(
            segments.withColumns({**keys, "size": F.length("bytes")})
        )
        distinct_segments = segments.select("anchor", "digest", "size").distinct()
        group_sizes = distinct_segments.groupBy("anchor").agg(
            F.sum("size").alias("load")
        )
        oversized, oversized_count = materialize_and_count(
            group_sizes.filter(F.col("load") > block_bytes)
        )
        if not oversized_count or anchor_width == window:
            return reduce(DataFrame.unionByName, completed, segments)
        completed.append(segments.join(oversized, "anchor", "left_anti"))
        segments, anchor_width = _split_segments(
            segments.join(oversized, "anchor", "left_semi"), window, anchor_width
        )


def _split_segments(
    segments: DataFrame, window: int, anchor_width: int
) -> tuple[DataFrame, int]:
    """Split segments into pieces with wider anchors. Return the pieces and the new anchor width.

    Windows are grouped into bands by the offset of their anchor, which is the same for identical
    windows. The bytes covered by every window in a band become that band's new anchor.
    """
    max_offset = window - anchor_width
    band_size = math.ceil((max_offset + 1) / _PIECES_PER_SPLIT)
    anchor_offset = F.col("anchor_at")
    band_offset = F.col("reach")
    first = F.greatest(anchor_offset - band_offset - band_size + 1, F.lit(0))
    last = F.least(anchor_offset - band_offset, F.col("size") - window)
    bands = segments.withColumn(
        "reach", F.explode(F.lit(list(range(0, max_offset + 1, band_size))))
    )
    pieces = bands.filter(first <= last).select(
        "doc_id",
        (F.col("first") + first).alias("first"),
        (
            anchor_offset
            - F.least(band_offset, F.lit(max_offset - band_size + 1))
            - first
        ).alias("anchor_at"),
        F.substring("bytes", first + 1, last - first + window).alias("bytes"),
    )
    return pieces, window - band_size + 1


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], window: int, block_bytes: int
) -> Iterator[list]:
    """Pack segments sorted by anchor into blocks, keeping each anchor's segments together."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    block, size = [], 0
    for _, group in groupby(rows, key=itemgetter(0)):
        segments = _filter_sort_candidates(list(group), window)
        block += segments
        size += sum(len(content) for _, content, _ in segments)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _filter_sort_candidates(group: list[tuple], window: int) -> list[tuple]:
    """Return (digest, bytes, count) for the group's segments that also share a much wider anchor."""
    band_size = math.ceil(window / _BANDS_PER_WINDOW)
    anchor_width = window - band_size + 1
    wide_anchors, counts = [], Counter()
    for _, anchor_offset, _, content, count in group:
        starts = [
            start
            for start in range(anchor_offset, -1, -band_size)
            if start + anchor_width <= len(content)
        ]
        wide_anchors.append(
            [
                (anchor_offset - start, content[start : start + anchor_width])
                for start in starts
            ]
        )
        counts.update(dict.fromkeys(wide_anchors[-1], count))
    return [
        row[2:]
        for row, anchors in zip(group, wide_anchors)
        if any(counts[anchor] > 1 for anchor in anchors)
    ]


def _search(block: list[tuple], window: int) -> Columns:
    """Return the spans of a block's segments that are covered by repeated windows."""
    digests, contents, counts = zip(*block)
    symbols = encode_with_sentinel(b"".join(contents))
    suffix_order = suffix_array(symbols)
    interval_ids = np.empty(len(suffix_order), np.int64)
    interval_ids[suffix_order] = np.cumsum(
        lcp_array(symbols[suffix_order - 1], window) < window
    )

    offsets = lengths_to_offsets([len(content) for content in contents])
    starts, segment_indices = window_starts(offsets, window)
    occurrences = np.bincount(
        interval_ids[starts], weights=np.array(counts)[segment_indices]
    )
    is_repeat = occurrences[interval_ids[starts]] > 1
    is_first, is_last = (
        mask & is_repeat for mask in run_boundary_masks(segment_indices, is_repeat)
    )
    span_segments = segment_indices[is_first]
    return {
        "digest": [digests[segment] for segment in span_segments.tolist()],
        "start": starts[is_first] - offsets[span_segments],
        "end": starts[is_last] - offsets[span_segments] + window,
    }


def _remove_byte_spans(
    doc_id: int,
    text: bytes,
    has_copy: bool | None,
    spans: list[list[int]] | None,
    min_length: int,
) -> Iterator[tuple]:
    is_full_duplicate = has_copy and len(text) >= min_length
    removed_spans = [(0, len(text))] if is_full_duplicate else merge_spans(spans or ())
    kept_bytes = b"".join(
        text[gap] for gap in complement_slices(removed_spans, len(text))
    )
    yield doc_id, len(text), len(text) - len(kept_bytes), removed_spans, kept_bytes
