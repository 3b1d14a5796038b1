"""Deduplicate passages across documents using prefix-partitioned suffix trees.

The suffix tree of a corpus is too large for one machine, but the subtree under a sufficiently long
prefix is not (Mansour et al., "ERA", 2011). Frequent prefixes are extended word by word until each
group of suffixes fits in memory, then Spark shuffles each group to one task, which builds its
subtree. Every internal node at full window depth is a repeat, and repeats at adjacent positions
merge into maximal repeats.

Two lossless optimizations reduce the shuffle. Exact duplicate texts are processed once, and only
suffixes whose first window has a repeated anchor are shuffled, as all others end in shallow leaves.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.anchors import find_anchored_runs
from deskwatch.llm.arrays import (
    combine,
    complement_slices,
    merge_spans,
    run_boundary_masks,
)
from deskwatch.llm.corpus import (
    KEY_OCCURRENCE_SCHEMA,
    distinct_texts,
    mark_repeated,
    build_key_occurrences,
    find_exact_duplicates,
)
from deskwatch.llm.tasks import (
    BATCH_BYTES,
    Columns,
    map_batches,
    map_partitions,
    map_rows,
    broadcast_value,
)
from deskwatch.llm.text import window_starts, word_hashes
from deskwatch.session import shuffle_partitions
from deskwatch.sources.scratch import materialize, materialize_and_count

# Caps the broadcast prefix list at 8 MB. Past the cap, groups get larger but results are unchanged.
MAX_HOT_PREFIXES = 1 << 20

_LABEL_DTYPE = "<u2"
_MIN_GROUP_SIZE = 256
_SAMPLES_PER_GROUP = 32
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>, text binary"
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 13, group_size: int = 100_000
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Windows are matched against the original input. Words are compared by 64-bit hash without
    normalization, and repeats within a single document are kept. Null texts are treated as empty,
    and texts shorter than a window have nothing removed. Rows with a null id are dropped; for
    duplicate ids, the maximum text is used. Other columns are ignored.

    Args:
        group_size: approximate maximum number of suffixes per subtree. Does not affect the result.

    Returns:
        One row per document: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (half-open spans
        of word indices) and ``text`` (the remaining words, joined by single spaces).
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    texts, _ = find_exact_duplicates(documents)
    passages, suffix_count = _find_candidate_passages(distinct_texts(texts), window)
    suffixes_per_partition = suffix_count // shuffle_partitions(documents.sparkSession)
    group_size = min(group_size, max(suffixes_per_partition, _MIN_GROUP_SIZE))
    hot_prefixes = broadcast_value(
        documents.sparkSession, _find_hot_prefixes(passages, window, group_size)
    )

    suffixes = map_batches(
        passages,
        partial(_partition_suffixes, window=window, crowded=hot_prefixes),
        "prefix bigint, doc_id bigint, place int, path binary",
        batch_bytes=4 * BATCH_BYTES // window,
    )
    partitioned = suffixes.repartition("prefix").sortWithinPartitions("prefix")
    repeats = map_partitions(partitioned, _search_subtrees, "doc_id bigint, place int")
    positions = materialize(
        repeats.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    )

    is_copy = (F.col("original") < F.col("doc_id")).alias("is_copy")
    annotated = texts.join(positions, "doc_id", "left").select(
        "doc_id", "text", is_copy, "places"
    )
    result = map_rows(
        annotated, partial(_remove_word_spans, window=window), _RESULT_SCHEMA
    )
    return result.withColumn("text", F.col("text").cast("string"))


def find_deep_nodes(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the suffix tree's internal nodes at full depth, given one row of edge labels per suffix.

    The tree is built top-down. Each pass splits the suffixes under every active node by their next
    label and drops singletons, which are leaves. Returns the indices of the remaining suffixes and
    the node id of each.
    """
    suffixes = np.arange(len(paths))
    nodes = np.zeros(len(paths), np.int64)
    for labels in paths.T:
        edges = nodes << 16 | labels[suffixes]
        order = np.argsort(edges, kind="stable")
        is_first, is_last = run_boundary_masks(edges[order])
        is_internal = ~(is_first & is_last)
        suffixes = suffixes[order[is_internal]]
        nodes = np.cumsum(is_first[is_internal]) - 1
    return suffixes, nodes


def _find_candidate_passages(texts: DataFrame, window: int) -> tuple[DataFrame, int]:
    """Return the passages whose windows have repeated anchors, and the total window count."""

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        hashes, _, offsets = word_hashes(batch["text"].to_pylist())
        runs = find_anchored_runs(hashes, offsets, window, width=max(1, window // 2))
        occurrences = build_key_occurrences(
            runs.anchor, batch["doc_id"].to_numpy()[runs.text]
        )
        return {
            **occurrences,
            "first": runs.first,
            "windows": runs.last - runs.first + 1,
        }

    def extract_passages(
        doc_id: int, text: bytes, runs: list[list[int]]
    ) -> Iterator[tuple]:
        words = text.split()
        for start, end in merge_spans(runs):
            yield doc_id, start, end - start, b" ".join(words[start : end + window - 1])

    runs = mark_repeated(
        map_batches(
            texts, extract_anchors, f"{KEY_OCCURRENCE_SCHEMA}, first int, windows int"
        )
    )
    span = F.array("first", F.col("first") + F.col("windows"))
    candidates = (
        runs.filter("repeated")
        .groupBy("doc_id")
        .agg(F.collect_list(span).alias("runs"))
    )
    passages = map_rows(
        texts.join(candidates, "doc_id"),
        extract_passages,
        "doc_id bigint, first int, windows int, words binary",
    )
    return materialize_and_count(passages, F.col("windows"))


def _extract_suffixes(passages: pa.RecordBatch, window: int) -> tuple[np.ndarray, ...]:
    """Return each suffix's document id, word position and prefix hashes up to ``window`` words."""
    hashes, _, offsets = word_hashes(passages["words"].to_pylist())
    starts, passage_indices = window_starts(offsets, window)
    positions = (
        starts
        - offsets[passage_indices]
        + passages["first"].to_numpy()[passage_indices]
    )
    prefixes = accumulate((hashes[starts + depth] for depth in range(window)), combine)
    return (
        passages["doc_id"].to_numpy()[passage_indices],
        positions,
        np.column_stack(list(prefixes)),
    )


def _find_hot_prefixes(passages: DataFrame, window: int, group_size: int) -> np.ndarray:
    """Return sorted hashes of prefixes estimated by sampling to exceed ``group_size`` suffixes."""
    sample_interval = max(1, group_size // _SAMPLES_PER_GROUP)

    def sample_prefixes(batch: pa.RecordBatch) -> Columns:
        doc_ids, positions, prefixes = _extract_suffixes(batch, window)
        return {
            "prefix": prefixes[combine(doc_ids, positions) % sample_interval == 0]
            .ravel()
            .view(np.int64)
        }

    counts = (
        map_batches(passages, sample_prefixes, "prefix bigint")
        .groupBy("prefix")
        .count()
    )
    hot_prefixes = counts.filter(F.col("count") * sample_interval > group_size).orderBy(
        F.desc("count")
    )
    prefix_hashes = hot_prefixes.limit(MAX_HOT_PREFIXES).toArrow()["prefix"].to_numpy()
    return np.sort(prefix_hashes.view(np.uint64))


def _partition_suffixes(
    passages: pa.RecordBatch, window: int, crowded: Broadcast
) -> Columns:
    """Key each suffix by its shortest non-hot prefix and encode its edge labels as ``path``.

    ``crowded`` holds the sorted hot prefix hashes. Each edge label is 16 bits of the hash of the
    prefix ending at that edge. The last edge uses all 64 bits, so suffixes that differ in any word
    diverge by full depth.

    Repeats within the batch are resolved map-side. They are shuffled with a null path and a salted
    key, so that a passage shared by, say, a third of all documents does not skew one task.
    """
    doc_ids, positions, prefixes = _extract_suffixes(passages, window)
    keys = prefixes[:, 0].copy()
    hot_indices = np.arange(len(positions) if len(crowded.value) else 0)
    for depth in range(1, window):
        nearest = crowded.value.take(
            np.searchsorted(crowded.value, keys[hot_indices]), mode="clip"
        )
        hot_indices = hot_indices[nearest == keys[hot_indices]]
        keys[hot_indices] = prefixes[hot_indices, depth]

    paths = np.hstack(
        [
            prefixes[:, :-1].astype(_LABEL_DTYPE),
            prefixes[:, -1:].copy().view(_LABEL_DTYPE),
        ]
    )
    is_local_repeat = _has_earlier_duplicate(paths, doc_ids)
    keys[is_local_repeat] = combine(
        doc_ids[is_local_repeat], positions[is_local_repeat]
    )
    path_bytes = paths.shape[1] * paths.itemsize
    packed = pa.Array.from_buffers(
        pa.binary(path_bytes), len(paths), [None, pa.py_buffer(paths)]
    )
    packed = pc.if_else(is_local_repeat, None, packed)
    return {
        "prefix": keys.view(np.int64),
        "doc_id": doc_ids,
        "place": positions,
        "path": packed,
    }


def _search_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Find repeats among suffixes sorted by prefix, buffering only one group between batches."""
    carryover = []
    for batch in batches:
        known_repeats = batch.filter(batch["path"].is_null())
        yield {"doc_id": known_repeats["doc_id"], "place": known_repeats["place"]}
        suffixes = pa.concat_batches([*carryover, batch.drop_null()])
        if suffixes.num_rows:
            labels = np.frombuffer(
                b"".join(suffixes["path"].to_numpy(False)), _LABEL_DTYPE
            )
            paths = labels.reshape(suffixes.num_rows, -1)
            is_repeat = _has_earlier_duplicate(paths, suffixes["doc_id"].to_numpy())
            yield {
                name: suffixes[name].filter(is_repeat) for name in ("doc_id", "place")
            }
            in_last_group = suffixes["prefix"].to_numpy() == batch["prefix"][-1].as_py()
            carryover = [suffixes.filter(in_last_group & ~is_repeat)]


def _has_earlier_duplicate(paths: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes whose full path also occurs in a document with a smaller id."""
    suffixes, nodes = find_deep_nodes(paths)
    min_doc_ids = np.minimum.reduceat(
        doc_ids[suffixes], np.flatnonzero(run_boundary_masks(nodes)[0])
    )
    is_duplicate = np.zeros(len(paths), bool)
    is_duplicate[suffixes] = doc_ids[suffixes] > min_doc_ids[nodes]
    return is_duplicate


def _remove_word_spans(
    doc_id: int,
    text: bytes,
    is_copy: bool | None,
    places: list[int] | None,
    window: int,
) -> Iterator[tuple]:
    words = text.split()
    if is_copy and len(words) >= window:
        removed_spans = [(0, len(words))]
    else:
        removed_spans = merge_spans((start, start + window) for start in places or ())
    kept_words = list(
        chain.from_iterable(
            words[gap] for gap in complement_slices(removed_spans, len(words))
        )
    )
    yield doc_id, len(words), len(words) - len(kept_words), removed_spans, b" ".join(
        kept_words
    )
