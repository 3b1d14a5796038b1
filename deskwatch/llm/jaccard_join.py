"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

When shingles are globally ordered by ascending frequency, two similar sets must share a shingle in
their prefixes. Documents with the same set size and prefix pass or fail every filter together, so
they are collapsed into a group. Group pairs are filtered first, and only the remaining candidates
are expanded to documents and verified (Bouros et al., "Spatio-Textual Similarity Joins", 2012).

A document's set holds its distinct n-grams of ``shingle_words`` words, with A to Z lowercased. A
shorter text forms a single shingle; a text that is null or has no words has an empty set and
matches nothing. Shingles are compared by 64-bit hash. Rows with a null id are dropped, and
duplicate ids resolve to the greatest text. The similarity threshold is inclusive.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.arrays import (
    mix64,
    lengths_to_offsets,
    run_boundary_masks,
    window_hashes,
)
from deskwatch.llm.corpus import (
    KEY_OCCURRENCE_SCHEMA,
    distinct_texts,
    mark_repeated,
    deduplicate_by_id,
    build_key_occurrences,
    find_exact_duplicates,
)
from deskwatch.llm.tasks import Columns, map_batches
from deskwatch.llm.text import word_hashes
from deskwatch.operators.graphs import connected_components
from deskwatch.operators.salting import salted_join
from deskwatch.sources.scratch import materialize, materialize_and_count

# Extra fraction of the hash range that the prefilter samples, beyond the fraction of unique
# shingles (1 - threshold) that a set can have and still match.
_SCREENING_MARGIN = 0.15
# Each column holds 64 bits of a set's bitmap signature.
_SIGNATURE_COLUMNS = [f"signature_{word}" for word in range(4)]


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus preprocessed for a Jaccard similarity self-join.

    Attributes:
        members: every ``doc_id`` with its ``n_shingles`` and its ``original``, the smallest id with
            identical text.
        sets: the originals that may match another one: ``size``, the ``shared`` (non-unique)
            shingles, their ``prefix``, the ``group``, and the statistics used by the filters.
    """

    members: DataFrame
    sets: DataFrame
    threshold: Fraction

    @classmethod
    def of(
        cls, documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
    ) -> Self:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError("need shingle_words >= 1 and 0 < threshold <= 1")
        min_similarity = Fraction(threshold).limit_denominator(1_000_000)
        texts, duplicates = find_exact_duplicates(documents)
        originals = distinct_texts(texts)
        prefiltered = materialize(
            _prefilter_texts(originals, shingle_words, min_similarity)
        )
        candidates = originals.join(
            prefiltered.filter("may_link"), "doc_id", "left_semi"
        )

        sizes = prefiltered.select("doc_id", "size").toDF("original", "n_shingles")
        duplicate_members = salted_join(
            duplicates.filter("original < doc_id"), sizes, ["original"], "doc_id"
        )
        members = sizes.withColumn("doc_id", F.col("original")).unionByName(
            duplicate_members
        )
        return cls(
            members,
            materialize(_ordered_sets(candidates, shingle_words, min_similarity)),
            min_similarity,
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of originals as ``doc_id < other_id``, with ``similarity``."""
        members = self.sets.drop("shared").withColumn("part", F.col("group"))
        group = F.struct("group", "part")
        eligible_entries = self._entries(members).filter("size <= reach")
        self_pairs = eligible_entries.select(group.alias("one"), group.alias("other"))
        pairs = self._expand(self._group_pairs(members).union(self_pairs), members)
        return self._verify(pairs).toDF("doc_id", "other_id", "similarity")

    def components(self, delegates: int = 2_000) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its component's min id.

        A cluster of near duplicates has quadratically many edges, but few are needed to connect it.
        Each set is therefore first compared with a leader and, if similar, assigned to that
        leader's ``part`` (a partial component). The full join then considers only pairs from
        different parts, which keeps the components exact.

        Args:
            delegates: sample size for large parts. Before the full join, sets outside parts larger
                than this are compared with about this many members of each. It never affects the
                result.
        """
        followers = self._verify(self._pairs_with_leaders()).select("a", "b")
        members = self.sets.drop("shared").join(
            followers.toDF("doc_id", "part"), "doc_id", "left"
        )
        members = materialize(members.withColumn("part", F.coalesce("part", "doc_id")))
        members = self._join_large_parts(members, delegates)
        cross_part_edges = self._verify(
            self._expand(self._group_pairs(members), members)
        )
        edges = cross_part_edges.select("a", "b").union(
            members.select("doc_id", "part")
        )

        labels = connected_components(materialize(edges)).toDF("original", "label")
        labelled = salted_join(self.members, labels, ["original"], "doc_id", "left")
        label = F.coalesce("label", "original")
        component = F.when(F.col("n_shingles") > 0, label).otherwise(F.col("doc_id"))
        return labelled.select("doc_id", "n_shingles", component.alias("component_id"))

    def _entries(self, sets: DataFrame) -> DataFrame:
        """Explode each prefix into one row per ``shingle``, with its ``reach``.

        ``reach`` is the maximum size of another set that can still meet the threshold, assuming
        this is the first shingle the two have in common.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        entries = sets.select("*", F.posexplode("prefix").alias("place", "shingle"))
        remaining = F.col("size") - F.col("own") - F.col("place")
        max_match_size = _int_div(
            remaining * (numerator + denominator), numerator
        ) - F.col("size")
        return entries.withColumn("reach", max_match_size).drop(
            "prefix", "shared", "place"
        )

    def _may_be_close(self, left: str, right: str) -> Column:
        """Build the bitmap filter (Sandes et al., 2020) for two sets or two aggregates of sets.

        Each signature bit is the parity of a subset of shingles. The Hamming distance between the
        signatures, plus both sets' unique (``own``) shingles, is therefore a lower bound on the
        size of their symmetric difference.
        """
        left, right = F.col(left), F.col(right)
        min_distance = left["own"] + right["own"]
        for name in _SIGNATURE_COLUMNS:
            left_only = left[name]["all"].bitwiseAND(F.bitwise_not(right[name]["any"]))
            right_only = right[name]["all"].bitwiseAND(F.bitwise_not(left[name]["any"]))
            min_distance += F.bit_count(left_only.bitwiseOR(right_only))
        numerator, denominator = self.threshold.as_integer_ratio()
        return min_distance * (numerator + denominator) <= (
            left["largest"] + right["largest"]
        ) * (denominator - numerator)

    def _pairs_with_leaders(self) -> DataFrame:
        """Pair each set ``a`` with the best ``b`` among the leaders of its prefix shingles.

        A shingle's leader is the set with the highest ``reach`` relative to its size, as it is the
        most likely source of the others. The best leader is that of the shingle that appears in
        the most prefixes.
        """
        entries = self._entries(self.sets.select("doc_id", "size", "own", "prefix"))
        rank = F.struct((F.col("size") / F.col("reach")).alias("rank"), "doc_id")
        leader = F.min(rank)["doc_id"].alias("leader")
        count = F.count("*").alias("count")
        leaders = materialize(entries.groupBy("shingle").agg(leader, count))
        with_leaders = salted_join(
            entries, leaders, ["shingle"], "doc_id", counts=leaders
        )
        best_leaders = with_leaders.groupBy("doc_id").agg(
            F.min(F.struct(-F.col("count"), "leader"))["leader"]
        )
        return best_leaders.toDF("a", "b").filter("a != b")

    def _join_large_parts(self, members: DataFrame, delegates: int) -> DataFrame:
        """Reassign sets that are similar to a sampled member of a large part to that part."""
        sizes = members.groupBy("part").count().filter(F.col("count") > delegates)
        sizes, num_large_parts = materialize_and_count(sizes)
        if not num_large_parts:
            return members
        is_sampled = F.pmod(F.xxhash64("doc_id"), F.col("count")) < delegates
        with_sizes = salted_join(
            members, sizes, ["part"], "doc_id", "left", counts=sizes
        )
        sampled = materialize(with_sizes.filter(is_sampled))
        small_part_entries = _as_struct(
            self._entries(with_sizes.filter("count IS NULL")), "one"
        )
        candidates = small_part_entries.join(
            _as_struct(self._entries(sampled), "other"), "shingle"
        )
        candidates = candidates.filter(
            "one.size <= other.reach AND other.size <= one.reach"
        )
        pairs = candidates.filter(self._may_be_close("one", "other")).select(
            "one.doc_id", "other.doc_id"
        )
        similar = self._verify(pairs.toDF("a", "b").distinct())
        new_parts = (
            similar.join(sampled, F.col("b") == F.col("doc_id"))
            .groupBy("a")
            .agg(F.min("part"))
        )
        reassigned = members.join(new_parts.toDF("doc_id", "joined"), "doc_id", "left")
        return materialize(
            reassigned.withColumn("part", F.coalesce("joined", "part")).drop("joined")
        )

    def _group_pairs(self, members: DataFrame) -> DataFrame:
        """Return cross-part group pairs that pass the prefix, size, position and bitmap filters.

        Each shingle's entries are first joined to per-part aggregates, so pairs within a part are
        never generated. The smaller set of a pair must satisfy ``size <= reach``.
        """
        entries = self._entries(
            materialize(_aggregate_filter_bounds(members, ["group", "part", "prefix"]))
        )
        smaller_side = entries.filter("size <= reach")
        part_bounds = _aggregate_filter_bounds(
            smaller_side, ["shingle", "part"], F.max("reach").alias("reach")
        )
        passes_filters = F.expr(
            "one.size <= least(other.size, other.reach) AND other.size <= one.reach"
        )
        passes_filters &= self._may_be_close("one", "other")

        part_bounds = _as_struct(materialize(part_bounds), "one")
        candidates = salted_join(
            _as_struct(entries, "other"), part_bounds, ["shingle"], "other.group"
        )
        candidates = (
            candidates.filter(passes_filters)
            .filter("one.part != other.part")
            .select("shingle", "one.part", "other")
        )
        smaller_side = _as_struct(smaller_side, "one", "part")
        pairs = salted_join(
            smaller_side, candidates, ["shingle", "part"], "one.group"
        ).filter(passes_filters)
        return pairs.select(
            [
                F.struct(f"{side}.group", f"{side}.part").alias(side)
                for side in ("one", "other")
            ]
        )

    def _expand(self, group_pairs: DataFrame, members: DataFrame) -> DataFrame:
        """Expand group pairs into the document pairs ``a < b`` that pass the bitmap filter."""
        keyed_members = members.select(
            F.struct("group", "part"), F.struct(*members.drop("prefix").columns)
        )
        pairs = materialize(group_pairs.distinct())
        pairs = pairs.join(keyed_members.toDF("one", "x"), "one").join(
            keyed_members.toDF("other", "y"), "other"
        )
        ids = F.col("x.doc_id"), F.col("y.doc_id")
        candidates = pairs.filter((ids[0] != ids[1]) & self._may_be_close("x", "y"))
        return candidates.select(
            F.least(*ids).alias("a"), F.greatest(*ids).alias("b")
        ).distinct()

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Compute the exact ``similarity`` of id pairs ``a``, ``b`` and filter by the threshold."""
        id_pairs = pairs = materialize(pairs)
        for side, other_side in ("ab", "ba"):
            sets = self.sets.select("doc_id", "size", "shared")
            sets = sets.toDF(side, f"{side}_size", f"{side}_shared")
            pairs = salted_join(
                pairs, sets, [side], other_side, counts=id_pairs.groupBy(side).count()
            )
        overlap = F.size(F.array_intersect("a_shared", "b_shared")).cast("bigint")
        # Wrap the intersection in a generator so it is computed once and not again in the filter.
        with_overlap = pairs.withColumn("both", F.explode(F.array(overlap)))
        intersection_size = F.col("both")
        union_size = F.col("a_size") + F.col("b_size") - F.col("both")
        numerator, denominator = self.threshold.as_integer_ratio()
        similar = with_overlap.filter(
            intersection_size * denominator >= union_size * numerator
        )
        return similar.select(
            "a", "b", (intersection_size / union_size).alias("similarity")
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, with all its columns."""
    components = JaccardJoin.of(documents, shingle_words, threshold).components()
    duplicate_ids = materialize(
        components.filter("component_id < doc_id").select("doc_id")
    )
    return deduplicate_by_id(documents).join(duplicate_ids, "doc_id", "left_anti")


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of ``size`` must share with any similar set."""
    numerator, denominator = threshold.as_integer_ratio()
    return _int_div(F.col("size") * numerator + denominator - 1, denominator)


def _as_struct(entries: DataFrame, name: str, *keys: str) -> DataFrame:
    return entries.select(
        "shingle", *keys, F.struct(*entries.drop("shingle").columns).alias(name)
    )


def _aggregate_filter_bounds(
    sets: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate sets by key into bounds that pass a filter whenever any of those sets does."""
    signature_aggs = (
        F.struct(
            F.bit_and(f"{name}.all").alias("all"), F.bit_or(f"{name}.any").alias("any")
        )
        for name in _SIGNATURE_COLUMNS
    )
    return sets.groupBy(*keys).agg(
        F.min("size").alias("size"),
        F.max("largest").alias("largest"),
        F.min("own").alias("own"),
        *(bits.alias(name) for name, bits in zip(_SIGNATURE_COLUMNS, signature_aggs)),
        *extra_aggs,
    )


def _signature_aggregates() -> Iterator[Column]:
    """Yield the aggregates for a set's bitmap signature. For one set, ``all`` equals ``any``."""
    bit = F.expr("shiftleft(1L, int(shingle & 63))")
    word_index = F.pmod(F.shiftright("shingle", 6), F.lit(len(_SIGNATURE_COLUMNS)))
    for word, name in enumerate(_SIGNATURE_COLUMNS):
        bits = F.bit_xor(F.when(word_index == word, bit).otherwise(0))
        yield F.struct(bits.alias("all"), bits.alias("any")).alias(name)


def _shingle_sets(
    batch: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the row index of each hash."""
    words, _, offsets = word_hashes(
        [text.lower() for text in batch["text"].to_pylist()]
    )
    shingles = window_hashes(words, shingle_words)

    def get_text_shingles(start: int, end: int) -> np.ndarray:
        if end - start < shingle_words:
            return window_hashes(words[start:end], max(end - start, 1))
        return np.sort(shingles[start : end - shingle_words + 1])

    per_text = [
        get_text_shingles(start, end) for start, end in pairwise(offsets.tolist())
    ]
    hashes = np.concatenate(per_text)
    row_indices = np.repeat(np.arange(len(per_text)), list(map(len, per_text)))
    is_first, _ = run_boundary_masks(hashes, row_indices)
    return hashes[is_first], row_indices[is_first]


def _prefilter_texts(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each text's set ``size`` and a ``may_link`` flag, false if it cannot have a match.

    Shingles unique to one text sort first, so a set whose prefix holds only those matches nothing.
    Counting a sample of the hash range across the corpus is enough to prove this for most texts.
    All other texts remain candidates, so the prefilter never changes the result.
    """
    max_sampled_hash = np.uint64(
        min(int((1 - threshold + _SCREENING_MARGIN) * 2**64), 2**64 - 1)
    )

    def sample_shingles(batch: pa.RecordBatch) -> Columns:
        hashes, row_indices = _shingle_sets(batch, shingle_words)
        doc_ids = batch["doc_id"].to_numpy()
        sizes = np.bincount(row_indices, minlength=len(batch))
        sampled = np.flatnonzero(hashes <= max_sampled_hash)
        # Emit an extra row per text to carry its size, even if none of its shingles is sampled.
        keys = np.concatenate([hashes[sampled], mix64(doc_ids)])
        occurrences = build_key_occurrences(
            keys, np.concatenate([doc_ids[row_indices[sampled]], doc_ids])
        )
        return {
            **occurrences,
            "size": pa.concat_arrays(
                [pa.nulls(len(sampled), "int64"), pa.array(sizes)]
            ),
        }

    occurrences = mark_repeated(
        map_batches(texts, sample_shingles, f"{KEY_OCCURRENCE_SCHEMA}, size bigint")
    )
    is_unique = ~F.col("repeated") & F.col("size").isNull()
    sizes = occurrences.groupBy("doc_id").agg(
        F.max("size").alias("size"), F.count_if(is_unique).alias("own")
    )
    may_link = (F.col("size") > 0) & (
        F.col("size") - F.col("own") >= _min_overlap(threshold)
    )
    return sizes.select("doc_id", "size", may_link.alias("may_link"))


def _ordered_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return sets with a shared shingle in their prefix, ordering shingles by exact frequency."""

    def build_shingle_arrays(batch: pa.RecordBatch) -> Columns:
        hashes, row_indices = _shingle_sets(batch, shingle_words)
        sizes = np.bincount(row_indices, minlength=len(batch))
        shingles = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), hashes.view(np.int64)
        )
        return {"doc_id": batch["doc_id"], "size": sizes, "shingles": shingles}

    sets = map_batches(
        texts,
        build_shingle_arrays,
        "doc_id bigint, size bigint, shingles array<bigint>",
    )
    entries = materialize(sets).select(
        "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    frequencies = materialize(entries.groupBy("shingle").count().filter("count > 1"))
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    ordered = (
        salted_join(entries, frequencies, ["shingle"], "doc_id", counts=frequencies)
        .repartition("doc_id")
        .groupBy("doc_id", "size")
        .agg(rarest_first.alias("shared"), *_signature_aggregates())
    )
    prefix_size = (F.size("shared") - _min_overlap(threshold) + 1).cast("int")
    filter_columns = {
        "prefix": F.slice("shared", 1, prefix_size),
        "own": F.col("size") - F.size("shared"),
        "largest": F.col("size"),
    }
    group = F.struct("size", F.xxhash64("prefix").alias("hash"))
    return (
        ordered.filter(prefix_size > 0)
        .withColumns(filter_columns)
        .withColumn("group", group)
    )
