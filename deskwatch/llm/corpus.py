"""Shared deduplication steps: deduplicating by id, finding exact duplicates and repeated keys."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.llm.arrays import combine, run_boundary_masks
from deskwatch.llm.tasks import Columns
from deskwatch.llm.text import to_utf8_bytes
from deskwatch.operators.salting import salted_join
from deskwatch.sources.scratch import materialize, materialize_and_count

KEY_OCCURRENCE_SCHEMA = "key bigint, repeated boolean, doc_id bigint"


def _by_id(documents: DataFrame) -> DataFrame:
    """Drop null ids and repartition by ``doc_id``.

    Ids are nearly unique, so a partial aggregation would only sort the texts a second time.
    """
    return documents.filter(F.col("doc_id").isNotNull()).repartition("doc_id")


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the bytewise maximum text. Null ids are dropped."""
    grouped = _by_id(documents).groupBy("doc_id")
    deduplicated = grouped.agg(
        F.max_by(F.struct("*"), to_utf8_bytes("text")).alias("row")
    )
    return deduplicated.select(
        [
            name if name == "doc_id" else F.col("row")[name].alias(name)
            for name in documents.columns
        ]
    )


def find_duplicates_by_digest(
    df: DataFrame, id_column: str, original_agg: Column
) -> DataFrame:
    """Return rows with a duplicate ``digest``, adding the group's aggregate as ``original``."""
    groups = df.groupBy("digest").agg(
        original_agg.alias("original"), F.count("*").alias("count")
    )
    groups = materialize(groups.filter("count > 1"))
    return salted_join(df, groups.drop("count"), ["digest"], id_column, counts=groups)


def find_exact_duplicates(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per ``doc_id`` with its maximum ``text``, as bytes, and its ``original``.

    ``original`` is the smallest id with the same text, or null if the text is unique. The second
    DataFrame lists only the ids that have an ``original``.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    )
    duplicates = find_duplicates_by_digest(
        _digest_per_id(texts), "doc_id", F.min("doc_id")
    )
    duplicates = materialize(duplicates.select("doc_id", "original"))
    return _max_text_per_id(texts).join(duplicates, "doc_id", "left"), duplicates


def _max_text_per_id(texts: DataFrame) -> DataFrame:
    return _by_id(texts).groupBy("doc_id").agg(F.max("text").alias("text"))


def _digest_per_id(texts: DataFrame) -> DataFrame:
    """Return the digest of each id's maximum text, comparing texts only where digests conflict."""
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    has_conflict = (F.min("digest") != F.max("digest")).alias("disputed")
    hashed = texts.dropna(subset="doc_id").select("doc_id", digest)
    per_id = hashed.groupBy("doc_id").agg(has_conflict, F.max("digest").alias("digest"))
    per_id, conflict_count = materialize_and_count(per_id, F.col("disputed"))
    non_conflicting = per_id.filter("NOT disputed").select("doc_id", "digest")
    if not conflict_count:
        return non_conflicting
    resolved = _max_text_per_id(
        texts.join(per_id.filter("disputed"), "doc_id", "left_semi")
    )
    return non_conflicting.union(materialize(resolved.select("doc_id", digest)))


def distinct_texts(texts: DataFrame) -> DataFrame:
    """Return each distinct text with its smallest id, sorted so task retries are deterministic."""
    is_original = F.coalesce("original", "doc_id") == F.col("doc_id")
    return (
        texts.filter(is_original)
        .select("doc_id", "text")
        .sortWithinPartitions("doc_id")
    )


def build_key_occurrences(keys: np.ndarray, doc_ids: np.ndarray) -> Columns:
    """Build ``KEY_OCCURRENCE_SCHEMA`` columns from a batch of 64-bit keys for ``mark_repeated``.

    Keys that repeat within the batch are flagged here. One occurrence keeps the key so that it can
    match other batches, and the rest get synthetic keys. This spreads a hot key across all tasks
    to avoid skew.
    """
    order = np.argsort(keys)
    is_first, is_last = run_boundary_masks(keys[order])
    is_repeated = np.empty(len(keys), bool)
    is_repeated[order] = ~(is_first & is_last)
    salted_keys = keys.copy()
    duplicate_idx = order[~is_first]
    salted_keys[duplicate_idx] = combine(doc_ids[duplicate_idx], duplicate_idx)
    return {
        "key": salted_keys.view(np.int64),
        "repeated": is_repeated,
        "doc_id": doc_ids,
    }


def mark_repeated(occurrences: DataFrame) -> DataFrame:
    """Set ``repeated`` on every occurrence of a key that appears more than once in the corpus."""
    is_duplicate = F.count("*").over(Window.partitionBy("key")) > 1
    return occurrences.withColumn("repeated", F.col("repeated") | is_duplicate).drop(
        "key"
    )
