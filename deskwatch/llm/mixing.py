"""Mix data sources to target weights, using only built-in Spark functions.

A source whose target exceeds its size is first repeated for as many full epochs as fit. The rest of
its target is filled by weighted sampling without replacement (Efraimidis and Spirakis, 2006): each
document gets an exponential sampling key scaled by its quality, and documents are selected in key
order until the word budget is exhausted. Keys are derived from a hash of the id, so reruns and task
retries are deterministic.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.llm.text import WORD_PATTERN
from deskwatch.session import shuffle_partitions
from deskwatch.sources.scratch import materialize

_QUALITY_RANGE = 1e-12, 1e12
# Symbols that are common in spam, menus and markup but rare in prose.
_NOISE_PATTERN = r"[#$%&*|!<>{}]"
_NOISE_PENALTY = 20


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name. Unlisted sources get a weight of 0."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""
    return F.get(F.lit(list(map(float, weights))), F.col("source_rank") % len(weights))


def word_count(text: str = "text") -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN))


def text_quality_weight(text: str = "text") -> Column:
    """Return a quality weight: 1 for plain prose, decreasing with the ratio of noise symbols."""
    noise_ratio = F.try_divide(
        F.regexp_count(text, F.lit(_NOISE_PATTERN)), F.octet_length(text)
    )
    return 1 / (1 + _NOISE_PENALTY * noise_ratio)


def plan_mix(
    documents: DataFrame,
    weight: Column,
    budget: float | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document the mix includes.

    The budget is allocated to sources by weight. Each source is capped at ``max_epochs`` times its
    size, and any excess is redistributed to the others by weight. Each source ends within half a
    document of its target. A null source is treated as a regular source and a null size as 0.
    Documents with a null or non-positive quality are sampled last, and key ties are broken by id.
    Rows with a null id are dropped, and duplicate ids resolve to the greatest ``version``.

    Args:
        weight: an expression over ``source``, ``source_size`` and the zero-based ``source_rank``.
        budget: total size of the mix. Defaults to the total size of all documents.
        size: size of a document. Defaults to its word count.
        quality: sampling weight of a document. Defaults to ``text_quality_weight``.

    Returns:
        One row per document: ``doc_id``, ``size``, ``source_size``, its source's ``target``,
        ``taken`` (total size included), ``copies``, ``source`` and ``version`` (a content hash).
    """
    keyed = materialize(_with_sampling_keys(documents, size, quality, seed))
    buckets = materialize(
        keyed.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
    )
    sources = buckets.groupBy("source").agg(F.sum("held").alias("source_size"))
    targets = _with_targets(sources, weight, budget, max_epochs)

    bucket_offset = F.sum("held").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - F.col("held")
    buckets = _join_on_source(buckets.withColumn("earlier", bucket_offset), targets)
    bucket_window = Window.partitionBy("source", "bucket").orderBy("key", "doc_id")
    with_offsets = _join_on_source(
        keyed.withColumn("so_far", F.sum("size").over(bucket_window)), buckets
    )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    midpoint = F.col("earlier") + F.col("so_far") - F.col("size") / 2
    is_sampled = midpoint < F.col("target") - epochs * F.col("source_size")
    copies = epochs + is_sampled.cast("bigint")
    return with_offsets.withColumns(
        {"copies": copies, "taken": copies * F.col("size")}
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "copies",
        "source",
        "version",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document's row, with all its columns, as many times as ``plan`` specifies."""
    rows = documents.select("doc_id", _version_hash(), F.struct("*").alias("row"))
    copy_counts = plan.filter("copies > 0").select("doc_id", "version", "copies")
    selected = rows.join(copy_counts, ["doc_id", "version"]).dropDuplicates(
        ["doc_id", "version"]
    )
    return selected.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _version_hash() -> Column:
    return F.xxhash64("text", "source", F.col("text").isNull()).alias("version")


def _with_sampling_keys(
    documents: DataFrame, size: Column | None, quality: Column | None, seed: int
) -> DataFrame:
    """Return each document's ``size``, log sampling ``key`` and the key's ``bucket``.

    Buckets range-partition the sort within each source. The density of the log keys is bounded by
    1/e for any quality distribution, so no bucket exceeds the size of a shuffle partition, however
    large its source is.
    """
    size = F.greatest((word_count() if size is None else size).cast("bigint"), F.lit(0))
    quality = F.nanvl(
        (text_quality_weight() if quality is None else quality).cast("double"),
        F.lit(0.0),
    )
    min_quality, max_quality = map(F.lit, _QUALITY_RANGE)
    attributes = F.struct(
        _version_hash(),
        "source",
        size.alias("size"),
        F.least(F.greatest(quality, min_quality), max_quality).alias("quality"),
    )
    rows = documents.select("doc_id", attributes.alias("facts")).dropna(subset="doc_id")
    rows = (
        rows.groupBy("doc_id")
        .agg(F.max("facts").alias("facts"))
        .select("doc_id", "facts.*")
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    keyed = rows.withColumn("key", F.ln(-F.ln(uniform) / F.col("quality")))
    num_partitions = shuffle_partitions(documents.sparkSession)
    return keyed.withColumn("bucket", F.floor(F.col("key") * num_partitions))


def _with_targets(
    sources: DataFrame, weight: Column, budget: float | None, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling. The windows run over one row per source.

    Sources saturate in order of their cap-to-weight ratio. Assuming that the first k are saturated
    gives an allocation per unit of weight for the rest; the true allocation is the maximum over k.
    """
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = sources.withColumn("source_rank", rank).withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    weight = F.col("weight")
    cap = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    global_window = Window.partitionBy()
    fill_window = Window.orderBy(F.try_divide(cap, weight), "source_rank")
    total_budget = (
        F.sum("source_size").over(global_window) if budget is None else F.lit(budget)
    )
    remaining_budget = total_budget - (F.sum(cap).over(fill_window) - cap)
    remaining_weight = F.sum(weight).over(global_window) - (
        F.sum(weight).over(fill_window) - weight
    )
    with_levels = weighted.withColumn(
        "level", F.try_divide(remaining_budget, remaining_weight)
    )
    target = F.least(cap.cast("double"), weight * F.max("level").over(global_window))
    return with_levels.select("source", "source_size", target.alias("target"))


def _join_on_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Null-safe join on all common columns, so that null sources match each other."""
    keys = [name for name in left.columns if name in right.columns]
    join_key = F.struct(*keys).alias("keys")
    return (
        left.select("*", join_key)
        .join(right.select("*", join_key).drop(*keys), "keys")
        .drop("keys")
    )
