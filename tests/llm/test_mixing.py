import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deskwatch.llm.mixing import (
    apply_mix,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.corpora import make_documents_df, random_text
from tests.support.compare import values

# The last two non-null sources are listed in code point order; UTF-16 code unit order reverses them.
SOURCE_DOC_COUNTS = {
    "B": 4,
    "a": 300,
    "b": 40,
    "c": 35,
    "empty": 0,
    "～": 20,
    "😀": 9,
    None: 30,
}


def make_corpus() -> list[tuple]:
    doc_sources = [
        source for source, count in SOURCE_DOC_COUNTS.items() for _ in range(count)
    ]
    rows = [
        (n, random_text(n, 1 + n * 7 % 50), "en", source)
        for n, source in enumerate(doc_sources)
    ]
    edge_cases = [
        (None, "empty"),
        (" \n", "empty"),
        ("", "a"),
        (random_text(1, 5_000), "a"),
        ("a b", "b"),
    ]
    return rows + [
        (-n, text, None, source) for n, (text, source) in enumerate(edge_cases, start=1)
    ]


def allocate_budget_iteratively(sizes: dict, weights: dict, budget: float) -> dict:
    """Cap each source at three epochs and redistribute the remaining budget until no target exceeds its cap."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        budget_per_weight = (budget - sum(capped.values())) / (
            sum(weights[source] for source in uncapped) or 1
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if budget_per_weight * weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped


def test_plan_matches_full_sort_per_source(spark):
    rows = make_corpus()
    docs_df = make_documents_df(spark, rows)
    quality = 1 + F.abs("doc_id") % 3
    plan_df = plan_mix(docs_df, round_robin_weights([5, 2, 1]), quality=quality)

    hashes = dict(docs_df.select("doc_id", F.xxhash64(F.lit(0), "doc_id")).collect())
    doc_sizes = {
        doc_id: len((text or "").encode().split()) for doc_id, text, *_ in rows
    }
    source_sizes = {
        name: sum(doc_sizes[row[0]] for row in rows if row[3] == name)
        for name in SOURCE_DOC_COUNTS
    }
    targets = allocate_budget_iteratively(
        source_sizes,
        dict(zip(SOURCE_DOC_COUNTS, [5, 2, 1] * 3)),
        sum(source_sizes.values()),
    )

    def sampling_key(row: tuple) -> float:
        return -math.log(((hashes[row[0]] % 2**64 >> 12) + 0.5) / 2**52) / (
            1 + abs(row[0]) % 3
        )

    expected, cumulative_sizes = [], Counter()
    for doc_id, _, _, source in sorted(rows, key=sampling_key):
        size = doc_sizes[doc_id]
        epochs, remainder = divmod(targets[source], source_sizes[source] or 1)
        sampled_size = size * (
            epochs + (cumulative_sizes[source] + size / 2 < remainder)
        )
        expected.append(
            (
                doc_id,
                size,
                source_sizes[source],
                pytest.approx(targets[source]),
                sampled_size,
            )
        )
        cumulative_sizes[source] += size
    assert values(
        plan_df, "doc_id", "size", "source_size", "target", "taken"
    ) == sorted(expected)
    assert (
        sum(target == 3 * source_sizes[name] > 0 for name, target in targets.items())
        >= 2
    )


def test_sampling_favors_high_quality_documents_and_is_independent_of_partitioning(
    spark, configure
):
    docs_df = make_documents_df(
        spark, [(n, "$$$!" if n % 2 else "word", None, "s") for n in range(2000)]
    )
    sampled_rows = values(
        plan_mix(docs_df, F.lit(1), budget=500).filter("copies > 0"), "doc_id"
    )
    assert len(sampled_rows) == 500
    assert sum(doc_id % 2 for (doc_id,) in sampled_rows) < 60
    configure("spark.sql.shuffle.partitions", 3)
    repartitioned_plan_df = plan_mix(docs_df.repartition(5), F.lit(1), budget=500)
    assert values(repartitioned_plan_df.filter("copies > 0"), "doc_id") == sampled_rows


def test_budget_above_all_caps_upsamples_full_rows_to_max_epochs(spark):
    rows = [(1, "a b", "en", "s"), (2, "c", None, None), (3, "d", "en", "unwanted")]
    docs_df = make_documents_df(spark, [*rows, rows[0], (None, "e", "en", "s")])
    plan_df = plan_mix(
        docs_df, weights_by_name({"s": 1, None: 9}), budget=1000, max_epochs=2
    )
    assert values(plan_df, "doc_id", "target", "copies") == [
        (1, 4, 2),
        (2, 2, 2),
        (3, 0, 0),
    ]
    assert values(apply_mix(docs_df, plan_df)) == values(
        make_documents_df(spark, rows[:2] * 2)
    )
