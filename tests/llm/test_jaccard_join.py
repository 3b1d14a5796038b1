from fractions import Fraction
from itertools import combinations

import pytest

from deskwatch.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.corpora import (
    edge_case_rows,
    make_documents_df,
    replace_random_words,
    random_text,
    texts_by_id,
    random_words,
)
from tests.support.compare import values


def brute_force_clusters(
    rows: list[tuple], shingle_size: int, threshold: float
) -> tuple[list, list]:
    """Return the connected components and the edges between the lowest-ID documents of distinct texts."""
    texts = dict(sorted(texts_by_id(rows).items()))
    shingles = {}
    for doc_id, text in texts.items():
        words = text.lower().split()
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    canonical_ids = {text: doc_id for doc_id, text in reversed(texts.items())}.values()
    component_ids, edges = {doc_id: doc_id for doc_id in shingles}, []
    for a, b in combinations(shingles, 2):
        intersection_size = len(shingles[a] & shingles[b])
        union_size = len(shingles[a]) + len(shingles[b]) - intersection_size
        if intersection_size and Fraction(intersection_size, union_size) >= Fraction(
            str(threshold)
        ):
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = {
                node: low if label == high else label
                for node, label in component_ids.items()
            }
            if a in canonical_ids and b in canonical_ids:
                edges.append((a, b, intersection_size / union_size))
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    ], edges


def near_duplicate_rows() -> list[tuple]:
    """Return a chain of overlapping texts, plus near duplicates of a base text that is not included."""
    chained_texts = [
        " ".join(random_words(8, 200)[3 * step : 3 * step + 80]) for step in range(20)
    ]
    variants = [
        replace_random_words(random_text(9, 150), seed, 1 + seed % 3)
        for seed in range(40)
    ]
    return [
        (1000 + (37 * n) % 61, text) for n, text in enumerate(chained_texts + variants)
    ]


@pytest.mark.parametrize(
    "width, threshold, delegates", [(3, 0.9, 99), (5, 0.8, 4), (1, 0.3, 20)]
)
def test_matches_brute_force(spark, width, threshold, delegates):
    rows = edge_case_rows() + near_duplicate_rows()
    join = JaccardJoin.of(make_documents_df(spark, rows), width, threshold)
    expected_components, expected_edges = brute_force_clusters(rows, width, threshold)
    assert values(join.components(delegates)) == expected_components
    assert values(join.links()) == expected_edges


def test_salting_does_not_change_components(spark, sliced):
    rows = [
        *near_duplicate_rows(),
        *((n, random_text(9, 150)) for n in range(30)),
        *((-n, "") for n in range(1, 9)),
    ]
    expected_components, _ = brute_force_clusters(rows, 5, 0.8)
    assert (
        values(JaccardJoin.of(make_documents_df(spark, rows)).components(delegates=6))
        == expected_components
    )


def test_keeps_one_full_row_per_cluster_with_inclusive_threshold(spark):
    rows = [(3, "a b c d"), (2, "a b c d e"), (2, "a b c d e"), (1, "a b c x")]
    docs_df = make_documents_df(spark, [*rows, (4, None), (5, None), (None, "z")])
    deduped_df = drop_near_duplicates(docs_df, shingle_words=1, threshold=0.8)
    assert deduped_df.dtypes == docs_df.dtypes
    assert values(deduped_df) == values(docs_df.filter("doc_id != 3").distinct())


def test_large_cluster_is_connected_without_verifying_all_pairs(spark, monkeypatch):
    pair_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, pairs_df):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    rows = [(n, replace_random_words(random_text(1, 150), n, 1)) for n in range(1500)]
    components_df = JaccardJoin.of(make_documents_df(spark, rows)).components()
    assert values(components_df.select("component_id").distinct()) == [(0,)]
    assert sum(pair_counts) < 10 * len(rows)
