import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskwatch.llm.vector_search import PivotIndex, score_bounds
from tests.support.compare import assert_rows_close, values


def table(spark, rows, element_type="bigint"):
    vectors_df = spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>"
    )
    return vectors_df.withColumns(
        {name: F.lit("extra") for name in ("pivot", "floor", "score")}
    )


def brute_force_knn(matrix: np.ndarray, k: int) -> list[tuple]:
    neighbours = []
    for query_id in range(0, len(matrix), 20):
        scores = (matrix @ matrix[query_id]).tolist()
        ranked_ids = sorted(
            set(range(len(matrix))) - {query_id}, key=lambda n: (-scores[n], n)
        )
        neighbours += [
            (query_id, rank, n, scores[n])
            for rank, n in enumerate(ranked_ids[:k], start=1)
        ]
    return neighbours


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(count)
    centroids = rng.normal(0, 30, (12, 8))
    return centroids[rng.integers(0, 12, count)] + rng.normal(0, 3, (count, 8))


def test_integer_vectors_with_ties_match_brute_force_across_cells_and_blocks(spark):
    matrix = make_clustered_vectors(3000).astype(np.int64) // 4
    matrix[::3], matrix[1::50] = matrix[0], 0
    vectors_df = table(spark, list(enumerate(matrix.tolist())))
    index = PivotIndex.build(vectors_df, cell_size=600)
    neighbours_df = index.search(
        vectors_df.filter("vec_id % 20 = 0"), k=20, block_size=60
    )
    assert values(neighbours_df) == brute_force_knn(matrix, 20)


def test_double_vectors_with_widely_varying_norms_match_brute_force(spark):
    matrix = make_clustered_vectors(800) * np.random.default_rng(0).lognormal(
        0, 2, (800, 1)
    )
    vectors_df = table(spark, list(enumerate(matrix.tolist())), "double")
    neighbours_df = PivotIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 20 = 0"), k=7
    )
    assert_rows_close(neighbours_df.collect(), brute_force_knn(matrix, 7))


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors_df = table(spark, [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2])])
    neighbours_df = PivotIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 0"), k=2, skip_own_id=False
    )
    assert values(neighbours_df) == [(0, 1, 2, 2**60 + 2), (0, 2, 0, 2**60 + 1)]


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (1, [3.0]),
        (1, [2.0]),
        (2, []),
        (3, [-1.0, 0.0, 9.0]),
    ]
    vectors_df = table(
        spark, [*rows, (None, [9.0]), *enumerate(invalid_vectors, start=4)], "float"
    )
    neighbours_df = PivotIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id > 3"), k=20
    )
    assert values(neighbours_df) == [(0, 1, 1, 3.0), (0, 2, 2, 0.0), (0, 3, 3, -1.0)]
    assert (
        PivotIndex.build(vectors_df.filter("vec_id > 3"))
        .search(vectors_df, k=1)
        .isEmpty()
    )


@pytest.mark.parametrize("seed", range(5))
def test_score_bounds_hold_and_prune_distant_annuli(seed):
    rng = np.random.default_rng(seed)
    pivot = rng.normal(0, 30, (1, 8))
    vectors = pivot + rng.normal(0, 3, (200, 8))
    queries = rng.normal(0, 30, (300, 8))
    distances = np.linalg.norm(vectors - pivot, axis=1)
    max_norm = np.linalg.norm(vectors, axis=1).max()
    bounds = score_bounds(queries, pivot, distances.min(), distances.max(), max_norm)
    assert (queries @ vectors.T <= bounds).all()
    assert (bounds[:, 0] < (queries**2).sum(axis=1)).mean() > 0.7
