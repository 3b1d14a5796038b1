"""Exact top-k inner product search using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to it (Jagadish et al., "iDistance",
2005). Sorted by distance, a pivot's vectors form annuli, and the triangle inequality bounds every
score in an annulus without scanning it. A query scans annuli in descending order of that bound and
stops at the first one that cannot reach its current k-th best score.

Each query first searches its nearest pivot to get a score threshold (``floor``), then searches only
the pivots that could beat it. Results are exact for any choice of pivots; the amount of pruning
depends on how clustered the vectors are. Each task processes one query block and one index cell,
both of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from deskwatch.llm.arrays import mix64, concat_ranges, run_boundary_masks
from deskwatch.llm.tasks import Columns, map_batches, broadcast_value
from deskwatch.sources.scratch import materialize, materialize_and_count

MAX_PIVOTS = 1024

_FITTING_PASSES = 5
_ANNULUS_SIZE = 256
# Bounds are widened by this fraction of the squared norms, which far exceeds any rounding error.
_TOLERANCE = 1e-9


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has only finite components."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.coalesce(is_finite, F.lit(False))


@dataclass(frozen=True)
class _Pivots:
    """The non-empty pivots, with each one's radius, maximum vector norm and cell count."""

    numbers: np.ndarray
    points: np.ndarray
    radii: np.ndarray
    longest: np.ndarray
    cells: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """An index of ``embedding`` vectors keyed by ``vec_id``.

    For both vectors and queries, rows with a null id or that fail ``is_valid_vector`` are dropped,
    duplicate ids keep the lexicographically greatest vector, and shorter vectors are zero-padded.
    Other columns are ignored.
    """

    entries: DataFrame
    pivots: Broadcast

    @classmethod
    def build(
        cls, vectors: DataFrame, cell_size: int = 8192, samples_per_pivot: int = 16
    ) -> Self:
        """Build an index over ``vectors``.

        Args:
            cell_size: a pivot with more vectors than this is hash-partitioned into several cells.
            samples_per_pivot: training rows per pivot. At most ``MAX_PIVOTS`` pivots are fitted.
        """
        spark = vectors.sparkSession
        vectors, count = materialize_and_count(_clean_vectors(vectors))
        num_pivots = min(MAX_PIVOTS, math.ceil(math.sqrt(count) / 4))
        sample = vectors.orderBy(F.xxhash64("vec_id")).limit(
            num_pivots * samples_per_pivot
        )
        points = _fit_pivots(
            _to_matrix(sample.toArrow()["embedding"]).astype(float), num_pivots
        )

        key_schema = "pivot int, distance double, length double"
        assign_batch = partial(_assign_pivots, points=broadcast_value(spark, points))
        assigned = materialize(
            map_batches(
                vectors,
                assign_batch,
                f"{vectors.schema.toDDL()}, {key_schema}",
                1 << 20,
            )
        )
        stats = assigned.groupBy("pivot").agg(
            F.max("distance"), F.max("length"), F.ceil(F.count("*") / cell_size)
        )
        pivot_ids, *stats = (
            column.to_numpy() for column in stats.toArrow().sort_by("pivot").columns
        )
        pivots = _Pivots(pivot_ids, points[pivot_ids], *stats)

        cell_counts = np.ones(len(points) + 1, np.int64)
        cell_counts[pivot_ids] = pivots.cells
        cell = F.pmod(F.xxhash64("vec_id"), F.get(F.lit(cell_counts), "pivot")).cast(
            "int"
        )
        return cls(assigned.withColumn("cell", cell), broadcast_value(spark, pivots))

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = True,
        block_size: int = 4096,
    ) -> DataFrame:
        """Return each query's top ``k`` vectors by inner product, or all if there are fewer.

        Ties are broken by the smaller ``vec_id``. If both sides have integer embeddings, scores are
        64-bit integers and exact unless they overflow; otherwise they are doubles.

        Args:
            skip_own_id: whether to exclude the vector with the same id as the query.
            block_size: approximate number of queries a task holds in memory at once.

        Returns:
            ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = materialize(_clean_vectors(queries))
        score_type = (
            "bigint"
            if _has_integer_embeddings(queries)
            and _has_integer_embeddings(self.entries)
            else "double"
        )
        cell_key, pivots = ["pivot", "cell"], self.pivots

        def search_tile(query_block: pa.Table, entries: pa.Table) -> pa.Table:
            return _search_cell(query_block, entries, pivots.value, k, skip_own_id)

        def run_search_pass(query_df: DataFrame, home_only: bool) -> DataFrame:
            route_batch = partial(_route_queries, pivots=pivots, home_only=home_only)
            stops_schema = "stops array<struct<pivot: int, cell: int>>"
            routed = map_batches(
                query_df,
                route_batch,
                f"{query_df.schema.toDDL()}, {stops_schema}",
                1 << 16,
            )
            cell_queries = materialize(routed).select(
                *query_df.columns, F.inline("stops")
            )
            # Replicate each cell once per query block routed to it; skip cells with no queries.
            num_blocks = F.ceil(F.count("*") / block_size).alias("blocks")
            block_counts = materialize(cell_queries.groupBy(*cell_key).agg(num_blocks))
            block_id = F.pmod(F.xxhash64("vec_id"), "blocks")
            all_block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
            cell_queries = cell_queries.join(block_counts, cell_key).withColumn(
                "block", block_id
            )
            entries = self.entries.join(
                block_counts.toDF(*block_counts.columns), cell_key
            )
            entries = entries.withColumn("block", all_block_ids).drop("blocks")
            tiles = cell_queries.groupBy(*cell_key, "block").cogroup(
                entries.groupBy(*cell_key, "block")
            )
            return tiles.applyInArrow(
                search_tile, f"query_id bigint, vec_id bigint, score {score_type}"
            )

        initial_matches = run_search_pass(
            queries.withColumn("floor", F.lit(None).cast(score_type)), home_only=True
        )
        threshold = F.when(F.count("*") == k, F.min("score")).alias("floor")
        thresholds = initial_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
            threshold
        )
        candidates = run_search_pass(
            materialize(queries.join(thresholds, "vec_id", "left")), home_only=False
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return candidates.select("query_id", rank, "vec_id", "score").filter(
            F.col("rank") <= k
        )


def score_bounds(
    queries: np.ndarray,
    centres: np.ndarray,
    inner_radii: np.ndarray,
    outer_radii: np.ndarray,
    max_norms: np.ndarray,
) -> np.ndarray:
    """Compute an upper bound on the score for each query and annulus.

    The distance between a query and a vector is at least the difference of their distances to the
    centre, and ``q . v = (|q|^2 + |v|^2 - |q - v|^2) / 2``. The score is also bounded by the product
    of the norms, and by the centre's score plus the query norm times the outer radius.
    """
    query_sq_norms = (queries**2).sum(axis=1)[:, None]
    centre_sq_norms = (centres**2).sum(axis=1)
    query_norms = np.sqrt(query_sq_norms)
    centre_scores = queries @ centres.T
    slack = _TOLERANCE * (query_sq_norms + centre_sq_norms + max_norms**2)
    sq_dist = np.maximum(query_sq_norms + centre_sq_norms - 2 * centre_scores, 0)
    min_dist = np.sqrt(np.maximum(sq_dist - slack, 0))
    max_dist = np.sqrt(sq_dist + slack)
    gap = np.maximum(np.maximum(min_dist - outer_radii, inner_radii - max_dist), 0)
    triangle_bound = (query_sq_norms + max_norms**2 - gap**2) / 2
    return (
        np.minimum(
            triangle_bound,
            np.minimum(
                query_norms * max_norms, centre_scores + query_norms * outer_radii
            ),
        )
        + slack
    )


def _has_integer_embeddings(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    embedding_type = (
        "array<bigint>" if _has_integer_embeddings(vectors) else "array<double>"
    )
    df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast(embedding_type)
    )
    df = df.filter(F.col("vec_id").isNotNull() & is_valid_vector("embedding"))
    return df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _pad_to_same_width(*matrices: np.ndarray) -> Iterator[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return (
        np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])]) for matrix in matrices
    )


def _nearest_point_indices(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    return ((points**2).sum(axis=1) - 2 * vectors @ points.T).argmin(axis=1)


def _fit_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Fit pivots with a few iterations of k-means."""
    points = sample[:num_pivots].copy()
    for _ in range(_FITTING_PASSES if num_pivots else 0):
        assignments = _nearest_point_indices(sample, points)
        for pivot in np.unique(assignments):
            points[pivot] = sample[assignments == pivot].mean(axis=0)
    return points


def _assign_pivots(batch: pa.RecordBatch, points: Broadcast) -> Columns:
    vectors, centres = _pad_to_same_width(
        _to_matrix(batch["embedding"]).astype(float), points.value
    )
    pivot_ids = _nearest_point_indices(vectors, centres)
    return {
        "vec_id": batch["vec_id"],
        "embedding": batch["embedding"],
        "pivot": pivot_ids,
        "distance": np.linalg.norm(vectors - centres[pivot_ids], axis=1),
        "length": np.linalg.norm(vectors, axis=1),
    }


def _score_thresholds(queries: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return each query's score threshold, using the lowest possible score where it is null."""
    is_integer = pa.types.is_integer(queries["floor"].type)
    return (
        queries["floor"]
        .fill_null(-(2**63) if is_integer else -math.inf)
        .to_numpy()
        .copy()
    )


def _route_queries(
    queries: pa.RecordBatch, pivots: Broadcast, home_only: bool
) -> Columns:
    """Add ``stops``, the cells to search for each query.

    With ``home_only``, this is one cell of the query's nearest pivot. Otherwise it is every cell
    whose score bound reaches the query's threshold.
    """
    pivot_info = pivots.value
    vectors, centres = _pad_to_same_width(
        _to_matrix(queries["embedding"]).astype(float), pivot_info.points
    )
    if home_only and len(centres):
        query_idx = np.arange(len(vectors))
        pivot_idx = _nearest_point_indices(vectors, centres)
        cells = (
            mix64(queries["vec_id"].to_numpy()).view(np.int64)
            % pivot_info.cells[pivot_idx]
        )
    else:
        bounds = score_bounds(vectors, centres, 0, pivot_info.radii, pivot_info.longest)
        query_idx, pivot_idx = np.nonzero(bounds >= _score_thresholds(queries)[:, None])
        cell_counts = pivot_info.cells[pivot_idx]
        query_idx = query_idx.repeat(cell_counts)
        pivot_idx = pivot_idx.repeat(cell_counts)
        cells = concat_ranges(0, cell_counts)
    cell_keys = pa.StructArray.from_arrays(
        [pivot_info.numbers[pivot_idx], cells], ["pivot", "cell"]
    )
    cells_per_query = pa.ListArray.from_arrays(
        np.searchsorted(query_idx, np.arange(len(vectors) + 1)), cell_keys
    )
    return {
        **dict(zip(queries.schema.names, queries.columns)),
        "stops": cells_per_query,
    }


def _search_cell(
    query_block: pa.Table, entries: pa.Table, pivots: _Pivots, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` entries in one cell, among those that reach its threshold."""
    entries = entries.sort_by("distance")
    query_ids = query_block["vec_id"].to_numpy()
    entry_ids = entries["vec_id"].to_numpy()
    thresholds = _score_thresholds(query_block)
    matches = [(query_ids[:0], entry_ids[:0], thresholds[:0])]
    if len(query_ids) and len(entry_ids):
        matches += _expand_annuli(
            query_block, entries, thresholds, pivots, k, skip_own_id
        )
    query_idx, candidate_ids, scores = map(np.concatenate, zip(*matches))
    order = np.lexsort((candidate_ids, -scores, query_idx))
    is_run_start, _ = run_boundary_masks(query_idx[order])
    positions = np.arange(len(order))
    top_k = order[positions - np.maximum.accumulate(positions * is_run_start) < k]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": candidate_ids[top_k],
            "score": scores[top_k],
        }
    )


def _expand_annuli(
    query_block: pa.Table,
    entries: pa.Table,
    thresholds: np.ndarray,
    pivots: _Pivots,
    k: int,
    skip_own_id: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, ids and scores of top-k candidates, updating ``thresholds`` in place."""
    query_ids = query_block["vec_id"].to_numpy()
    entry_ids = entries["vec_id"].to_numpy()
    centre = pivots.points[pivots.numbers == entries["pivot"][0].as_py()]
    matrices = (
        _to_matrix(query_block["embedding"]),
        _to_matrix(entries["embedding"]),
        centre,
    )
    queries, vectors, centre = _pad_to_same_width(*matrices)
    starts = np.arange(0, len(entry_ids), _ANNULUS_SIZE)
    distances = entries["distance"].to_numpy()
    max_norms = np.maximum.reduceat(entries["length"].to_numpy(), starts)
    outer_radii = np.maximum.reduceat(distances, starts)
    bounds = score_bounds(
        queries.astype(float), centre, distances[starts], outer_radii, max_norms
    )

    max_scores = np.linalg.norm(queries, axis=1) * max_norms.max()
    is_integer = thresholds.dtype.kind == "i"
    min_score = -(2**63) if is_integer else -math.inf
    if not is_integer:
        # The same dot product may round differently here than when the threshold was computed.
        thresholds -= _TOLERANCE * max_scores
    if not is_integer or max_scores.max() < 2**52:
        # Doubles represent integers in this range exactly and are much faster to multiply.
        queries = queries.astype(float)
        vectors = vectors.astype(float)

    top_scores = np.full(
        (len(queries), min(k, len(entry_ids) + 1)), min_score, thresholds.dtype
    )
    for annuli in np.argsort(-bounds, axis=1).T:
        is_active = bounds[np.arange(len(queries)), annuli] >= thresholds
        if not is_active.any():
            return
        for annulus in np.unique(annuli[is_active]):
            query_idx = np.flatnonzero(is_active & (annuli == annulus))
            start = starts[annulus]
            entry_idx = start + np.argsort(entry_ids[start : start + _ANNULUS_SIZE])
            scores = (queries[query_idx] @ vectors[entry_idx].T).astype(
                thresholds.dtype, copy=False
            )
            if skip_own_id:
                scores[query_ids[query_idx, None] == entry_ids[entry_idx]] = min_score
            top_scores[query_idx] = np.sort(np.hstack([top_scores[query_idx], scores]))[
                :, len(entry_idx) :
            ]
            thresholds[query_idx] = np.maximum(
                thresholds[query_idx], top_scores[query_idx, 0]
            )
            is_tied = (scores == thresholds[query_idx, None]) & (scores > min_score)
            is_candidate = (scores > thresholds[query_idx, None]) | (
                is_tied & (is_tied.cumsum(axis=1) <= k)
            )
            rows, columns = np.nonzero(is_candidate)
            yield query_idx[rows], entry_ids[entry_idx[columns]], scores[rows, columns]
