"""Exact top-k inner product search for many queries, using a Voronoi join (Lu et al., 2012).

An extra coordinate maps all vectors onto the unit sphere, where a higher inner product means a shorter distance.
Queries and data are each partitioned into cells around pivots. Per-cell statistics bound the distance to a query
cell's nearest neighbours, so a data row is shuffled only to the queries that may need it. Cells are concatenated
and split into fixed-size blocks, which spreads skewed cells across tasks. If the vectors do not cluster, nothing
can be pruned and the join compares all pairs of blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flamewatch.functions.columns import nested_literal
from flamewatch.llm.arrays import offsets_of, get_parent_indices, concat_ranges
from flamewatch.llm.frames import KernelSchema, broadcast_value
from flamewatch.sources.storage import materialize

# Tolerance on the pruning bounds. It far exceeds the floating-point error in distances, so ties are not pruned.
_SLACK = 1e-6
_MAX_CELLS_AT_ONCE = 1 << 21
_LARGEST = 2**63 - 1


def quantize_vector(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    all_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    max_pivots: int = 4096,
    query_block: int = 2048,
    data_block: int = 16_384,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` data rows, or all if there are fewer.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties go to the
    smaller id, and a row never matches a query with the same id. Rows with a null id, vector or component are
    dropped, and rows are deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded, scores
    saturate at the maximum long, and an empty input returns no rows. The other parameters only affect performance.
    """
    spark = data.sparkSession
    queries = _prepare_vectors(queries)
    data = _prepare_vectors(data)
    (n_queries, query_width, _), (n_data, data_width, max_norm) = _compute_vector_stats(
        queries
    ), _compute_vector_stats(data)
    match_schema = KernelSchema(spark, "query_id long, vec_id long, score long")
    if not (n_queries and n_data):
        return _best(spark.createDataFrame([], match_schema.fields), k)

    sphere = _SphereTransform(max(query_width, data_width), max_norm or 1.0)
    queries, query_cells = _partition_into_cells(
        queries, n_queries, sphere.of_queries, max_pivots, query_block, k
    )
    data, data_cells = _partition_into_cells(
        data, n_data, sphere.of_data, max_pivots, data_block, k
    )
    broadcast_bounds = broadcast_value(
        spark, _PruningBounds(query_cells, data_cells, k)
    )
    route_schema = KernelSchema(
        spark, "query_block long, block long, cell int, least double"
    )

    def build_routes(batches):
        for batch in batches:
            for block in batch["id"].to_pylist():
                yield route_schema.batch(broadcast_bounds.value.routes(block))

    def search_block(block_queries, candidates):
        return match_schema.table(
            _search_candidates(
                block_queries, candidates, broadcast_bounds.value, sphere.width
            )
        )

    routes = materialize(
        spark.range(math.ceil(n_queries / query_block)).mapInArrow(
            build_routes, route_schema.fields
        ),
        "routes",
    )
    cogroup_keys = ["query_block", "block"]
    routed_data = (
        data.join(routes, ["block", "cell"])
        .filter(F.col("distance") >= F.col("least"))
        .drop("least")
    )
    routed_queries = queries.withColumnRenamed("block", "query_block").join(
        routes.select(cogroup_keys).distinct(), "query_block"
    )
    # Both sides inherit columns from routes. Re-alias one side with toDF to avoid ambiguous column references.
    cogrouped = (
        routed_queries.toDF(*routed_queries.columns)
        .groupBy(cogroup_keys)
        .cogroup(routed_data.groupBy(cogroup_keys))
    )
    return _best(cogrouped.applyInArrow(search_block, match_schema.fields), k)


@dataclass(frozen=True)
class _SphereTransform:
    """Maps vectors onto the unit sphere so that a higher inner product means a shorter distance."""

    width: int
    longest: float

    def of_data(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.width) / self.longest
        return np.column_stack(
            [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
        )

    def of_queries(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.width + 1).astype(float)
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class _CellSummaries:
    """Per-cell statistics: pivot, global row offset, radius and distances of the rows nearest the pivot."""

    pivots: np.ndarray
    offsets: np.ndarray
    radii: np.ndarray
    innermost: np.ndarray
    block_rows: int


@dataclass(frozen=True)
class _PruningBounds:
    """Determines which data rows a query cell may need, using only the cell summaries."""

    queries: _CellSummaries
    data: _CellSummaries
    k: int

    def least_distances(self, cell: int) -> np.ndarray:
        """Return, per data cell, the minimum distance from its pivot at which a row is a candidate for ``cell``."""
        pivot_distances = _pairwise_distances(
            self.queries.pivots[[cell]], self.data.pivots
        )[0]
        upper_bounds = np.append(pivot_distances[:, None] + self.data.innermost, np.inf)
        # At least k + 1 rows lie within this radius of every query, so k remain after excluding a self-match.
        search_radius = (
            self.queries.radii[cell] + np.partition(upper_bounds, self.k)[self.k]
        )
        return pivot_distances - self.queries.radii[cell] - search_radius - _SLACK

    def routes(self, block: int) -> list[np.ndarray]:
        """Return the data blocks and cells that a query block needs, each with its minimum pivot distance."""
        offsets = self.queries.offsets
        block_size = self.queries.block_rows
        query_cells = np.flatnonzero(
            np.minimum(offsets[1:], (block + 1) * block_size)
            > np.maximum(offsets[:-1], block * block_size)
        )
        min_distances = np.min(
            [self.least_distances(cell) for cell in query_cells], axis=0
        )
        offsets = self.data.offsets
        block_size = self.data.block_rows
        data_cells = np.flatnonzero(
            (self.data.radii >= min_distances) & (np.diff(offsets) > 0)
        )
        first_blocks = offsets[data_cells] // block_size
        n_blocks = (offsets[data_cells + 1] - 1) // block_size - first_blocks + 1
        data_cells = data_cells.repeat(n_blocks)
        return [
            np.full(len(data_cells), block),
            concat_ranges(first_blocks, n_blocks),
            data_cells,
            min_distances[data_cells],
        ]


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    rows = rows.filter(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))
    return materialize(
        rows.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors"
    )


def _compute_vector_stats(rows: DataFrame) -> tuple[int, int, float]:
    """Return the row count, the maximum dimension and the maximum L2 norm."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return rows.agg(
        F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(squared_norm))
    ).first()


def _partition_into_cells(
    rows: DataFrame, n_rows: int, to_points, max_pivots: int, block_size: int, k: int
) -> tuple[DataFrame, _CellSummaries]:
    """Add each row's nearest-pivot ``cell``, pivot ``distance`` and ``block``, and compute the cell summaries."""
    spark = rows.sparkSession
    n_pivots = min(max_pivots, math.ceil(2 * math.sqrt(n_rows)))
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(n_pivots).toArrow()
    pivots = np.unique(to_points(sample["vector"]), axis=0)
    broadcast_pivots = broadcast_value(spark, pivots)
    schema = KernelSchema(
        spark, "vec_id long, vector array<long>, cell int, distance double"
    )

    def assign_cells(batches):
        chunk_size = _MAX_CELLS_AT_ONCE // n_pivots + 1
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            distances = _pairwise_distances(
                to_points(chunk["vector"]), broadcast_pivots.value
            )
            yield schema.batch(
                [
                    chunk["vec_id"],
                    chunk["vector"],
                    distances.argmin(axis=1),
                    distances.min(axis=1),
                ]
            )

    rows = materialize(rows.mapInArrow(assign_cells, schema.fields), "cells")
    counts = np.zeros(len(pivots), np.int64)
    radii = np.zeros(len(pivots))
    for cell, count, radius in (
        rows.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    nearest_distances = np.full((len(pivots), k + 1), np.inf)
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest_rows = (
        rows.select("cell", rank.alias("place"), "distance")
        .filter(F.col("place") <= k + 1)
        .toArrow()
    )
    nearest_distances[
        nearest_rows["cell"].to_numpy(), nearest_rows["place"].to_numpy() - 1
    ] = nearest_rows["distance"].to_numpy()

    summaries = _CellSummaries(
        pivots, offsets_of(counts), radii, nearest_distances, block_size
    )
    offset, count = (
        F.get(nested_literal(values.tolist(), "array<long>"), "cell")
        for values in (summaries.offsets, counts)
    )
    return (
        rows.withColumn(
            "block",
            F.floor((offset + F.pmod(F.xxhash64("vec_id"), count)) / block_size),
        ),
        summaries,
    )


def _search_candidates(
    queries: pa.Table, candidates: pa.Table, bounds: _PruningBounds, width: int
) -> list[np.ndarray]:
    """Return the top-k matches for each query, scoring only the candidates within its cell's pruning bounds."""
    candidates = candidates.sort_by("vec_id")
    ids, cells, distances = (
        candidates[name].to_numpy() for name in ("vec_id", "cell", "distance")
    )
    query_ids = queries["vec_id"].to_numpy()
    query_cells = queries["cell"].to_numpy()
    query_vectors, vectors = _to_matrix(queries["vector"], width), _to_matrix(
        candidates["vector"], width
    )
    # Floats multiply fastest and are exact while sums stay below 2**53. Otherwise fall back to Python integers.
    score_bound = (
        width
        * np.abs(query_vectors.astype(float)).max(initial=0)
        * np.abs(vectors.astype(float)).max(initial=0)
    )
    query_vectors, vectors = (
        matrix.astype(float if score_bound < 2**53 else object)
        for matrix in (query_vectors, vectors)
    )

    matches = [np.zeros((3, 0), np.int64)]
    for cell in np.unique(query_cells):
        candidate_indices = np.flatnonzero(
            distances >= bounds.least_distances(cell)[cells]
        )
        if not len(candidate_indices):
            continue
        query_indices = np.flatnonzero(query_cells == cell)
        candidate_ids = ids[candidate_indices]
        candidate_vectors = vectors[candidate_indices].T
        for chunk in np.array_split(
            query_indices,
            min(
                len(query_indices),
                len(query_indices) * len(candidate_indices) // _MAX_CELLS_AT_ONCE + 1,
            ),
        ):
            scores = np.clip(
                query_vectors[chunk] @ candidate_vectors, -_LARGEST, _LARGEST
            ).astype(np.int64)
            scores[query_ids[chunk, None] == candidate_ids] = -_LARGEST - 1
            rows, columns = np.nonzero(
                _top_k_mask(scores, bounds.k) & (scores >= -_LARGEST)
            )
            matches.append(
                np.array(
                    [
                        query_ids[chunk[rows]],
                        candidate_ids[columns],
                        scores[rows, columns],
                    ]
                )
            )
    return list(np.hstack(matches))


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores in each row, breaking ties by lowest column index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    return is_above | (
        is_tied
        & (
            is_tied.cumsum(axis=1, dtype=np.int32)
            <= k - is_above.sum(axis=1, keepdims=True)
        )
    )


def _best(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[get_parent_indices(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (other_points**2).sum(axis=1)
        - 2 * points @ other_points.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))
