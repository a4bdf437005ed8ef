"""K-means on integer vectors, with a distance matrix that is updated incrementally instead of recomputed.

Each vector is stored with its dot product with every centroid. Updating a dot product only requires the centroid
components that changed, and few do as the clusters converge. The nearest centroid is derived from the dot products
and the centroid norms. All arithmetic uses integers, so no rounding error accumulates and the result does not
depend on the partitioning.

Each iteration is a single scan that materializes the new matrix to shared storage, along with each task's partial
sums per cluster. Only those partial sums are shuffled, so skewed cluster sizes are not a problem.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flamewatch.functions.columns import prevent_inlining
from flamewatch.llm.frames import KernelSchema, broadcast_value
from flamewatch.sources.storage import materialize, release
from flamewatch.sources.tables import create_local_df

# The squared distance between vectors with at most this L2 norm, or their rounded means, fits in a long.
MAX_LENGTH = 1.5e9

# Rows with a null size hold a vector. All other rows hold one task's partial sums for a cluster.
_MATRIX_SCHEMA = """
    vec_id long, vector array<long>, in_range boolean, dots array<long>, distance long,
    cluster int, size long, sums array<long>"""
_WIDE_DECIMAL_TYPE = "decimal(38, 0)"


@dataclass(frozen=True)
class Clustering:
    """The ``centroids``, one per row, and ``assignments`` as ``(vec_id, cluster, distance)`` with squared distances."""

    centroids: np.ndarray
    assignments: DataFrame

    def clusters(self) -> DataFrame:
        """Return ``(cluster, centroid, size, inertia)``, including empty clusters. ``inertia`` sums the distances."""
        stats = self.assignments.groupBy("cluster").agg(
            F.count("*"), F.sum(F.col("distance").cast(_WIDE_DECIMAL_TYPE))
        )
        totals = {cluster: metrics for cluster, *metrics in stats.collect()}
        rows = [
            (cluster, centroid, *totals.get(cluster, (0, 0)))
            for cluster, centroid in enumerate(self.centroids)
        ]
        schema = f"cluster int, centroid array<long>, size long, inertia {_WIDE_DECIMAL_TYPE}"
        return create_local_df(self.assignments.sparkSession, rows, schema)

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Return ``assignments`` for new vectors without updating the centroids. Requires no shuffle.

        Invalid rows are handled as in ``cluster_vectors``. Without centroids, every cluster and distance is null.
        """
        return _select_assignments(
            _init_matrix(
                _filter_valid_vectors(vectors, self.centroids.shape[1]), self.centroids
            )
        )


def cluster_vectors(
    vectors: DataFrame, width: int, k: int, rounds: int, seed: int = 0
) -> Clustering:
    """Run k-means on ``(vec_id, vector)`` rows, where each vector is an integer array. Other columns are ignored.

    The initial centroids are the ``k`` vectors (or all, if there are fewer) with the smallest SHA-256 of
    ``<seed>:<vec_id>``, in that order. Each round assigns every vector to the nearest centroid, breaking ties by
    lowest index, and sets each non-empty cluster's centroid to its mean, rounded down. A final assignment follows.

    Vectors that are null, contain a null or do not have ``width`` components are dropped. Vectors whose norm exceeds
    ``MAX_LENGTH`` are excluded from fitting and returned with a null cluster and distance. Rows are not deduplicated,
    null ids are picked last during initialization, and empty input produces no centroids or assignments.
    """
    if width < 1 or k < 1 or rounds < 0:
        raise ValueError("width and k must be positive, and rounds not negative")
    valid_df = _filter_valid_vectors(vectors, width)
    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sample = (
        valid_df.filter("in_range")
        .orderBy(id_hash.asc_nulls_last(), "vector")
        .limit(k)
        .select("vector")
        .collect()
    )
    centroids = np.array([row.vector for row in sample], np.int64).reshape(-1, width)

    matrix = materialize(_init_matrix(valid_df, centroids), "distance-matrix")
    for _ in range(rounds):
        old_centroids = centroids
        centroids = _means(matrix, centroids)
        if np.array_equal(old_centroids, centroids):
            break
        old_matrix = matrix
        matrix = materialize(
            _update_matrix(_filter_vector_rows(matrix), old_centroids, centroids),
            "distance-matrix",
        )
        release(old_matrix)
    return Clustering(centroids, _select_assignments(matrix))


def update_dots(dots: np.ndarray, components: np.ndarray, deltas: np.ndarray) -> None:
    """Apply centroid ``deltas`` to ``dots`` (one row per centroid) in place, reading only the changed components."""
    for centroid in np.flatnonzero(deltas.any(axis=1)):
        changed = np.flatnonzero(deltas[centroid])
        dots[centroid] += np.einsum(
            "c,cv->v", deltas[centroid, changed], components[changed]
        )


def _filter_valid_vectors(vectors: DataFrame, width: int) -> DataFrame:
    vector = F.col("vector")
    df = vectors.select(
        F.col("vec_id").cast("long"),
        prevent_inlining(vector.cast("array<long>")).alias("vector"),
    )
    squared_norm = F.aggregate(
        vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    is_valid = (F.size(vector) == width) & F.forall(vector, lambda x: x.isNotNull())
    return df.filter(is_valid).withColumn("in_range", squared_norm <= MAX_LENGTH**2)


def _init_matrix(df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Build the initial matrix as an update from all-zero centroids, for which every dot product is 0."""
    with_zero_dots = df.withColumn(
        "dots", F.array_repeat(F.lit(0).cast("long"), len(centroids))
    )
    return _update_matrix(with_zero_dots, np.zeros_like(centroids), centroids)


def _update_matrix(
    df: DataFrame, old_centroids: np.ndarray, new_centroids: np.ndarray
) -> DataFrame:
    """Update the dot products, cluster assignments and per-cluster partial sums for the new centroids."""
    schema = KernelSchema(df.sparkSession, _MATRIX_SCHEMA)
    centroids_bc = broadcast_value(df.sparkSession, (old_centroids, new_centroids))

    def update_distances(batches):
        old, new = centroids_bc.value
        sizes = np.zeros(len(new), np.int64)
        sums = np.zeros(new.shape[::-1], np.int64)
        for batch in batches:
            components = _to_column_matrix(batch["vector"], new.shape[1])
            dots = _to_column_matrix(batch["dots"], len(new))
            update_dots(dots, components, new - old)
            distances, clusters = _find_nearest_centroids(components, dots, new)
            is_assigned = batch["in_range"].to_numpy(zero_copy_only=False) & (
                len(new) > 0
            )
            assigned_clusters = clusters[is_assigned]
            sizes += np.bincount(assigned_clusters, minlength=len(new))
            for component_sums, component in zip(sums, components):
                np.add.at(component_sums, assigned_clusters, component[is_assigned])

            dot_lists = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(new), dots.T.ravel()
            )
            nearest = (
                pa.array(column, mask=~is_assigned) for column in (distances, clusters)
            )
            yield schema.batch(
                [*batch.columns[:3], dot_lists, *nearest, *[pa.nulls(len(batch))] * 2]
            )
        non_empty = np.flatnonzero(sizes)
        yield schema.batch(
            [
                *[pa.nulls(len(non_empty))] * 5,
                non_empty,
                sizes[non_empty],
                list(sums.T[non_empty]),
            ]
        )

    return df.select(schema.fields.names[:4]).mapInArrow(
        update_distances, schema.fields
    )


def _find_nearest_centroids(
    components: np.ndarray, dots: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return two rows: each vector's squared distance to its nearest centroid, and that centroid's index."""
    if not len(centroids):
        return np.zeros((2, components.shape[1]), np.int64)
    distances = (centroids**2).sum(axis=1, keepdims=True) - 2 * dots
    return np.array(
        [distances.min(axis=0) + (components**2).sum(axis=0), distances.argmin(axis=0)]
    )


def _means(matrix: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Compute cluster means, rounded down, from the partial sums alone. Empty clusters keep their old centroid."""
    sums = matrix.filter(F.isnotnull("size")).select(
        "cluster", "size", F.posexplode("sums").alias("component", "sum")
    )
    totals = sums.groupBy("cluster", "component").agg(
        F.sum(F.col("sum").cast(_WIDE_DECIMAL_TYPE)), F.sum("size")
    )
    means = centroids.copy()
    for cluster, component, total, size in totals.collect():
        means[cluster, component] = int(total) // size
    return means


def _filter_vector_rows(matrix: DataFrame) -> DataFrame:
    return matrix.filter(F.isnull("size"))


def _select_assignments(matrix: DataFrame) -> DataFrame:
    return _filter_vector_rows(matrix).select("vec_id", "cluster", "distance")


def _to_column_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix with one column per list."""
    return lists.flatten().to_numpy().reshape(len(lists), width).T.copy()
