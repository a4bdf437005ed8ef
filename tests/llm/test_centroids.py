"""Test clustering against a reference k-means that recomputes every distance with exact Python integers."""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flamewatch.llm import jobs, jobs_sql
from flamewatch.llm.centroids import cluster_vectors, update_dots
from flamewatch.sources.storage import Folder, materialize, shared_root
from flamewatch.sources.tables import table_path
from tests import brute_force
from tests.llm import corpus

VECTORS = "vec_id long, vector array<long>"


def k_means(rows, k, rounds):
    def init_sort_key(row):
        return (
            row[0] is None,
            (
                ""
                if row[0] is None
                else hashlib.sha256(f"0:{row[0]}".encode()).hexdigest()
            ),
            row[1],
        )

    def find_nearest(vector):
        return min(
            (sum((x - y) ** 2 for x, y in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    centroids = [vector for _, vector in sorted(rows, key=init_sort_key)[:k]]
    for _ in range(rounds):
        members = {}
        for _, vector in rows:
            members.setdefault(find_nearest(vector)[1], []).append(vector)
        for cluster_id, vectors in members.items():
            centroids[cluster_id] = [
                sum(component) // len(vectors) for component in zip(*vectors)
            ]
    return centroids, [(vec_id, *find_nearest(vector)[::-1]) for vec_id, vector in rows]


@pytest.mark.parametrize(
    ("largest", "k", "rounds"), [(2, 30, 3), (1000, 5, 0), (8 * 10**8, 7, 4)]
)
def test_handles_ties_empty_clusters_and_values_beyond_double_precision(
    spark, largest, k, rounds
):
    rows = list(
        enumerate(
            np.random.default_rng(k).integers(-largest, largest, (300, 3)).tolist()
        )
    )
    centroids, assignments = k_means(rows, k, rounds)
    model = cluster_vectors(corpus.table(spark, rows, VECTORS), 3, k, rounds)
    assert corpus.bag(model.assignments.collect()) == corpus.bag(assignments)
    distances = [
        [distance for _, cluster, distance in assignments if cluster == i]
        for i in range(k)
    ]
    assert list(map(tuple, model.clusters().collect())) == [
        (i, centroids[i], len(member_distances), sum(member_distances))
        for i, member_distances in enumerate(distances)
    ]


def test_update_dots_reads_only_changed_components():
    components = np.array([[1, 2], [np.nan, np.nan], [5, 6]])
    dots = np.array([[10.0, 20.0], [30.0, 40.0]])
    update_dots(dots, components, np.array([[0, 0, 0], [2, 0, -1]]))
    assert dots.tolist() == [[10, 20], [27, 38]]


def test_handles_edge_case_rows_and_fewer_vectors_than_centroids(spark):
    valid = [
        (1, [0, 0]),
        (1, [0, 0]),
        (1, [9, -9]),
        (None, [4, 5]),
        (None, [3, 3]),
        (-7, [-1, -2]),
    ]
    invalid = [
        (2, None),
        (3, []),
        (4, [1]),
        (5, [1, 2, 3]),
        (6, [1, None]),
        (8, [2**63 - 1, 0]),
    ]
    vectors = corpus.with_conflicting_columns(
        corpus.table(spark, valid + invalid, VECTORS)
    ).selectExpr("*", "0 dots", "0 cluster")
    for k in (2, 40):
        centroids, assignments = k_means(valid, k, 2)
        model = cluster_vectors(vectors, 2, k, 2)
        assert model.centroids.tolist() == centroids
        assert corpus.bag(model.assignments.collect()) == corpus.bag(
            [*assignments, (8, None, None)]
        )


def test_handles_no_valid_rows(spark):
    for rows in ([], [(1, [10**12])]):
        model = cluster_vectors(corpus.table(spark, rows, VECTORS), 1, 3, 2)
        assert list(map(tuple, model.assignments.collect())) == [(1, None, None)] * len(
            rows
        )
        assert model.clusters().count() == 0
        assert tuple(
            model.assign(corpus.table(spark, [(2, [5])], VECTORS)).first()
        ) == (2, None, None)


def test_handles_heavily_duplicated_vector_across_partitions(spark):
    rng = np.random.default_rng(3)
    rows = [
        (n, [7, -7] if n % 3 == 0 else rng.integers(-99, 99, 2).tolist())
        for n in range(3000)
    ]
    centroids, assignments = k_means(rows, 6, 3)
    model = cluster_vectors(corpus.table(spark, rows, VECTORS).repartition(17), 2, 6, 3)
    assert model.centroids.tolist() == centroids
    assert corpus.bag(model.assignments.collect()) == corpus.bag(assignments)


def test_assigns_new_vectors_to_nearest_cluster_without_shuffle(spark, capsys):
    model = cluster_vectors(
        corpus.table(spark, [(1, [0, 0]), (2, [10, 0])], VECTORS), 2, 2, 1
    )
    origin_cluster = model.centroids.tolist().index([0, 0])
    new_rows = [
        (3, [1, 1]),
        (4, [9, -2]),
        (5, [5, 0]),
        (6, None),
        (7, [1]),
        (8, [2**40, 0]),
    ]
    assigned = model.assign(
        materialize(corpus.table(spark, new_rows, VECTORS), "vectors")
    )
    expected = [
        (3, origin_cluster, 2),
        (4, 1 - origin_cluster, 5),
        (5, 0, 25),
        (8, None, None),
    ]
    assert corpus.bag(assigned.collect()) == corpus.bag(expected)
    assigned.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_retains_only_final_matrix_in_shared_folder(spark, small_dir):
    scratch = Folder(spark, shared_root(spark)) / "flamewatch"
    names_before = set(scratch.names())
    jobs.embedding_clusters(spark, small_dir)
    assert len(set(scratch.names()) - names_before) == 1


def test_job_matches_sql(spark, medium_dir, tmp_path):
    edge_cases = [
        None,
        [],
        [0.5] * 63,
        [0.5] * 65,
        *([0.5] * 63 + [x] for x in (None, math.nan, -math.inf, -1e-9)),
    ]
    rows = corpus.read(medium_dir, "embeddings", "vec_id", "embedding") + list(
        enumerate(edge_cases, 10**12)
    )
    ids, vectors = zip(*rows)
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    pq.write_table(table, table_path(tmp_path, "embeddings"))
    expected = corpus.query(tmp_path, "embeddings", jobs_sql.EMBEDDING_CLUSTERS_SQL)
    assert len(expected) == len(rows) - 7
    brute_force.assert_same_rows(
        jobs.embedding_clusters(spark, str(tmp_path)).toArrow(), expected
    )
