"""Test the Voronoi k-nearest-neighbor join against brute-force scoring of every pair."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from flamewatch.llm import jobs, jobs_sql, nearest
from flamewatch.sources.tables import table_path
from tests.brute_force import assert_same_rows
from tests.llm import corpus

VECTORS = "vec_id long, vector array<long>"


def brute_force_knn(queries, data, k):
    result = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in data
            if id_ != query_id
        ]
        result += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(sorted(scores)[:k], 1)
        ]
    return corpus.bag(result)


def search(spark, queries, data, k, **options):
    input_dfs = (
        corpus.with_conflicting_columns(corpus.table(spark, rows, VECTORS))
        for rows in (queries, data)
    )
    return corpus.bag(nearest.top_inner_products(*input_dfs, k, **options).collect())


def test_job_matches_sql(spark, medium_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(medium_dir, "embeddings")).create_view(
            "embeddings"
        )
        expected = conn.sql(jobs_sql.NEAREST_VECTORS_SQL).to_arrow_table()
    assert_same_rows(jobs.nearest_vectors(spark, medium_dir).toArrow(), expected)


def test_prunes_clusters_and_splits_skewed_cell(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.choice([-1000, 1000], (8, 12))[
        rng.integers(0, 8, 1200)
    ] + rng.integers(-15, 15, (1200, 12))
    vectors[::3] = vectors[0]
    data = list(enumerate(vectors.tolist()))
    captured = {}
    materialize = nearest.materialize

    def materialize_spy(df, name):
        captured[name] = materialize(df, name)
        return captured[name]

    monkeypatch.setattr(nearest, "materialize", materialize_spy)
    assert search(
        spark, data[::4], data, 5, query_block=32, data_block=100
    ) == brute_force_knn(data[::4], data, 5)
    n_cells = captured["cells"].select("cell").distinct().count()
    n_blocks = math.ceil(300 / 32)
    assert (
        captured["routes"].select("query_block", "cell").distinct().count()
        < n_blocks * n_cells / 2
    )
    assert (
        captured["routes"]
        .groupBy("cell")
        .agg(F.count_distinct("block").alias("n"))
        .filter("n >= 4")
        .count()
        > 0
    )


def test_handles_vectors_with_widely_varying_norms(spark):
    rng = np.random.default_rng(2)
    data = list(
        enumerate(
            (rng.integers(-3, 4, (400, 2)) * rng.integers(1, 40, (400, 1))).tolist()
        )
    )
    assert search(
        spark, data, data, 3, query_block=50, data_block=64
    ) == brute_force_knn(data, data, 3)


def test_handles_edge_case_rows(spark):
    valid = [
        (1, [0, 0]),
        (2, [1, 2]),
        (3, [1, 2]),
        (4, [5]),
        (5, []),
        (6, [2**30 + 1, -(2**30) - 3, 7]),
        (-7, [3, 3]),
    ]
    valid.append((8, [2**31 - 1, 1]))
    rows = [
        *valid,
        (2, [1, 2]),
        (-7, [1, 9]),
        (None, [9, 9]),
        (10, None),
        (11, [1, None]),
    ]
    assert search(spark, rows, rows, 10) == brute_force_knn(valid, valid, 10)


@pytest.mark.parametrize(
    ("queries", "data"), [([], [(1, [1])]), ([(1, [1])], []), ([(1, [0])], [(1, [0])])]
)
def test_returns_empty_result_without_candidate_pairs(spark, queries, data):
    assert not search(spark, queries, data, 10)


def test_quantization_rounds_down_and_rejects_non_finite_values(spark):
    vectors = [[0.5, -0.0001], [math.nan], [-math.inf], [None], None]
    df = corpus.table(spark, enumerate(vectors), "id long, embedding array<float>")
    quantized = dict(
        df.select("id", nearest.quantize_vector(F.col("embedding"), 1024)).collect()
    )
    assert quantized == {0: [512, -1], 1: None, 2: None, 3: None, 4: None}
