"""Tests for IDF weights, labelled datasets and vector serialization."""

import gzip
import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.feature import IDF
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from flamewatch.functions import kernels
from flamewatch.functions.labels import LABELS
from flamewatch.functions.vectors import (
    format_as_csv,
    format_as_pairs,
    compute_margins,
    select_features,
)
from flamewatch.operators.design import Design
from flamewatch.operators.features import IdfWeights, repartition_by_entries, with_tfidf
from flamewatch.plans import features
from flamewatch.plans.inputs import Inputs
from flamewatch.sources.storage import releasing_scratch
from tests import tables

VECTORS = [
    Vectors.sparse(4, {1: 0.6931471, 2: 0.0}),
    Vectors.dense([1234.5, 0.0, 0.0078125, 1e-9]),
    Vectors.sparse(4, {}),
    Vectors.sparse(4, {3: 1.9999996}),
]


@pytest.fixture
def vectors(spark):
    return spark.createDataFrame(zip(VECTORS), ["v"]).coalesce(1)


def test_merged_idf_weights_match_mllib(spark, odd_dir):
    tf_df = Inputs(spark, odd_dir).counts()
    merged_idf = IdfWeights.fit(tf_df.filter("comment_id % 2 = 0")) + IdfWeights.fit(
        tf_df.filter("comment_id % 2 != 0")
    )
    mllib_idf = IDF(inputCol="counts", outputCol="expected").fit(tf_df)
    assert (merged_idf.n_comments, merged_idf.doc_freq.tolist()) == (
        mllib_idf.numDocs,
        mllib_idf.docFreq,
    )
    for row in mllib_idf.transform(merged_idf.weigh(tf_df)).collect():
        np.testing.assert_allclose(row.features.toArray(), row.expected.toArray())


def test_serializes_sparse_and_dense_vectors(vectors):
    assert list(
        map(
            tuple, vectors.select(format_as_csv("v", 4), format_as_pairs("v")).collect()
        )
    ) == [
        ("0,0.693147,0,0", "1:0.693147"),
        ("1234.500000,0,0.007813,0.000000", "0:1234.500000 2:0.007813 3:0.000000"),
        ("0,0,0,0", ""),
        ("0,0,0,2.000000", "3:2.000000"),
    ]


@given(
    st.lists(st.lists(st.sampled_from([0.0, 0.0, 0.25, 10.0]), min_size=5, max_size=5)),
    st.integers(0, 2),
)
def test_serializes_sliced_batches(rows, offset):
    sparse_rows = [
        {"indices": np.flatnonzero(row), "values": [value for value in row if value]}
        for row in rows
    ]
    batch = pa.array(
        sparse_rows,
        pa.struct({"indices": pa.list_(pa.int64()), "values": pa.list_(pa.float64())}),
    )[offset:]
    csv = [
        ",".join(f"{value:.6f}" if value else "0" for value in row)
        for row in rows[offset:]
    ]
    pairs = [
        " ".join(f"{index}:{value:.6f}" for index, value in enumerate(row) if value)
        for row in rows[offset:]
    ]
    assert (
        kernels.as_csv(batch, 5).to_pylist(),
        kernels.as_pairs(batch).to_pylist(),
    ) == (csv, pairs)


def test_margins_and_feature_selection_on_sparse_and_dense_vectors(vectors):
    weights = np.arange(8.0).reshape(2, 4)
    intercepts = np.array([1.0, -np.inf])
    indices = np.array([1, 3])
    result_df = vectors.select(
        "v", compute_margins("v", weights, intercepts), select_features("v", indices)
    )
    for vector, margins, selected_features in result_df.collect():
        np.testing.assert_allclose(margins, weights @ vector.toArray() + intercepts)
        assert (
            selected_features.toArray().tolist() == vector.toArray()[indices].tolist()
        )


def test_co_label_features_exclude_target_label(spark):
    labels = (1, 0, 0, 1, 1, 0)
    df = spark.createDataFrame(
        [(VECTORS[0], *labels), (VECTORS[0], -1, *labels[1:])], ["features", *LABELS]
    )
    labelled_rows = Design(num_features=4, co_labels=True).labelled_sets(df).collect()
    assert [
        (row.target, row.label, tuple(row.features.toArray()[4:]))
        for row in labelled_rows
    ] == [
        (target, labels[i], labels[:i] + labels[i + 1 :])
        for i, target in enumerate(LABELS)
    ]
    assert Design(num_features=4).labelled_sets(df).count() == 11


@pytest.mark.parametrize("co_labels", [False, True])
@pytest.mark.parametrize("targets", [LABELS, ("threat", "insult")])
def test_sets_as_pairs_matches_format_as_pairs(spark, targets, co_labels):
    patterns = [
        *itertools.product((0, 1), repeat=6),
        (None, 0, 0, 0, 1, 1),
        (0, 1, 0, 0, -1, 1),
    ]
    df = spark.createDataFrame(
        [(v, *labels) for v in VECTORS for labels in patterns], ["features", *LABELS]
    )
    design = Design(targets, num_features=4, co_labels=co_labels)
    labelled_df = design.labelled_sets(df.coalesce(1))
    expected_df = labelled_df.withColumn("features", format_as_pairs("features"))
    assert Counter(design.sets_as_pairs(labelled_df).collect()) == Counter(
        expected_df.collect()
    )


def test_writes_all_target_partitions_and_reads_back_only_one(spark, tmp_path, capsys):
    # Synthetic comments with null or duplicate IDs.
    duplicates = [
        tables.comment(key, 1, text, tables.RUDE)
        for key in (None, 7)
        for text in ("idiot", "idiot", "cat", None)
    ]
    data_dir = tables.write(
        tmp_path / "data",
        tables.EDGE_CASES
        | {"talk_comments": [*tables.EDGE_CASES["talk_comments"], *duplicates]},
    )
    result_df = features.assemble_target_features(
        spark, data_dir, str(tmp_path / "out")
    )
    result_df.explain()
    assert re.search(r"PartitionFilters: \[[^]]*target#\d+ = ", capsys.readouterr().out)

    stored_df = spark.read.parquet(str(tmp_path / "out" / "sets"))
    assert {(row.target, row.features.size) for row in stored_df.collect()} == {
        (target, 1005) for target in LABELS
    }
    expected = Counter(
        stored_df.select(
            "comment_id", "target", "label", format_as_pairs("features")
        ).collect()
    )
    assert sum(
        n for row, n in expected.items() if row.comment_id in (None, 7)
    ) == 6 * len(duplicates)
    assert Counter(result_df.collect()) == expected
    assert (
        Counter(
            features.assemble_target_features(
                spark, data_dir, str(tmp_path / "out")
            ).collect()
        )
        == expected
    )


def test_feature_export_writes_all_rows_as_compressed_text(spark, odd_dir, tmp_path):
    rows = features.serialize_features(spark, odd_dir, str(tmp_path)).collect()
    compressed_parts = [file.read_bytes() for file in tmp_path.glob("files/part-*")]
    content = b"".join(map(gzip.decompress, compressed_parts)).decode()
    assert sorted(content.splitlines()) == sorted(
        f"{row.comment_id}\t{row.features_csv}" for row in rows
    )
    assert sum(map(len, compressed_parts)) < len(content) / 5


def test_labelled_sets_are_written_with_bounded_rows_per_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("flamewatch.operators.features._ENTRIES_PER_SMALL_TASK", 1000)
    comments = [
        (n, 1, f"word{n % 9}", 0, 0, 0, "train", 0, 0, 1, 1) for n in range(1000)
    ]
    data_dir = tables.write(
        tmp_path / "data", tables.EDGE_CASES | {"talk_comments": comments}
    )
    assert (
        features.assemble_target_features(
            spark, data_dir, str(tmp_path / "out")
        ).count()
        == 6000
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("out/sets/target=toxic/part-*")
    ]
    assert sum(row_counts) == 1000 and max(row_counts) < 120


def test_repartitioning_tfidf_rows_does_not_rescan_input(
    spark, odd_dir, monkeypatch, capsys
):
    monkeypatch.setattr("flamewatch.operators.features._ENTRIES_PER_SMALL_TASK", 50)
    tf_df = Inputs(spark, odd_dir).counts().select("comment_id", "counts")
    tf_df = tf_df.union(
        tf_df.withColumn("comment_id", F.nullif("comment_id", F.lit(0)))
    )
    n_partitions = repartition_by_entries(tf_df, "comment_id").rdd.getNumPartitions()
    with releasing_scratch():
        tfidf_df = with_tfidf(tf_df)
    # The materialized counts have been released, so scanning them would fail.
    repartition_by_entries(tfidf_df, "comment_id").explain()
    assert re.search(
        rf"hashpartitioning\(comment_id#\w+, {n_partitions}\)", capsys.readouterr().out
    )
