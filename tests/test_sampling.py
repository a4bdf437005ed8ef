"""Test that samples and splits are unbiased and independent of row order and partitioning."""

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from flamewatch.operators.sampling import sample_rows, with_split
from flamewatch.plans import labels, labels_sql
from flamewatch.sources.tables import create_local_df
from tests import brute_force


def test_sample_selects_lowest_hashes_regardless_of_row_order(spark):
    df = spark.range(50_000)
    expected = {row.id for row in df.orderBy(F.xxhash64("id", F.lit(42))).take(1000)}
    assert {row.id for row in sample_rows(df, 1000, "id").collect()} == expected
    assert {
        row.id
        for row in sample_rows(
            df.orderBy(F.desc("id")).repartition(5), 1000, "id"
        ).collect()
    } == expected
    assert all(
        50 < count < 150 for count in Counter(key // 5000 for key in expected).values()
    )


def test_sample_of_small_table_returns_all_rows(spark, odd_dir):
    expected = brute_force.query(odd_dir, labels_sql.DROP_UNUSED_COLUMNS)
    brute_force.assert_same_rows(
        labels.sample_comments(spark, odd_dir).toArrow(), expected
    )


def test_sample_job_returns_ten_thousand_unchanged_rows(spark, medium_dir, folder):
    sample = labels.sample_comments(spark, medium_dir, folder.path).toArrow()
    comments = brute_force.query(medium_dir, labels_sql.DROP_UNUSED_COLUMNS)
    comments_by_id = {row["comment_id"]: row for row in comments.to_pylist()}
    assert len(sample) == len(sample["comment_id"].unique()) == 10_000
    assert all(row == comments_by_id[row["comment_id"]] for row in sample.to_pylist())
    null_counts = {
        row.column_name: row.n_missing
        for row in (folder / "missing_values").read().collect()
    }
    assert null_counts == {
        name: sample[name].null_count for name in sample.column_names
    }


def test_split_on_string_key(spark):
    keys = ["", "c1", "été", "c1"]
    for row in with_split(
        create_local_df(spark, zip(keys), "key string"), "key", train_pct=50, seed=7
    ).collect():
        bucket = int(hashlib.md5(f"7:{row.key}".encode()).hexdigest()[:8], 16) % 100
        assert (row.draw, row.split) == (bucket, "train" if bucket < 50 else "test")
