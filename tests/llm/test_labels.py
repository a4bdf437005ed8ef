"""Test joining labels to texts with a broadcast join and with a Bloom-filtered shuffle join."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flamewatch.llm import labels
from flamewatch.llm.key_filter import KeyBloomFilter
from tests.llm import corpus

LABEL_ROWS = [
    (1, 0),
    (4, 1),
    (4, 1),
    (5, 0),
    (5, 1),
    (6, None),
    (7, 1),
    (8, -1),
    (None, 1),
    (99, 1),
]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = KeyBloomFilter.of(spark.range(-100_000, 100_000, 2), F.col("id"))
    assert bloom_filter.passes(np.arange(-100_000, 100_000, 2)).all()
    assert bloom_filter.passes(np.arange(-99_999, 100_000, 2)).mean() < 0.001
    assert 500 <= bloom_filter.narrow(spark.range(1000), F.col("id")).count() < 505
    assert (
        not KeyBloomFilter.of(spark.range(0), F.col("id")).passes(np.arange(100)).any()
    )


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_join_strategies_agree_and_output_reads_without_shuffle(
    spark, odd_docs, folder, monkeypatch, max_broadcast
):
    monkeypatch.setattr(labels, "MAX_BROADCAST_LABELS", max_broadcast)
    valid_labels = {1: 0, 4: 1, 7: 1}
    expected = [
        (text or "", valid_labels[doc_id])
        for doc_id, text in corpus.EDGE_CASE_DOCS
        if doc_id in valid_labels
    ]
    docs = (folder / "docs").store(odd_docs)
    labels_df = corpus.table(spark, LABEL_ROWS, "doc_id int, mark int")
    with labels.labelled_texts(docs, labels_df, "mark") as examples:
        assert corpus.bag(examples.collect()) == corpus.bag(expected)
        assert (
            "hashpartitioning"
            not in examples._jdf.queryExecution().executedPlan().toString()
        )
