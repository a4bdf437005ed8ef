"""Join documents to their labels to build classifier training data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flamewatch.llm.frames import sanitize_text
from flamewatch.llm.key_filter import KeyBloomFilter
from flamewatch.sources.storage import materialize, release

MAX_BROADCAST_LABELS = 2_000_000


def get_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``(doc_id, label)`` for each id labelled 0 or 1, dropping null ids and ids with conflicting labels."""
    return (
        labels.filter(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(column).cast("int").alias("label"), F.max(column).alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join documents to the output of ``get_binary_labels`` and return ``(text, label)``."""
    return (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(labels, "doc_id")
        .select("text", "label")
    )


@contextmanager
def labelled_texts(
    docs: DataFrame, labels: DataFrame, column: str
) -> Iterator[DataFrame]:
    """Yield ``(text, label)`` for all labelled documents, materialized in one scan of ``docs`` and released on exit.

    Small label sets are broadcast. Otherwise, documents are prefiltered with a Bloom filter and shuffled once.
    """
    valid_labels = materialize(get_binary_labels(labels, column), "labels")
    if valid_labels.count() <= MAX_BROADCAST_LABELS:
        joined = join_labels(docs, F.broadcast(valid_labels))
    else:
        key = F.xxhash64(F.col("doc_id").cast("string"))
        joined = join_labels(
            KeyBloomFilter.of(valid_labels, key).narrow(
                docs.select("doc_id", "text"), key
            ),
            valid_labels,
        )
    examples = materialize(joined, "labelled-texts")
    release(valid_labels)
    try:
        yield examples
    finally:
        release(examples)
