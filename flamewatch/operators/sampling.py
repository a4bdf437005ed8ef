"""Deterministic sampling and train/test splits based on key hashes, independent of row order and partitioning."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"

_HASH_RANGE = 2**64
_LOWEST_HASH = -(2**63)


def sample_rows(
    df: DataFrame, n: int = 10_000, key: str = "comment_id", seed: int = 42
) -> DataFrame:
    """Return a uniform sample of exactly ``n`` rows, or all rows if there are fewer. ``key`` must be unique.

    The sample is the ``n`` rows with the lowest key hashes. A plain top-n would send ``n`` rows from every
    partition to one task, so rows are first filtered by a hash cutoff that keeps slightly more than ``n``.
    """
    key_hash = F.xxhash64(key, F.lit(seed))
    n_rows = df.select(key).count()
    n_expected = n + 8 * math.isqrt(n) + 8
    while n_expected < n_rows:
        candidates_df = df.filter(
            key_hash < _LOWEST_HASH + _HASH_RANGE * n_expected // n_rows
        )
        if candidates_df.count() >= n:
            return candidates_df.orderBy(key_hash, key).limit(n)
        n_expected *= 2
    return df.orderBy(key_hash, key).limit(n)


def with_split(
    df: DataFrame, key: str = "comment_id", train_pct: int = 75, seed: int = 42
) -> DataFrame:
    """Add ``draw``, a hash bucket from 0 to 99, and ``split``: ``train`` if ``draw < train_pct``, else ``test``.

    Rows with equal keys are assigned to the same split, so splitting on the text keeps reposts together.
    """
    digest = F.md5(F.concat_ws(":", F.lit(seed), F.col(key).cast("string")))
    hash_bucket = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast(
        "int"
    )
    return df.withColumn("draw", hash_bucket).withColumn(
        "split", F.when(F.col("draw") < train_pct, TRAIN).otherwise(TEST)
    )


def in_split(split: str) -> Column:
    """Return a predicate matching rows in the given split."""
    return F.col("split") == split
