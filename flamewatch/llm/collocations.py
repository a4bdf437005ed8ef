"""Collocation extraction: finds frequent phrases whose parts rarely occur separately.

Both public functions take the output of ``phrases.find_frequent_phrases``, so the counts can be reused across settings.
That table is materialized, which lets Spark split skewed join keys, such as a word that starts many phrases.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flamewatch.sources.storage import materialize

SCORE_SCALE = 1_000_000

_MERGE_FAN_IN = 16


def score_collocations(counts: DataFrame, absorb_pct: int = 50) -> DataFrame:
    """Return ``(lang, phrase, a, l, r, score)`` for multi-word phrases that are not absorbed by a longer phrase.

    ``a`` is the phrase count, and ``l`` and ``r`` are the counts of its left and right parts when split between
    words. A split scores exactly ``SCORE_SCALE * a * a // (l * r)``. The lowest-scoring split is used, with ties
    broken by earliest position. A phrase is absorbed if a longer phrase contains it and has at least ``absorb_pct``
    percent of its count, even if the longer phrase is itself absorbed. Empty input produces empty output.
    """
    splits = (
        counts.filter(F.col("n_words") > 1)
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
        .selectExpr(
            "lang",
            "phrase",
            "n AS a",
            "cut",
            "substring_index(phrase, ' ', cut) AS head",
            "substring_index(phrase, ' ', cut - n_words) AS tail",
        )
    )
    for part, count in (("head", "l"), ("tail", "r")):
        splits = splits.join(
            counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)),
            ["lang", part],
        )
    splits = materialize(splits, "phrase-cuts")

    score = F.call_function(
        "div",
        _to_wide_decimal("a") * _to_wide_decimal("a") * SCORE_SCALE,
        _to_wide_decimal("l") * _to_wide_decimal("r"),
    )
    min_split = F.min(F.struct(score.alias("score"), "cut", "l", "r"))
    scored = splits.groupBy("lang", "phrase", "a").agg(min_split.alias("at"))
    # Any absorbing phrase contains a one-word extension that is at least as frequent, so checking splits is sufficient.
    parts = splits.select(
        "lang", "a", F.stack(F.lit(2), "head", "l", "tail", "r").alias("phrase", "n")
    )
    absorbed = (
        parts.filter(_to_wide_decimal("a") * 100 >= _to_wide_decimal("n") * absorb_pct)
        .select("lang", "phrase")
        .distinct()
    )
    unabsorbed = scored.join(absorbed, ["lang", "phrase"], "left_anti")
    return unabsorbed.select("lang", "phrase", "a", "at.l", "at.r", "at.score")


def get_top_collocations(
    counts: DataFrame, top: int = 2000, absorb_pct: int = 50
) -> DataFrame:
    """Return each language's ``top`` collocations as ``(lang, rank, phrase, a, l, r, n, score)``.

    ``n`` is the language's total word count. Phrases are ranked by score, then count, then UTF-8 bytes. The data
    may be skewed toward one language, so ranking runs in stages: phrases are hashed into buckets, and each stage
    merges the top rows of several buckets. Regardless of corpus size, no window partition has much more than
    sixteen times ``top`` rows.
    """
    ranked = score_collocations(counts, absorb_pct)
    for keys in [
        *(
            ["lang", bucket]
            for bucket in _iter_merge_buckets(counts.count(), max(top, 1))
        ),
        ["lang"],
    ]:
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        )
        ranked = ranked.withColumn("rank", rank).filter(F.col("rank") <= top)
    ranked = ranked.join(
        counts.filter(F.col("n_words") == 0).select("lang", "n"), "lang"
    )
    return ranked.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _iter_merge_buckets(n_phrases: int, top: int) -> Iterator[Column]:
    """Yield the bucket expression for each ranking stage except the last."""
    n_buckets = math.ceil(n_phrases / (top * _MERGE_FAN_IN))
    bucket = F.pmod(F.xxhash64("phrase"), n_buckets)
    while n_buckets > 1:
        yield bucket
        bucket = F.floor(bucket / _MERGE_FAN_IN)
        n_buckets = math.ceil(n_buckets / _MERGE_FAN_IN)


def _to_wide_decimal(count_col: str) -> Column:
    """Cast a count column to decimal so that products can have up to 38 digits."""
    return F.col(count_col).cast("decimal(19, 0)")
