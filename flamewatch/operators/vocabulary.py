"""Vocabulary statistics for a corpus.

Term frequencies are heavily skewed, so all counts use map-side partial aggregation. Shuffles then
carry at most one row per task and term.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flamewatch.functions import text
from flamewatch.functions.columns import stack_rows
from flamewatch.functions.labels import LABELS
from flamewatch.functions.vectors import SparseEntries
from flamewatch.operators.cleaning import NUM_FEATURES, STAGES, TextCleaner, hash_terms
from flamewatch.operators.evaluation import with_group_placeholders
from flamewatch.operators.statistics import class_sizes, with_all_buckets

_SKETCH_MERGE_GROUPS = 100


def explode_terms(
    df: DataFrame, terms: str | Column = "terms", keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Explode an array of terms to one row per ``term``, retaining the columns in ``keep``."""
    # With ``explode``, Catalyst infers a filter on the array, which evaluates the cleaning expression twice.
    return df.select(*keep, F.explode_outer(terms).alias("term")).filter(
        F.isnotnull("term")
    )


def count_terms(df: DataFrame) -> DataFrame:
    """Count the occurrences of each term, returning ``(term, n_tokens)``."""
    return explode_terms(df).groupBy("term").agg(F.count("*").alias("n_tokens"))


def count_forms(
    df: DataFrame, cleaner: TextCleaner, column: str = "comment_text"
) -> DataFrame:
    """Return ``(form, n_tokens)`` just before lemmatization. Aggregates first to clean each distinct token once."""
    token_counts = count_terms(df.select(text.tokens(column).alias("terms")))
    forms = explode_terms(
        cleaner.with_stages(token_counts, "term", until="punctuation"),
        "punctuation",
        ["n_tokens"],
    )
    return forms.groupBy(F.col("term").alias("form")).agg(
        F.sum("n_tokens").alias("n_tokens")
    )


def stage_counts(staged_df: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Count tokens, distinct tokens and empty comments after each cleaning stage."""
    counts = (
        staged_df.select(F.posexplode_outer(F.array(*stages)).alias("step", "words"))
        .select("step", F.explode_outer("words").alias("term"))
        .groupBy("step", "term")
        .count()
    )

    def aggregate_stage(index: int, stage: str) -> dict:
        is_token = (F.col("step") == index) & F.isnotnull("term")
        is_empty = (F.col("step") == index) & F.isnull("term")
        return {
            "stage": stage,
            "n_tokens": _sum_where(is_token, "count"),
            "n_distinct": F.count_if(is_token),
            "n_empty_comments": _sum_where(is_empty, "count"),
        }

    return counts.select(
        stack_rows(aggregate_stage(index, stage) for index, stage in enumerate(stages))
    )


def bucket_terms(df: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Return each hash bucket's term and token counts, its most frequent term, and that term's share of tokens."""
    vocabulary = hash_terms(
        count_terms(df).withColumn("terms", F.array("term")), num_features
    )
    bucketed_df = vocabulary.select(
        "term", "n_tokens", SparseEntries.of("counts").indices[0].alias("bucket")
    )
    top_term = F.min(
        F.when(F.isnotnull("term"), F.struct(-F.col("n_tokens"), "term", "n_tokens"))
    )
    return (
        with_all_buckets(bucketed_df, num_features)
        .groupBy("bucket")
        .agg(
            F.count("term").alias("n_terms"),
            F.zeroifnull(F.sum("n_tokens")).alias("n_tokens"),
            top_term["term"].alias("top_term"),
            (top_term["n_tokens"] / F.sum("n_tokens")).alias("top_share"),
        )
    )


def top_terms(
    df: DataFrame, labels: Sequence[str] = LABELS, n: int = 20, min_positive: int = 5
) -> DataFrame:
    """Return the top ``n`` terms per label, ranked by the odds of a positive label, with their smoothed ``lift``."""

    def count_docs_by_class(label: str) -> dict:
        rating = F.col(label)
        return {
            "target": label,
            "n_positive": F.count_if(rating == 1),
            "n_negative": F.count_if(rating == 0),
        }

    doc_freqs = (
        explode_terms(df, F.array_distinct("terms"), labels)
        .groupBy("term")
        .agg(stack_rows(map(count_docs_by_class, labels)))
    )
    smoothed_positive = F.col("n_positive") + 1
    smoothed_negative = F.col("n_negative") + 1
    odds = smoothed_positive / smoothed_negative
    rank_window = Window.partitionBy("target").orderBy(
        odds.desc(), F.desc("n_positive"), "term"
    )
    lift = (smoothed_positive / (F.col("positives") + 2)) / (
        smoothed_negative / (F.col("negatives") + 2)
    )
    return (
        doc_freqs.filter(F.col("n_positive") >= min_positive)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= n)
        .join(class_sizes(df, labels), "target")
        .select(
            "target", "rank", "term", "n_positive", "n_negative", lift.alias("lift")
        )
    )


def approx_vocabulary_size(df: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Estimate distinct terms overall and among each label's positives with HyperLogLog (about 1% error).

    Each token updates only the sketch for its comment's label combination. Each scope is estimated from
    the union of the sketches for its matching combinations.
    """
    label_flags = (F.equal_null(label, F.lit(1)).alias(label) for label in labels)
    tokens = df.select(
        *label_flags, F.posexplode_outer("terms").alias("position", "term")
    )
    sketches = tokens.groupBy(*labels).agg(
        F.count_if(F.zeroifnull("position") == 0).alias("n_comments"),
        F.count("term").alias("n_tokens"),
        F.hll_sketch_agg("term", lgConfigK=14).alias("sketch"),
    )
    scopes = {"all": F.lit(True)} | {label: F.col(label) for label in labels}
    return sketches.select(
        stack_rows(
            {
                "scope": scope,
                "n_comments": _sum_where(in_scope, "n_comments"),
                "n_tokens": _sum_where(in_scope, "n_tokens"),
                "n_terms": F.hll_sketch_estimate(
                    F.hll_union_agg(F.when(in_scope, F.col("sketch")), True)
                ),
            }
            for scope, in_scope in scopes.items()
        )
    )


def approx_frequent_terms(
    df: DataFrame, min_share: float = 0.001, max_error: float = 0.0001
) -> DataFrame:
    """Find all terms with a relative frequency of at least ``min_share``, using a fixed-size frequent-items sketch.

    The count error is at most ``max_error`` times the total token count, so terms up to ``2 * max_error``
    below ``min_share`` may also be returned. Sketches are merged in two stages, so no task receives them all.
    """
    max_tracked = math.ceil(3.5 / max_error)
    threshold = min_share - max_error
    tokens = explode_terms(
        df, keep=[(F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("group")]
    )
    # Spark cannot combine an empty set of sketches, so a placeholder guarantees at least one group.
    sketches = (
        with_group_placeholders(tokens, group=[0])
        .groupBy("group")
        .agg(
            F.count("term").alias("n"),
            F.expr(f"approx_top_k_accumulate(term, {max_tracked})").alias("sketch"),
        )
    )
    merged_df = sketches.agg(
        F.sum("n").alias("total_tokens"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    max_results = math.ceil(1 / (threshold - max_error))
    top_k = F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_results})")).alias(
        "term", "n_tokens"
    )
    return (
        merged_df.select(top_k, "total_tokens")
        .dropna()
        .filter(F.col("n_tokens") >= threshold * F.col("total_tokens"))
    )


def _sum_where(condition: Column, column: str) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col(column))))
