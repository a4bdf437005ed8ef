"""Descriptive statistics for columns, labels and features, each computed in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from flamewatch.functions.columns import stack_rows
from flamewatch.functions.labels import LABELS, is_fully_rated, label_total, rated_value
from flamewatch.functions.numeric import pearson
from flamewatch.operators.cleaning import NUM_FEATURES
from flamewatch.operators.features import explode_buckets
from flamewatch.operators.sampling import TEST, TRAIN, in_split
from flamewatch.sources.tables import create_local_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row and null counts, plus its min and max value (integers) or length (strings)."""

    def profile_field(field: StructField) -> dict:
        if isinstance(field.dataType, StringType):
            value = F.length(field.name)
        else:
            value = (
                F.col(field.name)
                if isinstance(field.dataType, IntegralType)
                else F.lit(None)
            )
        return {
            "column_name": field.name,
            "n_rows": F.count("*"),
            "n_missing": F.count_if(F.isnull(field.name)),
            "min_value": F.min(value.cast("bigint")),
            "max_value": F.max(value.cast("bigint")),
        }

    return df.select(stack_rows(map(profile_field, df.schema)))


def check_label_totals(
    comments_df: DataFrame, total_col: str = "toxicity"
) -> DataFrame:
    """Count comments by stored and recomputed label total, and flag whether the totals match."""
    grouped = comments_df.groupBy(
        F.col(total_col).alias("stored_total"), label_total().alias("label_total")
    )
    return grouped.agg(F.count("*").alias("n")).withColumn(
        "agrees", F.equal_null("stored_total", "label_total")
    )


def label_correlations(
    comments_df: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Return ``(label_a, label_b, n, corr)`` for every ordered label pair, using the rows where both are rated.

    Comments are pre-aggregated by label combination, so only the counts are expanded into pairs.
    """
    labels_df = comments_df.select(
        *(rated_value(label).alias(label) for label in labels)
    )
    # An all-null placeholder row keeps every pair in the result when the input is empty.
    placeholder_df = create_local_df(
        comments_df.sparkSession, [[None] * len(labels)], labels_df.schema
    )
    counts_df = labels_df.union(placeholder_df).groupBy(*labels).count()
    pairs_df = counts_df.select(
        "*", stack_rows({"label_a": label, "a": F.col(label)} for label in labels)
    ).select("*", stack_rows({"label_b": label, "b": F.col(label)} for label in labels))

    def weighted_sum(value: Column) -> Column:
        return F.sum(
            F.when(
                F.isnotnull("a") & F.isnotnull("b"), value * F.col("count")
            ).otherwise(0)
        )

    n = weighted_sum(F.lit(1))
    sum_a = weighted_sum(F.col("a"))
    sum_b = weighted_sum(F.col("b"))
    sum_ab = weighted_sum(F.col("a") * F.col("b"))
    return pairs_df.groupBy("label_a", "label_b").agg(
        n.alias("n"), pearson(n, sum_a, sum_b, sum_a, sum_b, sum_ab).alias("corr")
    )


def label_combinations(
    comments_df: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Count fully rated comments by label combination."""
    counts_df = (
        comments_df.filter(is_fully_rated(labels))
        .groupBy(*labels)
        .agg(F.count("*").alias("n"))
    )
    combination = F.concat_ws(
        ",", *(F.when(F.col(label) == 1, label) for label in sorted(labels))
    )
    return counts_df.select(
        F.when(combination == "", "none").otherwise(combination).alias("combination"),
        label_total(labels).alias("n_labels"),
        "n",
        (F.col("n") / counts_df.agg(F.sum("n")).scalar()).alias("share"),
    )


def class_sizes(comments_df: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Return ``(target, positives, negatives, n_comments)`` per label. ``n_comments`` includes unrated comments."""
    return comments_df.select(
        stack_rows(
            {
                "target": label,
                "positives": F.count_if(F.col(label) == 1),
                "negatives": F.count_if(F.col(label) == 0),
                "n_comments": F.count("*"),
            }
            for label in labels
        )
    )


def split_counts(comments_df: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Count rated, positive and unrated comments for each label and ``split``."""

    def build_aggregates(label: str, split: str) -> dict:
        n = F.count_if(in_split(split) & F.isnotnull(rated_value(label)))
        positives = F.count_if(in_split(split) & (F.col(label) == 1))
        return {
            "target": label,
            "split": split,
            "n": n,
            "n_positive": positives,
            "n_unrated": F.count_if(in_split(split)) - n,
            "positive_share": F.try_divide(positives, n),
        }

    return comments_df.select(
        stack_rows(
            build_aggregates(label, split)
            for label in labels
            for split in (TRAIN, TEST)
        )
    )


def tfidf_ranges(counts_df: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Compute the range, mean and population standard deviation of each bucket's TF-IDF weight, including zeros.

    Each weight is the bucket's count times a constant, so one pass over ``counts`` is enough.
    """
    tf = F.col("tf").cast("bigint")
    bucket_stats_df = (
        with_all_buckets(explode_buckets(counts_df, []), num_features)
        .groupBy("bucket")
        .agg(
            F.count(tf).alias("doc_freq"),
            F.min(tf).alias("lowest"),
            F.max(tf).alias("highest"),
            F.sum(tf).alias("total"),
            F.sum(tf * tf).alias("squares"),
        )
    )
    n, doc_freq = F.col("n"), F.col("doc_freq")
    idf = F.log((n + 1) / (doc_freq + 1))
    mean = F.col("total") / n
    variance = F.greatest(F.col("squares") / n - mean * mean, F.lit(0.0))
    return (
        bucket_stats_df.fillna(0)
        .withColumn("n", counts_df.agg(F.nullifzero(F.count("*"))).scalar())
        .select(
            "bucket",
            F.when(doc_freq < n, doc_freq).otherwise(0).alias("n_nonzero"),
            (idf * F.when(doc_freq == n, F.col("lowest")).otherwise(0)).alias(
                "min_value"
            ),
            (idf * F.col("highest")).alias("max_value"),
            (idf * mean).alias("mean_value"),
            (idf * F.sqrt(variance)).alias("stddev_value"),
        )
    )


def tfidf_label_correlations(
    counts_df: DataFrame,
    labels: Sequence[str] = LABELS,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Correlate each bucket's TF-IDF weight with each label over its rated rows, as ``(target, bucket, n, corr)``.

    Correlation is scale-invariant, so raw ``counts`` are used instead of the weights. The exception is
    a bucket that occurs in every comment: its weight is always 0, so its correlation is null.
    """
    tf = F.col("tf").cast("bigint")

    def build_aggregates(label: str) -> dict:
        rated_tf = F.when(F.isnotnull(rated_value(label)), tf)
        return {
            "target": label,
            "doc_freq": F.count(tf),
            "x": F.sum(rated_tf),
            "xx": F.sum(rated_tf * tf),
            "xy": F.sum(rated_tf * F.col(label)),
        }

    entries_df = with_all_buckets(explode_buckets(counts_df, labels), num_features)
    n = F.col("positives") + F.col("negatives")
    positives = F.col("positives")
    corr = pearson(n, F.col("x"), positives, F.col("xx"), positives, F.col("xy"))
    return (
        entries_df.groupBy("bucket")
        .agg(stack_rows(map(build_aggregates, labels)))
        .join(class_sizes(counts_df, labels), "target")
        .select(
            "target",
            "bucket",
            n.alias("n"),
            F.when(F.col("doc_freq") < F.col("n_comments"), corr).alias("corr"),
        )
    )


def with_all_buckets(entries_df: DataFrame, num_features: int) -> DataFrame:
    """Add a placeholder row per bucket so that unused buckets are also reported."""
    buckets_df = entries_df.sparkSession.range(num_features, numPartitions=1).select(
        F.col("id").cast("int").alias("bucket")
    )
    return entries_df.unionByName(buckets_df, allowMissingColumns=True)
