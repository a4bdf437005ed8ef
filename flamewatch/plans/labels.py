"""Jobs that sample, split and profile the labeled corpus without analyzing its text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flamewatch.functions import labels
from flamewatch.operators import agreement, ingest, statistics
from flamewatch.operators.sampling import sample_rows, with_split
from flamewatch.plans.inputs import Inputs


def sample_comments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sample 10,000 comments for exploration, and save them with a missing-value report."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("sample_comments", output)
    sample = (folder / "sample").store(
        lambda: sample_rows(drop_unused_columns(spark, data_dir))
    )
    (folder / "missing_values").write(
        statistics.profile_columns(sample).select("column_name", "n_rows", "n_missing")
    )
    return sample


def drop_unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the columns the models use: comment ID, text and the six labels."""
    return ingest.drop_unused_columns(Inputs(spark, data_dir).table()).drop("page_id")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing-value count and range of each corpus column."""
    return statistics.profile_columns(Inputs(spark, data_dir).table())


def label_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each comment's positive labels; the count is null unless all six are rated."""
    return (
        Inputs(spark, data_dir)
        .table()
        .select("comment_id", labels.label_total().alias("toxicity"))
    )


def label_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored and recomputed label totals, to check that the stored column is safe to drop."""
    return statistics.check_label_totals(Inputs(spark, data_dir).table())


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each pair of labels."""
    return statistics.label_correlations(Inputs(spark, data_dir).table())


def label_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per label combination, to show label co-occurrence and class imbalance."""
    return statistics.label_combinations(Inputs(spark, data_dir).table())


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split comments roughly 75/25 into train and test sets, deterministically across models and runs."""
    return with_split(Inputs(spark, data_dir).table().select("comment_id"))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments and positives per label and split, to check that rare labels have enough examples."""
    return statistics.split_counts(with_split(Inputs(spark, data_dir).table()))


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-rater agreement (Krippendorff's alpha), to find the labels reliable enough to train on."""
    return agreement.krippendorff_alpha(
        Inputs(spark, data_dir).table("comment_ratings")
    )
