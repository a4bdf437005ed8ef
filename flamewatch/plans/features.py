"""Jobs that build, export and profile the hashed TF-IDF features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flamewatch.functions.labels import LABELS
from flamewatch.functions.vectors import SparseEntries, format_as_csv
from flamewatch.operators import ratings, statistics, vocabulary
from flamewatch.operators.cleaning import NUM_FEATURES
from flamewatch.operators.design import Design
from flamewatch.operators.features import (
    IdfWeights,
    explode_buckets,
    repartition_by_entries,
    with_tfidf,
)
from flamewatch.plans.inputs import Inputs

# Serialized vectors are mostly zeros, so they compress well even at the fastest level.
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def hashed_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each comment's cleaned tokens in 1,000 hash buckets."""
    return explode_buckets(Inputs(spark, data_dir).counts(), ["comment_id"])


def fit_idf(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Compute and store each bucket's document frequency and IDF weight over the corpus."""
    inputs = Inputs(spark, data_dir)
    idf_folder = inputs.output("fit_idf", output) / "idf"
    return idf_folder.store(lambda: IdfWeights.fit(inputs.counts()).to_table(spark))


def tfidf_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each comment's TF-IDF vector and return the vectors exploded by comment and bucket."""
    inputs = Inputs(spark, data_dir)
    features_folder = inputs.output("tfidf_features", output) / "features"
    vectors = features_folder.store(lambda: inputs.features().drop("counts"))
    return vectors.select(
        "comment_id", SparseEntries.of("features").explode("bucket", "tfidf")
    )


def tfidf_new_comments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute TF-IDF features for new comments using the corpus's stored IDF weights, without refitting."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("tfidf_new_comments", output)
    (folder / "idf").store(lambda: IdfWeights.fit(inputs.counts()).to_table(spark))
    features = IdfWeights.load(folder / "idf").weigh(
        inputs.cleaner.with_counts(inputs.new_comments())
    )
    return explode_buckets(features, ["comment_id"])


def serialize_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export features as gzipped text files. Each line has a comment id, a tab and the comma-separated vector."""
    inputs = Inputs(spark, data_dir)
    export_folder = inputs.output("serialize_features", output) / "files"
    line = F.concat_ws("\t", "comment_id", format_as_csv("features", NUM_FEATURES))
    export_folder.write(inputs.features().select(line), "text", **_GZIP)
    return spark.read.text(export_folder.path).select(
        F.substring_index("value", "\t", 1).cast("bigint").alias("comment_id"),
        F.substring_index("value", "\t", -1).alias("features_csv"),
    )


def join_features_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the features of new comments with their latest ratings."""
    inputs = Inputs(spark, data_dir)
    weights = SparseEntries.of("features").values
    features = with_tfidf(
        inputs.cleaner.with_counts(inputs.new_comments()).drop("comment_text")
    ).select(
        "comment_id",
        F.size(weights).alias("n_buckets"),
        F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight).alias(
            "tfidf_sum"
        ),
    )
    labels = ratings.latest_ratings(inputs.table("comment_ratings")).select(
        "comment_id", "rating.*"
    )
    joined_df = ratings.join_features_labels(features, labels)
    return joined_df.select(
        "comment_id", "has_features", "has_labels", "n_buckets", "tfidf_sum", *LABELS
    )


def assemble_target_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store six labelled datasets, each with one label as the target and the other five appended to the text features."""
    inputs = Inputs(spark, data_dir)
    design = Design(co_labels=True)

    def build_datasets() -> DataFrame:
        # Repartition first: each comment expands to six rows, which each task sorts by target before writing.
        features = repartition_by_entries(inputs.features(*LABELS), "comment_id")
        return design.labelled_sets(features, ["comment_id"])

    datasets = (inputs.output("assemble_target_features", output) / "sets").store(
        build_datasets, partition_by=["target"]
    )
    return design.sets_as_pairs(datasets, ["comment_id"])


def bucket_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the terms in each hash bucket, to assess collisions and interpret model weights."""
    return vocabulary.bucket_terms(Inputs(spark, data_dir).terms())


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each feature, to check whether scaling is needed."""
    return statistics.tfidf_ranges(Inputs(spark, data_dir).counts())


def feature_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every feature with every label, to identify predictive buckets."""
    return statistics.tfidf_label_correlations(Inputs(spark, data_dir).counts())
