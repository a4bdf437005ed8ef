"""Backfills that run the streaming jobs by replaying the stored tables in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flamewatch.functions.labels import LABELS, label_total
from flamewatch.operators.ingest import drop_unused_columns
from flamewatch.operators.logistic import LogisticModels
from flamewatch.plans.inputs import Inputs
from flamewatch.sources.landing import land_files, stream_manifests, write_manifests
from flamewatch.sources.storage import Folder
from flamewatch.streaming.corpus import ModelRefresher, RatedCorpus
from flamewatch.streaming.feed import CommentTagger, HourlyFlags, IdfUpdater
from flamewatch.streaming.ingest import WholeFileIngest
from flamewatch.streaming.monitoring import ConfusionMonitor, EventLog
from flamewatch.streaming.replay import files_per_batch, replay


def stream_ingest_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and clean raw comment files as they land, ingesting each file's records exactly once."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("stream_ingest_files", output)
    files = land_files(inputs.table("comment_lines"), folder / "files")
    n_manifests = write_manifests(files, folder / "manifests")
    manifest_stream = stream_manifests(
        folder / "manifests", files_per_batch(n_manifests)
    )
    return WholeFileIngest(folder, inputs.cleaner, files).catch_up(manifest_stream)


def stream_categorize_comments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tag each incoming comment with the abuse categories predicted by the deployed logistic models."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("stream_categorize_comments", output)
    tagger = CommentTagger(folder, inputs.cleaner, inputs.deployed_logistic)
    return tagger.catch_up(_replay(inputs, "comment_feed", folder))


def stream_hourly_flags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the incoming comments that each deployed logistic model flags per hour."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("stream_hourly_flags", output)
    hourly_flags = HourlyFlags(folder, inputs.cleaner, inputs.deployed_logistic)
    return hourly_flags.catch_up(_replay(inputs, "comment_feed", folder))


def stream_update_idf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update document frequencies and IDF weights as new comments are added to the corpus."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("stream_update_idf", output)
    return IdfUpdater(folder, inputs.cleaner, inputs.table()).catch_up(
        _replay(inputs, "comment_feed", folder)
    )


def stream_confusion_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the deployed logistic models' confusion matrices by matching comments with their later ratings."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("stream_confusion_matrix", output)
    scorer = EventLog(folder / "scoring", inputs.cleaner, inputs.deployed_logistic)
    feed, ratings = (
        _replay(inputs, table, folder) for table in ("comment_feed", "comment_ratings")
    )
    logged_events = scorer.catch_up(scorer.arrivals(feed, ratings))
    monitor = ConfusionMonitor(folder, inputs.deployed_logistic.design.targets)
    return monitor.catch_up(
        scorer.log.stream(files_per_batch(len(logged_events.inputFiles())))
    )


def merge_new_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert ratings into the corpus: update existing labels and insert newly rated comments."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("merge_new_ratings", output)
    corpus = RatedCorpus(
        folder, drop_unused_columns(inputs.table()), inputs.table("comment_feed")
    )
    merged = corpus.catch_up(_replay(inputs, "comment_ratings", folder))
    return merged.select(
        "comment_id",
        "page_id",
        "comment_text",
        *LABELS,
        label_total().alias("label_total"),
        "action",
    )


def stream_retrain_logistic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain the six logistic models as ratings arrive, and return the latest published coefficients."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("stream_retrain_logistic", output)
    refresher = ModelRefresher(
        folder, inputs.cleaner, inputs.texts(), inputs.table("comment_feed")
    )
    published_models = refresher.catch_up(_replay(inputs, "comment_ratings", folder))
    coefficients = LogisticModels.from_deployed(published_models).coefficients(spark)
    return coefficients.join(published_models.select("target", "n_train"), "target")


def _replay(inputs: Inputs, table: str, folder: Folder) -> DataFrame:
    return replay(inputs.table(table), folder / "replayed" / table)
