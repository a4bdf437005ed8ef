"""Separate training and scoring jobs that share only the saved classifier's directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flamewatch.operators.classifier import CommentClassifier
from flamewatch.operators.verdicts import explode_verdicts
from flamewatch.plans.inputs import Inputs
from flamewatch.sources.storage import Folder, signature


def train_classifier(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Train and save a classifier on the full rated corpus, unless one is already saved for this corpus.

    If the ``base_nouns`` table is missing, lemmas are derived from the corpus itself.
    """
    inputs = Inputs(spark, data_dir)
    corpus_signature = inputs.signature(
        "talk_comments", "stop_words", "base_nouns", "irregular_nouns"
    )
    folder = Folder(spark, model_dir).claim(corpus=corpus_signature)
    if not CommentClassifier.is_saved(folder):
        cleaner = (
            inputs.cleaner
            if inputs.has("base_nouns")
            else inputs.corpus_cleaner(folder)
        )
        CommentClassifier.fit(inputs.texts(), cleaner).save(folder)


def score_new_comments(
    spark: SparkSession, data_dir: str, model_dir: str, output: str
) -> DataFrame:
    """Score the feed with a saved classifier and write the ``predictions`` table under ``output``."""
    inputs = Inputs(spark, data_dir)
    folder = Folder(spark, output)
    folder.claim(
        feed=inputs.signature("comment_feed"), classifier=signature(spark, [model_dir])
    )
    scored_df = CommentClassifier.load(Folder(spark, model_dir)).score(
        inputs.texts("comment_feed")
    )
    # Deduplicate after scoring to avoid shuffling the text. Redelivered comments are rare, so rescoring is cheap.
    predictions = explode_verdicts(
        scored_df.select("comment_id", "verdicts").distinct(), "comment_id"
    )
    return (folder / "predictions").store(
        predictions.select("comment_id", "target", "score", "prediction")
    )
