"""Streaming jobs that upsert ratings into the corpus and retrain models on it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flamewatch.functions.labels import LABELS
from flamewatch.operators.cleaning import TextCleaner
from flamewatch.operators.design import DEPLOYED_DESIGN
from flamewatch.operators.logistic import LogisticModels
from flamewatch.operators.ratings import latest_ratings
from flamewatch.sources.storage import Folder, materialize
from flamewatch.sources.tables import SCHEMAS, create_local_df
from flamewatch.streaming.batch_log import BatchLog
from flamewatch.streaming.job import StreamJob


class RatedCorpus(StreamJob):
    """Upserts ratings by updating labels in ``corpus`` and inserting newly rated comments from ``feed``.

    ``corpus`` has ``comment_id``, the labels and any content columns, which ``feed`` must share. It is
    written once and never rewritten. Each batch appends its ratings without reading the corpus or feed. They
    are merged on read using each comment's latest rating, so a late arrival cannot overwrite a newer one.

    ``convert`` optionally transforms the content columns, for example from text to features.
    """

    def __init__(
        self,
        folder: Folder,
        corpus: DataFrame,
        feed: DataFrame,
        convert: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        super().__init__(
            folder, BatchLog(folder / "ratings", SCHEMAS["comment_ratings"])
        )
        self.feed = feed.select(corpus.drop(*LABELS).columns)
        self.convert = convert
        self.base = (folder / "corpus").store(lambda: convert(corpus))
        self.admitted = BatchLog(folder / "admitted", self.base.drop(*LABELS).schema)
        self.unknown = BatchLog(folder / "unknown_ratings", self.log.schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.bundle(batch_id - 1)
        self.log.at(batch_id).write(batch_df.distinct())

    def catch_up(self, stream: DataFrame) -> DataFrame:
        merged = super().catch_up(stream)
        self.unknown_ratings()
        return merged

    def unknown_ratings(self) -> DataFrame:
        """Write and return all ratings so far that have no matching comment in the corpus or the feed."""
        batch_id = self.log.last_id()
        last_checked = self.unknown.last_id()
        if batch_id > last_checked:
            pending = self.unknown.read([last_checked]).union(
                self.log.read(range(last_checked + 1, batch_id + 1))
            )
            known_ids = (
                self.base.select("comment_id")
                .union(self.feed.select("comment_id"))
                .distinct()
            )
            self.unknown.at(batch_id).write(
                pending.join(known_ids, "comment_id", "left_anti")
            )
        return self.unknown.read_last()

    def result(self) -> DataFrame:
        """Return the merged corpus with an ``action`` per comment: ``kept``, ``updated`` or ``inserted``."""
        batch_id = self.admitted.last_id()
        return self._merged(
            self.admitted.read_until(batch_id).unionByName(self._rated_after(batch_id))
        )

    def admit(self, batch_id: int) -> DataFrame:
        """Compute ``result`` incrementally, for callers that need it after every batch.

        The comments inserted by this batch are persisted, so each is fetched and converted only once.
        """
        self.admitted.bundle(batch_id - 1)
        self.admitted.at(batch_id).store(lambda: self._rated_after(batch_id - 1))
        return self._merged(self.admitted.read_until(batch_id))

    def _rated_after(self, batch_id: int) -> DataFrame:
        """Fetch and convert rated feed comments that are neither in the corpus nor inserted as of ``batch_id``.

        Their IDs are materialized to give Spark size statistics. Unless there are many, no other text is shuffled.
        """
        existing_ids = self.base.select("comment_id").union(
            self.admitted.read_until(batch_id).select("comment_id")
        )
        new_ids = (
            self.log.read_all()
            .select("comment_id")
            .distinct()
            .join(existing_ids, "comment_id", "left_anti")
        )
        return self.convert(
            self.feed.join(
                materialize(new_ids, "wanted"), "comment_id", "left_semi"
            ).distinct()
        )

    def _merged(self, inserts: DataFrame) -> DataFrame:
        comments = self.base.unionByName(
            inserts.withColumn("is_new", F.lit(True)), allowMissingColumns=True
        )
        merged = comments.join(
            latest_ratings(self.log.read_all()), "comment_id", "left"
        )
        is_rated = F.isnotnull("rating")
        labels = (
            F.when(is_rated, F.col("rating")[label])
            .otherwise(F.col(label))
            .alias(label)
            for label in LABELS
        )
        action = (
            F.when(F.col("is_new"), "inserted")
            .when(is_rated, "updated")
            .otherwise("kept")
        )
        return merged.select(
            *self.base.drop(*LABELS).columns, *labels, action.alias("action")
        )


class ModelRefresher(StreamJob):
    """Retrains the logistic models after every batch of ratings and publishes each version as one table.

    Each text is cleaned once, since ratings only change labels. Training warm-starts from the previous batch's
    models, so the number of passes over the corpus depends on how much the new ratings change.
    """

    def __init__(
        self, folder: Folder, cleaner: TextCleaner, corpus: DataFrame, feed: DataFrame
    ):
        super().__init__(
            folder, BatchLog(folder / "models", SCHEMAS["deployed_logistic"])
        )
        texts = corpus.select("comment_id", "comment_text", *LABELS)
        self.corpus = RatedCorpus(
            folder, texts, feed, lambda df: cleaner.with_counts(df).drop("comment_text")
        )
        self.fits = BatchLog(
            folder / "fits",
            "target string, n_train bigint, converged boolean, n_passes int",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.corpus.process(batch_df, batch_id)
        merged = materialize(
            self.corpus.admit(batch_id).select(*LABELS, "counts"), "merged"
        )
        previous_models = (
            LogisticModels.from_deployed(self.log.read([batch_id - 1]))
            if batch_id
            else None
        )
        fitted = LogisticModels.fit(merged, DEPLOYED_DESIGN, start=previous_models)
        stats = [
            (target, model.n_train, model.converged, model.n_passes)
            for target, model in fitted.models.items()
        ]
        self.fits.at(batch_id).write(
            create_local_df(self.folder.spark, stats, self.fits.schema)
        )
        self.log.at(batch_id).write(fitted.to_deployed(self.folder.spark))

    def result(self) -> DataFrame:
        """Return the latest models as ``deployed_logistic`` rows, plus ``n_train``, ``converged`` and ``n_passes``."""
        batch_ids = [self.log.last_id()]
        return self.log.read(batch_ids).join(self.fits.read(batch_ids), "target")
