"""Streaming jobs that consume the comment feed, which has at-least-once delivery.

Text is cleaned per micro-batch, so the word lists can be any size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flamewatch.operators.cleaning import NUM_FEATURES, TextCleaner
from flamewatch.operators.features import IdfWeights
from flamewatch.operators.logistic import LogisticModels
from flamewatch.operators.verdicts import categorize, explode_verdicts
from flamewatch.sources.storage import Folder
from flamewatch.streaming.batch_log import BatchLog
from flamewatch.streaming.job import StreamJob


def deduplicate_stream(stream: DataFrame, key: str = "comment_id") -> DataFrame:
    """Emit one row per key, in the batch where it first appears. Rows sharing a key are assumed identical.

    Only keys are kept in state. There is no watermark, because duplicates can arrive arbitrarily late. Each
    Arrow batch is deduplicated before the shuffle, so that a hot key cannot overload a single task.
    """

    def is_first_in_batch(keys):
        mask = np.zeros(len(keys), bool)
        mask[np.unique(keys.to_numpy(zero_copy_only=False), return_index=True)[1]] = (
            True
        )
        return pa.array(mask)

    return stream.filter(
        F.arrow_udf(is_first_in_batch, "boolean").asNondeterministic()(key)
    ).dropDuplicates([key])


class CommentTagger(StreamJob):
    """Tags each comment with its predicted abuse categories."""

    def __init__(self, folder: Folder, cleaner: TextCleaner, models: LogisticModels):
        schema = "comment_id bigint, page_id bigint, categories string, top_target string, top_score double"
        super().__init__(folder, BatchLog(folder / "tagged", schema))
        self.cleaner, self.models = cleaner, models

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.select("comment_id", "page_id", "comment_text")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.at(batch_id).write(
            categorize(
                self.models.score_text(batch_df, self.cleaner), "comment_id", "page_id"
            )
        )

    def result(self) -> DataFrame:
        return self.log.read_all()


class HourlyFlags(StreamJob):
    """Counts comments and flags per target and posting hour. Late comments update the hour they were posted in.

    Each batch writes partial counts, which are summed on read.
    """

    def __init__(self, folder: Folder, cleaner: TextCleaner, models: LogisticModels):
        schema = (
            "day date, hour int, target string, n_comments bigint, n_flagged bigint"
        )
        super().__init__(folder, BatchLog(folder / "hourly_counts", schema))
        self.cleaner, self.models = cleaner, models

    def prepare(self, stream: DataFrame) -> DataFrame:
        event_time = F.coalesce("posted_at", "received_at").alias("time")
        return deduplicate_stream(
            stream.select("comment_id", event_time, "comment_text")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = explode_verdicts(
            self.models.score_text(batch_df, self.cleaner), "time"
        ).selectExpr(
            "to_date(time) AS day",
            "hour(time) AS hour",
            "target",
            "1 AS n_comments",
            "prediction AS n_flagged",
        )
        self.log.at(batch_id).write(self._summed(deltas))
        self.log.bundle(batch_id, "day")

    def result(self) -> DataFrame:
        return self._summed(self.log.read_all()).withColumn(
            "flag_share", F.col("n_flagged") / F.col("n_comments")
        )

    @staticmethod
    def _summed(counts: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_comments", "n_flagged"))
        return counts.groupBy("day", "hour", "target").agg(*sums)


class IdfUpdater(StreamJob):
    """Initializes IDF weights from ``corpus`` and updates them with each previously unseen comment.

    The first batch seeds the deduplication state with the corpus IDs, so later batches never read the corpus.
    """

    def __init__(
        self,
        folder: Folder,
        cleaner: TextCleaner,
        corpus: DataFrame,
        num_features: int = NUM_FEATURES,
    ):
        super().__init__(
            folder,
            BatchLog(
                folder / "idf",
                "bucket int, n_comments bigint, doc_freq bigint, idf double",
            ),
        )
        self.cleaner = cleaner
        self.num_features = num_features
        self.corpus = corpus.select("comment_id", "comment_text")
        self.corpus_ids = folder / "corpus_ids"

    def prepare(self, stream: DataFrame) -> DataFrame:
        self.corpus_ids.write(self.corpus.select("comment_id"))
        seed_stream = self.folder.spark.readStream.schema(self.corpus.schema).parquet(
            self.corpus_ids.path
        )
        return deduplicate_stream(stream.select(self.corpus.columns).union(seed_stream))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            idf = self._count(self.corpus)
            batch_df = batch_df.join(self.corpus_ids.read(), "comment_id", "left_anti")
        else:
            idf = IdfWeights.load(self.log.at(batch_id - 1))
        self.log.at(batch_id).write(
            (idf + self._count(batch_df)).to_table(self.folder.spark)
        )

    def result(self) -> DataFrame:
        return self.log.read_last()

    def _count(self, comments: DataFrame) -> IdfWeights:
        return IdfWeights.fit(
            self.cleaner.with_counts(comments, num_features=self.num_features),
            self.num_features,
        )
