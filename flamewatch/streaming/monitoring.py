"""Maintain a live confusion matrix from the streams of comments and their subsequent ratings.

The pipeline has two jobs. ``EventLog`` reads both streams, scores comments per micro-batch to support word lists
of any size, and logs one event per comment per batch. ``ConfusionMonitor`` reads that log and matches the events
in keyed state. The state is a built-in streaming aggregation, so it never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flamewatch.functions.columns import stack_rows
from flamewatch.functions.labels import rated_value
from flamewatch.operators.cleaning import TextCleaner
from flamewatch.operators.logistic import LogisticModels
from flamewatch.sources.storage import Folder
from flamewatch.streaming.batch_log import BatchLog
from flamewatch.streaming.job import StreamJob

# Predictions and labels are encoded as one character per target. Either predictions or rating may be null.
EVENT_SCHEMA = """
    comment_id bigint, predictions string, rating struct<rated_at: timestamp_ntz, rating_id: bigint, labels: string>"""

_UNRATED = "-"


class EventLog(StreamJob):
    """Logs one event per comment per batch, containing its predictions, its latest rating, or both.

    Duplicate deliveries and multiple ratings of a comment are partially aggregated before the shuffle.
    """

    def __init__(self, folder: Folder, cleaner: TextCleaner, models: LogisticModels):
        super().__init__(folder, BatchLog(folder / "events", EVENT_SCHEMA))
        self.cleaner, self.models = cleaner, models

    def arrivals(self, feed: DataFrame, ratings: DataFrame) -> DataFrame:
        """Union both streams into this job's input. Ratings become structs that sort by ``rated_at``, nulls first."""
        labels = (
            F.coalesce(rated_value(name).cast("string"), F.lit(_UNRATED))
            for name in self.models.design.targets
        )
        rating = F.struct(
            "rated_at", "rating_id", F.concat(*labels).alias("labels")
        ).alias("rating")
        comments = feed.select("comment_id", "comment_text")
        return comments.unionByName(
            ratings.select("comment_id", rating), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        encoded = F.when(
            F.isnull("rating"),
            F.array_join(F.col("verdicts.prediction").cast("array<string>"), ""),
        )
        by_comment = (
            self.models.score_text(batch_df, self.cleaner)
            .withColumn("digits", encoded)
            .groupBy("comment_id")
        )
        events = by_comment.agg(
            F.max("digits").alias("predictions"), F.max("rating").alias("rating")
        )
        self.log.at(batch_id).write(events)

    def result(self) -> DataFrame:
        return self.log.read_all()


class ConfusionMonitor(StreamJob):
    """Counts comments by prediction and latest rating, reading from an ``EventLog`` stream.

    A stream-stream join cannot retract a superseded rating, and an aggregation only emits its updated value.
    Each comment's state is therefore the set of its events, tagged with their batch timestamps. A batch retracts
    each of its comments from the cells given by earlier events, then adds it to the cells given by all events.

    A batch only updates state for the comments it contains. A comment's state has one entry per log batch
    that it appears in, regardless of how many ratings it has.
    """

    def __init__(self, folder: Folder, targets: tuple[str, ...]):
        super().__init__(
            folder,
            BatchLog(
                folder / "confusion",
                "target string, label int, prediction int, n bigint",
            ),
        )
        self.targets = targets

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Spark fixes this timestamp per batch and checkpoints it, so a retried batch gets the same value.
        timestamped = stream.withColumn("stamp", F.current_timestamp())
        events = F.collect_set(F.struct("stamp", "predictions", "rating")).alias(
            "events"
        )
        updated = (
            timestamped.groupBy("comment_id")
            .agg(events)
            .withColumn("now", F.current_timestamp())
        )
        updated = updated.withColumn(
            "earlier", F.filter("events", lambda event: event["stamp"] != F.col("now"))
        )

        def build_delta(events_col: str, sign: int) -> dict:
            labels = F.array_max(f"{events_col}.rating")["labels"]
            return {
                "predictions": F.array_max(f"{events_col}.predictions"),
                "labels": labels,
                "n": sign,
            }

        return updated.select(
            stack_rows([build_delta("earlier", -1), build_delta("events", 1)])
        ).dropna()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def get_digit(column: str, position: int) -> Column:
            return F.substring(column, position, 1).try_cast("int")

        cells = stack_rows(
            {
                "target": target,
                "label": get_digit("labels", position),
                "prediction": get_digit("predictions", position),
            }
            for position, target in enumerate(self.targets, 1)
        )
        self.log.accumulate(
            batch_id,
            batch_df.select(cells, "n").dropna(),
            ["target", "label", "prediction"],
        )

    def result(self) -> DataFrame:
        return self.log.read_last().filter(F.col("n") > 0)
