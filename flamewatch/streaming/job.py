"""Base class for streaming jobs, covering startup, checkpoint recovery and access to results."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flamewatch.session import unless_set
from flamewatch.sources.storage import Folder, releasing_scratch
from flamewatch.streaming.batch_log import BatchLog

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes from there on restart.

    Writing a batch's entry to ``log`` marks it as complete, so that must be the last step of processing it.
    """

    def __init__(self, folder: Folder, log: BatchLog):
        self.folder, self.log = folder, log

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process and write one micro-batch. Spark retries an incomplete batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the latest complete batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running with ``every`` (e.g. ``1 minute``) as the trigger."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._take)
            .trigger(**trigger)
        )
        with unless_set(stream.sparkSession, _default_settings(stream.sparkSession)):
            return writer.start(checkpointLocation=(self.folder / "checkpoint").path)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.log.at(batch_id).is_complete():
            # Spark only commits a batch's state after all of its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with releasing_scratch():
            self.process(batch_df, batch_id)


def _default_settings(spark: SparkSession) -> dict[str, str]:
    # State grows with the number of comments, so keep it on disk rather than on the executor heap.
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    # Each shuffle partition has its own state store, and the default of 200 is too many for one machine.
    if spark.sparkContext.master.startswith("local"):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
