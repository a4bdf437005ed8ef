"""An idempotent streaming sink, so that retried batches do not duplicate output."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flamewatch.sources.storage import Folder

BATCHES_PER_BUNDLE = 100


@dataclass(frozen=True)
class BatchLog:
    """A table with one write-once partition per batch, ``batch=<id>``. Batch IDs are sequential from 0."""

    folder: Folder
    schema: str | StructType

    def at(self, batch_id: int) -> Folder:
        """Return the partition folder for a batch."""
        return self.folder / f"batch={batch_id}"

    def last_id(self) -> int:
        """Return the ID of the latest complete batch, or -1 if there is none."""
        ids = [
            int(name.removeprefix("batch="))
            for name in self.folder.names()
            if name.startswith("batch=")
        ]
        return next(
            (
                batch_id
                for batch_id in sorted(ids, reverse=True)
                if self.at(batch_id).is_complete()
            ),
            -1,
        )

    def read(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches. Negative IDs precede the first batch and contribute no rows."""
        return self._read(
            [self.at(batch_id) for batch_id in batch_ids if batch_id >= 0]
        )

    def read_until(self, batch_id: int) -> DataFrame:
        """Read all batches up to and including ``batch_id``, using compacted bundles where available."""
        bundles = [
            self._bundle(number)
            for number in range((batch_id + 1) // BATCHES_PER_BUNDLE)
        ]
        completed = list(itertools.takewhile(Folder.is_complete, bundles))
        return self._read(
            [
                *completed,
                *map(self.at, range(len(completed) * BATCHES_PER_BUNDLE, batch_id + 1)),
            ]
        )

    def read_all(self) -> DataFrame:
        """Read all complete batches."""
        return self.read_until(self.last_id())

    def read_last(self) -> DataFrame:
        """Read the latest complete batch."""
        return self.read([self.last_id()])

    def stream(self, files_per_batch: int = 10_000) -> DataFrame:
        """Read the log as a stream for a downstream job. A batch that is rewritten is delivered again."""
        reader = self.folder.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, ignoreMissingFiles=True
        )
        return reader.schema(self.schema).parquet((self.folder / "batch=*").path)

    def bundle(self, batch_id: int, sort_col: str = "comment_id") -> None:
        """If this batch completes a bundle, compact the bundle's batches into a few files sorted by ``sort_col``.

        Without compaction, readers would have to list and open a growing number of small files.
        """
        n_bundles, remainder = divmod(batch_id + 1, BATCHES_PER_BUNDLE)
        if n_bundles and not remainder:
            df = self.read(range(batch_id + 1 - BATCHES_PER_BUNDLE, batch_id + 1))
            self._bundle(n_bundles - 1).write(df.orderBy(sort_col))

    def accumulate(self, batch_id: int, deltas: DataFrame, keys: Sequence[str]) -> None:
        """Add ``deltas`` to the previous batch's running totals and write the result, which must have few rows."""
        combined = deltas.unionByName(self.read([batch_id - 1]))
        sums = (
            F.sum(column).alias(column)
            for column in deltas.columns
            if column not in keys
        )
        self.at(batch_id).write(combined.groupBy(*keys).agg(*sums).coalesce(1))

    def _bundle(self, number: int) -> Folder:
        return (
            Folder(self.folder.spark, f"{self.folder.path}_bundles")
            / f"bundle={number}"
        )

    def _read(self, folders: list[Folder]) -> DataFrame:
        if not folders:
            return self.folder.spark.createDataFrame([], self.schema).limit(0)
        return self.folder.spark.read.schema(self.schema).parquet(
            *(folder.path for folder in folders)
        )
