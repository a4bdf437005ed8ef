"""Replay a stored table as a stream in arrival order, for backfills."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flamewatch.sources.storage import Folder

BATCHES = 3


def replay(df: DataFrame, folder: Folder, n_batches: int = BATCHES) -> DataFrame:
    """Stream all rows of ``df`` in roughly ``n_batches`` batches, in ascending ``received_at`` order.

    The time range is split into equal periods, which are written to ``folder`` sequentially and
    without a shuffle. Spark's file source then reads them in that order.
    """
    epoch_seconds = F.expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
    )
    start, end = df.agg(
        F.zeroifnull(F.min(epoch_seconds)), F.zeroifnull(F.max(epoch_seconds))
    ).first()
    period = F.floor((epoch_seconds - start) * n_batches / (end - start + 1))

    n_files = 0
    for period_id in range(n_batches):
        period_folder = folder / f"period-{period_id}"
        period_folder.write(df.filter(period == period_id))
        n_files += sum(name.startswith("part-") for name in period_folder.names())
    reader = folder.spark.readStream.option(
        "maxFilesPerTrigger", files_per_batch(n_files, n_batches)
    )
    return reader.schema(df.schema).parquet((folder / "period-*").path)


def files_per_batch(n_files: int, n_batches: int = BATCHES) -> int:
    """Return a batch size that yields ``n_batches`` batches or slightly more, given enough files."""
    size = math.ceil(n_files / n_batches)
    return max(1, size if size * (n_batches - 1) < n_files else size - 1)
