"""Ingest and clean raw comment files as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flamewatch.functions import text
from flamewatch.functions.labels import LABELS, LABELS_SCHEMA
from flamewatch.operators.cleaning import TextCleaner
from flamewatch.operators.ingest import filter_valid_records, filter_rejected_records
from flamewatch.sources.comment_files import parse_lines, read_records
from flamewatch.sources.storage import Folder, cached
from flamewatch.streaming.batch_log import BatchLog
from flamewatch.streaming.job import StreamJob

_RECORD_SCHEMA = (
    f"file_name string, source_id string, clean_text string, {LABELS_SCHEMA}"
)


class FileIngest(StreamJob):
    """Ingests ``stream_lines``, appending cleaned valid records to ``records`` and rejects to ``quarantine``."""

    def __init__(self, folder: Folder, cleaner: TextCleaner):
        super().__init__(folder, BatchLog(folder / "records", _RECORD_SCHEMA))
        self.cleaner = cleaner
        self.quarantine = BatchLog(
            folder / "quarantine", "file_name string, status string, bad_line string"
        )

    def records_of(self, batch_df: DataFrame) -> DataFrame:
        """Parse a batch into records, each with its validation ``status``."""
        return parse_lines(batch_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.records_of(batch_df)) as records:
            self.quarantine.at(batch_id).write(filter_rejected_records(records))
            cleaned = self.cleaner.with_terms(filter_valid_records(records))
            clean_text = text.join_tokens("terms").alias("clean_text")
            self.log.at(batch_id).write(
                cleaned.select("file_name", "source_id", clean_text, *LABELS)
            )

    def result(self) -> DataFrame:
        return self.log.read_all()


class WholeFileIngest(FileIngest):
    """Ingests files from a stream of paths: ``stream_paths``, or ``stream_manifests`` for multipart files.

    Each batch reads complete files, so a large file is read in parallel and is never partially visible. This
    also allows ``quoted`` files with multiline records.
    """

    def __init__(
        self, folder: Folder, cleaner: TextCleaner, files: Folder, quoted: bool = False
    ):
        super().__init__(folder, cleaner)
        self.files, self.quoted = files, quoted

    def records_of(self, batch_df: DataFrame) -> DataFrame:
        return read_records(
            self.files,
            self.quoted,
            [row.path for row in batch_df.select("path").collect()],
        )
