"""Transform parsed records into the tables used for analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flamewatch.functions.labels import LABELS, label_total
from flamewatch.sources.comment_files import (
    BAD_LABEL,
    FIELD_COUNT,
    UNCLOSED_QUOTE,
    VALID,
)
from flamewatch.sources.storage import Folder

# The source dataset's id, train/test marker and label total. These must not be used as model features.
UNUSED_COLUMNS = ("source_id", "source_split", "toxicity")


def filter_valid_records(df: DataFrame) -> DataFrame:
    """Return the valid records, dropping the columns used only for validation."""
    return df.filter(F.col("status") == VALID).drop("status", "raw_line")


def filter_rejected_records(df: DataFrame) -> DataFrame:
    """Return ``(file_name, status, bad_line)`` for each invalid record."""
    return df.filter(F.col("status") != VALID).select(
        "file_name", "status", F.col("raw_line").alias("bad_line")
    )


def store_by_status(
    df: DataFrame, columns: Sequence[str], table: Folder, quarantine: Folder
) -> DataFrame:
    """Write ``columns`` of all records to ``table``, partitioned by ``status``, and return the valid records.

    The input is read once. Rejected records are then copied from their partitions to ``quarantine``.
    """
    raw_line = F.when(F.col("status") != VALID, F.col("raw_line")).alias("raw_line")
    stored_df = table.store(
        df.select("file_name", *columns, raw_line, "status"), partition_by=["status"]
    )
    quarantine.write(filter_rejected_records(stored_df))
    return filter_valid_records(stored_df)


def project_comments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select ``keys`` and the comment text."""
    return df.select(*keys, "comment_text")


def project_labels(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select ``keys`` and the six label columns."""
    return df.select(*keys, *LABELS)


def drop_unused_columns(df: DataFrame) -> DataFrame:
    """Drop the columns listed in ``UNUSED_COLUMNS``."""
    return df.drop(*UNUSED_COLUMNS)


def assign_row_ids(df: DataFrame, folder: Folder) -> DataFrame:
    """Add a unique ``row_id`` without a shuffle.

    Generated ids depend on the input partitioning, so the rows are written to ``folder``
    immediately. This keeps the ids consistent across all downstream DataFrames.
    """
    return folder.store(df.withColumn("row_id", F.monotonically_increasing_id()))


def audit_files(df: DataFrame) -> DataFrame:
    """Report each file's line counts by status, valid lines with a mismatched label total, and maximum line length."""
    status = F.col("status")
    has_total_mismatch = F.trim("toxicity") != label_total().cast("string")
    return df.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(status == VALID).alias("n_valid"),
        F.count_if(status == FIELD_COUNT).alias("n_field_count"),
        F.count_if(status == BAD_LABEL).alias("n_bad_label"),
        F.count_if((status == VALID) & has_total_mismatch).alias("n_wrong_total"),
        F.max(F.length("raw_line")).alias("longest_line"),
    )


def audit_quoted_files(df: DataFrame) -> DataFrame:
    """Report each file's record counts by status, lines lost to unclosed quotes, and maximum valid record length.

    ``n_quoted`` and ``n_multiline`` count valid records with quotes and line breaks, which require a quote-aware reader.
    """
    status = F.col("status")
    valid_line = F.when(F.col("status") == VALID, F.col("raw_line"))
    return df.groupBy("file_name").agg(
        F.count(valid_line).alias("n_valid"),
        F.count_if(status == FIELD_COUNT).alias("n_field_count"),
        F.count_if(status == BAD_LABEL).alias("n_bad_label"),
        F.count_if(status == UNCLOSED_QUOTE).alias("n_unclosed_lines"),
        F.count_if(valid_line.contains('"')).alias("n_quoted"),
        F.count_if(valid_line.contains("\n")).alias("n_multiline"),
        F.max(F.length(valid_line)).alias("longest_record"),
    )
