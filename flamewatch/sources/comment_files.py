"""The raw comment format: headerless, comma-separated, ten fields per record.

Readers return every record with a ``status``, so that callers can quarantine invalid records.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from flamewatch.functions import text
from flamewatch.functions.columns import prevent_inlining
from flamewatch.functions.labels import LABELS, is_fully_rated, label_total
from flamewatch.session import limit_listing_parallelism
from flamewatch.sources import quoting
from flamewatch.sources.storage import Folder

# Record fields, in file order. All are read as strings, so invalid labels are detected rather than silently lost.
RECORD_FIELDS = (
    "comment_text",
    "source_id",
    "identity_hate",
    "insult",
    "obscene",
    "source_split",
    "severe_toxic",
    "threat",
    "toxic",
    "toxicity",
)
RECORD_SCHEMA = StructType([StructField(name, StringType()) for name in RECORD_FIELDS])

VALID = "valid"
UNCLOSED_QUOTE = "unclosed_quote"
FIELD_COUNT = "field_count"
BAD_LABEL = "bad_label"

# Partition columns of the landed files; see ``flamewatch.sources.landing``.
PART_FIELDS = [StructField("file_name", StringType()), StructField("part", LongType())]

_RAW_LINE = StructField("raw_line", StringType())
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
# By default Spark would skip a file that is moved in with a modification time over a week old.
FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def scan_lines(folder: Folder, paths: Sequence[str] | None = None) -> DataFrame:
    """Read a folder's files, or only those at ``paths``, as ``(file_name, raw_line)`` rows. Large files are split."""
    return _with_file_name(_read_text(folder, paths))


def stream_lines(folder: Folder, files_per_batch: int) -> DataFrame:
    """Stream the same rows as ``scan_lines``, processing each file once as it arrives."""
    reader = folder.spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **FILE_AGE_OPTIONS
    )
    return _with_file_name(reader.schema(_line_schema(folder)).text(folder.path))


def stream_paths(folder: Folder, files_per_batch: int) -> DataFrame:
    """Stream each new file's ``path``, for readers that need a file's lines in order. No content is read."""
    reader = folder.spark.readStream.format("binaryFile").options(
        maxFilesPerTrigger=files_per_batch, **FILE_AGE_OPTIONS
    )
    return reader.schema(_FILE_SCHEMA).load(folder.path).select("path")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split ``raw_line`` on every comma into the record's fields. Quotes are treated as literal characters."""
    return _parse(lines, F.split("raw_line", ","))


def read_records(
    folder: Folder, quoted: bool = False, paths: Sequence[str] | None = None
) -> DataFrame:
    """Parse the files that ``scan_lines`` reads into records: ``file_name``, ``raw_line``, the ten fields and ``status``.

    With ``quoted``, a double-quoted field may contain commas, line breaks and escaped (doubled) quotes, and empty
    lines between records are skipped. Record size is unlimited. Lines spanned by an unclosed quote are parsed
    individually: those that are valid records on their own are kept, and the rest get the status ``unclosed_quote``.
    """
    if not quoted:
        return parse_lines(scan_lines(folder, paths))
    lines = _read_text(folder, paths, lineSep="\n")
    file, part = (
        (F.col("file_name"), F.col("part"))
        if "part" in lines.columns
        else (F.col("_metadata.file_path"), 0)
    )
    chunk = F.struct(F.lit(part).alias("part"), "_metadata.file_block_start")
    order_columns = (
        file.alias("file"),
        chunk.alias("chunk"),
        F.monotonically_increasing_id().alias("position"),
    )
    records = quoting.join_lines(_with_file_name(lines, *order_columns))
    records = records.withColumn("raw_line", F.regexp_replace("raw_line", r"\r\z", ""))
    records = records.filter("raw_line != '' OR NOT is_closed")
    line, status = F.col("raw_line"), F.col("status")
    is_complete = F.col("is_closed") | (
        (status == VALID) & ~quoting.has_unclosed_quote(line)
    )
    records = _parse(records, quoting.split_fields(line))
    return records.withColumn(
        "status", F.when(is_complete, status).otherwise(UNCLOSED_QUOTE)
    ).drop("is_closed")


def format_lines(comments: DataFrame) -> DataFrame:
    """Serialize fully labelled comments as ``(comment_id, raw_line)``, sanitized so that no quoting is needed."""

    def sanitize(value: Column) -> Column:
        return F.regexp_replace(value, r'[,"\r\n]', " ")

    fields = {
        "comment_text": sanitize(text.lowercase("comment_text")),
        "source_id": F.col("comment_id"),
        "source_split": sanitize(text.null_to_empty("source_split")),
        "toxicity": label_total(),
    }
    line = F.concat_ws(",", *(fields.get(name, name) for name in RECORD_FIELDS))
    return comments.filter(is_fully_rated()).select(
        "comment_id", line.alias("raw_line")
    )


def _parse(lines: DataFrame, fields: Column) -> DataFrame:
    fields_df = lines.withColumn("fields", prevent_inlining(fields))
    records = fields_df.withColumns(
        {
            field.name: F.get("fields", position)
            for position, field in enumerate(RECORD_SCHEMA)
        }
    )
    parse_error = F.when(F.size("fields") != len(RECORD_SCHEMA), FIELD_COUNT)
    return _validate(records, parse_error).drop("fields")


def _validate(records: DataFrame, parse_error: Column) -> DataFrame:
    """Cast labels to integers (null unless 0 or 1) and add ``status``, in which ``parse_error`` takes precedence."""
    label_columns = {
        label: F.when(F.trim(label) == "0", 0).when(F.trim(label) == "1", 1)
        for label in LABELS
    }
    string_columns = {
        name: text.null_to_empty(name) for name in RECORD_FIELDS if name not in LABELS
    }
    status = F.coalesce(
        parse_error, F.when(is_fully_rated(), VALID).otherwise(BAD_LABEL)
    )
    return records.withColumns(label_columns | string_columns).withColumn(
        "status", status
    )


def _read_text(
    folder: Folder, paths: Sequence[str] | None, **options: str
) -> DataFrame:
    reader = folder.spark.read.schema(_line_schema(folder)).options(**options)
    with limit_listing_parallelism(folder.spark):
        if paths is None:
            return reader.text(folder.path)
        # Spark treats paths as glob patterns, so a name such as "export [1].csv" has to be escaped.
        escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
        return reader.option("basePath", folder.path).text(escaped_paths)


def _line_schema(folder: Folder) -> StructType:
    is_partitioned = folder.has_any("file_name=")
    return StructType([_RAW_LINE, *PART_FIELDS] if is_partitioned else [_RAW_LINE])


def _with_file_name(lines: DataFrame, *extra_columns: Column) -> DataFrame:
    """Add each row's source file name, and replace invalid UTF-8 bytes so that downstream stages do not fail."""
    # Spark percent-encodes the file name in its metadata column, but leaves plus signs unescaped.
    decoded_name = F.url_decode(
        F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    )
    file_name = F.col("file_name") if "file_name" in lines.columns else decoded_name
    return lines.select(
        file_name.alias("file_name"),
        F.make_valid_utf8("raw_line").alias("raw_line"),
        *extra_columns,
    )
