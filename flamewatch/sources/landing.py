"""Restore raw files from an archive of their lines, ``(file_name, line_no, raw_line)``.

Each file is written to ``file_name=<name>/part=<n>/``, in line order. File sizes can be heavily
skewed, so large files are split into parts that separate tasks write and read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flamewatch.session import limit_listing_parallelism
from flamewatch.sources.comment_files import FILE_AGE_OPTIONS
from flamewatch.sources.storage import Folder

_MIN_LINES_PER_PART = 2_000
_MAX_LINES_PER_PART = 1_000_000
_MAX_MANIFESTS = 24
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def land_files(
    lines: DataFrame, folder: Folder, lines_per_part: int | None = None
) -> Folder:
    """Write the archived lines as text files.

    The part size defaults to roughly the average file length. Spark packs the largest files into the same
    task, so larger parts would reintroduce the skew on read.
    """
    if lines_per_part is None:
        n_lines, n_files = lines.agg(
            F.count("*"), F.count_distinct("file_name")
        ).first()
        avg_lines = n_lines // max(
            n_files, folder.spark.sparkContext.defaultParallelism
        )
        lines_per_part = min(max(avg_lines, _MIN_LINES_PER_PART), _MAX_LINES_PER_PART)
    parts = lines.withColumn("part", F.floor((F.col("line_no") - 1) / lines_per_part))

    # Readers strip a file's leading byte order mark (BOM), so prepend an extra one if a part starts with a BOM.
    line = F.col("raw_line")
    is_first_line = (
        F.row_number().over(Window.partitionBy("file_name", "part").orderBy("line_no"))
        == 1
    )
    bom_prefix = F.when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    sorted_lines = parts.withColumn(
        "raw_line", F.concat(bom_prefix, line)
    ).sortWithinPartitions("file_name", "part", "line_no")
    folder.write(
        sorted_lines.select("file_name", "part", "raw_line"),
        "text",
        partition_by=["file_name", "part"],
    )
    return folder


def write_manifests(landing_folder: Folder, manifest_folder: Folder) -> int:
    """Write manifests listing the landed files, keeping each file's parts together. Return the manifest count.

    Files share a few manifests: one per file would take longer to write, list and read than the files themselves.
    """
    with limit_listing_parallelism(landing_folder.spark):
        parts = (
            landing_folder.spark.read.format("binaryFile")
            .load(landing_folder.path, recursiveFileLookup=True)
            .select("path")
        )
    parts_with_file = parts.withColumn(
        "file", F.regexp_extract("path", r"/file_name=([^/]*)/part=\d+/[^/]*$", 1)
    )
    paths_by_file = (
        parts_with_file.filter("file != ''")
        .groupBy("file")
        .agg(F.collect_list("path").alias("paths"))
    )
    manifest_folder.write(
        paths_by_file.repartitionByRange(_MAX_MANIFESTS, "file").select(
            F.explode("paths").alias("path")
        )
    )
    return len(manifest_folder.read("path string").inputFiles())


def stream_manifests(manifest_folder: Folder, files_per_batch: int) -> DataFrame:
    """Stream the ``path`` of every part. All parts of a file arrive in the same micro-batch."""
    reader = manifest_folder.spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True, **FILE_AGE_OPTIONS
    )
    return reader.schema("path string").parquet(manifest_folder.path)
