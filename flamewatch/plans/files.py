"""Jobs that read or write raw comment files.

The data directory archives the files line by line in the ``comment_lines`` table. File-based jobs first
extract that archive to a landing directory; ``flamewatch.plans.workflow`` reads any directory of files directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flamewatch.functions.labels import LABELS, is_fully_rated
from flamewatch.operators import ingest
from flamewatch.operators.features import explode_buckets
from flamewatch.plans import workflow
from flamewatch.plans.inputs import Inputs
from flamewatch.sources import comment_files
from flamewatch.sources.landing import land_files
from flamewatch.sources.storage import Folder

_LINE_KEY = ("file_name", "line_no")


def scan_comment_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the raw files line by line, including empty and duplicate lines."""
    inputs = Inputs(spark, data_dir)
    return comment_files.scan_lines(
        _land_comment_files(inputs, inputs.output("scan_comment_lines", output))
    )


def ingest_comment_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split raw lines on commas, store the valid records and quarantine the invalid ones.

    Returns one row per input line: valid rows have text and labels, and invalid rows have ``bad_line``.
    """
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("ingest_comment_records", output)
    records = workflow.ingest_files(_land_comment_files(inputs, folder), folder)
    status = F.lit(comment_files.VALID).alias("status")
    valid_df = records.select("file_name", status, "source_id", "comment_text", *LABELS)
    return valid_df.unionByName(
        (folder / "quarantine").read(), allowMissingColumns=True
    )


def ingest_quoted_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the raw files as quoted CSV, preserving embedded commas, quotes and line breaks."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("ingest_quoted_records", output)
    return workflow.ingest_files(
        _land_comment_files(inputs, folder), folder, quoted=True
    )


def ingest_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each raw file's valid lines, rejected lines by reason, and label total mismatches."""
    inputs = Inputs(spark, data_dir)
    return ingest.audit_files(
        comment_files.read_records(
            _land_comment_files(inputs, inputs.output("ingest_audit", output))
        )
    )


def ingest_quoted_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit each raw file as quoted CSV, counting valid records, rejected records and lines lost to unclosed quotes."""
    inputs = Inputs(spark, data_dir)
    landing_folder = _land_comment_files(
        inputs, inputs.output("ingest_quoted_audit", output)
    )
    return ingest.audit_quoted_files(
        comment_files.read_records(landing_folder, quoted=True)
    )


def project_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the comment text of each valid archived line."""
    return ingest.project_comments(
        _archived_records(Inputs(spark, data_dir)), _LINE_KEY
    )


def project_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six labels of each valid archived line as integers."""
    return ingest.project_labels(_archived_records(Inputs(spark, data_dir)), _LINE_KEY)


def assign_row_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign row ids to valid records, store texts and labels separately, and rejoin them on ``row_id``."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("assign_row_ids", output)
    indexed_df = ingest.assign_row_ids(
        ingest.drop_unused_columns(_archived_records(inputs)), folder / "numbered"
    )
    texts = (folder / "texts").store(
        ingest.project_comments(indexed_df, [*_LINE_KEY, "row_id"])
    )
    labels = (folder / "labels").store(ingest.project_labels(indexed_df, ["row_id"]))
    return texts.join(labels, "row_id").select(*texts.columns, *LABELS)


def export_comment_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fully rated comments as raw files, with a report of exported and skipped counts."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("export_comment_files", output)
    lines = comment_files.format_lines(inputs.texts())
    (folder / "files").write(lines.select("raw_line"), "text")
    n_exported = F.count_if(is_fully_rated())
    report = inputs.table().agg(
        n_exported.alias("n_exported"), (F.count("*") - n_exported).alias("n_unrated")
    )
    (folder / "report").write(report)
    return lines


def files_to_label_correlations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw files and compute each label's correlation with ``toxic``."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("files_to_label_correlations", output)
    return workflow.correlations_with_toxic(
        workflow.ingest_files(
            _land_comment_files(inputs, folder), folder, columns=LABELS
        )
    )


def files_to_tfidf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a table of TF-IDF vectors from the raw files and return it exploded by record and bucket."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("files_to_tfidf", output)
    features = workflow.featurize_files(
        _land_comment_files(inputs, folder), folder, inputs.cleaner
    )
    return explode_buckets(features, ["source_id"])


def classify_comment_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate twelve classifiers on the raw files, each using the other five labels as extra features."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("classify_comment_files", output)
    return workflow.classify_files(
        _land_comment_files(inputs, folder), folder, inputs.cleaner, co_labels=True
    )


def _land_comment_files(inputs: Inputs, folder: Folder) -> Folder:
    return land_files(inputs.table("comment_lines"), folder / "files")


def _archived_records(inputs: Inputs) -> DataFrame:
    return ingest.filter_valid_records(
        comment_files.parse_lines(inputs.table("comment_lines"))
    )
