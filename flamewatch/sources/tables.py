"""Parquet input tables and their schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flamewatch.sources.storage import Folder

SCHEMAS = {
    "talk_comments": """
        comment_id bigint, page_id bigint, comment_text string, identity_hate int, insult int,
        obscene int, source_split string, severe_toxic int, threat int, toxic int, toxicity int""",
    "comment_lines": "file_name string, line_no bigint, raw_line string",
    "comment_feed": """
        comment_id bigint, page_id bigint, comment_text string,
        posted_at timestamp_ntz, received_at timestamp_ntz""",
    "comment_ratings": """
        rating_id bigint, comment_id bigint, identity_hate int, insult int, obscene int,
        severe_toxic int, threat int, toxic int, rated_at timestamp_ntz, received_at timestamp_ntz""",
    "stop_words": "word string",
    "base_nouns": "noun string",
    "irregular_nouns": "form string, lemma string",
    "deployed_logistic": "target string, intercept double, weights array<double>",
    "deployed_trees": """
        target string, root_bucket int, root_limit double, low_bucket int, low_limit double,
        high_bucket int, high_limit double, score_low_low double, score_low_high double,
        score_high_low double, score_high_high double""",
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
}

_MIN_BYTES_PER_TASK = 512 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory, ``<name>.parquet``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_small_input(df: DataFrame, source: Folder) -> DataFrame:
    """Repartition a small input across cores, since text processing costs far more per byte than a scan.

    A small input may have few splits, a single row group, or its largest files packed into one task. An input
    with more partitions than cores is returned unchanged, so large inputs are never shuffled.
    """
    n_partitions = df.rdd.getNumPartitions()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if n_partitions > n_cores:
        return df
    n_tasks = min(n_cores, source.size() // _MIN_BYTES_PER_TASK)
    if n_tasks > 1 and (
        2 * n_partitions <= n_tasks or _largest_partition_share(df) * n_tasks >= 2
    ):
        return df.repartition(n_tasks)
    return df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model parameters, without using a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def _largest_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes) if sizes else 0.0
