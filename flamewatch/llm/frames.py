"""Shared Spark helpers for running Arrow kernels and building row keys."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flamewatch.llm.arrays import iter_text_slices

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class _ByValue:
    """Wrapper that serializes a value and the code it needs with cloudpickle, and unpickles as that value."""

    def __init__(self, value: Any) -> None:
        self._payload = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._payload,)


def broadcast_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size. Each worker deserializes it once and caches it while its tasks need it."""
    return spark.sparkContext.broadcast(_ByValue(value))


def trigger_executor_gc(spark: SparkSession) -> None:
    """Request a full GC on the executors to free memory for Python workers.

    The JVM retains previously used heap until a full GC, and shares a memory limit with its Python workers.
    """
    parallelism = spark.sparkContext.defaultParallelism
    gc_df = spark.range(parallelism, numPartitions=parallelism).select(
        F.reflect(F.lit("java.lang.System"), F.lit("gc"))
    )
    gc_df.write.format("noop").mode("append").save()


class KernelSchema:
    """A kernel's output schema, in both Spark and Arrow form.

    Also lowers the session's Arrow batch size unless it is already configured. Spark's default suits short rows;
    with documents, each task would hold several copies of a 64 MB batch off-heap.
    """

    def __init__(self, spark: SparkSession, columns: str) -> None:
        if spark.conf.get(_BATCH_SETTING, None) is None:
            spark.conf.set(_BATCH_SETTING, "4m")
        use_large_types = (
            spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
        )
        self.fields = StructType.fromDDL(columns)
        self._schema = to_arrow_schema(self.fields, prefers_large_types=use_large_types)

    def batch(self, columns: Sequence) -> pa.RecordBatch:
        """Build a record batch from one list, NumPy array or Arrow array per field."""
        arrays = [
            (
                column.cast(arrow_type)
                if isinstance(column, pa.Array)
                else pa.array(column, arrow_type)
            )
            for column, arrow_type in zip(columns, self._schema.types, strict=True)
        ]
        return pa.record_batch(arrays, self._schema)

    def table(self, columns: Sequence) -> pa.Table:
        """Build a single-batch Arrow table, the return type of grouped kernels."""
        return pa.Table.from_batches([self.batch(columns)])


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def with_kernel_columns(
    df: DataFrame,
    column: str,
    kernel: Callable[[pa.Array], Sequence],
    output_ddl: str,
    max_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply ``kernel`` to a text column in chunks of about ``max_bytes``, adding the columns in ``output_ddl``.

    Does not shuffle, and sends only the text column to Python. Existing columns with the same names are replaced.
    """
    schema = KernelSchema(df.sparkSession, output_ddl)
    broadcast_kernel = broadcast_value(df.sparkSession, kernel)

    def apply_kernel(texts):
        batches = [
            schema.batch(broadcast_kernel.value(texts[text_slice]))
            for text_slice in iter_text_slices(texts, max_bytes)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    result = F.arrow_udf(apply_kernel, schema.fields)(sanitize_text(column))
    return df.drop(*schema.fields.names).select("*", F.inline(F.array(result)))


def row_key() -> Column:
    """Build a key that distinguishes documents even with duplicate or null ids. Keys sort by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
