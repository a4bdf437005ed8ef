"""Column expressions for ML vectors. Cost scales with the number of stored entries, not the vector size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

from flamewatch.functions import kernels
from flamewatch.functions.columns import ColumnOrName, apply_batch_kernel


@dataclass(frozen=True)
class SparseEntries:
    """A vector represented as parallel arrays of ascending indices and their values."""

    indices: Column
    values: Column

    @classmethod
    def of(cls, vector: ColumnOrName) -> SparseEntries:
        """Extract the stored entries of a sparse or dense vector column."""
        unwrapped = F.unwrap_udt(vector)
        values = unwrapped["values"]
        return cls(
            F.coalesce(unwrapped["indices"], F.sequence(F.lit(0), F.size(values) - 1)),
            values,
        )

    def at(self, index: int) -> Column:
        """Return the value at ``index``, or 0 if none is stored."""
        return F.zeroifnull(
            F.get(self.values, F.array_position(self.indices, index).cast("int") - 1)
        )

    def followed_by(
        self, first_index: int, values: Sequence[ColumnOrName]
    ) -> SparseEntries:
        """Return these entries with ``values`` appended at consecutive indices starting from ``first_index``."""
        indices = F.sequence(F.lit(first_index), F.lit(first_index + len(values) - 1))
        return SparseEntries(
            F.concat(self.indices, indices), F.concat(self.values, F.array(*values))
        )

    def explode(self, index_col: str = "bucket", value_col: str = "value") -> Column:
        """Return a generator expression that emits one row per stored entry, including explicit zeros."""
        return F.inline(F.arrays_zip(self.indices, self.values)).alias(
            index_col, value_col
        )


def select_features(vector: ColumnOrName, feature_indices: np.ndarray) -> Column:
    """Slice the vector to the sorted ``feature_indices``. ``VectorSlicer`` would iterate over all of them per row."""
    return apply_batch_kernel(
        kernels.select_features, VectorUDT(), vector, feature_indices
    )


def compute_margins(
    vector: ColumnOrName, weights: np.ndarray, intercepts: np.ndarray
) -> Column:
    """Return an array with one margin per linear model. Each model is a row of ``weights`` and its intercept."""
    return apply_batch_kernel(
        kernels.margins, ArrayType(DoubleType()), vector, weights, intercepts
    )


def find_leaves(vector: ColumnOrName, nodes: np.ndarray, roots: list[int]) -> Column:
    """Return an array of the vector's leaf in each tree. With codegen, even a few trees exceed the JIT size limit."""
    return apply_batch_kernel(
        kernels.find_leaves, ArrayType(IntegerType()), vector, nodes, roots
    )


def compute_margins_and_leaves(
    vector: ColumnOrName, linear_params: tuple, tree_params: tuple
) -> Column:
    """Return a ``(margins, leaves)`` struct. A vector built in Python only for this call is never sent to the JVM."""
    schema = (
        StructType()
        .add("margins", ArrayType(DoubleType()))
        .add("leaves", ArrayType(IntegerType()))
    )
    return apply_batch_kernel(
        kernels.margins_and_leaves, schema, vector, linear_params, tree_params
    )


def format_as_csv(vector: ColumnOrName, width: int) -> Column:
    """Format all ``width`` values as CSV, writing zeros as ``0`` and other values with exactly six decimals."""
    return apply_batch_kernel(kernels.as_csv, StringType(), vector, width)


def format_as_pairs(vector: ColumnOrName) -> Column:
    """Format the non-zero entries as space-separated ``index:value`` pairs with exactly six decimals."""
    return apply_batch_kernel(kernels.as_pairs, StringType(), vector)
