"""General helpers for building columns."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from flamewatch.functions.kernels import slices

ColumnOrName = Column | str


def nested_literal(value: Any, data_type: str) -> Column:
    """A nested Python value as one literal.

    ``F.lit`` makes a JVM call per element and has no structs. Catalyst folds this into a literal
    before the job starts, so the JSON is parsed once and not per row.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)


def record(fields: Mapping[str, Any]) -> Column:
    """A struct from a mapping of field names to columns or plain values."""
    return F.named_struct(*(F.lit(part) for field in fields.items() for part in field))


def stack_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """A generator that turns each input row into one output row per mapping."""
    return F.inline(F.array(*map(record, rows)))


def prevent_inlining(column: ColumnOrName) -> Column:
    """The same value behind a generator, which keeps Catalyst from repeating its work at every use."""
    return F.explode(F.array(column))


def apply_batch_kernel(
    kernel: Callable[..., pa.Array],
    result_type: DataType,
    column: ColumnOrName,
    *settings: Any,
) -> Column:
    """Apply ``kernel(batch, *settings)`` to a column, a few MB of rows at a time. Broadcasts are unwrapped."""

    def apply(batch):
        values = [one.value if isinstance(one, Broadcast) else one for one in settings]
        results = [kernel(rows, *values) for rows in slices(batch)]
        return results[0] if len(results) == 1 else pa.concat_arrays(results)

    apply.__name__ = kernel.__name__
    return F.arrow_udf(apply, result_type)(column)
