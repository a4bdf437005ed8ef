"""Isotonic regression on batches of aggregated counts, using the pool adjacent violators algorithm (PAVA).

A pool is a margin range from ``low`` to ``high`` with ``n`` comments, of which ``n_positive`` are positive. Adjacent
pools whose positive rates do not increase share one value in the optimal fit, regardless of the other pools. Any
contiguous range can therefore be pooled independently, and the partial results pooled again.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POOL_SCHEMA = "target string, low double, high double, n long, n_positive long"


def pool_violators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge adjacent pools until each target's positive rates are strictly increasing.

    Input must match ``POOL_SCHEMA`` and be sorted by target and ascending margin. Rates are compared with exact
    integer arithmetic. They are distinct fractions, so fewer than ``n ** (2 / 3) + 2`` pools are held per target.
    """
    stack, schema = [], None
    for batch in batches:
        schema = batch.schema
        columns = (
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        )
        for target, low, high, n, n_positive in zip(*columns):
            while (
                stack
                and stack[-1][0] == target
                and stack[-1][4] * n >= n_positive * stack[-1][3]
            ):
                _, low, _, prev_n, prev_n_positive = stack.pop()
                n = n + prev_n
                n_positive = n_positive + prev_n_positive
            stack.append((target, low, high, n, n_positive))
    if stack:
        yield pa.record_batch(list(map(list, zip(*stack))), schema)


def find_pages(
    targets: pa.Array, margins: pa.Array, boundaries: dict[str, np.ndarray]
) -> pa.Array:
    """Return each margin's page number: the count of its target's sorted ``boundaries`` at or below it."""
    encoded_targets = targets.dictionary_encode()
    margins = margins.to_numpy(zero_copy_only=False)
    codes = encoded_targets.indices.fill_null(-1).to_numpy()
    pages = np.zeros(len(margins), np.int64)
    for code, target in enumerate(encoded_targets.dictionary.to_pylist()):
        pages[codes == code] = np.searchsorted(
            boundaries.get(target, []), margins[codes == code], "right"
        )
    return pa.array(pages)
