"""Helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")

_MAX_WORKERS = 12


def map_concurrently(
    spark: SparkSession, work: Callable[[_Item], _Result], items: Iterable[_Item]
) -> dict[_Item, _Result]:
    """Apply ``work`` to each item in a thread pool, keeping the cluster busy between the steps of any one fit."""
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        futures = {item: _submit(pool, spark, work, item) for item in items}
        return {item: future.result() for item, future in futures.items()}


@contextmanager
def meanwhile(spark: SparkSession, work: Callable[[], object]) -> Iterator[None]:
    """Run ``work`` in a background thread during the ``with`` block. Waits for it on exit and raises if either fails."""
    with ThreadPoolExecutor(1) as pool:
        future = _submit(pool, spark, work)
        yield
        future.result()


def _submit(
    pool: ThreadPoolExecutor, spark: SparkSession, work: Callable, *args
) -> Future:
    return pool.submit(
        copy_context().run, inheritable_thread_target(spark)(work), *args
    )
