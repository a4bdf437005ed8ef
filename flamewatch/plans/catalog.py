"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from flamewatch.plans import features, files, labels, scoring, streams, text, training

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (files, labels, text, features, training, scoring, streams)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def stores_tables(job: Callable[..., DataFrame]) -> bool:
    """Return whether the job accepts an ``output`` directory."""
    return "output" in inspect.signature(job).parameters
