"""The six abuse categories and helpers for their label columns.

A label is 1 for positive and 0 for negative. Null, -1 and all other values mean unrated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label columns, in the order used by files, tables and feature vectors.
LABELS = ("identity_hate", "insult", "obscene", "severe_toxic", "threat", "toxic")
LABELS_SCHEMA = ", ".join(f"{label} int" for label in LABELS)


def is_rated(label: str) -> Column:
    """Return a predicate that is true where ``label`` is 0 or 1."""
    return is_fully_rated([label])


def is_fully_rated(labels: Sequence[str] = LABELS) -> Column:
    """Return a predicate that is true where every label is 0 or 1."""
    return F.expr(" AND ".join(f"`{label}` IN (0, 1)" for label in labels))


def rated_value(label: str) -> Column:
    """Return the label if it is 0 or 1, and null otherwise."""
    return label_total([label])


def label_total(labels: Sequence[str] = LABELS) -> Column:
    """Count a comment's positive labels, returning null if any label is unrated."""
    return F.when(
        is_fully_rated(labels), F.expr(" + ".join(f"`{label}`" for label in labels))
    )


def other_labels(target: str, labels: Sequence[str] = LABELS) -> tuple[str, ...]:
    """Return all labels except ``target``, preserving their order."""
    return tuple(label for label in labels if label != target)
