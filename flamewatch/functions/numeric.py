"""Numerically stable expressions that avoid division errors, overflow and NaN in edge cases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability. Extreme margins saturate at exactly 0 or 1."""
    return 1 / (1 + F.exp(-margin))


def log_loss(label: Column, margin: Column) -> Column:
    """Compute the log-loss (natural log) of one prediction directly from its margin to avoid overflow."""
    signed_margin = (1 - 2 * label) * margin
    return F.greatest(signed_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(signed_margin)))


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Return the harmonic mean of precision and recall, or 0 if there are no actual or predicted positives."""
    return F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0))


def pearson(
    n: Column,
    sum_x: Column,
    sum_y: Column,
    sum_xx: Column,
    sum_yy: Column,
    sum_xy: Column,
) -> Column:
    """Compute the Pearson correlation from the integer sums of x, y, x*x, y*y and x*y over ``n`` rows.

    The differences use exact decimal arithmetic, so a constant column yields null rather than rounding noise.
    """
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = (
        total.cast("decimal(19,0)")
        for total in (n, sum_x, sum_y, sum_xx, sum_yy, sum_xy)
    )
    covariance = (n * sum_xy - sum_x * sum_y).cast("double")
    variance_product = (n * sum_xx - sum_x * sum_x).cast("double") * (
        n * sum_yy - sum_y * sum_y
    ).cast("double")
    return F.try_divide(covariance, F.sqrt(variance_product))
