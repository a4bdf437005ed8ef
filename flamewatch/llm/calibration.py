"""Platt scaling, which converts a classifier's raw scores into the probability of label 1."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_RIDGE = 1e-3
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Calibration:
    """A logistic model over one or more raw scores."""

    intercept: float
    slopes: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return _sigmoid(self.intercept + (scores * self.slopes).sum(axis=1))

    def of_columns(self, *scores: Column) -> Column:
        """Return the calibrated probability as a Spark expression."""
        terms = (
            score * slope
            for score, slope in zip(scores, self.slopes.tolist(), strict=True)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(float(self.intercept)))))


def fit_calibration(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None
) -> Calibration:
    """Fit a calibration to rows of raw scores using Newton's method.

    Labels are smoothed as in Platt (1999), so an optimum exists even for separable classes.
    If only one class occurs, the model always predicts the smoothed rate of label 1. For empty input it predicts 0.
    """
    weights = np.ones(len(labels)) if weights is None else weights.astype(float)
    pos_weight = weights[labels == 1].sum()
    neg_weight = weights[labels == 0].sum()
    prior = np.log((pos_weight + 1) / (neg_weight + 1)) if len(labels) else -np.inf
    if not (pos_weight and neg_weight):
        return Calibration(prior, np.zeros(scores.shape[1]))

    targets = np.where(
        labels == 1, (pos_weight + 1) / (pos_weight + 2), 1 / (neg_weight + 2)
    )
    mean = np.average(scores, axis=0, weights=weights)
    std = np.sqrt(np.average((scores - mean) ** 2, axis=0, weights=weights)) + 1e-6
    design = np.column_stack([np.ones(len(labels)), (scores - mean) / std])
    coefs = fit_log_odds(design, targets, weights, _RIDGE, np.zeros(design.shape[1]))
    slopes = coefs[1:] / std
    return Calibration(float(coefs[0] - slopes @ mean), slopes)


def fit_log_odds(
    design: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    ridge: float,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit coefficients minimizing weighted log-loss plus ``ridge / 2`` times their squared distance from ``prior``."""

    def loss(candidate: np.ndarray) -> float:
        margins = design @ candidate
        return (
            weights @ (np.logaddexp(0, margins) - targets * margins)
            + ridge * ((candidate - prior) ** 2).sum() / 2
        )

    coefs, improvement = prior, np.inf
    while improvement > _TOLERANCE:
        probs = _sigmoid(design @ coefs)
        current_loss = loss(coefs)
        hessian = (
            design.T * (weights * probs * (1 - probs))
        ) @ design + ridge * np.eye(len(coefs))
        step = np.linalg.solve(
            hessian, design.T @ (weights * (probs - targets)) + ridge * (coefs - prior)
        )
        while (improvement := current_loss - loss(coefs - step)) < 0:
            step /= 2
        coefs = coefs - step
    return coefs


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
