"""Label leakage: how well each label can be predicted from the others."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from flamewatch.functions.labels import LABELS, is_fully_rated, other_labels
from flamewatch.operators import holdout
from flamewatch.operators.concurrency import map_concurrently
from flamewatch.operators.design import Design
from flamewatch.operators.logistic import LogisticModels
from flamewatch.operators.sampling import TRAIN, in_split
from flamewatch.sources.storage import materialize
from flamewatch.sources.tables import create_local_df

_NEWTON_STEPS = 200
_MAX_MARGIN_STEP = 2.0


def predict_from_other_labels(
    comments: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Return counts and a logistic regression ``score`` for each target and ``pattern`` of the other labels.

    Spark aggregates the corpus to one count per label combination, at most 64 rows. These counts are
    sufficient statistics for the likelihood, so the corpus is read once rather than once per iteration.
    """
    combinations = (
        comments.filter(is_fully_rated(labels)).groupBy(*labels).count().collect()
    )
    report = []
    for target in labels:
        n, positives = Counter(), Counter()
        for row in combinations:
            pattern = tuple(row[label] for label in other_labels(target, labels))
            n[pattern] += row["count"]
            positives[pattern] += row["count"] * row[target]
        if n:
            scores = _fit_scores(
                np.array(list(n)),
                np.array(list(n.values())),
                np.array(list(positives.values())),
            )
            for pattern, score in zip(n, scores, strict=True):
                report.append(
                    (
                        target,
                        "".join(map(str, pattern)),
                        n[pattern],
                        positives[pattern],
                        score,
                    )
                )
    schema = "target string, pattern string, n bigint, n_positive bigint, score double"
    return create_local_df(comments.sparkSession, report, schema)


def measure_leakage(rows: DataFrame, design: Design = Design()) -> DataFrame:
    """Report each target's training loss and test AUC with and without the other labels, and the AUC ``inflation``."""
    # The two fits and their reports scan the rows eight times; materialize to avoid recomputing the features.
    rated = materialize(
        rows.filter(is_fully_rated()).select(*LABELS, "split", design.column), "rated"
    )

    def fit_and_evaluate(co_labels: bool) -> DataFrame:
        models = LogisticModels.fit(
            rated.filter(in_split(TRAIN)), replace(design, co_labels=co_labels)
        )
        return holdout.logistic_report(holdout.predict(models, rated), design)

    reports = map_concurrently(rows.sparkSession, fit_and_evaluate, (False, True))
    joined = (
        reports[False].alias("text").join(reports[True].alias("co_labels"), "target")
    )
    return joined.selectExpr(
        "target",
        "text.n_train",
        "text.n_test",
        "text.train_log_loss AS loss_text",
        "co_labels.train_log_loss AS loss_co_labels",
        "text.auc_score AS auc_text",
        "co_labels.auc_score AS auc_co_labels",
        "co_labels.auc_score - text.auc_score AS inflation",
    )


def _fit_scores(
    patterns: np.ndarray, n: np.ndarray, positives: np.ndarray
) -> list[float]:
    """Fit a logistic regression to grouped outcomes with damped Newton steps and return each group's probability.

    An optimizer that tests convergence on the mean loss would leave the rarest patterns far from their optimum.
    """
    features = np.column_stack([np.ones(len(patterns)), patterns])
    margins = np.zeros(len(patterns))
    for _ in range(_NEWTON_STEPS):
        p_pos = np.exp(-np.logaddexp(0, -margins))
        p_neg = np.exp(-np.logaddexp(0, margins))
        hessian = features.T @ (features * (n * p_pos * p_neg)[:, None])
        gradient = features.T @ (positives * p_neg - (n - positives) * p_pos)
        step = features @ np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        margins += step / max(1.0, np.abs(step).max() / _MAX_MARGIN_STEP)
    return np.exp(-np.logaddexp(0, -margins)).tolist()
