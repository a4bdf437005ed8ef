"""Model tuning: regularization, L1 fits on high-dimensional features, and tree depth sweeps."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flamewatch.functions.columns import stack_rows
from flamewatch.functions.vectors import SparseEntries, select_features
from flamewatch.operators.concurrency import map_concurrently
from flamewatch.operators.design import Design
from flamewatch.operators.evaluation import (
    area_under_roc,
    holdout_report,
    with_group_placeholders,
)
from flamewatch.operators.holdout import Models
from flamewatch.operators.logistic import LogisticModels
from flamewatch.operators.sampling import TRAIN, in_split
from flamewatch.operators.solver import (
    LogisticModel,
    LogisticProblem,
    count_tasks,
    fit_together,
    warn_unless_converged,
)
from flamewatch.operators.trees import TreeModels, tree_depth
from flamewatch.operators.verdicts import explode_verdicts
from flamewatch.sources.storage import materialize, release
from flamewatch.sources.tables import create_local_df


def cross_validate(
    df: DataFrame, design: Design, reg_params: Sequence[float], n_folds: int = 3
) -> DataFrame:
    """Return the validation ``auc`` per L2 ``strength`` and ``fold`` for a single target.

    ``df`` must have a ``fold`` column. ``is_best`` marks the strength with the highest mean AUC,
    breaking ties in favour of stronger regularization.
    """
    spark, (target,), folds = df.sparkSession, design.targets, range(n_folds)

    grid = list(itertools.product(reg_params, folds))
    feature_indices = design.pooled_index(target, np.arange(design.width))
    problems = [
        LogisticProblem(
            F.when(F.col("fold") != fold, design.label(target)), feature_indices, l2
        )
        for l2, fold in grid
    ]
    models = fit_together(df, design.pooled_entries(), design.pooled_width, problems)
    cv_models = {
        params: LogisticModels(design, {target: model})
        for params, model in zip(grid, models, strict=True)
    }

    def score_validation_fold(fold: int) -> DataFrame:
        candidates = {reg_param: cv_models[reg_param, fold] for reg_param in reg_params}
        return _score_candidates(
            df.filter(F.col("fold") == fold), "strength", candidates, "fold"
        )

    predictions = with_group_placeholders(
        reduce(DataFrame.union, map(score_validation_fold, folds)),
        strength=reg_params,
        fold=folds,
    )
    trials = sorted(
        area_under_roc(predictions, ["strength", "fold"], rank_by="margin").collect()
    )
    fold_sizes = {trial.fold: trial.n_positive + trial.n_negative for trial in trials}
    aucs: dict[float, dict[int, float]] = {}
    for trial in trials:
        if (
            trial.auc_score is not None
            and cv_models[trial.strength, trial.fold].models[target].saw_both_classes
        ):
            aucs.setdefault(trial.strength, {})[trial.fold] = trial.auc_score

    best_param = max(
        aucs,
        key=lambda reg_param: (np.mean(list(aucs[reg_param].values())), reg_param),
        default=None,
    )
    n_rated = sum(fold_sizes.values())
    report = [
        (
            reg_param,
            fold,
            n_rated - fold_sizes[fold],
            fold_sizes[fold],
            aucs.get(reg_param, {}).get(fold),
            reg_param == best_param,
        )
        for reg_param, fold in cv_models
    ]
    schema = "strength double, fold int, n_fit bigint, n_held bigint, auc double, is_best boolean"
    return create_local_df(spark, report, schema)


def sweep_depths(df: DataFrame, design: Design, depths: Sequence[int]) -> DataFrame:
    """Return a single target's ``holdout_report`` per ``max_depth``, fitting one tree and pruning it to each depth."""
    (target,) = design.targets
    full_model = TreeModels.fit(df.filter(in_split(TRAIN)), design, max(depths))
    pruned_models = {max_depth: full_model.pruned(max_depth) for max_depth in depths}
    predictions = with_group_placeholders(
        _score_candidates(df, "max_depth", pruned_models, "split"), max_depth=depths
    )
    sizes = [
        (max_depth, tree_depth(model.trees[target]), len(model.trees[target]))
        for max_depth, model in pruned_models.items()
    ]
    sizes_df = create_local_df(
        df.sparkSession, sizes, "max_depth int, depth int, num_nodes int"
    )
    return holdout_report(predictions, ["max_depth"]).join(sizes_df, "max_depth")


def fit_sparse_logistic(
    df: DataFrame, design: Design, reg_param: float, max_steps: int = 2000
) -> LogisticModels:
    """Fit L1-regularized logistic models with MLlib on non-negative, possibly high-dimensional text features.

    Residuals are below 1 in magnitude, so a feature's loss gradient is bounded by its mean. If the mean
    is less than ``reg_param`` standard deviations, the L1 penalty forces the coefficient to 0. Dropping
    those features leaves the optimum unchanged and removes almost all dimensions of a wide vector.
    """
    selected_indices = _screen_features(df, design, reg_param)
    screened_df = df.select(
        *design.targets,
        select_features(design.column, selected_indices).alias(design.column),
    )
    screened_df = materialize(screened_df, "narrow")
    class_counts = design.class_sizes(screened_df)
    n_entries = (
        screened_df.agg(
            F.sum(F.size(SparseEntries.of(design.column).values) + 1)
        ).first()[0]
        or 0
    )
    cores_per_target = math.ceil(
        df.sparkSession.sparkContext.defaultParallelism / len(class_counts)
    )

    def fit_target(target: str) -> LogisticModel:
        n_negative, n_positive = class_counts[target]
        if not (n_negative and n_positive):
            return LogisticModel.always(
                int(n_positive > 0), design.num_features, n_negative + n_positive
            )
        train_df = replace(design, targets=(target,)).labelled_sets(
            screened_df.coalesce(count_tasks(n_entries, cores_per_target))
        )
        model = LogisticRegression(
            regParam=reg_param, elasticNetParam=1.0, maxIter=max_steps
        ).fit(train_df)
        weights = np.zeros(design.num_features)
        weights[selected_indices] = model.coefficients.toArray()
        converged = model.summary.totalIterations < max_steps
        return LogisticModel(
            model.intercept, weights, n_negative + n_positive, converged
        )

    models = map_concurrently(df.sparkSession, fit_target, design.targets)
    release(screened_df)
    warn_unless_converged(list(models.values()))
    return LogisticModels(design, models)


def _score_candidates(
    df: DataFrame, param_col: str, candidates: Mapping[float, Models], *keys: str
) -> DataFrame:
    """Score all candidate models in one pass, identifying each by its hyperparameter value in ``param_col``."""
    candidate_rows = []
    for index, (param_value, models) in enumerate(candidates.items()):
        df = models.score(df, f"verdicts_{index}")
        candidate_rows.append(
            {param_col: param_value, "verdicts": F.col(f"verdicts_{index}")}
        )
    return explode_verdicts(
        df.select(*keys, stack_rows(candidate_rows)), param_col, *keys
    )


def _screen_features(df: DataFrame, design: Design, reg_param: float) -> np.ndarray:
    """Return the sorted indices of features that could have a nonzero coefficient for any target. Never empty."""
    row_counts = {
        target: sum(class_counts)
        for target, class_counts in design.class_sizes(df).items()
    }
    passes_screening = F.lit(False)
    for target, n in row_counts.items():
        value = F.when(F.isnotnull(design.label(target)), F.col("value"))
        total = F.sum(value)
        sum_squares = F.sum(value * value)
        passes_screening |= total * total >= reg_param**2 * (
            n * sum_squares - total * total
        )
    entries = df.select(*design.targets, SparseEntries.of(design.column).explode())
    selected_buckets = (
        entries.groupBy("bucket")
        .agg(passes_screening.alias("can_matter"))
        .filter("can_matter")
        .toArrow()
    )
    return np.union1d(selected_buckets["bucket"].to_numpy(), [0])
