"""Fit multiple logistic regressions on shared features simultaneously.

The features are cached once, as sparse blocks. Each distributed pass computes the loss and gradient for every
unconverged model, and each model then takes its own L-BFGS step. MLlib would cache a copy of the features
and run separate passes for each model. It also lacks warm starts, which save most of the passes
when few rows have changed.
"""

from __future__ import annotations

import math
import pickle
import warnings
from collections import deque
from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flamewatch.functions import blocks
from flamewatch.functions.columns import record
from flamewatch.functions.vectors import SparseEntries
from flamewatch.sources.storage import materialize, releasing_scratch

MAX_PASSES = 2000

_MIN_ENTRIES_PER_TASK = 100_000
_MAX_ENTRIES_PER_TASK = 10_000_000
# At this size each task has several blocks, so whole blocks can be repartitioned evenly.
_MANY_ENTRIES_PER_TASK = 1_000_000
_RESULTS_PER_MERGE = 64
_HISTORY_SIZE = 50
# A fit has converged once its objective improves by less than _TOLERANCE over _PATIENCE steps.
_PATIENCE, _TOLERANCE = 10, 1e-4
_MIN_IMPROVEMENT = 1e-13

# Optimiser coroutine: yields points to evaluate, receives their objective and gradient, and returns on convergence.
_Search = Generator[np.ndarray, tuple[float, np.ndarray], None]


class ConvergenceWarning(UserWarning):
    """A fit reached the maximum number of passes before converging."""


@dataclass(frozen=True, eq=False)
class LogisticProblem:
    """Training specification for one model: a label (null for excluded rows) and the feature indices to use.

    ``l2`` adds a penalty of ``l2 / 2 * ||w||^2`` to the mean log-loss, with ``w`` on the standardised scale.
    ``start`` is an optional model to warm-start from; it does not change the convergence criterion.
    """

    label: Column
    features: np.ndarray
    l2: float = 0.0
    start: LogisticModel | None = None


@dataclass(frozen=True, eq=False)
class LogisticModel:
    """A logistic regression model where the log-odds of label 1 are ``intercept + features @ weights``.

    A newly fitted model also records its training row count, convergence status and number of passes.
    """

    intercept: float
    weights: np.ndarray
    n_train: int | None = None
    converged: bool | None = None
    n_passes: int | None = None

    @classmethod
    def always(cls, label: int, width: int, n_train: int) -> LogisticModel:
        """Create a constant model that predicts ``label``, the limiting case of fitting on a single class."""
        return cls(math.inf if label else -math.inf, np.zeros(width), n_train, True, 0)

    @property
    def saw_both_classes(self) -> bool:
        """Whether the model was trained on both classes and therefore has finite parameters."""
        return math.isfinite(self.intercept)


@releasing_scratch()
def fit_together(
    rows: DataFrame,
    entries: SparseEntries,
    width: int,
    problems: Sequence[LogisticProblem],
    max_passes: int = MAX_PASSES,
) -> list[LogisticModel]:
    """Fit one model per problem on all its labelled rows. Features that are constant on those rows get weight 0."""
    labels = F.array(
        *(F.coalesce(problem.label, F.lit(-1)).cast("byte") for problem in problems)
    )
    examples_df = rows.select(
        record(vars(entries)).alias("vector"), labels.alias("labels")
    )
    blocks_rdd = _pack_blocks(examples_df.filter(F.array_max("labels") >= 0)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    depth = max(
        math.ceil(math.log(max(blocks_rdd.getNumPartitions(), 1), _RESULTS_PER_MERGE)),
        1,
    )

    def aggregate(kernel: Callable, shape: tuple, *kernel_args) -> np.ndarray:
        sums = blocks_rdd.treeAggregate(
            0, lambda acc, block: acc + kernel(block, *kernel_args), add, depth
        )
        return np.zeros(shape) + sums

    try:
        states = list(
            map(
                _FitState,
                problems,
                aggregate(blocks.moments, (len(problems), 2, width + 1), width),
            )
        )
        for _ in range(max_passes):
            if not (
                active := [i for i, state in enumerate(states) if not state.converged]
            ):
                break
            trial_points = np.array([states[i].trial() for i in active])
            for i, sums in zip(
                active,
                aggregate(
                    blocks.log_loss, (len(active), width + 2), active, trial_points
                ),
            ):
                states[i].advance(sums)
    finally:
        blocks_rdd.unpersist()
    return warn_unless_converged([state.model() for state in states])


def warn_unless_converged(models: list[LogisticModel]) -> list[LogisticModel]:
    """Emit a ``ConvergenceWarning`` if any model failed to converge, and return the models unchanged."""
    if n_unconverged := sum(not model.converged for model in models):
        message = f"{n_unconverged} of {len(models)} logistic regressions stopped at their limit before they converged"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)
    return models


def count_tasks(n_entries: int, cores: int) -> int:
    """Return the task count: one per core, adjusted for the minimum and maximum entries per task."""
    return max(
        min(cores, n_entries // _MIN_ENTRIES_PER_TASK),
        n_entries // _MAX_ENTRIES_PER_TASK + 1,
    )


def _pack_blocks(examples_df: DataFrame) -> RDD:
    """Pack examples into blocks, returned as an RDD to avoid query planning on every pass."""
    n_entries = examples_df.agg(F.sum(F.size("vector.values") + 1)).first()[0] or 0
    cores = examples_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = count_tasks(n_entries, cores)
    if n_entries >= n_tasks * _MANY_ENTRIES_PER_TASK:
        # Materialize before repartitioning so that a retry shuffles the same blocks regardless of row order.
        materialized_df = materialize(
            examples_df.mapInArrow(blocks.pack, "block binary"), "blocks"
        )
        # Every pass waits for its last task, so round the task count up to a multiple of the core count.
        blocks_df = materialized_df.repartition(math.ceil(n_tasks / cores) * cores)
    else:
        # Task startup dominates on small inputs, so tabulating would not speed up a pass.
        blocks_df = examples_df.repartition(n_tasks).mapInArrow(
            partial(blocks.pack, tabulate=False), "block binary"
        )
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


class _FitState:
    """Optimiser state for one model. Uses standardised features, with the intercept as the last parameter."""

    def __init__(self, problem: LogisticProblem, moments: np.ndarray) -> None:
        self._problem = problem
        self._pool_size = moments.shape[1]
        self._n, self._positives = map(int, moments[:, -1])
        self.converged = self._one_class = self._positives in (0, self._n)
        if self._one_class:
            return
        self._means, mean_squares = moments[:, problem.features] / self._n
        variances = (mean_squares - self._means**2) * self._n / (self._n - 1)
        self._scales = (
            np.where(variances > 1e-12 * mean_squares, variances, np.inf) ** -0.5
        )
        positive_rate = self._positives / self._n
        baseline = np.append(
            np.zeros(len(problem.features)),
            math.log(self._positives / (self._n - self._positives)),
        )
        if problem.start is not None and problem.start.saw_both_classes:
            entropy = -positive_rate * math.log(positive_rate) - (
                1 - positive_rate
            ) * math.log1p(-positive_rate)
            self._search = _warm_start(self._scaled(problem.start), baseline, entropy)
        else:
            self._search = _cold_start(baseline)
        self._point = self._best = next(self._search)
        self._lowest, self._n_passes = math.inf, 0

    def trial(self) -> np.ndarray:
        """Return the next parameters to evaluate: weights over the full feature pool, followed by the intercept."""
        pooled_params = np.zeros(self._pool_size)
        pooled_params[-1], pooled_params[self._problem.features] = self._unscaled(
            self._point
        )
        return pooled_params

    def advance(self, sums: np.ndarray) -> None:
        """Advance the optimiser using the summed gradient and loss at the trial point."""
        means = sums / self._n
        weights = self._point[:-1]
        l2 = self._problem.l2
        objective = means[-1] + l2 / 2 * weights @ weights
        weight_gradient = (
            means[self._problem.features] - self._means * means[-2]
        ) * self._scales + l2 * weights
        self._n_passes += 1
        if objective < self._lowest:
            self._lowest, self._best = objective, self._point
        try:
            self._point = self._search.send(
                (objective, np.append(weight_gradient, means[-2]))
            )
        except StopIteration:
            self.converged = True

    def model(self) -> LogisticModel:
        """Return the best model found so far."""
        if self._one_class:
            return LogisticModel.always(
                int(self._positives > 0), len(self._problem.features), self._n
            )
        return LogisticModel(
            *self._unscaled(self._best), self._n, self.converged, self._n_passes
        )

    def _scaled(self, model: LogisticModel) -> np.ndarray:
        weights = np.divide(
            model.weights,
            self._scales,
            out=np.zeros(len(self._scales)),
            where=self._scales > 0,
        )
        return np.append(weights, model.intercept + model.weights @ self._means)

    def _unscaled(self, point: np.ndarray) -> tuple[float, np.ndarray]:
        weights = point[:-1] * self._scales
        return float(point[-1] - weights @ self._means), weights


def _cold_start(baseline: np.ndarray) -> _Search:
    yield from _lbfgs(baseline, *(yield baseline))


def _warm_start(
    initial_point: np.ndarray, baseline: np.ndarray, baseline_objective: float
) -> _Search:
    """Resume from a previous fit, or cold-start if it is no better than the intercept-only baseline.

    This can happen after a fit on separable data: the weights are huge, so one new row can add arbitrarily large loss.
    """
    objective, gradient = yield initial_point
    yield from (
        _lbfgs(initial_point, objective, gradient)
        if objective < baseline_objective
        else _cold_start(baseline)
    )


def _lbfgs(point: np.ndarray, objective: float, gradient: np.ndarray) -> _Search:
    history = deque(maxlen=_HISTORY_SIZE)
    recent_objectives = deque([math.inf, objective], _PATIENCE + 1)
    while min(objective, recent_objectives[0] - objective) > _TOLERANCE:
        direction = _descent_direction(gradient, history)
        descent_rate = -gradient @ direction
        step_size = 1.0
        while True:
            if step_size * descent_rate < _MIN_IMPROVEMENT:
                return
            new_objective, new_gradient = yield point + step_size * direction
            if new_objective <= objective - 1e-4 * step_size * descent_rate:
                break
            step_size *= np.clip(
                step_size
                * descent_rate
                / 2
                / (new_objective - objective + step_size * descent_rate),
                0.1,
                0.5,
            )
        step = step_size * direction
        gradient_delta = new_gradient - gradient
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta, step @ gradient_delta))
        point = point + step
        objective = new_objective
        gradient = new_gradient
        recent_objectives.append(objective)


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the L-BFGS search direction using the two-loop recursion of Nocedal (1980)."""
    direction, alphas = -gradient, []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * gradient_delta
    if history:
        _, gradient_delta, curvature = history[-1]
        direction *= curvature / (gradient_delta @ gradient_delta)
    for step, gradient_delta, curvature in history:
        direction += (alphas.pop() - gradient_delta @ direction / curvature) * step
    return direction
