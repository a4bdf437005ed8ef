"""Per-label logistic regression models, fitted together, stored as weight arrays and scored in one pass."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from flamewatch.functions.numeric import sigmoid
from flamewatch.functions.vectors import compute_margins
from flamewatch.operators.cleaning import TextCleaner
from flamewatch.operators.design import DEPLOYED_DESIGN, Design
from flamewatch.operators.features import IdfWeights
from flamewatch.operators.solver import (
    MAX_PASSES,
    LogisticModel,
    LogisticProblem,
    fit_together,
)
from flamewatch.operators.verdicts import MAX_MODELS, with_verdicts
from flamewatch.sources.tables import collect_at_most, create_local_df

INTERCEPT = -1


@dataclass(frozen=True)
class LogisticModels:
    """One logistic regression model per target of a ``Design``.

    Fitted models predict 1 when the score exceeds 0.5, and ``deployed`` models when the margin exceeds 0.
    The two differ only for margins so small that the score rounds to 0.5 in double precision.
    """

    design: Design
    models: dict[str, LogisticModel]
    deployed: bool = False

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        design: Design = Design(),
        l2: float = 0.0,
        max_passes: int = MAX_PASSES,
        start: LogisticModels | None = None,
    ) -> LogisticModels:
        """Fit each target to convergence on all rows where it is rated, without regularization by default.

        A fit that reaches ``max_passes`` first is marked as not ``converged`` and emits a ``ConvergenceWarning``.
        Pass ``start`` to warm-start from earlier models with the same features. The less the data has changed
        since they were fitted, the fewer passes are needed.
        """
        if (
            start is not None
            and replace(start.design, targets=design.targets) != design
        ):
            raise ValueError("the models to start from were made for other features")
        feature_indices = np.arange(design.width)
        initial_models = start.models if start else {}
        problems = [
            LogisticProblem(
                design.label(target),
                design.pooled_index(target, feature_indices),
                l2,
                initial_models.get(target),
            )
            for target in design.targets
        ]
        fitted_models = fit_together(
            df, design.pooled_entries(), design.pooled_width, problems, max_passes
        )
        return cls(design, dict(zip(design.targets, fitted_models, strict=True)))

    @classmethod
    def from_table(cls, df: DataFrame, design: Design = Design()) -> LogisticModels:
        """Load models from a table with the ``to_table`` schema. Its targets override those of ``design``."""
        rows = sorted(
            collect_at_most(df, MAX_MODELS, "models"), key=lambda row: row.target
        )
        weights_col = _weights_column(design)
        if weights_col not in df.columns or any(
            row[weights_col] is None for row in rows
        ):
            raise ValueError(
                f"these models have no {weights_col!r}, so they were not made for {design.column!r}"
            )
        models = {
            row.target: LogisticModel(
                row.intercept, np.array(row[weights_col], np.float64)
            )
            for row in rows
        }
        if {len(model.weights) for model in models.values()} != {design.width}:
            raise ValueError(
                f"expected one or more models with {design.width} weights each"
            )
        return cls(replace(design, targets=tuple(models)), models)

    @classmethod
    def from_deployed(
        cls, df: DataFrame, design: Design = DEPLOYED_DESIGN
    ) -> LogisticModels:
        """Load models from a ``deployed_logistic`` table."""
        return replace(cls.from_table(df, design), deployed=True)

    def to_deployed(self, spark: SparkSession) -> DataFrame:
        """Export the models as a ``deployed_logistic`` table. They must use only raw ``counts``."""
        if self.design.column != "counts" or self.design.co_labels:
            raise ValueError("only models on plain counts can be deployed")
        return self.to_table(spark)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Export the models as ``(target, intercept, weights)``, the deployment schema for models on raw ``counts``.

        Other models use a ``tfidf_weights`` column instead, so that they cannot be deployed by mistake.
        """
        rows = [
            (target, model.intercept, model.weights)
            for target, model in self.models.items()
        ]
        return create_local_df(
            spark,
            rows,
            f"target string, intercept double, {_weights_column(self.design)} array<double>",
        )

    def coefficients(self, spark: SparkSession, skip_zeros: bool = False) -> DataFrame:
        """Return ``(target, feature, weight)`` for models trained on both classes. Feature -1 is the intercept."""
        rows = []
        for target, model in self.models.items():
            if model.saw_both_classes:
                feature_indices = (
                    np.flatnonzero(model.weights).tolist()
                    if skip_zeros
                    else range(self.design.width)
                )
                rows.append((target, INTERCEPT, model.intercept))
                rows.extend(
                    (target, feature_idx, model.weights[feature_idx])
                    for feature_idx in feature_indices
                )
        return create_local_df(spark, rows, "target string, feature int, weight double")

    def on_counts(self, idf: IdfWeights) -> LogisticModels:
        """Return equivalent models for raw ``counts`` by multiplying their weights by the IDF."""
        scale_factors = np.append(
            idf.idf, np.ones(self.design.width - idf.num_features)
        )
        models = {
            target: replace(model, weights=model.weights * scale_factors)
            for target, model in self.models.items()
        }
        return LogisticModels(replace(self.design, column="counts"), models)

    def score(self, df: DataFrame, output: str = "verdicts") -> DataFrame:
        """Add an ``output`` array column with each model's verdict, including its ``margin``."""
        return self.judge(
            df.withColumn(
                output, compute_margins(self.design.pooled_vector(), *self.parameters())
            ),
            output,
        )

    def parameters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight matrix over the pooled features (one row per model) and the intercepts."""
        weights = np.zeros((len(self.models), self.design.pooled_width))
        for weight_row, (target, model) in zip(
            weights, self.models.items(), strict=True
        ):
            weight_row[
                self.design.pooled_index(target, np.arange(self.design.width))
            ] = model.weights
        return weights, np.array([model.intercept for model in self.models.values()])

    def judge(self, df: DataFrame, margins_col: str) -> DataFrame:
        """Convert a column of per-model margins into verdicts."""

        def build_verdict_fields(margin: Column) -> dict:
            prediction_override = (
                {"prediction": (margin > 0).cast("int")} if self.deployed else {}
            )
            return {"score": sigmoid(margin), "margin": margin, **prediction_override}

        return with_verdicts(df, self.design, margins_col, build_verdict_fields)

    def score_text(self, comments_df: DataFrame, cleaner: TextCleaner) -> DataFrame:
        """Clean and score ``comment_text``, adding a ``verdicts`` column. The models must use ``counts``."""
        return self.score(
            cleaner.with_counts(comments_df, num_features=self.design.num_features)
        ).drop("counts")


def _weights_column(design: Design) -> str:
    return "weights" if design.column == "counts" else "tfidf_weights"
