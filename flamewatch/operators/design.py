"""Target and feature configuration for the per-label models."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flamewatch.functions.columns import record, stack_rows
from flamewatch.functions.labels import LABELS, is_fully_rated, other_labels
from flamewatch.functions.vectors import SparseEntries, format_as_pairs, select_features
from flamewatch.operators.cleaning import NUM_FEATURES
from flamewatch.operators.statistics import class_sizes

_Index = TypeVar("_Index", int, np.ndarray)


@dataclass(frozen=True)
class Design:
    """The target labels to model and the input features of each model.

    All models share the feature vector in ``column``. With ``co_labels``, the comment's other ground-truth
    labels are appended as features, starting at index ``num_features``. This causes target leakage and
    cannot be used on unrated comments, so it is disabled by default.
    """

    targets: tuple[str, ...] = LABELS
    column: str = "features"
    num_features: int = NUM_FEATURES
    co_labels: bool = False

    @property
    def width(self) -> int:
        """The number of input features per model."""
        return self.num_features + (len(LABELS) - 1 if self.co_labels else 0)

    @property
    def pooled_width(self) -> int:
        """The number of distinct features across all models."""
        return self.num_features + (len(LABELS) if self.co_labels else 0)

    def label(self, target: str) -> Column:
        """Return the target's label, or null for rows that cannot be used to train or test its model."""
        return F.when(
            is_fully_rated(LABELS if self.co_labels else [target]), F.col(target)
        )

    def class_sizes(self, df: DataFrame) -> dict[str, tuple[int, int]]:
        """Return the negative and positive row counts for each target."""
        labels_df = df.select(
            *(self.label(target).alias(target) for target in self.targets)
        )
        return {
            row.target: (row.negatives, row.positives)
            for row in class_sizes(labels_df, self.targets).collect()
        }

    def labelled_sets(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Return ``keys``, ``target``, ``label`` and the target-specific ``features`` for each usable row and target."""
        co_label_cols = [
            f"extra_{position}" for position in range(self.width - self.num_features)
        ]

        def build_example(target: str) -> dict:
            co_label_fields = zip(
                co_label_cols, map(F.col, other_labels(target)), strict=False
            )
            return {
                "target": target,
                "label": self.label(target),
                **dict(co_label_fields),
            }

        examples_df = df.select(
            *keys,
            F.col(self.column).alias("shared"),
            stack_rows(map(build_example, self.targets)),
        )
        rated_df = examples_df.filter(F.isnotnull("label"))
        if not co_label_cols:
            return rated_df.select(
                *keys, "target", "label", F.col("shared").alias("features")
            )
        sized_df = VectorSizeHint(
            inputCol="shared", size=self.num_features, handleInvalid="optimistic"
        ).transform(rated_df)
        assembled_df = VectorAssembler(
            inputCols=["shared", *co_label_cols], outputCol="features"
        ).transform(sized_df)
        # Clear the metadata: VectorAssembler lists every feature name there, which every output file would repeat.
        return assembled_df.select(
            *keys, "target", "label", F.col("features").alias("features", metadata={})
        )

    def sets_as_pairs(
        self, examples_df: DataFrame, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Format each feature vector in the output of ``labelled_sets`` as ``index:value`` text.

        With ``co_labels``, every target's dataset contains the same comments and all their labels. Only one dataset
        is then read, and each comment's shared features are formatted once.
        """
        if not self.co_labels:
            return examples_df.select(
                *keys, "target", "label", format_as_pairs("features").alias("features")
            )

        def enumerate_co_labels(target: str) -> Iterable[tuple[int, str]]:
            return enumerate(other_labels(target), self.num_features)

        def build_example(target: str) -> dict:
            co_label_pairs = (
                F.when(F.col(label) == 1, f"{index}:1.000000")
                for index, label in enumerate_co_labels(target)
            )
            pairs = F.concat_ws(" ", F.nullif("shared", F.lit("")), *co_label_pairs)
            return {"target": target, "label": F.col(target), "features": pairs}

        first_target = self.targets[0]
        entries = SparseEntries.of("features")
        comments_df = examples_df.filter(F.col("target") == first_target).select(
            *keys,
            F.col("label").alias(first_target),
            *(
                entries.at(index).cast("int").alias(label)
                for index, label in enumerate_co_labels(first_target)
            ),
            format_as_pairs(
                select_features("features", np.arange(self.num_features))
            ).alias("shared"),
        )
        return comments_df.select(*keys, stack_rows(map(build_example, self.targets)))

    def pooled_entries(self) -> SparseEntries:
        """Return the union of all models' features, so that every target can be processed in one pass."""
        entries = SparseEntries.of(self.column)
        return (
            entries.followed_by(self.num_features, list(map(F.zeroifnull, LABELS)))
            if self.co_labels
            else entries
        )

    def pooled_vector(self) -> Column:
        """Return ``pooled_entries`` as a single column."""
        return (
            record(vars(self.pooled_entries()))
            if self.co_labels
            else F.col(self.column)
        )

    def pooled_index(self, target: str, feature_idx: _Index) -> _Index:
        """Map a model's feature index to its index in the pooled vector, skipping the target's own label."""
        return (
            feature_idx + (feature_idx >= self._own_label(target))
            if self.co_labels
            else feature_idx
        )

    def own_index(self, target: str, pooled_idx: Column) -> Column:
        """Invert ``pooled_index``, returning null for the target's own label."""
        if not self.co_labels:
            return pooled_idx
        return F.when(pooled_idx < self._own_label(target), pooled_idx).when(
            pooled_idx > self._own_label(target), pooled_idx - 1
        )

    def _own_label(self, target: str) -> int:
        return self.num_features + LABELS.index(target)


# Deployed models use raw bucket counts, without IDF weighting.
DEPLOYED_DESIGN = Design(column="counts")
