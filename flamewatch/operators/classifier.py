"""A trained text classifier: the end-to-end pipeline from raw text to predictions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flamewatch.functions.labels import LABELS
from flamewatch.operators.cleaning import NUM_FEATURES, TextCleaner
from flamewatch.operators.concurrency import map_concurrently
from flamewatch.operators.design import Design
from flamewatch.operators.features import IdfWeights, fit_tfidf
from flamewatch.operators.logistic import LogisticModels
from flamewatch.operators.trees import TreeModels
from flamewatch.sources.storage import Folder, releasing_scratch

_TABLE_BY_FAMILY = {LogisticModels: "models", TreeModels: "nodes"}


@dataclass(frozen=True)
class CommentClassifier:
    """One logistic regression or tree per label, bundled with the word lists and IDF weights used in training."""

    cleaner: TextCleaner
    idf: IdfWeights
    models: LogisticModels | TreeModels

    @classmethod
    def fit(
        cls,
        comments: DataFrame,
        cleaner: TextCleaner,
        targets: Sequence[str] = LABELS,
        num_features: int = NUM_FEATURES,
        l2: float = 0.0,
    ) -> CommentClassifier:
        """Train logistic regressions on the text of all rated ``comments``, with regularization strength ``l2``."""
        design = Design(tuple(targets), num_features=num_features)
        vectorized = cleaner.with_counts(comments, num_features=design.num_features)
        with releasing_scratch():
            idf, features = fit_tfidf(
                vectorized.select(*design.targets, "counts"), design.num_features
            )
            return cls(cleaner, idf, LogisticModels.fit(features, design, l2))

    @classmethod
    def load(cls, folder: Folder, co_labels: bool = False) -> CommentClassifier:
        """Load a classifier written by ``save`` or a training job. ``co_labels`` must match the training setting."""
        idf = IdfWeights.load(folder / "idf")
        family = (
            TreeModels
            if (folder / _TABLE_BY_FAMILY[TreeModels]).exists()
            else LogisticModels
        )
        design = Design(num_features=idf.num_features, co_labels=co_labels)
        return cls(
            TextCleaner.load(folder),
            idf,
            family.from_table((folder / _TABLE_BY_FAMILY[family]).read(), design),
        )

    @staticmethod
    def is_saved(folder: Folder) -> bool:
        """Return whether ``folder`` contains a complete classifier."""
        return any(
            (folder / table).is_complete() for table in _TABLE_BY_FAMILY.values()
        )

    def save(self, folder: Folder) -> None:
        """Write all components as Parquet tables, the models last. Never overwrites a saved classifier."""
        if self.is_saved(folder):
            raise FileExistsError(f"{folder.path} already holds a classifier")
        save_features(self.cleaner, self.idf, folder)
        (folder / _TABLE_BY_FAMILY[type(self.models)]).write(
            self.models.to_table(folder.spark)
        )

    def score(self, comments: DataFrame) -> DataFrame:
        """Add ``verdicts`` to a batch or streaming DataFrame of comments, without a shuffle."""
        vectorized = self.cleaner.with_counts(
            comments, num_features=self.idf.num_features
        )
        return self.models.on_counts(self.idf).score(vectorized).drop("counts")


def save_features(cleaner: TextCleaner, idf: IdfWeights, folder: Folder) -> None:
    """Save the word lists and IDF weights. Writing models to ``folder`` afterwards completes the classifier."""
    folder.claim(idf=idf.idf.tobytes())
    writes = [
        lambda: cleaner.save(folder),
        lambda: (folder / "idf").write(idf.to_table(folder.spark)),
    ]
    map_concurrently(folder.spark, lambda write: write(), writes)
