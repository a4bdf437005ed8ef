"""Fit models on the training set, evaluate them on the test set, and save the artifacts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flamewatch.functions.numeric import log_loss
from flamewatch.functions.vectors import compute_margins_and_leaves
from flamewatch.operators.design import Design
from flamewatch.operators.evaluation import (
    OUTCOMES,
    area_under_roc,
    holdout_report,
    with_group_placeholders,
)
from flamewatch.operators.logistic import LogisticModels
from flamewatch.operators.sampling import TEST, TRAIN, in_split
from flamewatch.operators.trees import TreeModels
from flamewatch.operators.verdicts import explode_verdicts
from flamewatch.sources.storage import Folder

TEST_COLUMNS = ("n_train", "n_test", "test_positives", *OUTCOMES, "accuracy")

Models = LogisticModels | TreeModels


def predict(models: Models, rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one verdict per row and rated target, along with ``keys`` and ``split``."""
    return explode_verdicts(models.score(rows), *keys, "split").filter(
        F.isnotnull("label")
    )


def score_with_both(
    logistic: LogisticModels, trees: TreeModels, rows: DataFrame
) -> DataFrame:
    """Add ``logistic`` and ``tree`` verdict columns in one Python stage. Both model families must share a design."""
    if logistic.design != trees.design:
        raise ValueError(
            "the logistic models and the trees must have the same targets and features"
        )
    raw_outputs = compute_margins_and_leaves(
        logistic.design.pooled_vector(), logistic.parameters(), trees.parameters()
    )
    scored_df = rows.withColumn("both", raw_outputs).select(
        *rows.columns, F.inline(F.array("both")).alias("logistic", "tree")
    )
    return trees.judge(logistic.judge(scored_df, "logistic"), "tree")


def assess_logistic(
    rows: DataFrame,
    design: Design,
    folder: Folder,
    keys: Sequence[str],
    l2: float = 0.0,
) -> DataFrame:
    """Fit logistic regressions with regularization strength ``l2`` and return their ``logistic_report``.

    Writes the ``models``, their ``coefficients`` and the test set ``predictions`` to ``folder``.
    """

    def fit() -> DataFrame:
        return LogisticModels.fit(rows.filter(in_split(TRAIN)), design, l2).to_table(
            folder.spark
        )

    folder.claim(design=design, l2=l2)
    models = LogisticModels.from_table((folder / "models").store(fit), design)
    (folder / "coefficients").write(models.coefficients(folder.spark))
    return logistic_report(_predict_and_store_test(models, rows, folder, keys), design)


def assess_trees(
    rows: DataFrame,
    design: Design,
    folder: Folder,
    keys: Sequence[str],
    max_depth: int = 2,
) -> DataFrame:
    """Fit decision trees and return their ``holdout_report``, along with ``num_nodes`` and ``depth``.

    Writes the trees' ``nodes``, their ``shapes`` and the test set ``predictions`` to ``folder``.
    """

    def fit() -> DataFrame:
        return TreeModels.fit(rows.filter(in_split(TRAIN)), design, max_depth).to_table(
            folder.spark
        )

    folder.claim(design=design, depth=max_depth)
    models = TreeModels.from_table((folder / "nodes").store(fit), design)
    shapes_df = (folder / "shapes").store(models.shapes(folder.spark))
    predictions_df = with_group_placeholders(
        _predict_and_store_test(models, rows, folder, keys), target=design.targets
    )
    return holdout_report(predictions_df, ["target"]).join(shapes_df, "target")


def logistic_report(predictions_df: DataFrame, design: Design) -> DataFrame:
    """Return the ``holdout_report`` per target, along with ``train_log_loss`` and the test set ``auc_score``."""
    train_loss = F.avg(
        F.when(in_split(TRAIN), log_loss(F.col("label"), F.col("margin")))
    ).alias("train_log_loss")
    report_df = holdout_report(
        with_group_placeholders(predictions_df, target=design.targets),
        ["target"],
        train_loss,
    )
    auc_df = area_under_roc(
        predictions_df.filter(in_split(TEST)), ["target"], rank_by="margin"
    )
    return report_df.join(auc_df.select("target", "auc_score"), "target", "left")


def _predict_and_store_test(
    models: Models, rows: DataFrame, folder: Folder, keys: Sequence[str]
) -> DataFrame:
    test_predictions_df = (folder / "predictions").store(
        predict(models, rows.filter(in_split(TEST)), keys)
    )
    # A literal split value lets the optimizer prune the training branch from any plan that filters on the test split.
    return (
        predict(models, rows.filter(in_split(TRAIN)), keys)
        .withColumn("split", F.lit(TRAIN))
        .union(test_predictions_df)
    )
