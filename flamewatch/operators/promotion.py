"""Promote candidate models that outperform the deployed models on held-out comments."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flamewatch.functions.columns import stack_rows
from flamewatch.operators.classifier import CommentClassifier
from flamewatch.operators.cleaning import TextCleaner
from flamewatch.operators.concurrency import map_concurrently
from flamewatch.operators.design import Design
from flamewatch.operators.evaluation import holdout_report, with_group_placeholders
from flamewatch.operators.features import IdfWeights
from flamewatch.operators.holdout import Models
from flamewatch.operators.logistic import LogisticModels
from flamewatch.operators.sampling import TEST, TRAIN, in_split
from flamewatch.operators.trees import TreeModels
from flamewatch.operators.verdicts import explode_verdicts
from flamewatch.sources.storage import Folder
from flamewatch.sources.tables import create_local_df, table_path

MAX_CONVERSION_ERROR = 1e-6

# Model family -> (model class, deployed table name, promotion metric).
_FAMILIES = {
    "logistic": (LogisticModels, "deployed_logistic", "auc_hard"),
    "tree": (TreeModels, "deployed_trees", "accuracy"),
}
_REPORT_SCHEMA = "model string, target string, n_test bigint, old_metric double, new_metric double, promoted boolean"


def promote(
    df: DataFrame,
    cleaner: TextCleaner,
    idf: IdfWeights,
    load_table: Callable[[str], DataFrame],
    folder: Folder,
) -> DataFrame:
    """Fit candidates on the training split of ``df`` and report how each compares with the deployed model.

    ``df`` must have ``split``, label, ``counts`` and ``features`` columns. ``load_table`` loads a deployed table by name.
    Candidates are saved as classifiers under ``candidates`` in ``folder``. Tables for the scoring jobs are written
    under ``published``, using the candidate where it is strictly better and the deployed model otherwise.
    A target is only eligible for promotion if its training data contains both classes.
    """
    spark = folder.spark
    train_df = df.filter(in_split(TRAIN))
    test_df = df.filter(in_split(TEST))
    has_both_classes = {
        target: all(sizes) for target, sizes in Design().class_sizes(train_df).items()
    }

    def promote_family(family: str) -> list[tuple]:
        model_cls, table_name, metric = _FAMILIES[family]
        candidate_folder = folder / "candidates" / family
        deployed_df = load_table(table_name)
        if not CommentClassifier.is_saved(candidate_folder):
            CommentClassifier(cleaner, idf, model_cls.fit(train_df)).save(
                candidate_folder
            )
        fitted = CommentClassifier.load(candidate_folder).models
        candidate_df = fitted.on_counts(idf).to_deployed(spark)
        results = _evaluate_candidates(
            test_df,
            fitted,
            model_cls.from_deployed(candidate_df),
            model_cls.from_deployed(deployed_df),
        )

        report = []
        for target, has_candidate in has_both_classes.items():
            old = results["old", target][metric]
            new = results["new", target][metric] if has_candidate else None
            report.append(
                (
                    family,
                    target,
                    results["new", target].n_test,
                    old,
                    new,
                    None not in (old, new) and new > old,
                )
            )
        is_promoted = F.col("target").isin(
            [target for _, target, *_, improved in report if improved]
        )
        published_folder = Folder(
            spark, table_path((folder / "published").path, table_name)
        )
        published_folder.write(
            candidate_df.filter(is_promoted)
            .unionByName(deployed_df.filter(~is_promoted))
            .coalesce(1)
        )
        return report

    return create_local_df(
        spark,
        sum(map_concurrently(spark, promote_family, _FAMILIES).values(), []),
        _REPORT_SCHEMA,
    )


def _evaluate_candidates(
    test_df: DataFrame, fitted: Models, converted: Models, deployed: Models
) -> dict:
    """Return ``holdout_report`` rows keyed by ``(side, target)``. Raise if ``converted`` and ``fitted`` scores differ."""
    scored_df = deployed.score(
        converted.score(fitted.score(test_df, "fitted"), "new"), "old"
    )
    error = F.array_max(
        F.zip_with("fitted.score", "new.score", lambda a, b: F.abs(a - b))
    ).alias("error")
    stacked_df = scored_df.select(
        "split",
        error,
        stack_rows({"side": side, "verdicts": F.col(side)} for side in ("old", "new")),
    )
    verdicts_df = with_group_placeholders(
        explode_verdicts(stacked_df, "split", "error", "side"),
        side=("old", "new"),
        target=converted.design.targets,
    )
    results = holdout_report(
        verdicts_df, ["side", "target"], F.zeroifnull(F.max("error")).alias("error")
    ).collect()
    if not all(row.error <= MAX_CONVERSION_ERROR for row in results):
        raise ArithmeticError(
            "the candidates score differently once they are restated on plain counts"
        )
    return {(row.side, row.target): row for row in results}
