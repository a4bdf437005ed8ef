"""Jobs that score the corpus with the deployed models and evaluate their performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flamewatch.functions.columns import nested_literal, stack_rows
from flamewatch.operators import evaluation
from flamewatch.operators.bias import audit_terms
from flamewatch.operators.calibration import CalibrationCurves, tally_margins
from flamewatch.operators.cleaning import hash_terms
from flamewatch.operators.evaluation import with_group_placeholders
from flamewatch.operators.explanations import explain_predictions
from flamewatch.operators.holdout import score_with_both
from flamewatch.operators.sampling import TEST, TRAIN, in_split, with_split
from flamewatch.operators.verdicts import explode_verdicts, summarize_pages
from flamewatch.plans.inputs import Inputs

FAMILIES = ("logistic", "tree")

# Leaf names indexed by node ID. A branch with no second split is a leaf, and takes the name of its low side.
_LEAF_NAMES = [
    None,
    None,
    "low_low",
    "high_low",
    "low_low",
    "low_high",
    "high_low",
    "high_high",
]


def score_deployed_logistic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the whole corpus with the deployed logistic models, and save the predictions."""
    inputs = Inputs(spark, data_dir)
    predictions = _logistic_predictions(inputs, "comment_id")
    table = inputs.output("score_deployed_logistic", output) / "predictions"
    return table.store(
        predictions.select("comment_id", "target", "margin", "score", "prediction")
    )


def score_deployed_trees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the whole corpus with the deployed trees, and save the predictions."""
    inputs = Inputs(spark, data_dir)
    predictions = explode_verdicts(
        inputs.deployed_trees.score(inputs.counts()), "comment_id"
    )
    leaf = nested_literal(_LEAF_NAMES, "array<string>")[F.col("leaf")].alias("leaf")
    table = inputs.output("score_deployed_trees", output) / "predictions"
    return table.store(
        predictions.select("comment_id", "target", leaf, "score", "prediction")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each deployed model."""
    return evaluation.confusion_matrix(
        _all_predictions(Inputs(spark, data_dir)), ["model", "target"]
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each deployed model's accuracy on the labeled comments."""
    return model_accuracy(spark, data_dir).select("model", "target", "accuracy")


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each deployed model's accuracy, precision and recall, along with the majority-class baseline."""
    return evaluation.accuracy(
        _all_predictions(Inputs(spark, data_dir)), ["model", "target"]
    )


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's exact ROC AUC, from both hard predictions and scores."""
    return evaluation.area_under_roc(
        _all_predictions(Inputs(spark, data_dir)), ["model", "target"], rank_by="rank"
    )


def approx_area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each deployed logistic model's ROC AUC to within 0.002, without ranking the corpus."""
    return evaluation.approx_area_under_roc(
        _logistic_by_target(Inputs(spark, data_dir)), ["target"], rank_by="margin"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each deployed logistic model across decision thresholds, and mark the one with the best F1."""
    return evaluation.threshold_sweep(
        _logistic_by_target(Inputs(spark, data_dir)), ["target"]
    )


def multilabel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each deployed model family on all six labels together."""
    inputs = Inputs(spark, data_dir)
    scored = with_group_placeholders(_score_by_family(inputs), model=FAMILIES)
    return evaluation.multilabel_metrics(
        scored, ["model"], n_targets=len(_targets(inputs))
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed logistic and tree predictions for each comment, to select a model per label."""
    inputs = Inputs(spark, data_dir)
    pairs = _score_with_both(inputs).select(F.inline(F.arrays_zip(*FAMILIES)))
    prediction_cols = (F.col(family)["prediction"].alias(family) for family in FAMILIES)
    predictions = with_group_placeholders(
        pairs.select("tree.target", "tree.label", *prediction_cols),
        target=_targets(inputs),
    )
    return evaluation.compare_models(predictions, ["target"], *FAMILIES)


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each deployed logistic model's most confident false positives and false negatives, 20 of each."""
    predictions = _logistic_predictions(
        Inputs(spark, data_dir), "comment_id", "comment_text"
    )
    errors = evaluation.worst_errors(predictions, ["target"])
    return errors.select(
        "target", "kind", "rank", "comment_id", "margin", "comment_text"
    )


def explain_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each positive prediction of a deployed logistic model, list the fewest terms whose removal would flip it."""
    inputs = Inputs(spark, data_dir)
    n_partitions = inputs.table().rdd.getNumPartitions()
    return explain_predictions(
        inputs.terms(), inputs.deployed_logistic, "comment_id", n_partitions
    )


def page_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted toxicity per talk page, and identify each page's most toxic comment."""
    inputs = Inputs(spark, data_dir)
    return summarize_pages(
        inputs.deployed_logistic.score(inputs.counts()), inputs.deployed_logistic.design
    )


def approx_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the margin cutoffs that would send the top 1%, 5% and 10% of new comments for human review."""
    inputs = Inputs(spark, data_dir)
    scored = inputs.deployed_logistic.score_text(inputs.new_comments(), inputs.cleaner)
    predictions = with_group_placeholders(
        explode_verdicts(scored), target=_targets(inputs)
    )
    return evaluation.approx_cutoffs(
        predictions, ["target"], review_pcts=(1, 5, 10), rank_by="margin"
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Calibrate the deployed logistic models' scores to probabilities, and rescore the new comments.

    The ``curves`` are fitted on the training split and saved. The ``report`` gives each target's mean
    squared error on the test split, before and after calibration.
    """
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("calibrate_scores", output)
    models = inputs.deployed_logistic
    margin_counts = (folder / "margins").store(
        lambda: tally_margins(
            explode_verdicts(with_split(models.score(inputs.counts())), "split"),
            "split",
        )
    )
    curves = CalibrationCurves.fit(
        margin_counts.filter(in_split(TRAIN)), folder / "curves"
    )
    test_counts = with_group_placeholders(
        margin_counts.filter(in_split(TEST)), target=_targets(inputs)
    )
    (folder / "report").store(lambda: curves.squared_errors(test_counts))
    feed_predictions = explode_verdicts(
        models.score_text(inputs.new_comments(), inputs.cleaner), "comment_id"
    )
    return curves.apply(feed_predictions.select("comment_id", "target", "margin"))


def term_bias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the deployed logistic models for per-term bias toward false positives or false negatives."""
    inputs = Inputs(spark, data_dir)
    return audit_terms(inputs.deployed_logistic.score(hash_terms(inputs.terms())))


def _targets(inputs: Inputs) -> tuple[str, ...]:
    return inputs.deployed_logistic.design.targets


def _logistic_predictions(inputs: Inputs, *keys: str) -> DataFrame:
    return explode_verdicts(inputs.deployed_logistic.score(inputs.counts()), *keys)


def _logistic_by_target(inputs: Inputs) -> DataFrame:
    return with_group_placeholders(
        _logistic_predictions(inputs), target=_targets(inputs)
    )


def _score_with_both(inputs: Inputs) -> DataFrame:
    """Score the corpus with both model families in one cleaning pass, adding a column named after each."""
    return score_with_both(
        inputs.deployed_logistic, inputs.deployed_trees, inputs.counts()
    )


def _score_by_family(inputs: Inputs) -> DataFrame:
    """Return ``(model, verdicts)`` per comment and model family, with the shared fields and a ``rank`` sort key."""

    def select_common_fields(family: str, rank_field: str) -> dict:
        fields = (
            F.col(f"{family}.{field}") for field in ("target", "label", "prediction")
        )
        return {
            "model": family,
            "verdicts": F.arrays_zip(
                *fields, F.col(f"{family}.{rank_field}").alias("rank")
            ),
        }

    # Rank logistic predictions by margin, because their scores saturate at 0 and 1 and would tie.
    return _score_with_both(inputs).select(
        stack_rows(
            [
                select_common_fields("logistic", "margin"),
                select_common_fields("tree", "score"),
            ]
        )
    )


def _all_predictions(inputs: Inputs) -> DataFrame:
    return with_group_placeholders(
        explode_verdicts(_score_by_family(inputs), "model"),
        model=FAMILIES,
        target=_targets(inputs),
    )
