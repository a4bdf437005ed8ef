"""Jobs that fit logistic regressions and decision trees, apply them and evaluate them."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flamewatch.functions.labels import LABELS
from flamewatch.operators import holdout, promotion, tuning
from flamewatch.operators.classifier import save_features
from flamewatch.operators.cleaning import NUM_FEATURES
from flamewatch.operators.co_labels import measure_leakage, predict_from_other_labels
from flamewatch.operators.concurrency import meanwhile, map_concurrently
from flamewatch.operators.design import Design
from flamewatch.operators.evaluation import (
    confusion_matrix,
    holdout_report,
    with_group_placeholders,
)
from flamewatch.operators.features import fit_tfidf, with_tfidf
from flamewatch.operators.logistic import LogisticModels
from flamewatch.operators.sampling import TEST, TRAIN, in_split, with_split
from flamewatch.operators.trees import TreeModels
from flamewatch.operators.verdicts import explode_verdicts
from flamewatch.plans.deployment import score_new_comments, train_classifier
from flamewatch.plans.inputs import Inputs
from flamewatch.sources.storage import Folder, materialize

WIDE_FEATURES = 2**18
SPARSE_STRENGTH = 0.01
TUNING_STRENGTHS = (0.001, 0.01, 0.1)
TUNING_FOLDS = 3
SWEEP_DEPTHS = (1, 2, 4, 8)

_TOXIC = Design(targets=("toxic",))
_BOTH_ACCURACIES = ("train_accuracy", "accuracy AS test_accuracy")


def _without_scratch(
    job: Callable[[SparkSession, str], DataFrame],
) -> Callable[[SparkSession, str], DataFrame]:
    """Store a job's result at once, so that the features behind it need not be kept."""

    @wraps(job)
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return materialize(lambda: job(spark, data_dir), job.__name__, spark)

    return run


@_without_scratch
def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unpenalised logistic regression per label, and report its training log-loss and whether it converged."""
    train = _training_rows(Inputs(spark, data_dir))
    models = LogisticModels.fit(train)
    converged = F.col("target").isin(
        [target for target, model in models.models.items() if model.converged]
    )
    report = holdout.logistic_report(holdout.predict(models, train), models.design)
    return report.select(
        "target", "n_train", "train_log_loss", converged.alias("converged")
    )


def logistic_coefficients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and store an unpenalised logistic regression per label, and tabulate its intercept and weights."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("logistic_coefficients", output)
    stored = (folder / "models").store(
        lambda: LogisticModels.fit(_training_rows(inputs, folder)).to_table(spark)
    )
    return LogisticModels.from_table(stored).coefficients(spark)


@_without_scratch
def predict_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training and test comments with freshly fitted logistic regressions."""
    rows = _features_with_split(Inputs(spark, data_dir))
    predictions = holdout.predict(
        LogisticModels.fit(rows.filter(in_split(TRAIN))), rows, ["comment_id"]
    )
    return predictions.select(
        "comment_id", "target", "split", "label", "score", "prediction"
    )


def multilabel_logistic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate one logistic regression per label, on text features alone."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("multilabel_logistic", output)

    def assess() -> DataFrame:
        report = _train_and_evaluate(holdout.assess_logistic, inputs, folder)
        return report.select(
            "target", *holdout.TEST_COLUMNS, "auc_hard", "auc_score", "train_log_loss"
        )

    return (folder / "report").store(assess)


def fit_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and store a depth-2 decision tree per label, as a table of its splits and class counts."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("fit_tree", output)
    return (folder / "nodes").store(
        lambda: TreeModels.fit(_training_rows(inputs, folder)).to_table(spark)
    )


@_without_scratch
def tree_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-2 decision tree per label, and report its number of nodes and its depth."""
    return TreeModels.fit(_training_rows(Inputs(spark, data_dir))).shapes(spark)


@_without_scratch
def predict_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training and test comments with freshly fitted depth-2 trees."""
    rows = _features_with_split(Inputs(spark, data_dir))
    predictions = holdout.predict(
        TreeModels.fit(rows.filter(in_split(TRAIN))), rows, ["comment_id"]
    )
    return predictions.select(
        "comment_id", "target", "split", "label", "leaf", "score", "prediction"
    )


def multilabel_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate one depth-2 decision tree per label, on text features alone."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("multilabel_tree", output)

    def assess() -> DataFrame:
        report = _train_and_evaluate(holdout.assess_trees, inputs, folder)
        return report.select(
            "target", *holdout.TEST_COLUMNS, "train_accuracy", "num_nodes", "depth"
        )

    return (folder / "report").store(assess)


def promote_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train twelve text-only models, and publish each that beats the deployed one on held-out comments."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("promote_models", output)

    def contest() -> DataFrame:
        idf, rows = fit_tfidf(_counts_with_split(inputs, NUM_FEATURES))
        return promotion.promote(rows, inputs.cleaner, idf, inputs.table, folder)

    return (folder / "report").store(contest)


@_without_scratch
def overfitting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fitted model's accuracy on its training comments with that on held-out comments."""
    rows = _features_with_split(Inputs(spark, data_dir))
    families = {"logistic": LogisticModels, "tree": TreeModels}

    def predict(name: str) -> DataFrame:
        predictions = holdout.predict(
            families[name].fit(rows.filter(in_split(TRAIN))), rows
        )
        return predictions.select(
            F.lit(name).alias("model"), "target", "split", "label", "prediction"
        )

    predictions = reduce(
        DataFrame.union, map_concurrently(spark, predict, families).values()
    )
    report = holdout_report(
        with_group_placeholders(predictions, model=families, target=LABELS),
        ["model", "target"],
    )
    return report.selectExpr(
        "model", "target", "n_train", "n_test", *_BOTH_ACCURACIES, "gap"
    )


@_without_scratch
def tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what deeper trees gain over the depth-2 tree for ``toxic``."""
    report = tuning.sweep_depths(
        _features_with_split(Inputs(spark, data_dir)), _TOXIC, SWEEP_DEPTHS
    )
    return report.selectExpr(
        "max_depth", "n_train", "n_test", "depth", "num_nodes", *_BOTH_ACCURACIES
    )


def co_label_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each label from the other five alone, to show how much they give away about each other."""
    return predict_from_other_labels(
        with_split(Inputs(spark, data_dir).table()).filter(in_split(TRAIN))
    )


@_without_scratch
def co_label_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much showing a model the other five true labels inflates its test results."""
    return measure_leakage(_features_with_split(Inputs(spark, data_dir)))


def sparse_logistic_wide(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and store L1-penalised regressions on 262,144 buckets, where few words collide."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("sparse_logistic_wide", output)
    design = Design(num_features=WIDE_FEATURES)

    def fit() -> DataFrame:
        train = _training_rows(inputs, folder, WIDE_FEATURES)
        return tuning.fit_sparse_logistic(train, design, SPARSE_STRENGTH).to_table(
            spark
        )

    stored = (folder / "models").store(fit)
    return LogisticModels.from_table(stored, design).coefficients(
        spark, skip_zeros=True
    )


@_without_scratch
def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the L2 penalty of the ``toxic`` model by three-fold cross-validation on the training side."""
    rows = _training_rows(Inputs(spark, data_dir)).withColumn(
        "fold", F.col("draw") % TUNING_FOLDS
    )
    report = tuning.cross_validate(rows, _TOXIC, TUNING_STRENGTHS, TUNING_FOLDS)
    return report.withColumn("strength", F.col("strength").cast("string"))


def categorize_new_comments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the rated corpus, then say which kinds of abuse each new, unrated comment shows."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("categorize_new_comments", output)
    model_dir = (folder / "classifier").path
    train_classifier(spark, data_dir, model_dir)
    return score_new_comments(spark, data_dir, model_dir, folder.path)


def classify_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the ``toxic`` model on partly labelled ``documents``, score them all, and store its test errors."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("classify_documents", output)

    def predict() -> DataFrame:
        counted = inputs.cleaner.with_counts(inputs.texts("documents"), "text").drop(
            "text"
        )
        rows = with_tfidf(
            with_split(
                counted.join(inputs.table("labels"), "doc_id", "left"), key="doc_id"
            )
        )
        scored = LogisticModels.fit(rows.filter(in_split(TRAIN)), _TOXIC).score(rows)
        return explode_verdicts(scored, "doc_id", "split").select(
            "doc_id", "split", "label", "score", "prediction"
        )

    predictions = (folder / "predictions").store(predict)
    (folder / "confusion_matrix").write(
        confusion_matrix(predictions.filter(in_split(TEST)), [])
    )
    return predictions


def _train_and_evaluate(
    assess_family: Callable[..., DataFrame], inputs: Inputs, folder: Folder
) -> DataFrame:
    """Fit and test one family of models, and leave it in ``folder`` as a whole classifier."""
    idf, rows = fit_tfidf(_counts_with_split(inputs, NUM_FEATURES))
    with meanwhile(inputs.spark, lambda: save_features(inputs.cleaner, idf, folder)):
        return assess_family(rows, Design(), folder, ["comment_id"])


def _counts_with_split(inputs: Inputs, num_features: int) -> DataFrame:
    return with_split(
        inputs.counts(num_features).select("comment_id", *LABELS, "counts")
    )


def _features_with_split(
    inputs: Inputs, folder: Folder | None = None, num_features: int = NUM_FEATURES
) -> DataFrame:
    """The corpus's labels, split and features. IDF needs no labels, and is taken over both sides.

    The ``folder`` where a job stores its models gets the word lists and the IDF, to make a whole classifier.
    """
    idf, rows = fit_tfidf(_counts_with_split(inputs, num_features), num_features)
    if folder:
        save_features(inputs.cleaner, idf, folder)
    return rows


def _training_rows(
    inputs: Inputs, folder: Folder | None = None, num_features: int = NUM_FEATURES
) -> DataFrame:
    return _features_with_split(inputs, folder, num_features).filter(in_split(TRAIN))
