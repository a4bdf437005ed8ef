"""Classification metrics, computed as grouped aggregates over ``label``, ``prediction`` and a score.

A single job evaluates every model and target, whereas MLlib's evaluators need one job each. Rows with a null
label are ignored, and ratios with a zero denominator are null.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flamewatch.functions.columns import nested_literal, stack_rows
from flamewatch.functions.numeric import f1_score
from flamewatch.operators.sampling import TEST, TRAIN, in_split

# Maps each confusion matrix cell to its (label, prediction) pair.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}

_BANDS_PER_OCTAVE = 4096
# One task merges all of a group's quantile sketches, so their number must not grow with the data.
_MAX_SKETCHES = 10_000


def with_group_placeholders(
    predictions_df: DataFrame, **key_values: Iterable
) -> DataFrame:
    """Add an unrated placeholder row per combination of ``key_values``, so that empty groups are still reported."""
    groups = stack_rows(
        dict(zip(key_values, group, strict=True))
        for group in itertools.product(*key_values.values())
    )
    placeholders_df = predictions_df.sparkSession.range(1, numPartitions=1).select(
        groups
    )
    return predictions_df.unionByName(placeholders_df, allowMissingColumns=True)


def confusion_matrix(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each observed (label, prediction) pair."""
    return (
        predictions_df.filter(F.isnotnull("label"))
        .groupBy(*keys, "label", "prediction")
        .agg(F.count("*").alias("n"))
    )


def accuracy(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute accuracy, the majority-class baseline, precision and recall."""
    tp, fp, tn, fn = (F.count_if(_is_outcome(outcome)) for outcome in OUTCOMES)
    n = F.count("label")
    return predictions_df.groupBy(*keys).agg(
        n.alias("n"),
        F.try_divide(tp + tn, n).alias("accuracy"),
        F.try_divide(F.greatest(tp + fn, tn + fp), n).alias("majority_share"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
    )


def holdout_report(
    predictions_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute test metrics and training accuracy from predictions with a ``split`` column.

    ``gap`` is training accuracy minus test accuracy, and ``auc_hard`` is the ROC AUC of the 0/1
    predictions. ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    is_rated = F.isnotnull("label")
    is_correct = F.col("label") == F.col("prediction")
    n_train, n_test = (
        F.count_if(is_rated & in_split(split)) for split in (TRAIN, TEST)
    )
    tp, fp, tn, fn = outcome_counts = [
        F.count_if(_is_outcome(outcome) & in_split(TEST)) for outcome in OUTCOMES
    ]
    train_accuracy = F.try_divide(F.count_if(is_correct & in_split(TRAIN)), n_train)
    test_accuracy = F.try_divide(tp + tn, n_test)
    return predictions_df.groupBy(*keys).agg(
        n_train.alias("n_train"),
        n_test.alias("n_test"),
        (tp + fn).alias("test_positives"),
        *(
            count.alias(outcome)
            for count, outcome in zip(outcome_counts, OUTCOMES, strict=True)
        ),
        test_accuracy.alias("accuracy"),
        _balanced_accuracy(tp, tp + fn, tn, tn + fp).alias("auc_hard"),
        train_accuracy.alias("train_accuracy"),
        (train_accuracy - test_accuracy).alias("gap"),
        *extra_aggs,
    )


def area_under_roc(
    predictions_df: DataFrame, keys: Sequence[str], rank_by: str = "score"
) -> DataFrame:
    """Compute the exact ROC AUC of the predictions (``auc_hard``) and of ``rank_by`` (``auc_score``).

    ``auc_score`` is the probability that a positive ranks above a negative, with ties counted as half.
    To avoid sorting a whole group in one task, equal values are pre-aggregated before the shuffle, pairs
    are counted within narrow score bands, and only the per-band totals are merged in a single task.
    """
    value, label = F.col("value"), F.col("label")
    counts_df = predictions_df.groupBy(*keys, F.col(rank_by).alias("value")).agg(
        F.count_if(label == 1).alias("n_positive"),
        F.count_if(label == 0).alias("n_negative"),
        F.count_if(_is_outcome("tp")).alias("tp"),
        F.count_if(_is_outcome("tn")).alias("tn"),
    )
    banded_df = counts_df.withColumns(
        {
            "band": score_band(value),
            "wins": F.col("n_positive") * (F.col("n_negative") / 2),
        }
    )
    totals_df = _merge_ranked_tallies(
        _merge_ranked_tallies(banded_df, [*keys, "band"], "value"), keys, "band"
    )

    n_positive = F.col("n_positive")
    n_negative = F.col("n_negative")
    return totals_df.select(
        *keys,
        n_positive,
        n_negative,
        _balanced_accuracy(F.col("tp"), n_positive, F.col("tn"), n_negative).alias(
            "auc_hard"
        ),
        F.try_divide("wins", n_positive.cast("double") * n_negative).alias("auc_score"),
    )


def score_band(value: Column) -> Column:
    """Bin a double into a narrow, order-preserving logarithmic band."""
    # The smallest positive double is 2**-1074. The offset keeps all magnitudes positive, which preserves ordering.
    magnitude = F.rint((F.log2(F.abs(value)) + 1100) * _BANDS_PER_OCTAVE)
    return F.when(value == 0, 0.0).otherwise(F.signum(value) * magnitude)


def approx_area_under_roc(
    predictions_df: DataFrame,
    keys: Sequence[str],
    rank_by: str = "score",
    max_error: float = 0.002,
) -> DataFrame:
    """Estimate ``auc`` to within ``max_error`` for any input, using one quantile sketch per class.

    Each class is approximated by k evenly spaced quantiles. With a sketch rank error of 1/2k, the error
    in each class's CDF is at most 1/k, and the AUC error is at most the sum over both classes.
    """
    k = int(2 / max_error) + 1
    quantile_levels = nested_literal([(i + 0.5) / k for i in range(k)], "array<double>")
    label = F.col("label")
    class_sizes = F.struct(
        F.count_if(label == 1).alias("n_positive"),
        F.count_if(label == 0).alias("n_negative"),
    )
    class_quantiles = stack_rows(
        {
            "label": value,
            "quantiles": F.percentile_approx(
                F.when(label == value, F.col(rank_by)), quantile_levels, 2 * k
            ),
        }
        for value in (0, 1)
    )
    quantiles_df = (
        predictions_df.coalesce(_MAX_SKETCHES)
        .groupBy(*keys)
        .agg(class_sizes.alias("sizes"), class_quantiles)
        .withColumn("score", F.explode_outer("quantiles"))
        .withColumns(
            {"label": F.when(F.isnotnull("score"), label), "prediction": F.lit(None)}
        )
    )
    return area_under_roc(quantiles_df, [*keys, "sizes"]).select(
        *keys, "sizes.*", F.col("auc_score").alias("auc")
    )


def approx_cutoffs(
    predictions_df: DataFrame,
    keys: Sequence[str],
    review_pcts: Sequence[int],
    rank_by: str = "score",
) -> DataFrame:
    """For each ``review_pct``, estimate the cutoff exceeded by that percentage of rows, within a 0.02% rank error."""
    quantile_levels = [1 - pct / 100 for pct in review_pcts]
    cutoffs = F.percentile_approx(rank_by, quantile_levels, accuracy=5000).alias(
        "cutoffs"
    )
    cutoffs_df = (
        predictions_df.coalesce(_MAX_SKETCHES)
        .groupBy(*keys)
        .agg(F.count(rank_by).alias("n"), cutoffs)
    )
    return cutoffs_df.select(
        "*", F.posexplode(F.lit(list(review_pcts))).alias("position", "review_pct")
    ).select(*keys, "review_pct", "n", F.get("cutoffs", "position").alias("cutoff"))


def threshold_sweep(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and F1 at thresholds of 1%, 2%, ... 99%. ``is_best`` marks the highest F1.

    Rows are pre-aggregated by the highest threshold their score exceeds, leaving at most 101 rows per group.
    """
    score = F.col("score")
    label = F.col("label")
    pct = F.col("threshold_pct")
    nearest_pct = F.rint(score * 100)
    max_exceeded_pct = F.when(score > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    histogram_df = predictions_df.groupBy(*keys, max_exceeded_pct.alias("passed")).agg(
        F.count_if(label == 1).alias("positives"),
        F.count_if(label == 0).alias("negatives"),
    )

    def sum_counts(count_col: str, is_flagged: bool) -> Column:
        return F.sum(
            F.when((F.col("passed") >= pct) == is_flagged, F.col(count_col)).otherwise(
                0
            )
        )

    sweep_df = (
        histogram_df.withColumn(
            "threshold_pct", F.explode(F.sequence(F.lit(1), F.lit(99)))
        )
        .groupBy(*keys, "threshold_pct")
        .agg(
            sum_counts("positives", True).alias("tp"),
            sum_counts("negatives", True).alias("fp"),
            sum_counts("positives", False).alias("fn"),
            sum_counts("negatives", False).alias("tn"),
        )
        .withColumn("f1", f1_score(F.col("tp"), F.col("fp"), F.col("fn")))
    )
    return sweep_df.withColumn(
        "is_best",
        F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("f1"), pct)) == 1,
    )


def multilabel_metrics(
    scored_df: DataFrame, keys: Sequence[str], n_targets: int
) -> DataFrame:
    """Compute exact match ratio, Hamming loss and micro and macro F1 over comments with all ``verdicts`` rated.

    Comments are pre-aggregated by their label and prediction arrays, which have low cardinality.
    """
    outcomes_df = scored_df.selectExpr(
        *keys, "verdicts.label AS labels", "verdicts.prediction AS predictions"
    )
    counts_df = outcomes_df.groupBy(*outcomes_df.columns).count()
    labels = F.col("labels")
    predictions = F.col("predictions")
    weight = F.when(
        F.size(F.array_compact(labels)) == n_targets, F.col("count")
    ).otherwise(0)

    def count_comments(condition: Column) -> Column:
        return F.sum(F.when(condition, weight).otherwise(0))

    def count_per_target(outcome: str) -> list[Column]:
        label, prediction = OUTCOMES[outcome]
        return [
            count_comments((labels[i] == label) & (predictions[i] == prediction))
            for i in range(n_targets)
        ]

    tp = count_per_target("tp")
    fp = count_per_target("fp")
    fn = count_per_target("fn")
    n = F.sum(weight)
    return counts_df.groupBy(*keys).agg(
        n.alias("n"),
        F.try_divide(count_comments(labels == predictions), n).alias("exact_match"),
        F.try_divide(sum(fp + fn), n * n_targets).alias("hamming_loss"),
        F.when(n > 0, f1_score(sum(tp), sum(fp), sum(fn))).alias("micro_f1"),
        F.when(n > 0, sum(map(f1_score, tp, fp, fn)) / n_targets).alias("macro_f1"),
    )


def compare_models(
    predictions_df: DataFrame, keys: Sequence[str], first_col: str, second_col: str
) -> DataFrame:
    """Count rows by which of two prediction columns is correct. ``winner`` is the one that is correct more often."""
    first_correct = F.col(first_col) == F.col("label")
    second_correct = F.col(second_col) == F.col("label")
    n_only_first = F.count_if(first_correct & ~second_correct)
    n_only_second = F.count_if(second_correct & ~first_correct)
    winner = (
        F.when(n_only_first > n_only_second, first_col)
        .when(n_only_first < n_only_second, second_col)
        .otherwise("tie")
    )
    return predictions_df.groupBy(*keys).agg(
        F.count_if(first_correct & second_correct).alias("both_right"),
        n_only_first.alias(f"only_{first_col}"),
        n_only_second.alias(f"only_{second_col}"),
        F.count_if(~first_correct & ~second_correct).alias("both_wrong"),
        winner.alias("winner"),
    )


def worst_errors(
    predictions_df: DataFrame,
    keys: Sequence[str],
    n: int = 20,
    tie_break_col: str = "comment_id",
) -> DataFrame:
    """Return the top ``n`` false positives and false negatives by absolute ``margin``, with ``kind`` and ``rank``.

    Spark applies the limit in each task before the shuffle, so the shuffle stays small regardless of the error count.
    """
    error_kind = F.when(F.col("prediction") == 1, "false_positive").otherwise(
        "false_negative"
    )
    rank_window = Window.partitionBy(*keys, "kind").orderBy(
        F.abs("margin").desc(), tie_break_col
    )
    errors_df = predictions_df.filter(F.col("label") != F.col("prediction")).withColumn(
        "kind", error_kind
    )
    return errors_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= n
    )


def _is_outcome(outcome: str) -> Column:
    label, prediction = OUTCOMES[outcome]
    return (F.col("label") == label) & (F.col("prediction") == prediction)


def _balanced_accuracy(
    tp: Column, n_positive: Column, tn: Column, n_negative: Column
) -> Column:
    return (F.try_divide(tp, n_positive) + F.try_divide(tn, n_negative)) / 2


def _merge_ranked_tallies(
    counts_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Sum the counts per group, adding to ``wins`` each pair in which a positive ranks above a negative."""
    negatives_below = F.sum("n_negative").over(
        Window.partitionBy(*keys).orderBy(order_col)
    ) - F.col("n_negative")
    wins_df = counts_df.withColumn(
        "wins", F.col("wins") + F.col("n_positive").cast("double") * negatives_below
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("n_positive", "n_negative", "tp", "tn", "wins")
    )
    return wins_df.groupBy(*keys).agg(*sums)
