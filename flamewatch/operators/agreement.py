"""Inter-rater agreement on binary labels, measured by Krippendorff's alpha.

Alpha supports any number of votes per comment and does not require rater ids. It is 1 for perfect agreement,
about 0 for chance-level agreement, and negative when raters disagree more than expected by chance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flamewatch.functions.columns import stack_rows
from flamewatch.functions.labels import LABELS
from flamewatch.operators.evaluation import with_group_placeholders


def count_votes(ratings: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Return ``(comment_id, target, n_positive, n_negative)`` for each rated comment and label.

    Redelivered ratings are deduplicated. A rating counts as one vote on each label that it sets to 0 or 1.
    Both steps aggregate map-side before the shuffle, so a heavily rated comment costs one row per task.
    """
    deduped = ratings.select("rating_id", "comment_id", *labels).distinct()
    vote_counts = stack_rows(
        {
            "target": label,
            "n_positive": F.count_if(F.col(label) == 1),
            "n_negative": F.count_if(F.col(label) == 0),
        }
        for label in labels
    )
    return deduped.groupBy("comment_id").agg(vote_counts)


def krippendorff_alpha(ratings: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Return ``(target, n_comments, n_disputed, n_positive, n_negative, alpha)`` for each label.

    Only comments with at least two votes are included; those with both positive and negative votes are disputed.
    Alpha is one minus the ratio of observed disagreement (within comments) to expected disagreement (across all
    their votes). It is null unless both classes occur.
    """
    n_pos = F.col("n_positive")
    n_neg = F.col("n_negative")
    pairable = with_group_placeholders(
        count_votes(ratings, labels).filter(n_pos + n_neg >= 2), target=labels
    )
    totals = pairable.groupBy("target").agg(
        F.count(n_pos).alias("n_comments"),
        F.count_if((n_pos > 0) & (n_neg > 0)).alias("n_disputed"),
        F.zeroifnull(F.sum(n_pos)).alias("n_positive"),
        F.zeroifnull(F.sum(n_neg)).alias("n_negative"),
        F.sum(n_pos.cast("double") * n_neg / (n_pos + n_neg - 1)).alias("observed"),
    )
    alpha = 1 - F.try_divide(
        (n_pos + n_neg - 1) * F.col("observed"), n_pos.cast("double") * n_neg
    )
    return totals.withColumn("alpha", alpha).drop("observed")
