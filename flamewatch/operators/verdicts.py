"""The prediction schema shared by all models.

Scoring adds an array to each comment with one verdict (a prediction struct) per target. Comment-level
queries, such as whether any model flags the comment, then need no ``groupBy``.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flamewatch.functions.columns import record
from flamewatch.operators.design import Design

MAX_MODELS = 100


def with_verdicts(
    df: DataFrame, design: Design, column: str, build_fields: Callable[[Column], dict]
) -> DataFrame:
    """Convert an array of raw per-target model outputs to ``(target, label, prediction, score, ...)`` structs.

    ``build_fields`` maps a raw output to its ``score`` and any additional fields. If it omits
    ``prediction``, that defaults to ``score > 0.5``. Unrated rows have a null label.
    """
    input_columns = set(df.columns)

    def build_verdict(index: int, target: str) -> Column:
        fields = build_fields(F.get(column, index))
        label = (
            design.label(target) if target in input_columns else F.lit(None).cast("int")
        )
        return record(
            {
                "target": target,
                "label": label,
                "prediction": (fields["score"] > 0.5).cast("int"),
                **fields,
            }
        )

    return df.withColumn(
        column, F.array(*itertools.starmap(build_verdict, enumerate(design.targets)))
    )


def explode_verdicts(scored_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Return one row per comment and target, with ``keys`` and the verdict fields."""
    # With ``inline``, Catalyst infers a filter on the array, which evaluates the scoring expression twice.
    return scored_df.select(*keys, F.inline_outer("verdicts"))


def categorize(scored_df: DataFrame, *keys: str) -> DataFrame:
    """Return each comment's predicted ``categories`` and highest-scoring target from logistic model output."""
    flagged_targets = F.filter("verdicts", lambda verdict: verdict["prediction"] == 1)[
        "target"
    ]
    by_margin = F.transform(
        "verdicts",
        lambda verdict: record({"rank": -verdict["margin"], "verdict": verdict}),
    )
    top_verdict = F.array_min(by_margin)["verdict"]
    return scored_df.select(
        *keys,
        F.array_join(F.sort_array(flagged_targets), ",").alias("categories"),
        top_verdict["target"].alias("top_target"),
        top_verdict["score"].alias("top_score"),
    )


def summarize_pages(scored_df: DataFrame, design: Design) -> DataFrame:
    """Aggregate logistic predictions by ``page_id``, counting flagged comments and finding the most toxic one.

    All metrics use partial aggregation, so even a heavily skewed page shuffles only one row per task.
    """
    toxic_verdict = F.col("verdicts")[design.targets.index("toxic")]
    comments = scored_df.select(
        "page_id",
        "comment_id",
        F.array_contains("verdicts.prediction", 1).alias("flagged"),
        *(
            toxic_verdict[field].alias(field)
            for field in ("margin", "score", "prediction")
        ),
    )
    return comments.groupBy("page_id").agg(
        F.count("*").alias("n_comments"),
        F.count_if(F.col("prediction") == 1).alias("n_toxic"),
        F.count_if("flagged").alias("n_flagged"),
        F.avg("score").alias("mean_score"),
        F.min(F.struct(-F.col("margin"), "comment_id"))["comment_id"].alias(
            "worst_comment_id"
        ),
    )
