"""Term-level explanations of why a logistic model flagged a comment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flamewatch.functions.columns import prevent_inlining, nested_literal
from flamewatch.functions.vectors import SparseEntries, compute_margins
from flamewatch.operators.cleaning import hash_terms
from flamewatch.operators.logistic import LogisticModels

# Subdivide input splits to limit memory: a task holds each term in two hash tables, and in a sort once per flagging model.
_TASKS_PER_SPLIT = 6


def explain_predictions(
    comments_df: DataFrame,
    models: LogisticModels,
    key: str,
    n_splits: int | None = None,
) -> DataFrame:
    """Return ``(key, target, rank, term, n, contribution, margin_left)`` for comments with ``terms`` and a unique key.

    The models must use raw counts. For each positive margin, terms with a positive contribution are listed in descending
    order until removing them would clear the flag. Only flagged comments are shuffled, once and before being exploded.
    The partition count scales with ``n_splits``, the number of input splits (by default, the partitions of ``comments_df``).
    """
    n_splits = comments_df.rdd.getNumPartitions() if n_splits is None else n_splits
    num_features, (weights, intercepts) = (
        models.design.num_features,
        models.parameters(),
    )
    counts_df = hash_terms(
        comments_df.select(key, prevent_inlining("terms").alias("terms")), num_features
    )
    scored_df = counts_df.withColumn(
        "margins", prevent_inlining(compute_margins("counts", weights, intercepts))
    )
    # The groupBy and the window below both include the key, so they reuse this shuffle.
    flagged_df = scored_df.filter(F.array_max("margins") > 0).repartition(
        _TASKS_PER_SPLIT * max(n_splits, 1), key
    )
    exploded_df = flagged_df.select(key, "margins", F.explode("terms").alias("term"))
    term_counts_df = exploded_df.groupBy(key, "margins", "term").agg(
        F.count("*").cast("int").alias("n")
    )

    weight = nested_literal(weights.tolist(), "array<array<double>>")[F.col("model")][
        F.col("bucket")
    ]
    contributions_df = (
        hash_terms(term_counts_df.withColumn("terms", F.array("term")), num_features)
        .withColumn("bucket", SparseEntries.of("counts").indices[0])
        .select(
            key, "term", "n", "bucket", F.posexplode("margins").alias("model", "margin")
        )
        .withColumn("contribution", F.col("n") * weight)
        .filter("margin > 0 AND contribution > 0")
    )
    rank_window = Window.partitionBy(key, "model").orderBy(
        F.desc("contribution"), "term"
    )
    ranked_df = contributions_df.withColumns(
        {
            "target": nested_literal(models.design.targets, "array<string>")[
                F.col("model")
            ],
            "rank": F.row_number().over(rank_window),
            "margin_left": F.col("margin") - F.sum("contribution").over(rank_window),
        }
    )
    candidates_df = ranked_df.withColumn(
        "still_flagged",
        F.coalesce(F.lag("margin_left").over(rank_window), "margin") > 0,
    )
    return candidates_df.filter("still_flagged").select(
        key, "target", "rank", "term", "n", "contribution", "margin_left"
    )
