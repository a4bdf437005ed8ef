"""Unintended bias metrics: whether a model scores comments containing a term differently from the rest.

Computes the three AUCs of Borkan et al. (2019) for all terms at once, without materializing comment pairs:

1. Comments are range-partitioned by each target's margin into bands of roughly equal load, without exploding terms.
2. A task counts the pairwise wins within one band and emits one row per term.
3. Wins across bands are derived from the counts in those rows. This gives a subgroup's wins against all comments
   and against itself; the difference is its wins against the background.

A win counts as two and a tie as one, stored as decimals, so the subtraction is exact at any scale. No task receives
all comments for a term or a margin, so very frequent terms and heavily duplicated texts do not cause skew.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flamewatch.functions import bands
from flamewatch.functions.columns import nested_literal
from flamewatch.operators.verdicts import explode_verdicts
from flamewatch.sources.storage import materialize

# Capacity of a band, in margins or in term occurrences.
_LEVELS_PER_BAND = 1 << 20
_USES_PER_BAND = 1 << 22
_DRAWS_PER_BAND = 200
_TALLIES_PER_TASK = 500_000
_MAX_COMMON_TERMS = 1 << 16
_CLASSES = ("n_positive", "n_negative")


def audit_terms(scored: DataFrame) -> DataFrame:
    """Compute bias metrics per ``target`` and ``term`` from comments with ``terms`` and logistic ``verdicts``.

    A term's subgroup is the rated comments that contain it; its background is all other rated comments. Each row has
    the subgroup's ``n_positive``, ``n_negative`` and ``n_false_flags``, and three AUCs. An AUC is the fraction of
    positive-negative pairs where the positive has the higher margin (ties count half), or null if there are none:

    ``auc_within``           Subgroup AUC. If low, the model cannot separate abusive and harmless uses of the term.
    ``auc_group_negatives``  Background positive, subgroup negative (BPSN). If low, harmless uses outrank other abuse.
    ``auc_group_positives``  Background negative, subgroup positive (BNSP). If low, abuse using the term is missed.
    """
    band_stats = materialize(
        lambda: _tally_by_band(scored), "tallies", scored.sparkSession
    )
    sizes = (
        band_stats.filter("is_total")
        .groupBy("target", "band")
        .agg(*(F.sum(name).alias(name) for name in _CLASSES))
    )
    midranks = sizes.select(
        "target",
        "band",
        *(_midrank_wins(name, "target").alias(f"over_{name}") for name in _CLASSES),
    )

    def sum_wins(count_col: str, midrank_col: str, correction_col: str) -> Column:
        return F.sum(_multiply_counts(count_col, midrank_col)) + F.sum(correction_col)

    n_tasks = max(
        band_stats.count() // _TALLIES_PER_TASK,
        scored.sparkSession.sparkContext.defaultParallelism,
    )
    term_stats = band_stats.filter("NOT is_total").repartition(
        n_tasks, "target", "term"
    )
    term_stats = term_stats.withColumn(
        "over_group", _midrank_wins("n_negative", "target", "term")
    )
    ranked = term_stats.join(F.broadcast(midranks), ["target", "band"])
    subgroups = ranked.groupBy("target", "term").agg(
        *(F.sum(name).alias(name) for name in (*_CLASSES, "n_false_flags")),
        sum_wins("n_positive", "over_n_negative", "positives_lead").alias(
            "positives_win"
        ),
        sum_wins("n_negative", "over_n_positive", "negatives_lead").alias(
            "negatives_win"
        ),
        sum_wins("n_positive", "over_group", "lead_within").alias("wins_within"),
    )

    # One row per model, so the totals are small enough to broadcast.
    totals = sizes.groupBy("target").agg(
        *(F.sum(name).alias(f"all_{name}") for name in _CLASSES)
    )
    positives = F.col("n_positive")
    negatives = F.col("n_negative")
    wins_within = F.col("wins_within")
    background_positives, background_negatives = (
        F.col(f"all_{name}") - F.col(name) for name in _CLASSES
    )
    wins_over_negatives = _multiply_counts(2 * negatives, "all_n_positive") - F.col(
        "negatives_win"
    )
    return subgroups.join(F.broadcast(totals), "target").select(
        "target",
        "term",
        *_CLASSES,
        "n_false_flags",
        _auc_from_wins(wins_within, positives, negatives).alias("auc_within"),
        _auc_from_wins(
            wins_over_negatives - wins_within, background_positives, negatives
        ).alias("auc_group_negatives"),
        _auc_from_wins(
            F.col("positives_win") - wins_within, positives, background_negatives
        ).alias("auc_group_positives"),
    )


def _tally_by_band(scored: DataFrame) -> DataFrame:
    """Run ``bands.aggregate_term_stats`` on each band. Band boundaries and common terms only affect performance."""
    sc = scored.sparkSession.sparkContext
    verdicts = F.arrays_zip(
        *(
            F.col(f"verdicts.{field}")
            for field in ("target", "label", "prediction", "margin")
        )
    )
    comments = scored.select(
        F.array_distinct("terms").alias("terms"), verdicts.alias("verdicts")
    )
    load = 1 / _LEVELS_PER_BAND + F.zeroifnull(F.array_size("terms")) / _USES_PER_BAND
    comments = materialize(comments.withColumn("load", load), "scored")
    n_bands = math.ceil(comments.agg(F.sum("load")).first()[0] or 1)
    bounds = sc.broadcast(_cuts(comments, n_bands))
    common_terms = sc.broadcast(_common_terms(comments, n_bands))

    def serialize_batches(batches):
        return bands.serialize_by_band(batches, bounds.value, common_terms.value)

    def aggregate_band(payloads):
        return bands.aggregate_term_stats(payloads, common_terms.value)

    keys = ("target", "band", "piece")
    n_tasks = max(n_bands * len(bounds.value), sc.defaultParallelism)
    payloads = (
        comments.drop("load")
        .mapInArrow(serialize_batches, bands.PAYLOAD_SCHEMA)
        .repartition(n_tasks, *keys)
    )
    return payloads.groupBy(*keys).applyInArrow(aggregate_band, bands.TERM_STATS_SCHEMA)


def _cuts(comments: DataFrame, n_bands: int) -> dict[str, np.ndarray]:
    """Return each target's band boundaries: the margins that split the comments' ``load`` roughly evenly."""
    if n_bands == 1:
        return {}
    sample = explode_verdicts(
        comments.filter(F.rand(0) < F.col("load") * _DRAWS_PER_BAND)
    ).filter(F.isnotnull("label"))
    fractions = nested_literal(
        [band / n_bands for band in range(1, n_bands)], "array<double>"
    )
    quantiles = sample.groupBy("target").agg(
        F.percentile_approx("margin", fractions, 20 * n_bands)
    )
    return {target: np.unique(margins) for target, margins in quantiles.collect()}


def _common_terms(comments: DataFrame, n_bands: int) -> pa.Array:
    """Return the most frequent terms in a sample of comments about the size of one band."""
    freqs = (
        comments.sample(1 / n_bands, seed=0)
        .select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
    )
    return (
        freqs.orderBy(F.desc("count"))
        .limit(_MAX_COMMON_TERMS)
        .toArrow()["term"]
        .combine_chunks()
        .cast(pa.string())
    )


def _midrank_wins(column: str, *keys: str) -> Column:
    """Return one comment's wins over the comments counted in ``column``, treating those in its own band as ties."""
    window = Window.partitionBy(*keys).orderBy("band")
    below, at_or_below = (
        F.sum(column).over(window.rangeBetween(Window.unboundedPreceding, end))
        for end in (-1, 0)
    )
    return F.coalesce(below, F.lit(0)) + at_or_below


def _multiply_counts(*counts: Column | str) -> Column:
    first, second = (
        (F.col(count) if isinstance(count, str) else count).cast("decimal(18, 0)")
        for count in counts
    )
    return first * second


def _auc_from_wins(wins: Column, positives: Column, negatives: Column) -> Column:
    return F.try_divide(
        wins.cast("double"), _multiply_counts(2 * positives, negatives).cast("double")
    )
