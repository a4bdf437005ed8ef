"""Probability calibration: curves that map a model's margins to the positive rates observed in rated comments.

Each curve is the exact isotonic regression of the labels on the margins: the non-decreasing curve with the lowest
squared error. Margins are not rounded or binned, and no single task needs all margins of a target. Equal margins
are aggregated before the shuffle, each task pools adjacent violators in one range, and a tree reduction merges
the resulting pools.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flamewatch.functions import isotonic
from flamewatch.functions.columns import stack_rows
from flamewatch.functions.numeric import sigmoid
from flamewatch.sources.storage import Folder

MAX_BROADCAST_SEGMENTS = 200_000

_POOLS_PER_TASK, _TASKS_PER_MERGE = 1_000_000, 100
_SEGMENTS = "target string, position int, margin_from double, margin_to double, value_from double, value_to double"


def tally_margins(predictions: DataFrame, *keys: str) -> DataFrame:
    """Count rated predictions (``n``, ``n_positive``) by ``target``, ``margin`` and any additional keys."""
    rated = predictions.where(F.isnotnull("label") & F.isnotnull("margin"))
    counts = F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias(
        "n_positive"
    )
    return rated.groupBy("target", "margin", *keys).agg(*counts)


@dataclass(frozen=True)
class CalibrationCurves:
    """A piecewise linear calibration curve per target, stored as a table of ``segments`` covering all margins.

    A segment runs from ``value_from`` at ``margin_from`` to ``value_to`` at ``margin_to``, which is null for the
    last segment. A curve is linear between adjacent training margins and constant outside the training range.
    """

    segments: DataFrame

    @classmethod
    def fit(cls, margin_counts: DataFrame, folder: Folder) -> CalibrationCurves:
        """Fit curves to the output of ``tally_margins`` and save them in ``folder``, skipping targets with no rows."""
        return cls(
            folder.store(lambda: _build_segments(_fit_isotonic_pools(margin_counts)))
        )

    @classmethod
    def load(cls, folder: Folder) -> CalibrationCurves:
        """Load the curves saved by ``fit``."""
        return cls(folder.read(_SEGMENTS))

    def apply(
        self, rows: DataFrame, max_broadcast: int = MAX_BROADCAST_SEGMENTS
    ) -> DataFrame:
        """Add ``calibrated`` to rows with a ``target`` and a ``margin``; null if the target has no curve.

        A binary search maps each margin to a page of its curve's segments, which serves as the join key. Up to
        ``max_broadcast`` segments are broadcast, one per page, so the rows are not shuffled. Above that limit,
        each page holds several segments, which keeps the page index at about that size.
        """
        page_size = max(math.ceil(self.segments.count() / max_broadcast), 1)
        bounds = (
            self.segments.where(F.col("position") % page_size == 0)
            .select("target", "margin_from")
            .toPandas()
        )
        index = {
            target: starts.sort_values().to_numpy()
            for target, starts in bounds.groupby("target").margin_from
        }
        broadcast_index = rows.sparkSession.sparkContext.broadcast(index)

        def find_pages(targets, margins):
            return isotonic.find_pages(targets, margins, broadcast_index.value)

        # Marked nondeterministic so that Spark does not evaluate the UDF again for the join key's null check.
        page = F.arrow_udf(find_pages, "long").asNondeterministic()("target", "margin")
        paged = rows.drop("calibrated").select(
            F.struct("*").alias("row"), "target", "margin", page.alias("page")
        )
        segments = self.segments.withColumnRenamed("target", "curve")
        margin = F.col("margin")
        low = F.col("value_from")
        high = F.col("value_to")
        join_conditions = [
            F.col("target") == F.col("curve"),
            F.col("page") == F.floor(F.col("position") / page_size) + 1,
            (margin >= F.col("margin_from"))
            & F.coalesce(margin < F.col("margin_to"), F.lit(True)),
        ]
        fraction = (margin - F.col("margin_from")) / (
            F.col("margin_to") - F.col("margin_from")
        )
        interpolated = F.when(low == high, low).otherwise(
            F.least(low + (high - low) * fraction, high)
        )
        joined = paged.join(
            F.broadcast(segments) if page_size == 1 else segments,
            join_conditions,
            "left",
        )
        return joined.select("row.*", interpolated.alias("calibrated"))

    def squared_errors(self, margin_counts: DataFrame) -> DataFrame:
        """Return ``(target, n, mse_before, mse_after)``: raw and calibrated Brier scores for ``tally_margins`` rows."""
        n, positives = F.col("n"), F.col("n_positive")

        def brier_score(score: Column) -> Column:
            return F.try_divide(
                F.sum(positives * (1 - score) ** 2 + (n - positives) * score**2),
                F.sum(n),
            )

        return (
            self.apply(margin_counts)
            .groupBy("target")
            .agg(
                F.zeroifnull(F.sum(n)).alias("n"),
                brier_score(sigmoid(F.col("margin"))).alias("mse_before"),
                brier_score(F.col("calibrated")).alias("mse_after"),
            )
        )


def _fit_isotonic_pools(counts: DataFrame) -> DataFrame:
    """Compute the isotonic regression pools. Each task emits few pools, so each merge level needs far fewer tasks."""
    pools = counts.select(
        "target",
        F.col("margin").alias("low"),
        F.col("margin").alias("high"),
        "n",
        "n_positive",
    )

    def merge_pools(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("target", "low").mapInArrow(
            isotonic.pool_violators, isotonic.POOL_SCHEMA
        )

    n_tasks = math.ceil(pools.count() / _POOLS_PER_TASK)
    while n_tasks > 1:
        pools = merge_pools(pools.repartitionByRange(n_tasks, "target", "low"))
        n_tasks = n_tasks // _TASKS_PER_MERGE
    return merge_pools(pools.repartition("target"))


def _build_segments(pools: DataFrame) -> DataFrame:
    """Build a flat segment for each pool of nonzero width, and a rising segment between consecutive pools."""
    window = Window.partitionBy("target").orderBy("low")
    value = F.col("value")
    with_next = pools.withColumn("value", F.col("n_positive") / F.col("n")).withColumns(
        {
            "start": F.when(F.row_number().over(window) == 1, -math.inf).otherwise(
                F.col("low")
            ),
            "next_low": F.lead("low").over(window),
            "next_value": F.lead(value).over(window),
        }
    )
    end = F.when(F.isnotnull("next_low"), F.col("high"))
    fields = ("margin_from", "margin_to", "value_from", "value_to")
    flat = (F.col("start"), end, value, value)
    rising = (end, F.col("next_low"), value, F.col("next_value"))
    segments = with_next.select(
        "target", stack_rows(dict(zip(fields, segment)) for segment in (flat, rising))
    )
    position = (
        F.row_number().over(Window.partitionBy("target").orderBy("margin_from")) - 1
    )
    non_empty = segments.where(~F.col("margin_from").eqNullSafe(F.col("margin_to")))
    return non_empty.select("target", position.alias("position"), *fields)
