"""Tests comparing calibration curves with the max-min formula for isotonic regression. All data is synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flamewatch.functions.isotonic import pool_violators
from flamewatch.operators import calibration
from flamewatch.operators.calibration import CalibrationCurves, tally_margins
from flamewatch.plans import common_sql, scoring
from flamewatch.sources.tables import create_local_df
from tests import brute_force

PREDICTIONS = "target string, margin double, label int"


def reference_isotonic_fit(margins, labels):
    """Return the distinct margins and their fitted values: the max over starts of the min label mean over ends."""
    distinct_margins, inverse = np.unique(margins, return_inverse=True)
    n, positives = (
        np.append(0, np.bincount(inverse, weights).cumsum())
        for weights in (None, labels)
    )
    fitted = np.zeros(len(distinct_margins))
    for start in range(len(distinct_margins)):
        means = (positives[start + 1 :] - positives[start]) / (
            n[start + 1 :] - n[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return distinct_margins, fitted


def fit(spark, rows, folder):
    return CalibrationCurves.fit(
        tally_margins(create_local_df(spark, rows, PREDICTIONS)), folder
    )


@given(st.lists(st.integers(0, 1), min_size=2, max_size=60), st.integers(1, 59))
def test_merging_separately_pooled_ranges_matches_reference(labels, split_index):
    margins = np.arange(len(labels), dtype=float)
    columns = [["a"] * len(labels), margins, margins, [1] * len(labels), labels]
    pools = pa.record_batch(columns, ["target", "low", "high", "n", "n_positive"])
    partial_pools = [
        *pool_violators([pools[:split_index]]),
        *pool_violators([pools[split_index:]]),
    ]
    (pooled,) = pool_violators(partial_pools)
    n = pooled["n"].to_numpy()
    positives = pooled["n_positive"].to_numpy()
    np.testing.assert_allclose(
        (positives / n).repeat(n), reference_isotonic_fit(margins, labels)[1]
    )
    assert len(pooled) < len(labels) ** (2 / 3) + 2


@pytest.mark.parametrize(("pools_per_task", "max_broadcast"), [(10**6, 1000), (40, 7)])
def test_curves_match_reference_and_interpolate_linearly(
    spark, folder, monkeypatch, pools_per_task, max_broadcast
):
    monkeypatch.setattr(calibration, "_POOLS_PER_TASK", pools_per_task)
    monkeypatch.setattr(calibration, "_TASKS_PER_MERGE", 5)
    rng = np.random.default_rng(2)
    rows = []
    expected = {}
    for target, slope in {"rising": 1.5, "flat": 0, "falling": -1}.items():
        margins = np.append(rng.normal(0, 2, 600).round(2), np.full(300, 0.25))
        labels = (rng.random(900) < brute_force.sigmoid(slope * margins)).astype(int)
        rows += zip([target] * 900, margins, labels)
        expected[target] = reference_isotonic_fit(margins, labels)
    fit(spark, [*rows, ("rising", 99.0, None)], folder / "curves")

    inputs = [
        (target, margin)
        for target in expected
        for margin in np.arange(-900, 900, 2.5) / 100
    ]
    inputs = create_local_df(spark, inputs, "target string, margin double")
    actual = (
        CalibrationCurves.load(folder / "curves")
        .apply(inputs, max_broadcast)
        .toPandas()
    )
    assert len(actual) == inputs.count()
    for target, group in actual.groupby("target"):
        np.testing.assert_allclose(
            group.calibrated, np.interp(group.margin, *expected[target]), atol=1e-12
        )


def test_single_class_unlabeled_target_and_infinite_margins(spark, folder):
    rows = [
        ("ones", 1.0, 1),
        ("ones", 2.0, 1),
        ("zero", -math.inf, 0),
        ("sure", math.inf, 1),
        ("unrated", 0.0, None),
    ]
    inputs = [
        (target, margin, 5)
        for target in {row[0] for row in rows}
        for margin in (-math.inf, 1.5, math.inf, None)
    ]
    inputs = create_local_df(
        spark, [*inputs, (None, 1.0, 5)], "target string, margin double, page int"
    )
    actual = fit(spark, rows, folder / "curves").apply(inputs).collect()
    assert len(actual) == 17 and {row.page for row in actual} == {5}
    for row in actual:
        assert row.calibrated == (
            None
            if row.margin is None
            else {"ones": 1, "zero": 0, "sure": 1}.get(row.target)
        )


def test_saved_curves_rescore_rows_without_a_shuffle(spark, folder):
    curves = fit(spark, [("a", 0.0, 0), ("a", 1.0, 1)], folder / "curves")
    rescored_df = curves.apply(
        spark.range(5).select(
            F.lit("a").alias("target"), (F.col("id") / 4).alias("margin")
        )
    )
    assert all(row.calibrated == row.margin for row in rescored_df.collect())
    plan = (
        rescored_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert "hashpartitioning" not in plan and plan.count("ArrowEvalPython") == 1


def test_job_reports_brier_scores_on_held_out_comments(spark, small_dir, folder):
    first_run = scoring.calibrate_scores(spark, small_dir, folder.path).toArrow()
    brute_force.assert_same_rows(
        scoring.calibrate_scores(spark, small_dir, folder.path).toArrow(), first_run
    )
    labeled_scores_sql = f"""
        WITH {common_sql.logistic_score_ctes()}, {common_sql.rated_labels_cte()}
        SELECT *, id AS comment_id, {common_sql.DRAW} < 75 AS learned FROM logistic JOIN rated USING (id, target)"""
    by_target = (
        brute_force.query(small_dir, labeled_scores_sql)
        .to_pandas()
        .groupby(["target", "learned"])
    )
    report = (folder / "report").read().collect()
    assert len(report) == 6
    for target, *metrics in report:
        train, test = by_target.get_group((target, True)), by_target.get_group(
            (target, False)
        )
        calibrated = np.interp(
            test.margin, *reference_isotonic_fit(train.margin, train.label)
        )
        brier_scores = (
            np.mean((scores - test.label) ** 2) for scores in (test.score, calibrated)
        )
        assert metrics == pytest.approx([len(test), *brier_scores])
