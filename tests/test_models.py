"""Test logistic regression and decision trees against exact NumPy fits on small random datasets."""

import pickle
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F

from flamewatch.functions import blocks
from flamewatch.functions.labels import LABELS
from flamewatch.operators.co_labels import measure_leakage, predict_from_other_labels
from flamewatch.operators.design import Design
from flamewatch.operators.logistic import LogisticModels
from flamewatch.operators.solver import ConvergenceWarning, count_tasks
from flamewatch.operators.trees import TreeModels
from flamewatch.operators.tuning import cross_validate, fit_sparse_logistic
from flamewatch.operators.verdicts import explode_verdicts
from flamewatch.sources.storage import materialize
from flamewatch.sources.tables import SCHEMAS, create_local_df
from tests import brute_force

NUM_FEATURES = 12


def make_dataset():
    """Generate correlated labels and sparse counts with a rare, a constant, an all-zero and a never-zero feature."""
    rng = np.random.default_rng(5)
    x = rng.poisson(0.5, (600, NUM_FEATURES)) * rng.uniform(0.5, 3, NUM_FEATURES)
    x[:, 8], x[:, 9], x[:, 10], x[:, 11] = np.arange(600) == 7, 2.0, 0.0, x[:, 11] + 1
    latent = rng.normal(size=(600, 1))
    return x, (
        rng.random((600, 6))
        < brute_force.sigmoid(x @ rng.normal(0, 0.6, (NUM_FEATURES, 6)) + latent)
    ).astype(int)


X, Y = make_dataset()


def to_dataframe(spark, x, y):
    def to_vector(row_id, values):
        nonzero = {index: value for index, value in enumerate(values) if value}
        return (
            Vectors.sparse(NUM_FEATURES, nonzero)
            if row_id % 5
            else Vectors.dense(values)
        )

    rows = [
        (n, n % 3, to_vector(n, values), *labels)
        for n, (values, labels) in enumerate(zip(x.tolist(), y.tolist()))
    ]
    return materialize(
        spark.createDataFrame(rows, ["id", "fold", "features", *LABELS]).coalesce(2),
        "examples",
    )


@pytest.fixture(scope="module")
def rows(spark):
    return to_dataframe(spark, X, Y)


def design_matrix(label_idx, co_labels):
    return np.column_stack([X, np.delete(Y, label_idx, axis=1)]) if co_labels else X


def score_by_target(models, df):
    return (
        explode_verdicts(models.score(df), "id")
        .toPandas()
        .sort_values("id")
        .groupby("target")
    )


@pytest.mark.parametrize("co_labels", [False, True])
def test_logistic_fits_reach_the_optimum_and_survive_storage(spark, rows, co_labels):
    design = Design(num_features=NUM_FEATURES, co_labels=co_labels)
    models = LogisticModels.from_table(
        LogisticModels.fit(rows, design).to_table(spark), design
    )
    for label_idx, (target, verdicts) in enumerate(score_by_target(models, rows)):
        x = design_matrix(label_idx, co_labels)
        intercept, weights = brute_force.fit_logistic_newton(x, Y[:, label_idx])
        np.testing.assert_allclose(
            verdicts.score, brute_force.sigmoid(x @ weights + intercept), atol=0.005
        )
        np.testing.assert_allclose(
            verdicts.margin,
            x @ models.models[target].weights + models.models[target].intercept,
        )
        assert verdicts.label.tolist() == Y[:, label_idx].tolist()
        assert models.models[target].weights[10] == 0


def test_fit_reports_convergence(rows):
    design = Design(("toxic",), num_features=NUM_FEATURES)
    assert LogisticModels.fit(rows, design).models["toxic"].converged
    with pytest.warns(ConvergenceWarning, match="1 of 1"):
        assert (
            not LogisticModels.fit(rows, design, max_passes=2).models["toxic"].converged
        )
    with pytest.warns(ConvergenceWarning, match="1 of 1"):
        assert (
            not fit_sparse_logistic(rows, design, 0.05, max_steps=2)
            .models["toxic"]
            .converged
        )


@pytest.mark.parametrize("scale", [1, -1, 1e6])
def test_fit_converges_from_any_warm_start(spark, rows, scale):
    design = Design(num_features=NUM_FEATURES)
    y = Y[:590].copy()
    y[:, 0] = 0
    previous = LogisticModels.fit(
        to_dataframe(spark, X[:590], y), replace(design, targets=LABELS[:5])
    )
    initial = replace(
        previous,
        models={
            t: replace(m, weights=m.weights * scale) for t, m in previous.models.items()
        },
    )
    for label_idx, model in enumerate(
        LogisticModels.fit(rows, design, start=initial).models.values()
    ):
        intercept, weights = brute_force.fit_logistic_newton(X, Y[:, label_idx])
        min_loss = brute_force.log_loss(X @ weights + intercept, Y[:, label_idx])
        assert (
            brute_force.log_loss(X @ model.weights + model.intercept, Y[:, label_idx])
            < min_loss + 1e-4
        )
    with pytest.raises(ValueError, match="other features"):
        LogisticModels.fit(rows, replace(design, co_labels=True), start=initial)


def test_task_count_scales_with_stored_entries():
    assert [
        count_tasks(n_entries, cores=8) for n_entries in (0, 300_000, 10**7, 10**10)
    ] == [1, 3, 8, 1001]


@pytest.mark.parametrize(
    ("n_rows", "recurring"), [(255, True), (256, True), (5000, True), (300, False)]
)
def test_blocks_compute_exact_sums_and_compress_repeated_values(n_rows, recurring):
    rng = np.random.default_rng(6)
    x = rng.integers(0, 3, (n_rows, 40)) * rng.uniform(
        0.5, 3, 40 if recurring else (n_rows, 40)
    )
    x[::9], labels, weights = (
        0,
        rng.integers(-1, 2, (n_rows, 3)),
        rng.normal(0, 0.2, (2, 41)),
    )
    vectors = [{"indices": row.nonzero()[0], "values": row[row != 0]} for row in x]
    batch = pa.record_batch(
        {"vector": vectors, "labels": pa.array(labels.tolist(), pa.list_(pa.int8()))}
    )
    (serialized,) = (packed["block"][0].as_py() for packed in blocks.pack([batch]))
    assert (len(serialized) < 6 * np.count_nonzero(x)) == recurring

    block = pickle.loads(serialized)
    inputs = np.column_stack([x, np.ones(n_rows)])
    for model_idx, model_weights, sums in zip(
        [2, 0], weights, blocks.log_loss(block, [2, 0], weights), strict=True
    ):
        x_labeled = inputs[labels[:, model_idx] >= 0]
        y = labels[labels[:, model_idx] >= 0, model_idx]
        np.testing.assert_allclose(
            sums[:-1], (brute_force.sigmoid(x_labeled @ model_weights) - y) @ x_labeled
        )
        assert sums[-1] == pytest.approx(
            brute_force.log_loss(x_labeled @ model_weights, y) * len(y)
        )
        expected = x_labeled.sum(axis=0), [*(x_labeled**2).sum(axis=0)[:-1], y.sum()]
        np.testing.assert_allclose(blocks.moments(block, 40)[model_idx], expected)


def test_fit_converges_when_repartitioning_whole_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr("flamewatch.operators.solver._MANY_ENTRIES_PER_TASK", 1)
    test_logistic_fits_reach_the_optimum_and_survive_storage(
        spark, rows, co_labels=True
    )


def test_deployed_models_predict_from_margin(spark, rows):
    model_df = create_local_df(
        spark, [("toxic", 1e-17, [0.0] * NUM_FEATURES)], SCHEMAS["deployed_logistic"]
    )
    models = LogisticModels.from_deployed(
        model_df, Design(column="counts", num_features=NUM_FEATURES)
    )
    verdict = (
        models.score(rows.withColumnRenamed("features", "counts")).first().verdicts[0]
    )
    assert (verdict.score, verdict.prediction) == (0.5, 1)


@pytest.mark.parametrize("co_labels", [False, True])
@pytest.mark.parametrize("depth", [2, 3])
def test_trees_match_exhaustive_search(spark, rows, co_labels, depth):
    design = Design(num_features=NUM_FEATURES, co_labels=co_labels)
    models = TreeModels.from_table(
        TreeModels.fit(rows, design, 3).pruned(depth).to_table(spark), design
    )
    for label_idx, (target, verdicts) in enumerate(score_by_target(models, rows)):
        x = design_matrix(label_idx, co_labels)
        expected = brute_force.grow_tree(x, Y[:, label_idx], depth)
        nodes = models.trees[target].items()
        assert {
            n: (node.feature, node.threshold, node.n_negative, node.n_positive)
            for n, node in nodes
        } == expected
        assert verdicts.leaf.tolist() == [
            brute_force.find_leaf(expected, row) for row in x
        ]
        assert (
            verdicts.prediction.tolist()
            == brute_force.tree_predictions(expected, x).tolist()
        )


def test_tree_matches_mllib_when_bins_cover_all_thresholds(rows):
    models = TreeModels.fit(rows, Design(("toxic",), num_features=NUM_FEATURES))
    expected = DecisionTreeClassifier(labelCol="toxic", maxDepth=2).fit(rows)
    assert len(models.trees["toxic"]) == expected.numNodes
    for row in expected.transform(models.score(rows)).collect():
        assert row.verdicts[0].score == pytest.approx(row.probability[1])


def test_single_binary_feature_matches_hand_computed_fit(spark):
    x = np.zeros((8, NUM_FEATURES))
    y = np.zeros((8, 6), int)
    x[4:, 0], y[:, 5] = 1, [0, 0, 0, 1, 0, 1, 1, 1]
    df = to_dataframe(spark, x, y)
    design = Design(("toxic",), num_features=NUM_FEATURES)
    model = LogisticModels.fit(df, design).models["toxic"]
    assert (model.intercept, model.weights[0]) == pytest.approx(
        (-np.log(3), 2 * np.log(3)), abs=1e-4
    )
    assert [
        tuple(row)[1:] for row in TreeModels.fit(df, design).to_table(spark).collect()
    ] == [
        (1, 0, 0.5, 4, 4, 0),
        (2, None, None, 3, 1, 0),
        (3, None, None, 1, 3, 1),
    ]


@pytest.mark.parametrize("family", [LogisticModels, TreeModels])
def test_handles_single_class_and_unlabeled_targets(spark, family):
    y = Y[:40].copy()
    y[:, 0], y[:, 1], y[:, 2], y[::2, 1] = 0, 1, -1, 7
    df = to_dataframe(spark, X[:40], y)
    verdicts = score_by_target(
        family.fit(df, Design(LABELS[:3], num_features=NUM_FEATURES)), df
    )
    assert [set(group.score) for _, group in verdicts] == [{0.0}, {1.0}, {0.0}]
    assert verdicts.label.count().tolist() == [40, 20, 0]


def test_rejects_models_with_wrong_feature_count(spark):
    with pytest.raises(ValueError, match="1000 weights"):
        LogisticModels.from_deployed(
            create_local_df(
                spark, [("toxic", 0.0, [1.0])], SCHEMAS["deployed_logistic"]
            )
        )


def test_dropping_rare_features_does_not_change_sparse_fit(rows):
    model = fit_sparse_logistic(
        rows, Design(("toxic",), num_features=NUM_FEATURES), 0.05
    ).models["toxic"]
    expected = LogisticRegression(
        labelCol="toxic", regParam=0.05, elasticNetParam=1.0
    ).fit(rows)
    assert 0 < np.count_nonzero(model.weights) < NUM_FEATURES - 3
    assert model.intercept == pytest.approx(expected.intercept, abs=1e-4)
    np.testing.assert_allclose(
        model.weights, expected.coefficients.toArray(), atol=1e-4
    )


def test_cross_validation(rows):
    y = Y[:, 5]
    folds = np.arange(len(X)) % 3
    strengths = (0.001, 10.0)
    report = cross_validate(
        rows, Design(("toxic",), num_features=NUM_FEATURES), strengths
    ).toPandas()
    assert len(report) == 6
    for row in report.itertuples():
        holdout_mask = folds == row.fold
        _, weights = brute_force.fit_logistic_newton(
            X[~holdout_mask], y[~holdout_mask], row.strength
        )
        assert (row.n_fit, row.n_held) == (400, 200)
        assert row.auc == pytest.approx(
            brute_force.auc(X[holdout_mask] @ weights, y[holdout_mask]), abs=1e-3
        )
    assert set(report[report.is_best].strength) == {
        report.groupby("strength").auc.mean().idxmax()
    }


def test_leakage_aucs_match_converged_fits(rows):
    split_df = rows.selectExpr("*", "if(fold = 0, 'test', 'train') AS split")
    test_mask = np.arange(len(X)) % 3 == 0
    for row in measure_leakage(split_df, Design(num_features=NUM_FEATURES)).collect():
        label_idx = LABELS.index(row.target)
        for co_labels, auc in ((False, row.auc_text), (True, row.auc_co_labels)):
            x = design_matrix(label_idx, co_labels)
            y = Y[:, label_idx]
            _, weights = brute_force.fit_logistic_newton(x[~test_mask], y[~test_mask])
            assert auc == pytest.approx(
                brute_force.auc(x[test_mask] @ weights, y[test_mask]), abs=1e-3
            )


def test_co_label_predictions_match_row_level_fit(rows):
    report = predict_from_other_labels(rows).collect()
    for label_idx, target in enumerate(LABELS):
        x = np.delete(Y, label_idx, axis=1)
        y = Y[:, label_idx]
        intercept, weights = brute_force.fit_logistic_newton(x, y)
        patterns = [row for row in report if row.target == target]
        assert sum(row.n for row in patterns) == len(x)
        for row in patterns:
            bits = np.array(list(row.pattern), int)
            assert (row.n, row.n_positive) == (
                (x == bits).all(axis=1).sum(),
                y[(x == bits).all(axis=1)].sum(),
            )
            assert row.score == pytest.approx(
                brute_force.sigmoid(bits @ weights + intercept), abs=1e-3
            )


def test_scores_converge_to_positive_rate_with_one_separable_row_in_millions(spark):
    exprs = ["id = 0", "id <= 1", "false", "true", "id % 2 = 0", "id = 0"]
    comments_df = spark.range(5_000_000).selectExpr(
        *(f"int({expr}) AS {label}" for expr, label in zip(exprs, LABELS))
    )
    for row in (
        predict_from_other_labels(comments_df)
        .where("target IN ('toxic', 'obscene', 'severe_toxic')")
        .collect()
    ):
        assert row.score == pytest.approx(row.n_positive / row.n, abs=1e-6)


def test_leakage_computes_features_once_per_row(spark, rows):
    call_count = spark.sparkContext.accumulator(0)

    def count_call(vector):
        call_count.add(1)
        return vector

    split = F.when(F.col("fold") == 0, "test").otherwise("train")
    lazy_df = rows.withColumns(
        {
            "split": split,
            "features": F.udf(count_call, VectorUDT(), useArrow=False)("features"),
        }
    )
    report = measure_leakage(lazy_df, Design(num_features=NUM_FEATURES)).collect()
    assert [(row.n_train, row.n_test) for row in report] == [(400, 200)] * 6
    assert call_count.value == len(X)
