"""Test the training jobs against exact reference fits on features computed by DuckDB."""

import shutil
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row

from flamewatch.functions.labels import LABELS
from flamewatch.operators.classifier import CommentClassifier
from flamewatch.operators.logistic import LogisticModels
from flamewatch.operators.verdicts import explode_verdicts
from flamewatch.plans import (
    common_sql,
    features_sql,
    files,
    files_sql,
    scoring_sql,
    streams,
    streams_sql,
    training,
)
from flamewatch.plans.catalog import JOBS
from flamewatch.plans.inputs import Inputs
from flamewatch.sources.storage import Folder, shared_root
from flamewatch.sources.tables import SCHEMAS
from tests import brute_force

FIXED_ROW_COUNTS = {
    "fit_logistic": 6,
    "multilabel_logistic": 6,
    "fit_tree": 6,
    "tree_shapes": 6,
    "multilabel_tree": 6,
    "overfitting_report": 12,
    "promote_models": 12,
    "tree_depth_sweep": 4,
    "co_label_leakage": 6,
    "tune_logistic": 9,
    "classify_comment_files": 12,
}
FITTING_JOBS = [
    *(job for job in JOBS.values() if job.__module__ == training.__name__),
    files.classify_comment_files,
    streams.stream_retrain_logistic,
]


@pytest.fixture(scope="module")
def corpus(odd_dir):
    return brute_force.corpus(odd_dir)


def reference_margins(x, y, x_eval=None):
    """Fit a logistic regression on ``x`` to convergence and return its margins on ``x_eval`` (default: ``x``)."""
    x_eval = x if x_eval is None else x_eval
    if len(set(y)) < 2:
        return np.full(len(x_eval), np.inf if y.any() else -np.inf)
    nonzero_cols = x.any(axis=0)
    intercept, weights = brute_force.fit_logistic_newton(x[:, nonzero_cols], y)
    return x_eval[:, nonzero_cols] @ weights + intercept


def approx_min_log_loss(x, y):
    return pytest.approx(brute_force.log_loss(reference_margins(x, y), y), abs=0.002)


def parameters(coefficients, target):
    weights = coefficients[coefficients.target == target].sort_values("feature")
    assert weights.feature.tolist() == list(range(-1, 1000))
    return weights.weight.iloc[0], weights.weight.to_numpy()[1:]


def rows_of(table):
    return [Row(**row) for row in table.to_pylist()]


def test_empty_tables(run_jobs, empty_dir):
    row_counts = {
        job.__name__: len(result)
        for job, result in zip(FITTING_JOBS, run_jobs(empty_dir, *FITTING_JOBS))
    }
    assert row_counts == dict.fromkeys(row_counts, 0) | FIXED_ROW_COUNTS


def test_coefficients_minimize_log_loss(spark, odd_dir, corpus):
    coefficients = training.logistic_coefficients(spark, odd_dir).toPandas()
    assert set(coefficients.target) == set(LABELS) - {"threat"}
    for target in set(coefficients.target):
        x, y = corpus.side(target, train=True)
        intercept, weights = parameters(coefficients, target)
        assert brute_force.log_loss(x @ weights + intercept, y) == approx_min_log_loss(
            x, y
        )
        assert not weights[~x.any(axis=0)].any()


def test_logistic_predictions_and_reports_agree(run_jobs, odd_dir, corpus, folder):
    jobs = training.predict_logistic, training.fit_logistic, training.overfitting_report
    scored, fits, overfitting, report = run_jobs(
        odd_dir, *jobs, partial(training.multilabel_logistic, output=folder.path)
    )
    predictions = scored.to_pandas()
    losses = {row.target: row[1:] for row in rows_of(fits)}
    accuracies = {row[:2]: row[2:] for row in rows_of(overfitting)}
    for row in rows_of(report):
        x, y = corpus.side(row.target, train=True)
        target_preds = predictions[predictions.target == row.target]
        train = target_preds[target_preds.split == "train"]
        test = target_preds[target_preds.split == "test"]
        np.testing.assert_allclose(
            np.sort(train.score),
            np.sort(brute_force.sigmoid(reference_margins(x, y))),
            atol=0.01,
        )
        assert (row.n_train, row.n_test, row.test_positives) == (
            len(y),
            len(test),
            test.label.sum(),
        )
        assert (row.tp, row.fp, row.tn, row.fn) == brute_force.confusion(
            test.prediction, test.label
        )
        assert row.auc_score == pytest.approx(brute_force.auc(test.score, test.label))
        assert row.auc_hard == pytest.approx(
            brute_force.auc(test.prediction, test.label)
        )
        assert row.train_log_loss == approx_min_log_loss(x, y)
        assert losses[row.target] == (len(y), approx_min_log_loss(x, y), True)
        train_accuracy = (train.label == train.prediction).mean()
        expected = (
            len(y),
            len(test),
            train_accuracy,
            row.accuracy,
            train_accuracy - row.accuracy,
        )
        assert accuracies["logistic", row.target] == pytest.approx(expected)
    assert (folder / "predictions").read().count() == (
        predictions.split == "test"
    ).sum()


def test_text_predicts_toxic_on_held_out_comments(spark, medium_dir):
    report = {
        row.target: row
        for row in training.multilabel_logistic(spark, medium_dir).collect()
    }
    assert report["toxic"].auc_score > 0.7
    assert report["toxic"].train_log_loss == approx_min_log_loss(
        *brute_force.corpus(medium_dir).side("toxic", train=True)
    )


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_tree_jobs_match_an_exhaustive_search(run_jobs, request, tables):
    data_dir = request.getfixturevalue(tables)
    corpus = brute_force.corpus(data_dir)
    jobs = (
        training.fit_tree,
        training.predict_tree,
        training.tree_shapes,
        training.multilabel_tree,
    )
    nodes, predictions, shape_rows, report, overfitting = map(
        rows_of, run_jobs(data_dir, *jobs, training.overfitting_report)
    )
    accuracies = {row[:2]: row[2:] for row in overfitting}
    shapes = {row.target: row[1:] for row in shape_rows}
    features = dict(zip(corpus.rows.id, corpus.x))
    for row in report:
        (x, y), (x_test, y_test) = corpus.side(row.target, train=True), corpus.side(
            row.target, train=False
        )
        tree = brute_force.grow_tree(x, y, 2)
        assert {
            node.node: pytest.approx(node[2:6])
            for node in nodes
            if node.target == row.target
        } == tree
        assert (
            (row.num_nodes, row.depth)
            == shapes[row.target]
            == (len(tree), max(tree).bit_length() - 1)
        )
        test_preds = brute_force.tree_predictions(tree, x_test)
        assert (row.tp, row.fp, row.tn, row.fn) == brute_force.confusion(
            test_preds, y_test
        )
        assert row.train_accuracy == pytest.approx(
            (brute_force.tree_predictions(tree, x) == y).mean()
        )
        split_acc = row.train_accuracy, (test_preds == y_test).mean()
        assert accuracies["tree", row.target] == pytest.approx(
            (len(y), len(y_test), *split_acc, split_acc[0] - split_acc[1])
        )

        target_preds = [pred for pred in predictions if pred.target == row.target]
        assert len(target_preds) == len(y) + len(y_test)
        for pred in target_preds:
            assert pred.leaf == brute_force.find_leaf(tree, features[pred.comment_id])
            assert pred.score == pytest.approx(
                tree[pred.leaf][3] / sum(tree[pred.leaf][2:])
            )


def test_depth_sweep_matches_separate_fits(spark, small_dir):
    corpus = brute_force.corpus(small_dir)
    splits = corpus.side("toxic", train=True), corpus.side("toxic", train=False)
    rows = sorted(training.tree_depth_sweep(spark, small_dir).collect())
    assert [row.max_depth for row in rows] == [1, 2, 4, 8]
    for row in rows:
        tree = brute_force.grow_tree(*splits[0], row.max_depth)
        accuracies = [
            (brute_force.tree_predictions(tree, x) == y).mean() for x, y in splits
        ]
        assert [row.n_train, row.n_test] == [len(y) for _, y in splits]
        assert (row.depth, row.num_nodes) == (max(tree).bit_length() - 1, len(tree))
        assert [row.train_accuracy, row.test_accuracy] == pytest.approx(accuracies)


def test_leakage_compares_two_converged_fits(spark, odd_dir, corpus):
    train_mask = (
        corpus.rows[list(LABELS)].isin([0, 1]).all(axis=1) & (corpus.rows.draw < 75)
    ).to_numpy()
    x = corpus.x[train_mask]
    labels = corpus.rows[list(LABELS)][train_mask].astype(int)
    for row in training.co_label_leakage(spark, odd_dir).collect():
        y = labels[row.target].to_numpy()
        assert row.n_train == len(y)
        assert row.loss_text == approx_min_log_loss(x, y)
        assert row.loss_co_labels == approx_min_log_loss(
            np.column_stack([x, labels.drop(columns=row.target)]), y
        )
        assert row.inflation == (
            None if row.auc_text is None else row.auc_co_labels - row.auc_text
        )
    assert (
        training.co_label_logistic(spark, odd_dir)
        .toPandas()
        .groupby("target")
        .n.sum()
        .tolist()
        == [len(x)] * 6
    )


def test_sparse_fits_satisfy_kkt_conditions(spark, small_dir):
    vectors = dict(
        Inputs(spark, small_dir).counts(2**18).select("comment_id", "counts").collect()
    )
    rows = brute_force.corpus(small_dir).rows
    nonzero_cols = np.unique(np.concatenate([v.indices for v in vectors.values()]))
    counts = np.array(
        [vectors[comment_id].toArray()[nonzero_cols] for comment_id in rows.id]
    )
    tfidf_matrix = brute_force.FeatureMatrix(
        rows, counts * np.log((len(rows) + 1) / ((counts > 0).sum(axis=0) + 1))
    )

    coefficients = training.sparse_logistic_wide(spark, small_dir).toPandas()
    assert set(coefficients.target) == set(LABELS)
    for target, model in coefficients.set_index("feature").groupby("target"):
        (x, y), weights = (
            tfidf_matrix.side(target, train=True),
            model.weight.reindex(nonzero_cols, fill_value=0).to_numpy(),
        )
        residuals = brute_force.sigmoid(x @ weights + model.weight[-1]) - y
        gradient = (x - x.mean(axis=0)).T @ residuals / len(y)
        penalties = 0.01 * x.std(axis=0, ddof=1)
        assert len(model) == np.count_nonzero(weights) + 1
        assert abs(residuals.mean()) < 1e-3
        assert (abs(gradient) <= 1.05 * penalties).all()
        np.testing.assert_allclose(
            (-gradient * np.sign(weights))[weights != 0],
            penalties[weights != 0],
            rtol=0.05,
        )


def test_tuning_assigns_folds_by_hash_bucket(spark, odd_dir, corpus):
    buckets = corpus.rows.draw[corpus.rows.toxic.isin([0, 1]) & (corpus.rows.draw < 75)]
    report = training.tune_logistic(spark, odd_dir).collect()
    assert {row[:4] for row in report} == {
        (reg_param, fold, (buckets % 3 != fold).sum(), (buckets % 3 == fold).sum())
        for reg_param in ("0.001", "0.01", "0.1")
        for fold in range(3)
    }
    assert sum(row.is_best for row in report) == 3


def test_new_comments_are_scored_by_the_saved_classifier(
    spark, odd_dir, corpus, folder
):
    predictions = training.categorize_new_comments(
        spark, odd_dir, folder.path
    ).toPandas()
    entries = brute_force.query(
        odd_dir, f"SELECT comment_id AS id, * FROM ({features_sql.TFIDF_NEW_COMMENTS})"
    )
    for model in (folder / "classifier" / "models").read().collect():
        scored = predictions[predictions.target == model.target]
        assert len(scored) == scored.comment_id.nunique() == 15
        x = brute_force.to_dense_matrix(scored.comment_id, entries, "tfidf")
        weights = model.tfidf_weights
        np.testing.assert_allclose(
            scored.score, brute_force.sigmoid(x @ weights + model.intercept), atol=1e-9
        )
        is_labelled = corpus.rows[model.target].isin([0, 1]).to_numpy()
        x = corpus.x[is_labelled]
        y = corpus.rows[model.target][is_labelled].to_numpy(int)
        assert brute_force.log_loss(
            x @ weights + model.intercept, y
        ) == approx_min_log_loss(x, y)


def test_classify_documents_fits_on_labelled_train_split_and_scores_all_rows(
    spark, odd_dir, folder
):
    scored = training.classify_documents(spark, odd_dir, folder.path).toPandas()
    texts_sql = "SELECT doc_id AS id, text FROM documents"
    entries = brute_force.query(
        odd_dir, f"WITH {common_sql.tfidf_ctes(texts_sql)} FROM weights"
    )
    assert (len(scored), scored.label.count()) == (60, 45)
    train = scored[scored.label.notna() & (scored.split == "train")]
    expected = reference_margins(
        brute_force.to_dense_matrix(scored.doc_id, entries, "tfidf")[train.index],
        train.label.to_numpy(int),
    )
    np.testing.assert_allclose(train.score, brute_force.sigmoid(expected), atol=0.01)
    assert sum(
        row.n for row in (folder / "confusion_matrix").read().collect()
    ) == 45 - len(train)


def test_retrained_models_fit_the_merged_corpus(spark, odd_dir):
    merged = brute_force.query(odd_dir, streams_sql.MERGE_NEW_RATINGS).to_pandas()
    texts_sql = f"SELECT comment_id AS id, comment_text AS text FROM ({streams_sql.MERGE_NEW_RATINGS})"
    entries = brute_force.query(
        odd_dir, f"WITH {common_sql.counted(texts_sql)} FROM counts"
    )
    counts = brute_force.to_dense_matrix(merged.comment_id, entries, "tf")
    coefficients = streams.stream_retrain_logistic(spark, odd_dir).toPandas()
    for target in LABELS:
        is_labelled = merged[target].isin([0, 1]).to_numpy()
        x = counts[is_labelled]
        y = merged[target][is_labelled].to_numpy(int)
        intercept, weights = parameters(coefficients, target)
        assert set(coefficients.n_train[coefficients.target == target]) == {len(y)}
        assert brute_force.log_loss(x @ weights + intercept, y) == approx_min_log_loss(
            x, y
        )


def test_classifiers_from_raw_files_match_independent_fits(spark, medium_dir):
    report = {
        row[:2]: row
        for row in files.classify_comment_files(spark, medium_dir).collect()
    }
    records_sql = f"""
        SELECT file_name || ':' || line_no AS id, comment_text AS text, split_part(raw_line, ',', 2) AS comment_id, *
        FROM ({files_sql.PROJECT_COMMENTS}) JOIN ({files_sql.PROJECT_LABELS}) USING (file_name, line_no)
        JOIN comment_lines USING (file_name, line_no)"""
    rows = brute_force.query(
        medium_dir, f"SELECT *, {common_sql.DRAW} AS draw FROM ({records_sql})"
    ).to_pandas()
    weights = brute_force.query(
        medium_dir, f"WITH {common_sql.tfidf_ctes(records_sql)} FROM weights"
    )
    features = brute_force.to_dense_matrix(rows.id, weights, "tfidf")
    for target in LABELS:
        examples = brute_force.FeatureMatrix(
            rows, np.column_stack([features, rows[list(LABELS)].drop(columns=target)])
        )
        (x, y), (x_test, y_test) = examples.side(target, train=True), examples.side(
            target, train=False
        )
        logistic = report["logistic", target]
        tree = report["tree", target]
        reference_tree = brute_force.grow_tree(x, y, 2)
        assert logistic[2:5] == tree[2:5] == (len(y), len(y_test), y_test.sum())
        assert logistic.train_accuracy == pytest.approx(
            ((reference_margins(x, y) > 0) == y).mean(), abs=0.005
        )
        assert tree.train_accuracy == pytest.approx(
            (brute_force.tree_predictions(reference_tree, x) == y).mean()
        )
        assert tree.accuracy == pytest.approx(
            (brute_force.tree_predictions(reference_tree, x_test) == y_test).mean()
        )
    assert (
        min(report["logistic", "toxic"].auc_hard, report["tree", "toxic"].auc_hard)
        > 0.65
    )


def test_new_comment_scores_predict_later_ratings(spark, medium_dir):
    scored = (
        training.categorize_new_comments(spark, medium_dir)
        .where("target = 'toxic'")
        .toPandas()
    )
    ratings = brute_force.query(
        medium_dir,
        f"WITH {common_sql.LATEST_RATINGS} FROM latest WHERE toxic IN (0, 1)",
    )
    joined = scored.merge(ratings.to_pandas(), on="comment_id")
    assert brute_force.auc(joined.score, joined.toxic) > 0.7


@pytest.mark.parametrize(
    "job", [training.multilabel_logistic, training.multilabel_tree]
)
def test_saved_classifier_reproduces_scores_and_temp_files_are_removed(
    spark, odd_dir, folder, job
):
    temp_dir = Folder(spark, shared_root(spark)) / "flamewatch"
    names_before = temp_dir.names()
    job(spark, odd_dir, folder.path)
    assert temp_dir.names() == names_before

    rescored = explode_verdicts(
        CommentClassifier.load(folder).score(Inputs(spark, odd_dir).table()),
        "comment_id",
    ).toPandas()
    joined = (
        (folder / "predictions")
        .read()
        .toPandas()
        .merge(rescored, on=["comment_id", "target"])
    )
    assert joined.score_x.nunique() > 2
    np.testing.assert_allclose(joined.score_x, joined.score_y, atol=1e-9)


def test_from_deployed_rejects_tfidf_models(spark, odd_dir, folder):
    training.logistic_coefficients(spark, odd_dir, folder.path)
    with pytest.raises(ValueError, match="not made for 'counts'"):
        LogisticModels.from_deployed(
            (folder / "models").read(SCHEMAS["deployed_logistic"])
        )


def test_models_are_promoted_only_when_metric_improves(spark, small_dir, tmp_path):
    def evaluate_deployed_models(data_dir):
        """Compute the test set size and promotion metric of each deployed model with DuckDB."""
        auc_scores = brute_force.query(data_dir, scoring_sql.AREA_UNDER_ROC).to_pandas()
        metrics = auc_scores.merge(
            brute_force.query(data_dir, scoring_sql.MODEL_ACCURACY).to_pandas()
        )
        metrics["metric"] = metrics.auc_hard.where(
            metrics.model == "logistic", metrics.accuracy
        )
        return metrics.set_index(["model", "target"]).sort_index()

    report = training.promote_models(spark, small_dir, str(tmp_path / "out")).toPandas()
    report = report.set_index(["model", "target"]).sort_index()
    holdout_dir = shutil.copytree(
        small_dir, tmp_path / "held_out", copy_function=shutil.copyfile
    )
    test_split = brute_force.query(
        small_dir, f"FROM talk_comments WHERE {common_sql.DRAW} >= 75"
    )
    test_split.to_pandas().to_parquet(holdout_dir / "talk_comments.parquet")
    baseline = evaluate_deployed_models(holdout_dir)
    for table in ("deployed_logistic.parquet", "deployed_trees.parquet"):
        pd.read_parquet(tmp_path / "out" / "published" / table).to_parquet(
            holdout_dir / table
        )

    assert 0 < report.promoted.sum() < 12
    assert report.promoted.equals(report.new_metric > report.old_metric)
    assert report.n_test.tolist() == baseline.n.tolist()
    np.testing.assert_allclose(report.old_metric, baseline.metric)
    np.testing.assert_allclose(
        evaluate_deployed_models(holdout_dir).metric,
        report[["old_metric", "new_metric"]].max(axis=1),
    )
