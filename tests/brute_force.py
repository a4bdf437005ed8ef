"""Brute-force reference implementations in DuckDB and NumPy, used to verify the library's results."""

import string
from dataclasses import dataclass
from functools import cache

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from flamewatch.plans import common_sql
from flamewatch.sources.tables import SCHEMAS, table_path


def query(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    tables = [
        table.sort_by([(field.name, "ascending") for field in sort_fields])
        for table in (actual, expected)
    ]
    pd.testing.assert_frame_equal(
        *(table.to_pandas() for table in tables), rtol=1e-10, atol=1e-12
    )


def clean(text, stop_words, lemmas):
    tokens = [
        token for token in (text or "").lower().split() if token not in stop_words
    ]
    stripped = [
        token.translate(str.maketrans("", "", string.punctuation)) for token in tokens
    ]
    return [lemmas.get(token, token) for token in stripped if token]


@dataclass(frozen=True)
class FeatureMatrix:
    """Rows with ``id``, label and ``draw`` columns, plus a dense TF-IDF matrix in the same row order."""

    rows: pd.DataFrame
    x: np.ndarray

    def side(self, target, train):
        """Return the features and labels of the train or test split, limited to rows labeled for ``target``."""
        mask = (
            self.rows[target].isin([0, 1]) & ((self.rows.draw < 75) == train)
        ).to_numpy()
        return self.x[mask], self.rows[target][mask].to_numpy(int)


def to_dense_matrix(ids, entries, value_col, num_features=1000):
    """Build a dense matrix with one row per ID from a table of ``(id, bucket, value)`` entries."""
    x = np.zeros((len(ids), num_features))
    x[
        pd.Index(ids).get_indexer(entries["id"].to_pylist()),
        entries["bucket"].to_numpy(),
    ] = entries[value_col].to_numpy()
    return x


@cache
def corpus(data_dir):
    rows = query(
        data_dir,
        f"SELECT comment_id AS id, *, {common_sql.DRAW} AS draw FROM talk_comments",
    ).to_pandas()
    return FeatureMatrix(
        rows,
        to_dense_matrix(
            rows.id,
            query(data_dir, f"WITH {common_sql.tfidf_ctes()} FROM weights"),
            "tfidf",
        ),
    )


def sigmoid(margins):
    return np.exp(-np.logaddexp(0, -margins))


def log_loss(margins, y):
    return np.mean(np.logaddexp(0, (1 - 2 * y) * margins))


def fit_logistic_newton(x, y, l2=0.0):
    """Return the intercept and weights minimising log-loss plus ``l2 / 2`` times the squared standardised weights."""
    inputs = np.column_stack([np.ones(len(x)), x])
    penalty = l2 * np.append(0, x.var(axis=0, ddof=1))

    def objective(weights):
        return log_loss(inputs @ weights, y) + penalty @ weights**2 / 2

    weights = np.zeros(inputs.shape[1])
    for _ in range(60):
        p = sigmoid(inputs @ weights)
        scaled = inputs * np.sqrt(p * (1 - p) / len(y))[:, None]
        gradient = inputs.T @ (p - y) / len(y) + penalty * weights
        step = np.linalg.solve(scaled.T @ scaled + np.diag(penalty + 1e-12), gradient)
        previous_loss = objective(weights)
        while objective(weights - step) > previous_loss:
            step /= 2
        weights -= step
        if previous_loss - objective(weights) < 1e-7:
            break
    return weights[0], weights[1:]


def auc(scores, y):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores, y = np.asarray(scores), np.asarray(y)
    positives = scores[y == 1][:, None]
    negatives = scores[y == 0]
    concordance = (positives > negatives) + (positives == negatives) / 2
    return concordance.mean() if concordance.size else None


def gini_gain(y, right_mask):
    def impurity(labels):
        return 2 * labels.sum() * (1 - labels.mean()) if len(labels) else 0.0

    return (impurity(y) - impurity(y[right_mask]) - impurity(y[~right_mask])) / len(y)


def grow_tree(x, y, depth, node=1):
    """Fit a decision tree by exhaustive split search, merging sibling leaves that predict the same class.

    Returns ``{node: (feature, threshold, negatives, positives)}``.
    """
    counts = (int((y == 0).sum()), int((y == 1).sum()))
    best_split, best_gain = None, 0.0
    for feature in range(x.shape[1] if depth and all(counts) else 0):
        values = np.unique(x[:, feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            if (gain := gini_gain(y, x[:, feature] > threshold)) > best_gain + 1e-13:
                best_split, best_gain = (feature, threshold), gain
    if best_split:
        right_mask = x[:, best_split[0]] > best_split[1]
        subtrees = grow_tree(x[~right_mask], y[~right_mask], depth - 1, 2 * node)
        subtrees |= grow_tree(x[right_mask], y[right_mask], depth - 1, 2 * node + 1)
        if (
            len(subtrees) > 2
            or len(
                {
                    positives > negatives
                    for *_, negatives, positives in subtrees.values()
                }
            )
            == 2
        ):
            return {node: (*best_split, *counts)} | subtrees
    return {node: (None, None, *counts)}


def find_leaf(tree, row):
    node = 1
    while tree[node][0] is not None:
        node = 2 * node + int(row[tree[node][0]] > tree[node][1])
    return node


def tree_predictions(tree, x):
    return np.array(
        [tree[leaf][3] > tree[leaf][2] for leaf in (find_leaf(tree, row) for row in x)],
        int,
    )


def confusion(predictions, y):
    """Return the confusion matrix counts as ``(tp, fp, tn, fn)``."""
    return tuple(
        int(((y == label) & (predictions == pred)).sum())
        for label, pred in ((1, 1), (0, 1), (0, 0), (1, 0))
    )
