"""Check exact and approximate metrics against brute-force reference results."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from flamewatch.functions.labels import LABELS
from flamewatch.operators import evaluation, vocabulary
from flamewatch.plans import common_sql, scoring, scoring_sql, text
from tests import brute_force

RNG = np.random.default_rng(11)
Y = RNG.integers(0, 2, 4000)
SCORES = {
    "spread": RNG.normal(Y, 1),
    "tied": np.where(RNG.random(4000) < 0.4, 0.25, np.floor(RNG.normal(Y, 1))),
    "crowded": -3 + 1e-9 * RNG.normal(Y, 1),
    "extreme": RNG.choice(
        [-np.inf, -1e308, -1.0, -5e-324, -0.0, 0.0, 5e-324, 1e-300, 1e308, np.inf], 4000
    ),
}
EXPECTED_AUCS = {
    kind: brute_force.auc(scores, Y) for kind, scores in SCORES.items()
} | {"absent": None}


@pytest.fixture(scope="module")
def predictions(spark):
    tables = [
        pa.table(
            {
                "kind": [kind] * len(Y),
                "label": Y,
                "score": scores,
                "prediction": (scores > 0.5).astype(float),
            }
        )
        for kind, scores in SCORES.items()
    ]
    return evaluation.with_group_placeholders(
        spark.createDataFrame(pa.concat_tables(tables)).repartition(5), kind=["absent"]
    )


def test_exact_auc_matches_pairwise_reference(predictions):
    aucs = {
        row.kind: row.auc_score
        for row in evaluation.area_under_roc(predictions, ["kind"]).collect()
    }
    assert aucs == pytest.approx(EXPECTED_AUCS, abs=1e-12)


def test_auc_matches_mllib(predictions):
    tied_df = predictions.where("kind = 'tied'")
    row = evaluation.area_under_roc(tied_df, ["kind"]).first()
    for column, auc in (("score", row.auc_score), ("prediction", row.auc_hard)):
        assert auc == pytest.approx(
            BinaryClassificationEvaluator(rawPredictionCol=column, numBins=0).evaluate(
                tied_df
            )
        )


@pytest.mark.parametrize("max_error", [0.002, 0.05])
def test_approx_auc_is_within_error_bound(predictions, max_error):
    rows = evaluation.approx_area_under_roc(
        predictions, ["kind"], max_error=max_error
    ).collect()
    assert {row.kind: row.auc for row in rows} == pytest.approx(
        EXPECTED_AUCS, abs=max_error
    )


def test_score_equal_to_threshold_is_not_flagged(spark):
    thresholds = np.arange(101) / 100
    scores = np.concatenate(
        [thresholds, np.nextafter(thresholds, 0), np.nextafter(thresholds, 1)]
    )
    df = spark.createDataFrame(
        pa.table(
            {"kind": ["all"] * len(scores), "label": [1] * len(scores), "score": scores}
        )
    )
    true_positives = {
        row.threshold_pct: row.tp
        for row in evaluation.threshold_sweep(df, ["kind"]).collect()
    }
    assert true_positives == {pct: (scores > pct / 100).sum() for pct in range(1, 100)}


def test_sketches_stay_within_error_bounds_when_vocabulary_exceeds_capacity(spark):
    df = spark.range(400_000, numPartitions=3).selectExpr(
        "array('hot', concat('rare', id), concat('word', floor(sqrt(id)))) AS terms",
        *(f"int(id < 1000) AS {label}" for label in LABELS),
    )
    exact_counts = Counter(f"word{int(n**0.5)}" for n in range(400_000)) + Counter(
        hot=400_000
    )
    check_frequent_terms(
        vocabulary.approx_frequent_terms(df).collect(), exact_counts, 1_200_000
    )
    sizes = {
        row.scope: row.n_terms
        for row in vocabulary.approx_vocabulary_size(df).collect()
    }
    assert sizes == pytest.approx(
        {"all": 400_000 + len(exact_counts)} | dict.fromkeys(LABELS, 1033), rel=0.05
    )


def check_frequent_terms(rows, exact_counts, total_tokens):
    assert {term for term, n in exact_counts.items() if n >= total_tokens / 1000} <= {
        row.term for row in rows
    }
    for row in rows:
        assert row.total_tokens == total_tokens
        assert exact_counts[row.term] >= 0.0008 * total_tokens
        assert abs(row.n_tokens - exact_counts[row.term]) <= 0.0002 * total_tokens


@pytest.fixture(params=["odd_dir", "empty_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_vocabulary_jobs(spark, data_dir):
    sql = f"WITH {common_sql.cleaning_ctes()} FROM talk_comments LEFT JOIN terms ON id = comment_id"
    tokens = (
        brute_force.query(data_dir, sql)
        .select(["comment_id", "term", *LABELS])
        .to_pandas()
    )
    frequent_terms = text.approx_frequent_terms(spark, data_dir).collect()
    check_frequent_terms(
        frequent_terms, Counter(tokens.term.dropna()), tokens.term.count()
    )

    sizes = text.approx_vocabulary_size(spark, data_dir).collect()
    assert [row.scope for row in sizes] == ["all", *LABELS]
    for row in sizes:
        scope_tokens = tokens if row.scope == "all" else tokens[tokens[row.scope] == 1]
        assert (row.n_comments, row.n_tokens) == (
            scope_tokens.comment_id.nunique(),
            scope_tokens.term.count(),
        )
        assert row.n_terms == pytest.approx(scope_tokens.term.nunique(), rel=0.05)


def test_approx_auc_job(spark, data_dir):
    exact = brute_force.query(
        data_dir,
        f"FROM ({scoring_sql.AREA_UNDER_ROC}) WHERE model = 'logistic' ORDER BY target",
    )
    estimates = sorted(scoring.approx_area_under_roc(spark, data_dir).collect())
    for row, expected in zip(estimates, exact.to_pylist(), strict=True):
        assert row[:3] == (
            expected["target"],
            expected["n_positive"],
            expected["n_negative"],
        )
        assert row.auc == pytest.approx(expected["auc_score"], abs=0.002)


def test_approx_score_cutoffs_job(spark, data_dir):
    sql = f"WITH {common_sql.logistic_score_ctes(common_sql.FEED)} FROM logistic"
    scores = brute_force.query(data_dir, sql).to_pandas()
    rows = sorted(scoring.approx_score_cutoffs(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (label, pct) for label in LABELS for pct in (1, 5, 10)
    ]
    for row in rows:
        margins = np.sort(scores.margin[scores.target == row.target])
        assert row.n == len(margins)
        rank_errors = abs(
            np.flatnonzero(margins == row.cutoff)
            + 1
            - row.n * (1 - row.review_pct / 100)
        )
        assert rank_errors.min() <= 0.001 * row.n + 1 if row.n else row.cutoff is None
