"""Test the bias audit and inter-rater agreement against brute-force pairwise results, using synthetic data."""

import itertools
import random
from collections import defaultdict

import pytest

from flamewatch.operators import bias
from flamewatch.operators.agreement import krippendorff_alpha
from flamewatch.sources.tables import create_local_df
from tests import brute_force

SCORED = "terms array<string>, verdicts array<struct<target: string, label: int, prediction: int, margin: double>>"
RATINGS = "rating_id long, comment_id long, a int, b int"


@pytest.mark.parametrize("levels_per_band", [5, 1 << 20])
def test_areas_are_those_of_all_pairs(spark, monkeypatch, levels_per_band):
    monkeypatch.setattr(bias, "_LEVELS_PER_BAND", levels_per_band)
    rng, comments = random.Random(8), []
    for i in range(300):
        terms = [
            "every",
            *rng.choices(["a", "A", "é", "b", "c"], k=rng.randrange(4)),
            f"rare{i % 170}",
        ]
        margins = rng.choices(
            [0.0, -0.0, 1e-300, 7 + rng.randrange(9) * 1e-9, rng.randint(-9, 9) / 4],
            k=2,
        )
        labels = rng.choice([0, 0, 1, None]), rng.choice([0, None])
        comments.append(
            (
                terms,
                [
                    (t, label, int(m > 0), m)
                    for t, label, m in zip("xy", labels, margins)
                ],
            )
        )

    expected = {}
    for index, target in enumerate("xy"):
        labeled = [
            (terms, *verdicts[index][1:])
            for terms, verdicts in comments
            if verdicts[index][1] is not None
        ]
        for term in {term for terms, *_ in labeled for term in terms}:
            subgroup = [row[1:3] for row in labeled if term in row[0]]
            aucs = []
            for in_subgroup in (
                {1: True, 0: True},
                {1: False, 0: True},
                {1: True, 0: False},
            ):
                subset = [
                    row for row in labeled if (term in row[0]) == in_subgroup[row[1]]
                ]
                aucs.append(
                    brute_force.auc(
                        [row[3] for row in subset], [row[1] for row in subset]
                    )
                )
            n_pos = sum(label for label, _ in subgroup)
            expected[target, term] = pytest.approx(
                (n_pos, len(subgroup) - n_pos, subgroup.count((0, 1)), *aucs)
            )

    actual = bias.audit_terms(
        create_local_df(spark, comments, SCORED).repartition(3)
    ).collect()
    assert (
        len(actual) == len(expected)
        and {row[:2]: row[2:] for row in actual} == expected
    )


def test_audit_detects_bias_against_benign_term(spark):
    cases = [
        (["group"], 0, 2.0),
        (["group", "slur"], 1, 3.0),
        (["slur"], 1, 1.0),
        (["hello"], 0, -1.0),
        ([], 0, -1.0),
    ]
    comments = [
        (terms, [("x", label, int(margin > 0), margin)])
        for terms, label, margin in cases
    ] * 50
    actual = {
        row.term: row[2:]
        for row in bias.audit_terms(create_local_df(spark, comments, SCORED)).collect()
    }
    assert actual["group"] == (50, 50, 50, 1, 0, 1)
    assert actual["hello"] == (0, 50, 0, None, 1, None)


def test_band_aggregation_limits_shuffle_rows_and_splits_skewed_margins(
    spark, monkeypatch
):
    monkeypatch.setattr(bias, "_LEVELS_PER_BAND", 1000)
    margins = [n / 7 for n in range(2000)] + [100.0] * 2000
    comments = [
        (["a", "b"], [("x", n % 2, 1, margin)]) for n, margin in enumerate(margins)
    ]
    scored_df = create_local_df(spark, comments, SCORED).repartition(4)
    band_counts = bias._tally_by_band(scored_df).collect()
    assert len(band_counts) < 60
    assert max(row.n_positive + row.n_negative for row in band_counts) < 1500


@pytest.mark.parametrize("max_common_terms", [0, 3])
def test_aucs_are_independent_of_max_common_terms(spark, monkeypatch, max_common_terms):
    monkeypatch.setattr(bias, "_MAX_COMMON_TERMS", max_common_terms)
    test_areas_are_those_of_all_pairs(spark, monkeypatch, levels_per_band=70)


def test_alpha_matches_brute_force(spark):
    rng = random.Random(9)
    votes_by_comment = defaultdict(list)
    votes = [
        (n, rng.choice([0, n % 150]), rng.choice([n % 150 % 2] * 4 + [0, 1, -1, None]))
        for n in range(500)
    ]
    for _, comment_id, vote in votes:
        votes_by_comment[comment_id] += [vote] if vote in (0, 1) else []
    units = [unit for unit in votes_by_comment.values() if len(unit) > 1]
    pooled = list(itertools.chain(*units))

    def compute_disagreement(ratings):
        return sum(a != b for a, b in itertools.permutations(ratings, 2)) / (
            len(ratings) - 1
        )

    alpha = pytest.approx(
        1 - sum(map(compute_disagreement, units)) / compute_disagreement(pooled)
    )
    n_disputed = sum(len(set(unit)) == 2 for unit in units)
    n_positive = pooled.count(1)
    n_negative = pooled.count(0)
    rows = [(*row, {0: 1, 1: 0}.get(row[2])) for row in votes + votes[:99]]
    actual = krippendorff_alpha(
        create_local_df(spark, rows, RATINGS).repartition(3), ["a", "b"]
    ).collect()
    assert {row.target: row[1:] for row in actual} == {
        "a": (len(units), n_disputed, n_positive, n_negative, alpha),
        "b": (len(units), n_disputed, n_negative, n_positive, alpha),
    }


def test_alpha_for_perfect_agreement_and_disagreement(spark):
    rows = [(n, n // 2, n // 2 % 2, n % 2) for n in range(8)]
    alpha_df = krippendorff_alpha(
        create_local_df(spark, rows, RATINGS).selectExpr("*", "0 AS c", "-1 AS d"),
        "abcd",
    )
    assert dict(alpha_df.select("target", "alpha").collect()) == {
        "a": 1,
        "b": -0.75,
        "c": None,
        "d": None,
    }
