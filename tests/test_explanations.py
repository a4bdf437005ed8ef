"""Tests for term-level explanations of flagged comments. All comments are synthetic."""

import re
from collections import Counter

import pytest

from flamewatch.operators.explanations import explain_predictions
from flamewatch.plans import scoring
from flamewatch.plans.inputs import Inputs
from tests import tables


def write_corpus(directory, comments, n_files=1):
    weights = [0.0] * 1000
    weights[tables.IDIOT], weights[tables.SCUM], weights[tables.CAT] = 2.0, 3.0, -1.0
    rows = [
        tables.comment(comment_id, 1, text, tables.UNRATED)
        for comment_id, text in comments
    ]
    for file_index in range(n_files):
        tables.write_file(
            directory / "talk_comments.parquet" / f"{file_index}.parquet",
            "talk_comments",
            rows,
        )
    word_lists = {
        name: tables.EDGE_CASES[name]
        for name in ("stop_words", "base_nouns", "irregular_nouns")
    }
    return tables.write(
        directory, word_lists | {"deployed_logistic": [("toxic", -1.5, weights)]}
    )


@pytest.mark.parametrize("n_files", [1, 3])
def test_shuffles_once_with_partition_count_scaled_to_input(
    spark, tmp_path, capsys, n_files
):
    scoring.explain_flags(
        spark, write_corpus(tmp_path, [(1, "idiot")], n_files)
    ).explain()
    plan = capsys.readouterr().out
    assert re.findall(r"Exchange hashpartitioning\(comment_id#\w+, (\d+)\)", plan) == [
        str(6 * n_files)
    ]
    assert plan.count("Exchange") == 1
    # Plans print in reverse execution order, so this checks that the explode runs after the shuffle.
    assert plan.index("explode(terms") < plan.index("Exchange")


def test_handles_null_ids_duplicate_ids_and_empty_text(spark, tmp_path):
    unique_comments = [(1, "scum idiot idiots cat"), (2, None), (3, ""), (4, "the cat")]
    same_margin = [(5, "idiot"), (5, "idiot page")]
    different_margins = [
        (6, "scum scum"),
        (6, "idiot"),
        (None, "idiot idiot"),
        (None, "scum"),
    ]
    inputs = Inputs(
        spark, write_corpus(tmp_path, unique_comments + same_margin + different_margins)
    )
    expected = [
        (1, "toxic", 1, "idiot", 2, 4.0, 0.5),
        (1, "toxic", 2, "scum", 1, 3.0, -2.5),
        (5, "toxic", 1, "idiot", 2, 4.0, -3.5),
        (6, "toxic", 1, "scum", 2, 6.0, -1.5),
        (None, "toxic", 1, "idiot", 2, 4.0, -1.5),
    ]
    assert Counter(scoring.explain_flags(spark, inputs.data_dir).collect()) == Counter(
        expected
    )
    shuffled_df = inputs.terms().repartition(5)
    assert Counter(
        explain_predictions(
            shuffled_df, inputs.deployed_logistic, "comment_id"
        ).collect()
    ) == Counter(expected)
