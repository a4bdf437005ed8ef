"""Regression tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from flamewatch.plans.catalog import JOBS

SCANS = [
    "project_comments",
    "project_labels",
    "split_sentences",
    "tokenize_words",
    "strip_punctuation",
    "lemmatize_tokens",
    "join_tokens",
    "train_test_split",
    "hashed_term_frequencies",
]

SUMMARIES = [
    "top_terms_per_label",
    "approx_frequent_terms",
    "bucket_terms",
    "cleaning_stage_counts",
    "feature_ranges",
    "feature_label_correlations",
    "threshold_sweep",
    "worst_errors",
    "page_toxicity",
    "confusion_matrix",
    "area_under_roc",
]


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(job_name):
        JOBS[job_name](spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SCANS)
def test_row_wise_jobs_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize("name", SUMMARIES)
def test_comment_text_is_scanned_and_cleaned_once_in_batches(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"FileScan parquet \[[^]]*comment_text", plan)) == 1
    assert len(re.findall(r"(clean_terms|count_terms|lemmatize)\(", plan)) == 1
    assert not re.search(
        "BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin", plan
    )


@pytest.mark.parametrize(
    "name",
    ["label_correlations", "label_combinations", "label_total_check", "split_counts"],
)
def test_label_statistics_prune_comment_text_column(plan_of, name):
    assert "comment_text" not in plan_of(name)


@pytest.mark.parametrize("name", ["worst_errors", "top_terms_per_label"])
def test_top_k_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_each_line_is_split_once(plan_of):
    assert plan_of("project_labels").count("split(") == 1


@pytest.mark.parametrize(
    "name", ["confusion_matrix", "area_under_roc", "compare_models"]
)
def test_both_deployed_model_families_are_scored_in_one_python_stage(plan_of, name):
    assert plan_of(name).count("ArrowEvalPython") == 1
