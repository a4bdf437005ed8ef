"""End-to-end tests from raw files to trained classifiers, via the Python API and the CLI, using synthetic records."""

import hashlib
import os
import random

import pytest

from flamewatch.cli import main
from flamewatch.functions.labels import LABELS
from flamewatch.operators.classifier import CommentClassifier
from flamewatch.operators.cleaning import TextCleaner
from flamewatch.operators.logistic import LogisticModels
from flamewatch.operators.trees import TreeModels
from flamewatch.plans import workflow
from flamewatch.plans.catalog import JOBS
from flamewatch.plans.inputs import Inputs
from flamewatch.sources.storage import Folder
from flamewatch.sources.tables import create_local_df
from tests import tables

N_RECORDS = 300


@pytest.fixture
def files(folder, tmp_path):
    """Write a CSV in which the word ``idiot`` determines ``toxic`` and ``insult`` equals a random ``obscene`` label."""
    rng = random.Random(2)
    lines = ["text,id,a,b,c,set,d,e,f,total"]
    for i in range(N_RECORDS):
        toxic = rng.randint(0, 1)
        obscene = rng.randint(0, 1)
        words = [
            *rng.choices(["page", "edit", "the", "thanks", "source"], k=4),
            "Idiot!" * toxic,
        ]
        lines.append(
            f"{' '.join(words)},c{i},0,{obscene},{obscene},train,0,0,{toxic},0"
        )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "comments.csv").write_text("\n".join(lines))
    return folder / "in"


def fail(*args, **kwargs):
    raise RuntimeError("stopped by the test")


def test_interrupted_run_resumes_without_recomputation_or_duplicates(
    spark, files, folder, monkeypatch
):
    output = folder / "out"
    cleaner = TextCleaner.english(spark)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(TreeModels, "fit", fail)
        workflow.classify_files(files, output, cleaner, co_labels=True)

    monkeypatch.setattr(LogisticModels, "fit", fail)
    report = {
        row[:2]: row
        for row in workflow.classify_files(
            files, output, cleaner, co_labels=True
        ).collect()
    }

    digests = [hashlib.md5(f"42:c{i}".encode()).hexdigest() for i in range(N_RECORDS)]
    n_test = sum(int(digest[:8], 16) % 100 >= 75 for digest in digests)
    assert set(report) == {
        (model, target) for model in ("logistic", "tree") for target in LABELS
    }
    for (_, target), row in report.items():
        assert (row.n_train, row.n_test) == (N_RECORDS - n_test, n_test)
        assert (row.tp + row.tn, row.train_accuracy) == (n_test, 1.0)
        assert row.auc_hard == (
            1.0 if target in ("toxic", "insult", "obscene") else None
        )
    row_counts = {
        "quarantine": 1,
        "cleaned": N_RECORDS + 1,
        "features": N_RECORDS,
        "idf": 1000,
        "label_correlations": 6,
    }
    row_counts |= {"logistic/coefficients": 3 * 1006, "tree/shapes": 6}
    row_counts |= {"logistic/predictions": 6 * n_test, "tree/predictions": 6 * n_test}
    assert {name: (output / name).read().count() for name in row_counts} == row_counts


def test_resume_rejects_added_input_file(files, folder, tmp_path):
    workflow.ingest_files(files, folder / "out")
    (tmp_path / "in" / "more.csv").write_text("more,c,0,0,0,train,0,0,0,0")
    with pytest.raises(ValueError, match="another 'input'"):
        workflow.ingest_files(files, folder / "out")


def rewrite_file_with_same_size(path):
    """Rewrite a file without changing its size and advance its modification time by one second."""
    path.write_bytes(path.read_bytes())
    os.utime(path, (path.stat().st_mtime + 1,) * 2)


def test_resume_rejects_modified_label(files, folder, tmp_path):
    workflow.ingest_files(files, folder / "out")
    csv_path = tmp_path / "in" / "comments.csv"
    csv_path.write_text(csv_path.read_text().replace("train,0,0,0", "train,0,0,1", 1))
    with pytest.raises(ValueError, match="another 'input'"):
        workflow.ingest_files(files, folder / "out")


def test_resume_rejects_modified_word_list_with_same_size(
    spark, files, folder, tmp_path
):
    word_lists_dir = tables.write(tmp_path / "word lists", tables.EDGE_CASES)
    for _ in range(2):
        workflow.featurize_files(
            files, folder / "out", Inputs(spark, word_lists_dir).cleaner
        )
    rewrite_file_with_same_size(tmp_path / "word lists" / "base_nouns.parquet")
    with pytest.raises(ValueError, match="another 'word_lists'"):
        workflow.featurize_files(
            files, folder / "out", Inputs(spark, word_lists_dir).cleaner
        )


def test_featurize_parses_raw_files_once_and_writes_counts_once(
    spark, files, folder, monkeypatch
):
    original_write, write_calls = Folder.write, []

    def spy_write(table, df, *args, **kwargs):
        write_calls.append(
            (
                any(file.endswith(".csv") for file in df.inputFiles()),
                "counts" in df.columns,
            )
        )
        original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(Folder, "write", spy_write)
    workflow.featurize_files(files, folder / "out", TextCleaner.english(spark))
    assert [sum(column) for column in zip(*write_calls)] == [1, 1]


def test_resume_rejects_different_word_lists(spark, files, folder, odd_dir):
    workflow.featurize_files(files, folder / "out", TextCleaner.english(spark))
    with pytest.raises(ValueError, match="another 'word_lists'"):
        workflow.featurize_files(files, folder / "out", Inputs(spark, odd_dir).cleaner)


def test_classify_files_command_uses_only_text_features(files, folder):
    main(["classify-files", files.path, (folder / "out").path])
    accuracy = {
        row[:2]: row.accuracy for row in (folder / "out" / "report").read().collect()
    }
    assert accuracy["logistic", "toxic"] == accuracy["tree", "toxic"] == 1.0
    assert max(accuracy["logistic", "insult"], accuracy["tree", "insult"]) < 0.75

    # Plurals must be lemmatized even though no word lists were passed and the input has only the singular forms.
    classifier = CommentClassifier.load(folder / "out" / "tree")
    unseen_df = create_local_df(
        folder.spark, [("The idiots' pages",)], "comment_text string"
    )
    assert classifier.cleaner.with_terms(unseen_df).first().terms == ["idiot", "page"]
    assert classifier.score(unseen_df).first().verdicts[-1].prediction == 1


def test_watch_files_command_ingests_each_file_once_regardless_of_age(
    spark, files, folder, odd_dir, tmp_path
):
    command = [
        "watch-files",
        files.path,
        (folder / "out").path,
        "--word-lists",
        odd_dir,
    ]
    main(command)
    (tmp_path / "in" / "more.csv").write_text("the geese,c,0,0,0,train,0,0,0,0")
    os.utime(tmp_path / "in" / "more.csv", (1e9, 1e9))
    main(command)
    records_df = spark.read.parquet((folder / "out" / "records").path)
    assert records_df.count() == N_RECORDS + 1
    assert records_df.filter("file_name = 'more.csv'").first().clean_text == "goose"


def test_watch_files_command_uses_saved_lemmas_and_rejects_different_word_lists(
    spark, folder, tmp_path
):
    corpus_df = create_local_df(spark, [("cat",)], "comment_text string")
    TextCleaner.english(spark).with_lexicon_of(corpus_df, folder / "model")
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "new.csv").write_text("the cats,c,0,0,0,train,0,0,0,0")
    command = ["watch-files", (folder / "in").path, (folder / "out").path]
    for _ in range(2):
        main([*command, "--classifier", (folder / "model").path])
    assert [
        row.clean_text
        for row in spark.read.parquet((folder / "out" / "records").path).collect()
    ] == ["cat"]
    with pytest.raises(ValueError, match="word_lists"):
        main(command)


def test_scoring_requires_only_saved_classifier_and_feed(
    folder, odd_dir, empty_dir, tmp_path
):
    model_dir = (folder / "model").path
    feed_dir = tmp_path / "feed"
    main(["train", odd_dir, model_dir])
    score_command = ["score", str(feed_dir), model_dir, (folder / "out").path]
    tables.write(feed_dir, {"comment_feed": tables.EDGE_CASES["comment_feed"]})
    main(score_command)
    assert (folder / "out" / "predictions").read().count() == 15 * 6

    rewrite_file_with_same_size(next((tmp_path / "model" / "models").glob("part-*")))
    with pytest.raises(ValueError, match="another 'classifier'"):
        main(score_command)
    tables.write(feed_dir, {"comment_feed": []})
    with pytest.raises(ValueError, match="another 'feed'"):
        main(score_command)
    with pytest.raises(ValueError, match="another 'corpus'"):
        main(["train", empty_dir, model_dir])
    with pytest.raises(FileExistsError):
        CommentClassifier.load(folder / "model").save(folder / "model")


@pytest.mark.parametrize("job", ["label_total", "clean_comments"])
def test_run_command(folder, odd_dir, capsys, job):
    main(["run", job, odd_dir, "--output", folder.path])
    assert "comment_id" in capsys.readouterr().out
    assert (folder / "result").read().count() == 77


def test_list_command(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
