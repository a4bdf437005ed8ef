"""Test quality, toxicity and language classifiers on held-out documents and edge cases. Inline texts are synthetic."""

import random
import shutil
import zlib
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flamewatch.llm import jobs, language
from flamewatch.llm.calibration import fit_calibration
from flamewatch.llm.language import LanguageFilters, fit_languages, with_language
from flamewatch.llm.quality import fit_quality, with_quality
from flamewatch.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from flamewatch.sources.tables import table_path
from tests import brute_force
from tests.llm import corpus

LABELS = "doc_id long, mark int"
CLASSIFIERS = [
    (fit_quality, with_quality, "quality"),
    (fit_toxicity, with_toxicity, "toxicity"),
]


def read(data_dir, name):
    return pd.read_parquet(table_path(data_dir, name))


def in_fold(doc_ids, fold_index, n_folds):
    return [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold_index for doc_id in doc_ids
    ]


@pytest.mark.parametrize(
    ("job", "label", "fold", "threshold"),
    [
        (jobs.quality_scores, "quality", (2, 4), 0.7),
        (jobs.toxicity_scores, "toxic", (0, 5), 0.5),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, job, label, fold, threshold
):
    scored = job(spark, medium_dir).toPandas().sort_values("doc_id")
    labels = read(medium_dir, "labels")
    assert scored.doc_id.tolist() == sorted(read(medium_dir, "documents").doc_id)
    assert scored.held_out.tolist() == in_fold(scored.doc_id, *fold)
    assert (scored.predicted == (scored.score >= threshold)).all()
    held_out = scored[scored.held_out].merge(labels)
    assert brute_force.auc(held_out.score, held_out[label]) > 0.95
    assert (held_out.predicted == held_out[label]).mean() > 0.93

    labels.loc[labels.doc_id.isin(held_out.doc_id), label] ^= 1
    labels.to_parquet(table_path(tmp_path, "labels"))
    shutil.copy(table_path(medium_dir, "documents"), tmp_path)
    assert (
        job(spark, str(tmp_path)).toPandas().sort_values("doc_id").score.tolist()
        == scored.score.tolist()
    )


@pytest.mark.parametrize(("fit", "score", "column"), CLASSIFIERS)
def test_handles_edge_case_rows(spark, odd_docs, fit, score, column):
    rows = [
        (1, 0),
        (2, 1),
        (4, 1),
        (4, 1),
        (5, 0),
        (5, 1),
        (6, None),
        (7, 1),
        (8, -1),
        (None, 1),
        (10, 0),
        (99, 1),
    ]
    model = fit(
        odd_docs,
        corpus.with_conflicting_columns(
            corpus.table(spark, [*rows, (2**62, 1)], LABELS)
        ),
        "mark",
    )
    scored = score(odd_docs, model).select("text", column).collect()
    assert len(scored) == len(corpus.EDGE_CASE_DOCS)
    assert all(0 <= value <= 1 for _, value in scored)
    assert len({(text or "", value) for text, value in scored}) == len(
        {text or "" for text, _ in scored}
    )


@pytest.mark.parametrize(("fit", "score", "column"), CLASSIFIERS)
def test_scores_are_constant_when_training_data_lacks_a_class(
    spark, no_docs, fit, score, column
):
    docs = corpus.table(spark, [(n, corpus.random_text(n, 30)) for n in range(20)])
    for examples, rows in [
        (no_docs, [(1, 1)]),
        (docs, []),
        (docs, [(n, 0) for n in range(10)]),
    ]:
        model = fit(examples, corpus.table(spark, rows, LABELS), "mark")
        (constant_score,) = {row[column] for row in score(docs, model).collect()}
        assert constant_score < 0.5
    assert score(no_docs, model).count() == 0


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_toxicity_learns_stems_and_phrases_and_does_not_truncate_texts(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr("flamewatch.llm.labels.MAX_BROADCAST_LABELS", max_broadcast)

    def make_text(n, *markers):
        return " ".join(
            f"{corpus.random_text(10 * n + i, 8)} {marker}"
            for i, marker in enumerate(markers)
        )

    rows = [
        (n, make_text(n, f"zorbl{corpus.random_text(n, 1)}", "shut up"))
        for n in range(60)
    ]
    rows += [(n, make_text(n, "shut", "up")) for n in range(60, 600)]
    labels = corpus.table(spark, [(n, int(n < 60)) for n in range(600)], LABELS)
    model = fit_toxicity(corpus.table(spark, rows), labels, "mark")

    toxic_suffix_text = corpus.random_text(1, 20_000) + " zorblxy" * 3000
    unseen = corpus.table(
        spark,
        enumerate(
            [
                make_text(700, "zorblxy"),
                make_text(701, "shut up"),
                toxic_suffix_text,
                make_text(702, "up", "shut"),
            ]
        ),
    )
    filtered = drop_toxic(corpus.with_conflicting_columns(unseen), model)
    assert filtered.columns == corpus.with_conflicting_columns(unseen).columns
    assert [row.doc_id for row in filtered.collect()] == [3]


@pytest.mark.parametrize("n_toxic", [200, 300, 400])
def test_detects_toxic_words_and_phrases_when_toxic_labels_are_common(spark, n_toxic):
    # Synthetic toxicity markers: a word unique to toxic texts, or two ordinary words in an order unique to them.
    def make_text(n, toxic):
        marker = ("zorbl", "shut up")[n % 2] if toxic else ("", "up shut")[n % 2]
        return f"{corpus.random_text(2 * n, 10)} {marker} {corpus.random_text(2 * n + 1, 10)}"

    examples = corpus.table(spark, [(n, make_text(n, n < n_toxic)) for n in range(600)])
    labels = corpus.table(spark, [(n, int(n < n_toxic)) for n in range(600)], LABELS)
    unseen = corpus.table(spark, [(n, make_text(n, n < 700)) for n in range(600, 800)])
    retained_ids = (
        drop_toxic(unseen, fit_toxicity(examples, labels, "mark")).toPandas().doc_id
    )
    assert (retained_ids < 700).sum() <= 5 and (retained_ids >= 700).sum() >= 95


@pytest.mark.parametrize("n_toxic", [60, 300, 400])
def test_benign_texts_are_not_toxic_regardless_of_class_balance(spark, n_toxic):
    def make_text(n, toxic):
        return " ".join(
            corpus.random_text(4 * n + i, 5) + " zorbl" * toxic
            for i in range(1 + n % 4)
        )

    examples = corpus.table(spark, [(n, make_text(n, n < n_toxic)) for n in range(600)])
    model = fit_toxicity(
        examples,
        corpus.table(spark, [(n, int(n < n_toxic)) for n in range(600)], LABELS),
        "mark",
    )
    benign = [None, "", "123", "hello", *(make_text(n, False) for n in range(700, 720))]
    unseen = corpus.table(
        spark, enumerate([*benign, *(make_text(n, True) for n in range(800, 820))])
    )
    assert sorted(row.doc_id for row in drop_toxic(unseen, model).collect()) == list(
        range(len(benign))
    )


def test_calibration_is_fitted_on_held_out_texts(spark):
    # Half of the 300 toxic texts share a synthetic word. All other texts repeat a unique word enough to memorize it.
    def make_text(n):
        return corpus.random_text(n, 40).replace(" ", f" {chr(0x4E00 + max(n, 149))} ")

    labels = corpus.table(spark, [(n, int(n < 300)) for n in range(750)], LABELS)
    examples = corpus.table(spark, [(n, make_text(n)) for n in range(750)])
    model = fit_toxicity(examples, labels, "mark")
    scored = with_toxicity(
        corpus.table(spark, [(n, make_text(n)) for n in range(800, 850)]), model
    ).toPandas()
    held_out = examples.where(
        "pmod(xxhash64(text), 5) = 0 AND doc_id >= 150"
    ).toPandas()
    assert (
        0.15
        < scored.toxicity.mean()
        == pytest.approx((held_out.doc_id < 300).mean(), abs=0.02)
    )


def test_stop_word_common_to_both_classes_is_not_toxic(spark):
    def make_text(n):
        return corpus.random_text(n, 100).replace(
            " ", " and "
        ) + f" {corpus.random_text(n + 600, 1)} zorbl" * (n < 60)

    labels = corpus.table(spark, [(n, int(n < 60)) for n in range(600)], LABELS)
    model = fit_toxicity(
        corpus.table(spark, [(n, make_text(n)) for n in range(600)]), labels, "mark"
    )
    scored = with_toxicity(
        corpus.table(spark, enumerate(["and", "xyzzy", "zorbl"])), model
    )
    common, unknown, toxic = (
        row.log_ratio for row in scored.orderBy("doc_id").collect()
    )
    assert common == pytest.approx(unknown) and toxic > unknown


def test_bigram_broadcast_limit_does_not_change_scores(spark, odd_docs, no_docs):
    phrases = [("shut", "up"), ("get", "lost"), ("go", "away"), ("buzz", "off")]

    def make_text(n, toxic):
        markers = (" ".join(phrase[:: 1 if toxic else -1]) for phrase in phrases)
        return " ".join(
            f"{corpus.random_text(10 * n + i, 6)} {marker}"
            for i, marker in enumerate([*markers, ""])
        )

    examples = corpus.table(spark, [(n, make_text(n, n < 60)) for n in range(600)])
    labels = corpus.table(spark, [(n, int(n < 60)) for n in range(600)], LABELS)
    unseen = corpus.table(
        spark, [(700, make_text(700, True) * 2)] * 3 + [(701, make_text(701, False))]
    )
    docs = odd_docs.unionByName(unseen, allowMissingColumns=True)
    broadcast_model, split_model = (
        fit_toxicity(examples, labels, "mark", max_broadcast_bigrams=size)
        for size in (1000, 1)
    )
    assert (
        broadcast_model.rare is None
        and split_model.rare.table.count()
        == len(broadcast_model.ratio.bigrams) - 1
        >= 3
    )

    expected = with_toxicity(docs, broadcast_model).collect()
    assert corpus.bag(with_toxicity(docs, split_model).collect()) == corpus.bag(
        expected
    )
    assert [row.doc_id for row in expected if row.toxicity >= 0.5] == [700] * 3
    assert with_toxicity(no_docs, split_model).count() == 0


def test_calibration_recovers_coefficients_and_stays_finite_on_separable_classes():
    rng = np.random.default_rng(0)
    x = rng.normal(5, 2, (20_000, 1))
    fitted = fit_calibration(
        x, (rng.random(len(x)) < brute_force.sigmoid(1.5 * x[:, 0] - 7)).astype(int)
    )
    assert (fitted.intercept, fitted.slopes[0]) == pytest.approx((-7, 1.5), rel=0.05)
    separable = np.array([[0.0], [1.0]])
    assert fit_calibration(separable, np.array([0, 1]), np.array([8, 8]))(
        separable
    ) == pytest.approx([0.1, 0.9], abs=0.01)


def test_predicts_held_out_languages_without_leakage(spark, medium_dir, tmp_path):
    docs = read(medium_dir, "documents").sort_values("doc_id", ignore_index=True)
    scored = (
        jobs.languages(spark, medium_dir)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    assert scored.held_out.tolist() == in_fold(scored.doc_id, 1, 3)
    assert scored.score.between(0, 1).all()
    assert (scored.lang_pred == docs.lang)[scored.held_out].mean() > 0.98

    docs.loc[scored.held_out, "lang"] = "xx"
    docs.to_parquet(table_path(tmp_path, "documents"))
    assert (
        jobs.languages(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
        .equals(scored)
    )


def test_identifies_three_hundred_languages(spark):
    def make_text(lang_id, seed):
        alphabet = [chr(0x4E00 + 3 * lang_id + offset) for offset in range(6)]
        return "".join(random.Random(seed).choices([*alphabet, " "], k=300))

    examples = [
        (make_text(lang_id, seed), f"l{lang_id}")
        for lang_id in range(300)
        for seed in range(5)
    ]
    filters = fit_languages(corpus.table(spark, examples, "text string, lang string"))
    unseen = corpus.table(
        spark, [(lang_id, make_text(lang_id, 99)) for lang_id in range(300)]
    )
    assert all(
        row.lang_pred == f"l{row.doc_id}"
        for row in with_language(unseen, filters).collect()
    )


def test_saturated_filters_respect_size_limit_and_preserve_recall_and_accuracy(spark):
    def make_text(lang, seed):
        if lang == "latin":
            return corpus.random_text(seed, 60)
        alphabet = random.Random(lang).sample(range(0x4E00, 0x4E00 + 3000), 3000)
        return "".join(
            map(
                chr,
                random.Random(seed).choices(
                    alphabet, [1 / n for n in range(1, 3001)], k=400
                ),
            )
        )

    sizes = {"large": 1500, "small": 150, "latin": 100}
    examples = [
        (make_text(lang, seed), lang)
        for lang, size in sizes.items()
        for seed in range(size)
    ]
    filters = fit_languages(
        corpus.table(spark, examples, "text string, lang string"),
        max_filter_bytes=800_000,
    )
    assert (
        sum(
            bloom_filter.slots.nbytes
            for pair in filters.slices[0]
            for bloom_filter in pair
        )
        <= 800_000
    )
    assert filters.slices[0][-1][0].false_positive_rates.max() > 0.95
    for order, hashes, _ in language._iter_ngram_hashes(
        pa.array([text for text, _ in examples[:1500]])
    ):
        assert (
            filters.slices[0][order][0].masks(language._compute_probe_hashes(hashes))
            & 1
        ).all()

    unseen = [
        (make_text(lang, 9000 + seed)[:100], lang)
        for lang in sizes
        for seed in range(100)
    ]
    scored = with_language(
        corpus.table(spark, unseen, "text string, lang string"), filters
    ).toPandas()
    assert (scored.lang_pred == scored.lang).mean() > 0.99


def test_language_filter_contains_rare_and_loanword_ngrams(spark):
    rare_word, loanword = "жщюя", "λόγος"
    examples = [
        (f"{corpus.random_text(1, 40_000)} {rare_word} {loanword}", "aa"),
        (f"{loanword} " * 60_000, "bb"),
    ]
    filters = fit_languages(corpus.table(spark, examples, "text string, lang string"))
    for order, hashes, _ in language._iter_ngram_hashes(pa.array([loanword])):
        assert (
            filters.slices[0][order][0].masks(language._compute_probe_hashes(hashes))
            == 0b11
        ).all()

    scored = (
        with_language(corpus.table(spark, enumerate([rare_word, loanword])), filters)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.lang_score) for row in scored] == [("aa", 1), ("bb", 1)]


def test_text_is_not_attributed_to_larger_language_that_quotes_it(spark):
    quoted = "ένας μικρός λόγος"
    examples = [(f"{corpus.random_text(1, 1000)} {quoted}", "aa"), (quoted, "bb")]
    filters = fit_languages(corpus.table(spark, examples, "text string, lang string"))
    assert (
        with_language(corpus.table(spark, [(1, quoted)]), filters).first().lang_pred
        == "bb"
    )


def test_ngram_hashes_are_independent_of_chunk_size(monkeypatch):
    def collect_ngram_hashes():
        chunks = language._iter_ngram_hashes(
            pa.array([corpus.random_text(1, 50), "", "a", corpus.random_text(2, 9)])
        )
        return corpus.bag(
            pair for _, hashes, rows in chunks for pair in zip(hashes, rows)
        )

    expected = collect_ngram_hashes()
    monkeypatch.setattr(language, "_MAX_GRAMS_AT_ONCE", 7)
    assert collect_ngram_hashes() == expected


def test_language_scores_correct_for_filter_false_positives(spark):
    train_text = corpus.random_text(1, 300)
    fitted = fit_languages(
        corpus.table(spark, [(train_text, "real")], "text string, lang string")
    )

    def with_noise(bloom_filter):
        noise = (np.random.default_rng(0).random(len(bloom_filter.slots)) < 0.9).astype(
            np.uint8
        )
        return replace(bloom_filter, slots=bloom_filter.slots | noise << 1)

    filters = LanguageFilters(
        ("real", "full"),
        [0, 1],
        [[list(map(with_noise, pair)) for pair in fitted.slices[0]]],
    )
    foreign_text = "".join(
        random.Random(0).choices("абвгдежзиклмнопрст ", k=len(train_text))
    )
    row = with_language(
        corpus.table(spark, [(1, train_text + foreign_text)]), filters
    ).first()
    assert (row.lang_pred, row.lang_score) == ("real", pytest.approx(0.5, abs=0.05))


def test_language_identification_handles_edge_case_rows(spark, odd_docs, no_docs):
    docs = odd_docs.unionByName(
        corpus.table(spark, [(12, "123 !? 😀")]), allowMissingColumns=True
    )
    tied = [
        docs.withColumn("lang", F.when(F.col("doc_id") != 4, lang))
        for lang in ("bb", "aa")
    ]
    scored = with_language(docs, fit_languages(tied[0].union(tied[1]))).collect()
    assert len(scored) == len(corpus.EDGE_CASE_DOCS) + 1
    for row in scored:
        assert row.lang_pred == (
            "aa" if any(map(str.isalpha, row.text or "")) else "und"
        )
        assert 0 <= row.lang_score <= (row.lang_pred != "und")

    empty_filters = fit_languages(no_docs.withColumn("lang", F.lit("aa")))
    assert {
        (row.lang_pred, row.lang_score)
        for row in with_language(docs, empty_filters).collect()
    } == {("und", 0)}
    assert with_language(no_docs, empty_filters).count() == 0
