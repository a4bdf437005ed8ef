"""Test the three classifiers against plain Python reference implementations. All texts are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard

from flamewatch.llm.language import fit_languages, with_language
from flamewatch.llm.quality import fit_quality, with_quality
from flamewatch.llm.toxicity import fit_toxicity, with_toxicity
from tests import brute_force
from tests.llm import corpus

LABELS = "doc_id long, mark int"


def words(text):
    return "".join(
        character if character.isalpha() else " " for character in text.lower()
    ).split()


def score_texts(score_fn, spark, texts, model):
    return (
        score_fn(corpus.table(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


class KneserNey:
    """Per-class interpolated bigram models based on continuation counts (distinct tokens preceding each n-gram)."""

    def __init__(self, examples):
        self.before_bigram, self.before_token = (
            [defaultdict(set), defaultdict(set)] for _ in range(2)
        )
        for text, label in examples:
            tokens = [None, None, *self.tokens(text)]
            for predecessor, context, token in zip(tokens, tokens[1:], tokens[2:]):
                self.before_bigram[label][context, token].add(predecessor)
                self.before_token[label][token].add(context)
        self.unigrams = self._discounted(self.before_token, lambda token: None, 2.5, 0)
        self.bigrams = self._discounted(
            self.before_bigram, lambda bigram: bigram[0], 3.5, 3
        )
        self.total = (
            sum(
                len(predecessors)
                for by_token in self.before_token
                for predecessors in by_token.values()
            )
            + 2
        )

    @staticmethod
    def tokens(text):
        return [
            (start == 0, word[start : start + 5])
            for word in words(text)
            for start in range(0, len(word), 5)
        ]

    @staticmethod
    def _discounted(predecessors, get_context, n_stddevs, min_discount):
        """Return each class's discounted n-gram probabilities and their total mass per context."""
        totals, class_models = [Counter(), Counter()], []
        for class_totals, class_predecessors in zip(totals, predecessors):
            for ngram, tokens in class_predecessors.items():
                class_totals[get_context(ngram)] += len(tokens)
        for label in (0, 1):
            probabilities, context_mass = Counter(), Counter()
            for ngram, class_tokens in predecessors[label].items():
                other_tokens = predecessors[1 - label].get(ngram, set())
                context = get_context(ngram)
                odds = (totals[label][context] + 1) / (totals[1 - label][context] + 1)
                noise_margin = n_stddevs * math.sqrt(
                    odds * (len(class_tokens) + len(other_tokens))
                )
                discount = max(
                    0.75
                    + len(class_tokens & other_tokens)
                    + 2.25 * odds * len(other_tokens)
                    + noise_margin,
                    min_discount,
                )
                probabilities[ngram] = max(len(class_tokens) - discount, 0) / (
                    totals[label][context] + 1
                )
                context_mass[context] += probabilities[ngram]
            class_models.append((probabilities, context_mass))
        return class_models

    def probability(self, label, context, token):
        # Unseen tokens get a tiny background probability that is the same in both classes.
        background_prob = (
            sum(len(by_token.get(token, ())) for by_token in self.before_token)
            / self.total
            or 1e-9
        )
        (token_probs, token_mass), (bigram_probs, bigram_mass) = (
            self.unigrams[label],
            self.bigrams[label],
        )
        unigram_prob = token_probs[token] + (1 - token_mass[None]) * background_prob
        return bigram_probs[context, token] + (1 - bigram_mass[context]) * unigram_prob

    def mean_log_ratio(self, text):
        tokens = self.tokens(text)
        bigrams = [*zip([None, *tokens], tokens), ("unseen", "unseen")]
        return np.mean(
            [
                math.log(self.probability(1, *bigram) / self.probability(0, *bigram))
                for bigram in bigrams
            ]
        )


def test_toxicity_matches_kneser_ney_log_likelihood_ratio(spark):
    vocabulary = sorted(set(corpus.random_text(0, 150).split()))

    def make_text(n, toxic):
        markers = ["Zorblish!", "shut up"] if toxic else ["kindly", "up, shut"]
        return " ".join(random.Random(n).choices(vocabulary + markers * 4, k=n % 40))

    examples = [(make_text(n, n % 3 == 0), int(n % 3 == 0)) for n in range(500)]
    docs = corpus.table(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels = corpus.table(
        spark, [(n, label) for n, (_, label) in enumerate(examples)], LABELS
    )
    model = fit_toxicity(docs, labels, "mark")
    reference = KneserNey(examples)
    assert all(
        sum(context_mass.values()) > 0
        for _, context_mass in reference.unigrams + reference.bigrams
    )

    unseen = [
        f"{make_text(n, n % 2)} {corpus.random_text(n, n % 3)}" for n in range(600, 680)
    ]
    for row in score_texts(with_toxicity, spark, unseen, model):
        assert row.log_ratio == pytest.approx(
            reference.mean_log_ratio(row.text), abs=1e-5
        )
        logit = (
            model.calibration.intercept + model.calibration.slopes[0] * row.log_ratio
        )
        assert row.toxicity == pytest.approx(brute_force.sigmoid(logit))


def test_language_scores_match_exact_ngram_overlap(spark):
    def extract_ngrams(text):
        padded = f" {' '.join(words(text))} "
        return [
            padded[start : start + n]
            for n in (2, 3, 4)
            for start in range(len(padded) - n + 1)
        ]

    def make_text(lang_id, seed):
        letters = "abcdéfghijklmnopqrsßtuvwxyzαβγδεζηθικλμ"[
            2 * lang_id : 2 * lang_id + 16
        ]
        return "".join(
            random.Random(seed).choices(
                f" {letters}", [1 / n for n in range(2, 19)], k=400
            )
        )

    examples = [
        (make_text(lang_id, seed), f"l{lang_id}")
        for lang_id in range(11)
        for seed in range(10 + lang_id)
    ]
    freqs = {}
    for lang in {lang for _, lang in examples}:
        lang_ngrams = [
            gram
            for text, text_lang in examples
            if text_lang == lang
            for gram in extract_ngrams(text)
        ]
        freqs[lang] = {
            gram: n / len(lang_ngrams) for gram, n in Counter(lang_ngrams).items()
        }

    def score_language(text, lang):
        lang_freqs = freqs[lang]
        hits = [gram for gram in extract_ngrams(text) if gram in lang_freqs]
        typical = [
            gram
            for gram in hits
            if lang_freqs[gram]
            >= max(other.get(gram, 0) for other in freqs.values()) / 4
        ]
        return (len(hits) + len(typical)) / 2 / len(extract_ngrams(text))

    filters = fit_languages(corpus.table(spark, examples, "text string, lang string"))
    for row in score_texts(
        with_language, spark, [make_text(n % 11, 100 + n) for n in range(33)], filters
    ):
        best_score, lang = max((score_language(row.text, lang), lang) for lang in freqs)
        assert (row.lang_pred, row.lang_score) == (
            lang,
            pytest.approx(best_score, abs=0.005),
        )


def test_quality_matches_logistic_model_of_compressed_sizes(spark):
    def make_text(n):
        spam = " ".join(
            random.Random(n).choices(
                ["BUY", "now!!", "$$$", "click", "4u", "free"], k=n % 70
            )
        )
        return corpus.random_text(n, n % 70) if n % 2 else spam

    labels = corpus.table(spark, [(n, n % 2) for n in range(400)], LABELS)
    model = fit_quality(
        corpus.table(spark, [(n, make_text(n)) for n in range(400)]), labels, "mark"
    )
    assert all(
        b"click" in bad_dict and b"click" not in good_dict
        for bad_dict, good_dict in model.dictionaries
    )

    def get_compressed_size(data, dictionary):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        return len(
            zstandard.ZstdCompressor(
                3, zstd_dict, write_content_size=False, write_dict_id=False
            ).compress(data)
        )

    for row in score_texts(
        with_quality, spark, [make_text(n) for n in range(490, 560)], model
    ):
        data, differences, scores = row.text.encode(), [], []
        for pair, calibration in zip(
            model.dictionaries, model.calibrations, strict=True
        ):
            bad_size, good_size = (
                get_compressed_size(data, dictionary) for dictionary in pair
            )
            differences.append((bad_size - good_size) / (bad_size + good_size))
            features = differences[-1], math.log(
                (min(bad_size, good_size) + 20) / (len(data) + 60)
            )
            scores.append(
                brute_force.sigmoid(
                    calibration.intercept + calibration.slopes @ features
                )
            )
        assert (row.size_difference, row.quality) == pytest.approx(
            (np.mean(differences), np.mean(scores)), abs=1e-12
        )
        assert (
            len(data) < 100
            or (row.size_difference > 0) == (row.quality > 0.5) == row.doc_id % 2
        )
