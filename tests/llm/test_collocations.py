"""Test phrase counts and collocations against brute-force counts of every phrase. Inline texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flamewatch.llm import jobs, jobs_sql, pair_tiles
from flamewatch.llm.collocations import (
    _iter_merge_buckets,
    score_collocations,
    get_top_collocations,
)
from flamewatch.llm.phrases import find_frequent_phrases
from tests import brute_force
from tests.llm import corpus

TEXTS = "text string, lang string"
COUNTS = "lang string, phrase string, n_words int, n long"


def expected_counts(rows, max_words, min_count):
    counts = Counter()
    for text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for length in range(min(max_words, len(words) - start) + 1):
                    counts[
                        "und" if lang is None else lang,
                        tuple(words[start : start + length]),
                    ] += 1
    return {key: n for key, n in counts.items() if n >= min_count}


def expected_top(counts, top_k):
    scored = {}
    for (lang, words), freq in counts.items():
        containing_counts = (
            n
            for (other_lang, other_words), n in counts.items()
            if other_lang == lang and len(other_words) > len(words)
            if any(
                other_words[start : start + len(words)] == words
                for start in range(len(other_words))
            )
        )
        if len(words) > 1 and all(100 * n < 50 * freq for n in containing_counts):
            split_counts = [
                (counts[lang, words[:split]], counts[lang, words[split:]])
                for split in range(1, len(words))
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 10**6 * freq * freq // (pair[0] * pair[1]),
            )
            row = (
                " ".join(words),
                freq,
                left,
                right,
                counts[lang, ()],
                10**6 * freq * freq // (left * right),
            )
            scored.setdefault(lang, []).append(row)
    return corpus.bag(
        (lang, rank, *row)
        for lang, rows in scored.items()
        for rank, row in enumerate(
            sorted(rows, key=lambda row: (-row[-1], -row[1], row[0].encode()))[:top_k],
            1,
        )
    )


def actual_counts(df):
    rows = df.collect()
    counts = {
        (lang, tuple(phrase.split(" ")[:n_words])): n
        for lang, phrase, n_words, n in rows
    }
    assert len(counts) == len(rows)
    return counts


def random_texts(seed):
    rng = random.Random(seed)
    words = [
        "the",
        "The",
        "of",
        "é",
        "É",
        "a\N{NO-BREAK SPACE}b",
        "new york city",
        "x" * 70,
        "😀",
        "￮",
        *"pqrstuv",
    ]
    weights = [1 / (rank + 2) for rank in range(len(words))]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\v"]
    return [
        (
            "".join(
                word + rng.choice(separators)
                for word in rng.choices(words, weights, k=rng.randint(0, 40))
            )[:-1],
            rng.choice(["en", "en", "en", None, "und", "", "a b%\n"]),
        )
        for _ in range(250)
    ]


@pytest.mark.parametrize(("max_words", "max_ranked"), [(3, 1 << 19), (4, 25), (3, 0)])
def test_counts_and_ranks_are_exact_regardless_of_phrase_id_limit(
    spark, max_words, max_ranked
):
    rows = random_texts(max_ranked)
    expected = expected_counts(rows, max_words, 3)
    counts = find_frequent_phrases(
        corpus.table(spark, rows, TEXTS), max_words, 3, max_ranked
    )
    assert actual_counts(counts) == expected
    assert corpus.bag(get_top_collocations(counts, top=40).collect()) == expected_top(
        expected, 40
    )


def test_pair_counts_are_exact_for_dense_and_sparse_tiles(monkeypatch):
    monkeypatch.setattr(pair_tiles, "_MAX_PAIRS_AT_ONCE", 150_000)
    rng = np.random.default_rng(0)
    dense_pairs = [
        rng.integers(0, 512, (2, 70_000)) + [[row], [col]]
        for row, col in [(0, 0), (1024, 512)]
    ]
    left, right = rng.permutation(
        np.hstack([*dense_pairs, rng.integers(0, 1 << 20, (2, 10_000)).repeat(2, 1)]),
        axis=1,
    )
    (dense, _), (sparse, _) = pair_tiles._count_tiles(left, right)
    assert len(dense) > 100_000 and len(sparse) == 10_000

    keys, counts = pair_tiles.merge_entries(
        pair_tiles.count_pairs(left.astype(np.int32), right.astype(np.int32))
    )
    assert dict(zip(zip(*pair_tiles.decode_pair_keys(keys)), counts)) == Counter(
        zip(left, right)
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    big = 10**15
    totals = {
        "a": big,
        "b": big,
        "a b": big - 1,
        "x": big + 2,
        "y": 9 * big,
        "z": big + 1,
    }
    totals |= {"x y": big, "y z": big, "x y z": big // 2 - 1}
    counts = corpus.table(
        spark,
        [("en", phrase, len(phrase.split()), n) for phrase, n in totals.items()],
        COUNTS,
    )
    scores = {row.phrase: row[3:] for row in score_collocations(counts).collect()}
    assert scores["a b"] == (big, big, 999_999)
    assert scores["x y z"] == (big + 2, big, 249_999)
    assert set(scores) - {
        row.phrase for row in score_collocations(counts, absorb_pct=49).collect()
    } == {"x y", "y z"}


@pytest.mark.parametrize("n_phrases", [1_000, 30_000, 600_000])
def test_merge_bucket_size_stays_bounded_as_corpus_grows(spark, n_phrases):
    top_k = 100
    buckets = [*_iter_merge_buckets(n_phrases, 100), F.lit(0)]
    columns = [f"heat{level}" for level in range(len(buckets))]
    phrases = spark.range(n_phrases).select(F.col("id").cast("string").alias("phrase"))
    sizes = (
        phrases.select(*buckets)
        .toDF(*columns)
        .groupBy(columns)
        .count()
        .toPandas()
        .set_index(columns)["count"]
    )
    for level in range(len(columns)):
        sizes = sizes.groupby(columns[level:]).sum()
        assert sizes.max() < 18 * top_k
        sizes = sizes.clip(upper=top_k)


def test_top_k_is_exact_across_multiple_merge_levels(spark):
    rng, totals = random.Random(2), {("en", ()): 10**6, ("en", ("the",)): 10**4}
    for word_id in range(1500):
        totals |= {
            ("en", (f"w{word_id}",)): rng.randint(20, 22),
            ("en", ("the", f"w{word_id}")): rng.randint(10, 12),
        }
    assert len(list(_iter_merge_buckets(len(totals), 3))) == 2
    rows = [
        (lang, " ".join(words), len(words), n) for (lang, words), n in totals.items()
    ]
    assert corpus.bag(
        get_top_collocations(corpus.table(spark, rows, COUNTS), top=3).collect()
    ) == expected_top(totals, 3)


def test_handles_edge_case_rows(odd_docs):
    docs = odd_docs.withColumns(
        {"lang": F.when(F.col("doc_id") > 6, "xx"), "phrase": F.lit(0), "n": F.lit(0)}
    )
    rows = [
        (text, "xx" if (doc_id or 0) > 6 else None)
        for doc_id, text in corpus.EDGE_CASE_DOCS
    ]
    assert actual_counts(find_frequent_phrases(docs, min_count=2)) == expected_counts(
        rows, 3, 2
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("", "en"), (" .", "en")]])
def test_returns_no_collocations_for_input_without_words(spark, rows):
    assert (
        get_top_collocations(
            find_frequent_phrases(corpus.table(spark, rows, TEXTS))
        ).count()
        == 0
    )


def test_job_matches_sql(spark, medium_dir):
    expected = corpus.query(medium_dir, "documents", jobs_sql.PHRASE_COLLOCATIONS_SQL)
    assert len(expected) > 1000
    brute_force.assert_same_rows(
        jobs.phrase_collocations(spark, medium_dir).toArrow(), expected
    )
