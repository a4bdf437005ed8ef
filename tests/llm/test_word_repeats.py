"""Tests comparing word n-gram deduplication with a brute-force index of all windows. Inline texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flamewatch.llm import count_min, jobs, jobs_sql, word_repeats
from flamewatch.llm.arrays import mix64
from flamewatch.llm.word_repeats import remove_repeated_windows
from tests import brute_force
from tests.llm import corpus

WORD = re.compile(r"([^ \t-\r]+)[ \t-\r]*")


def expected_rows(rows, window):
    """Compute the expected ``(doc_id, text, n_words, n_removed, spans)`` rows by brute force."""
    first_doc_by_window, result = {}, []
    for doc_id, text in sorted(rows, key=lambda row: corpus.id_order(row[0])):
        words = WORD.findall(text or "")
        is_removed = np.zeros(len(words), bool)
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                != doc_id
            ):
                is_removed[start : start + window] = True
        removal_flags = iter(is_removed)
        deduped = text and WORD.sub(
            lambda match: "" if next(removal_flags) else match[0], text
        )
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        result.append(
            (
                doc_id,
                deduped,
                len(words),
                is_removed.sum(),
                tuple(zip(boundaries[::2], boundaries[1::2])),
            )
        )
    return corpus.bag(result)


def actual_rows(df):
    rows = df.select("doc_id", "text", "n_words", "n_removed", "spans").collect()
    return corpus.bag((*row[:4], tuple(map(tuple, row.spans))) for row in rows)


def make_repetitive_docs(seed):
    rng = random.Random(seed)

    def make_text():
        words = rng.choices(
            ["a", "A", "ab", "ba", "é\N{NO-BREAK SPACE}\x1c"],
            [9, 1, 2, 2, 1],
            k=rng.randint(0, 40),
        )
        return "".join(rng.choice([" ", " ", "\n", "\t \r"]) + word for word in words)[
            rng.randint(0, 1) :
        ]

    return [
        (rng.randrange(-20, 150), make_text() + rng.choice(["", " "]))
        for _ in range(200)
    ]


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(1, 4000), (3, 1 << 20), (7, 500), (13, 4000)]
)
def test_removes_windows_seen_in_earlier_documents(spark, window, block_bytes):
    rows = make_repetitive_docs(window)
    deduped_df = remove_repeated_windows(corpus.table(spark, rows), window, block_bytes)
    assert actual_rows(deduped_df) == expected_rows(rows, window)


def test_prefilter_false_positives_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(word_repeats, "_BYTE_HASHES", np.zeros(256, np.uint32))
    rows = make_repetitive_docs(0)
    assert actual_rows(
        remove_repeated_windows(corpus.table(spark, rows), 8, 3000)
    ) == expected_rows(rows, 8)


@pytest.mark.parametrize("width", [1, 50, 100_000])
def test_count_min_sketch_never_underestimates(width):
    tags = np.random.default_rng(0).zipf(1.3, 20_000).astype(np.uint32)
    exact_counts = Counter(tags.tolist())
    assert (
        count_min.estimate_counts(tags, width)
        >= [exact_counts[tag] for tag in tags.tolist()]
    ).all()


def test_merged_sketches_detect_all_repeats_with_few_false_positives():
    partition_items = [
        np.arange(50_000),
        np.append(np.arange(49_000, 99_000), [99_000] * 10_000),
    ]
    addresses = [
        count_min.compute_addresses(mix64(items), 1) for items in partition_items
    ]
    sketches = pa.chunked_array(
        [count_min.build_partition_sketch(part)[1] for part in addresses]
    )
    assert [len(tags) // 4 for tags in sketches.to_pylist()] == [50_000, 50_002]
    candidates = pa.table(
        count_min.merge_shard(np.arange(2), 0, sketches), ["partition", "shard", "tags"]
    )
    for partition, items in enumerate(partition_items):
        is_candidate = count_min.may_repeat(
            addresses[partition], candidates[partition : partition + 1]
        )
        is_repeated = ((items >= 49_000) & (items < 50_000)) | (items == 99_000)
        assert (
            is_candidate[is_repeated].all() and is_candidate[~is_repeated].mean() < 0.01
        )


def test_frequent_passage_is_kept_only_in_first_document(spark):
    passage = corpus.random_text(0, 60)
    rows = [(n, f"{n} {passage} {n}") for n in range(5, 3000)]
    deduped_df = remove_repeated_windows(corpus.table(spark, rows), block_bytes=50_000)
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        n: f"{n} {n}" for n, _ in rows
    } | dict(rows[:1])


def test_edge_case_rows(odd_docs):
    deduped_df = remove_repeated_windows(
        odd_docs.selectExpr("*", "0 AS n_words", "0 AS shard"), block_bytes=20_000
    )
    assert actual_rows(deduped_df) == expected_rows(corpus.EDGE_CASE_DOCS, 50)
    assert deduped_df.columns == [
        *odd_docs.drop("spans").columns,
        "shard",
        "n_words",
        "n_removed",
        "spans",
    ]
    assert {row["a.b"] for row in deduped_df.collect()} == {"extra"}


def test_empty_input_and_blank_texts(spark, no_docs):
    assert remove_repeated_windows(no_docs).count() == 0
    rows = [(1, None), (2, ""), (3, " ")]
    assert actual_rows(
        remove_repeated_windows(corpus.table(spark, rows), block_bytes=10)
    ) == expected_rows(rows, 50)


def test_texts_are_scanned_and_shuffled_once(spark, small_dir):
    plan = corpus.final_plan(jobs.repeated_windows(spark, small_dir))
    assert (
        plan.count("FileScan"),
        plan.count("ReusedExchange"),
        plan.count("Broadcast"),
    ) == (1, 2, 0)


def test_job_matches_sql(spark, medium_dir):
    expected = corpus.query(medium_dir, "documents", jobs_sql.REPEATED_WINDOWS_SQL)
    assert any(expected["n_removed"].to_pylist())
    brute_force.assert_same_rows(
        jobs.repeated_windows(spark, medium_dir).toArrow(), expected
    )
