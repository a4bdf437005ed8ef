"""Tests comparing suffix arrays with a naive sort, and repeated spans with a brute-force index of all windows."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flamewatch.llm import jobs
from flamewatch.llm.arrays import offsets_of
from flamewatch.llm.minimizers import find_candidate_runs
from flamewatch.llm.repeats import remove_repeats, find_repeated_spans
from flamewatch.llm.suffix_array import build_suffix_arrays
from tests.llm import corpus

STRINGS = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"aab", b"c", b"\0", b"\xff"]),
    min_size=1,
    max_size=25,
)


def actual_spans(docs, **options):
    rows = find_repeated_spans(docs, **options).collect()
    return corpus.bag(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(STRINGS.map(b"".join), min_size=1, max_size=4), min_size=1, max_size=4
    )
)
def test_suffix_arrays_are_sorted(lanes):
    strings = [
        (lane, string)
        for lane, lane_strings in enumerate(lanes)
        for string in lane_strings
    ]
    suffixes = [
        (lane, string[start:])
        for lane, string in strings
        for start in range(len(string))
    ]
    data = np.frombuffer(b"".join(string for _, string in strings), np.uint8)
    offsets = offsets_of(np.array([len(string) for _, string in strings]))
    suffix_array = build_suffix_arrays(
        data, offsets, np.array([lane for lane, _ in strings])
    )
    assert sorted(suffix_array) == list(range(len(data)))
    assert [suffixes[i] for i in suffix_array] == sorted(suffixes)


def test_job_matches_brute_force(spark, medium_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in corpus.repeats(
            corpus.read(medium_dir, "documents", "doc_id", "text")
        )
    ]
    result_df = jobs.repeated_passages(spark, medium_dir)
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 4 + ["string"]
    assert corpus.bag(result_df.collect()) == corpus.bag(expected)


def test_texts_are_shuffled_once(spark, small_dir, capsys):
    result_df = jobs.repeated_passages(spark, small_dir)
    result_df.collect()
    result_df.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("FileScan") == 1


@pytest.mark.parametrize("window", [2, 5, 12, 50])
def test_overlapping_and_periodic_repeats(spark, window):
    rng = random.Random(window)
    parts = [
        "".join(rng.choices("abé", k=rng.randint(1, window + 3))) for _ in range(12)
    ]
    rows = [
        (n, "".join(rng.choices(parts, k=rng.randint(0, 8))))
        for n in rng.sample(range(1000), 150)
    ]
    actual = actual_spans(corpus.table(spark, rows), min_bytes=window, block_bytes=2000)
    assert actual == corpus.bag(corpus.repeats(rows, window))


def test_passage_in_every_document_is_deduplicated_without_skew(spark):
    passage = corpus.random_text(0, 40)
    rows = [
        (
            n * 7919 % 3001,
            f"{corpus.random_text(n, 4)} {passage} {corpus.random_text(n % 50, 4)}",
        )
        for n in range(1, 3001)
    ]
    docs = corpus.table(spark, rows)
    assert actual_spans(docs, block_bytes=100_000) == corpus.bag(corpus.repeats(rows))

    blocks = docs.selectExpr(
        "doc_id % 8 AS block", "doc_id", "0 AS text_hash", "binary(text) AS data"
    )
    runs = find_candidate_runs(blocks, 8, 50).filter(
        F.contains(F.col("data").cast("string"), F.lit(passage[80:120]))
    )
    docs_per_lane = runs.groupBy("lane").agg(F.count_distinct("doc_id")).collect()
    assert max(n_docs for _, n_docs in docs_per_lane) < len(rows) / 5


def test_edge_case_rows(odd_docs):
    assert actual_spans(odd_docs) == corpus.bag(corpus.repeats(corpus.EDGE_CASE_DOCS))


def test_removal_preserves_schema_and_drops_only_fully_duplicated_documents(odd_docs):
    deduped_df = remove_repeats(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    dropped_rows = [
        (8, corpus.random_text(2, 60)),
        (None, corpus.random_text(1, 60)),
        corpus.EDGE_CASE_DOCS[-1],
    ]
    expected = [row for row in corpus.EDGE_CASE_DOCS if row not in dropped_rows] + [
        (11, "ab" * 30_000)
    ]
    assert corpus.bag(deduped_df.collect()) == corpus.bag(
        (*row, *["extra"] * len(corpus.CONFLICTING_COLUMNS)) for row in expected
    )


def test_removal_leaves_no_partial_utf8_characters(spark):
    passage = corpus.random_text(5, 20)
    docs = corpus.table(spark, [(1, f"é{passage}é"), (2, f"x©{passage}èy")])
    assert dict(remove_repeats(docs).collect()) == {1: f"é{passage}é", 2: "xy"}


def test_empty_input(no_docs):
    assert find_repeated_spans(no_docs).count() == remove_repeats(no_docs).count() == 0
