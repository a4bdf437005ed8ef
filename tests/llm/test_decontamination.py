"""Test benchmark matching against dynamic-programming edit distance. Items and their corruptions are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flamewatch.llm import decontamination, jobs
from tests.llm import corpus
from tests.llm.corpus import fold

ITEMS = "item_id long, text string"


def dp_edit_distance(pattern, text):
    code_points = np.array(list(map(ord, text)), int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for length, character in enumerate(pattern, 1):
        row = np.append(
            length, np.minimum(row[:-1] + (code_points != ord(character)), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=120))
def test_bit_parallel_distance(pattern, text):
    assert decontamination.substring_distance(pattern, text) == dp_edit_distance(
        pattern, text
    )


@settings(max_examples=300)
@given(
    st.lists(st.text("abá😀", min_size=1, max_size=150), min_size=1, max_size=3),
    st.lists(
        st.tuples(st.integers(0, 150), st.integers(0, 3), st.text("abá😀", max_size=3)),
        max_size=6,
    ),
    st.sampled_from([0.0, 0.01, 0.03, 0.1, 0.4]),
)
def test_candidate_pruning_preserves_matches_at_text_and_word_boundaries(
    items, edits, error_rate
):
    items, texts = [item * 3 for item in items], ["", items[0] * 3]
    for pos, n_deleted, inserted in edits:
        texts.append(texts[-1][:pos] + inserted + texts[-1][pos + n_deleted :])
    (actual,) = decontamination._BenchmarkMatcher(
        list(enumerate(items)), error_rate, 1
    )(pa.array(texts))
    for text, matches in zip(texts, actual, strict=True):
        distances = enumerate(dp_edit_distance(item, text) for item in items)
        assert sorted(matches) == [
            (n, errors)
            for n, errors in distances
            if errors <= int(len(items[n]) * error_rate)
        ]


def test_scans_entire_text_when_every_position_is_a_candidate():
    (actual,) = decontamination._BenchmarkMatcher([(1, "a" * 40 + "bbbb")], 0.1, 20)(
        pa.array(["a" * 30_000 + "bbb", "a" * 39])
    )
    assert actual == [[(1, 1)], []]


@pytest.mark.parametrize(
    ("error_rate", "shard_bytes"), [(0.0, 10_000), (0.1, 10_000), (0.2, 300)]
)
def test_finds_all_matches_within_max_edit_distance(spark, error_rate, shard_bytes):
    rng = random.Random(3)
    items = [(n, corpus.random_text(n, 5 + 2 * n)) for n in range(10)]
    docs = []
    for doc_id in range(150):
        edited = list(rng.choice(items)[1])
        for _ in range(rng.randint(0, len(edited) // 5)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "A", "\n"])
        docs.append(
            (
                doc_id,
                corpus.random_text(doc_id + 20, doc_id % 3)
                + "".join(edited)
                + corpus.random_text(99, doc_id % 4),
            )
        )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in docs
        for item_id, item in items
        if (distance := dp_edit_distance(item, fold(text)))
        <= int(len(item) * error_rate)
    ]
    tables = corpus.table(spark, docs), corpus.table(spark, items, ITEMS)
    matches = decontamination.find_benchmark_matches(
        *tables, error_rate=error_rate, shard_bytes=shard_bytes
    )
    assert expected and corpus.bag(matches.collect()) == corpus.bag(expected)


@pytest.mark.parametrize("at_once", [1, 7, 50])
def test_finds_matches_across_chunk_boundaries(monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "_CHARACTERS_AT_ONCE", at_once)
    item = corpus.random_text(5, 30)
    edited = "".join(
        "#" if pos % 12 == 11 else character for pos, character in enumerate(item)
    )
    texts = pa.array(["", f"{corpus.random_text(6, 20)} {edited}", item[9:]])
    (actual,) = decontamination._BenchmarkMatcher([(1, item)], 0.1, 1)(texts)
    assert actual == [
        [],
        [(1, len(item) // 12)],
        [(1, dp_edit_distance(item, fold(item[9:])))],
    ]


def test_matches_short_items_unless_below_min_length(spark):
    docs = corpus.table(
        spark,
        enumerate(
            ["Quiz. What is 17 * 23? Go!", "what is 17 x 23?", "What is 71 * 32?"]
        ),
    )
    items = corpus.table(spark, [(1, "What is 17 * 23?"), (2, " \n")], ITEMS)
    assert sorted(decontamination.find_benchmark_matches(docs, items).collect()) == [
        (0, 1, 0),
        (1, 1, 1),
    ]
    assert (
        decontamination.find_benchmark_matches(docs, items, min_length=17).count() == 0
    )


def test_matches_20mb_benchmark_in_single_scan(spark, folder):
    text_expr = (
        "concat_ws(' ', transform(sequence(0, 7), part -> md5(concat(id, ':', part))))"
    )
    items = spark.range(80_000).selectExpr("id AS item_id", f"{text_expr} AS text")
    assert items.selectExpr("sum(length(text))").first()[0] > 20 << 20
    contaminated = items.filter("item_id % 1000 = 0").selectExpr(
        "item_id AS doc_id", "'see ' || substr(text, 4) AS text"
    )
    matches = decontamination.find_benchmark_matches(
        (folder / "docs").store(contaminated), items
    )
    plan = corpus.final_plan(matches)
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
    assert sorted(row[:2] for row in matches.collect()) == [
        (n, n) for n in range(0, 80_000, 1000)
    ]


def test_drops_documents_containing_part_of_a_trimmed_item(spark):
    item = corpus.random_text(1, 40)
    clean_text = "the words of its own"
    original_docs = corpus.table(
        spark,
        [
            (1, item[:60]),
            (2, item),
            (3, f"{clean_text} {item}"),
            (None, item),
            (5, item),
        ],
    )
    docs = corpus.table(
        spark,
        [(1, item[:60]), (2, item[60:]), (3, clean_text), (None, item[:90]), (5, None)],
    )
    items = corpus.table(spark, [(None, item)], ITEMS)
    filtered = decontamination.drop_contaminated(
        corpus.with_conflicting_columns(docs), items, original_docs
    )
    assert sorted(row.doc_id for row in filtered.collect()) == [1, 3, 5]


def test_job_flags_only_documents_containing_a_benchmark_item(spark, medium_dir):
    items = sorted(
        (item_id, fold(text))
        for item_id, text in corpus.read(medium_dir, "benchmark", "item_id", "text")
    )
    texts = {
        doc_id: fold(text)
        for doc_id, text in corpus.read(medium_dir, "documents", "doc_id", "text")
    }
    report = jobs.benchmark_leaks(spark, medium_dir).collect()
    assert len(report) == len(texts) and any(row.contaminated for row in report)
    for row in report:
        matched_ids = [item_id for item_id, item in items if item in texts[row.doc_id]]
        assert row[1:] == (
            bool(matched_ids),
            len(matched_ids),
            matched_ids,
            0 if matched_ids else None,
        )


def test_handles_edge_case_rows(spark, odd_docs):
    leaked = corpus.random_text(1, 12)
    suffix = corpus.random_text(4, 100_000)[-80:]
    rows = [
        (1, leaked.upper()),
        (1, leaked.upper()),
        (None, suffix),
        (2, None),
        (3, ""),
        (4, "one"),
    ]
    items = corpus.table(spark, rows, ITEMS).selectExpr(
        "*", "0 AS doc_id", "0 AS distance"
    )
    short_matches = {
        (doc_id, 4, 0)
        for doc_id, text in corpus.EDGE_CASE_DOCS
        if "one" in fold(text or "")
    }
    assert (
        decontamination.find_benchmark_matches(odd_docs, items, min_length=20).count()
        == 3
    )
    matches = decontamination.find_benchmark_matches(odd_docs, items).collect()
    assert corpus.bag(matches) == corpus.bag(
        [(7, 1, 0), (None, 1, 0), (2**62, None, 0), *short_matches]
    )

    filtered = decontamination.drop_contaminated(odd_docs, items)
    clean = [
        (doc_id, text)
        for doc_id, text in corpus.EDGE_CASE_DOCS
        if text != corpus.random_text(1, 60) and doc_id != 2**62
    ]
    clean = [(doc_id, text) for doc_id, text in clean if "one" not in fold(text or "")]
    assert filtered.columns == odd_docs.columns
    assert corpus.bag(row[:2] for row in filtered.collect()) == corpus.bag(clean)
    report = decontamination.build_contamination_report(odd_docs, items).collect()
    assert (len(report), sum(not row.contaminated for row in report)) == (
        len(corpus.EDGE_CASE_DOCS),
        len(clean),
    )


def test_handles_empty_tables(spark, odd_docs, no_docs):
    assert decontamination.drop_contaminated(
        odd_docs, corpus.table(spark, [], ITEMS)
    ).count() == len(corpus.EDGE_CASE_DOCS)
    assert (
        decontamination.build_contamination_report(
            no_docs, corpus.table(spark, [(1, "x" * 30)], ITEMS)
        ).count()
        == 0
    )
