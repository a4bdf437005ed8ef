"""Tests for each corpus pipeline stage, using the previous stage's output as input."""

import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flamewatch.llm import jobs
from flamewatch.operators.concurrency import map_concurrently
from flamewatch.sources.storage import Folder, materialize, shared_root
from flamewatch.sources.tables import table_path
from tests.llm import corpus


@pytest.fixture(scope="module")
def stages(spark, medium_dir):
    """Return the input documents followed by each stage's output, as pandas DataFrames."""
    dfs = [jobs.read(spark, medium_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], medium_dir), name))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    return [df.toPandas() for df in dfs]


def texts(docs):
    return list(zip(docs.doc_id, docs.text))


def test_drops_toxic_documents_and_keeps_clean_ones(stages, medium_dir):
    labels = pd.read_parquet(table_path(medium_dir, "labels"))
    retention_rate = labels.doc_id.isin(stages[1].doc_id).groupby(labels.toxic).mean()
    assert retention_rate[0] > 0.99 and retention_rate[1] < 0.15


def test_keeps_first_document_per_near_duplicate_group(stages):
    assert sorted(stages[2].doc_id) == sorted(
        {root_id for _, _, root_id in corpus.near_duplicates(texts(stages[1]))}
    )


def test_removes_repeated_passages(stages):
    expected = {
        doc_id: deduped.decode(errors="ignore")
        for doc_id, _, _, deduped in corpus.repeats(texts(stages[2]))
    }
    assert dict(texts(stages[3])) == {
        doc_id: text for doc_id, text in expected.items() if text
    }
    assert stages[3].n_chars.tolist() == stages[3].text.str.len().tolist()


def test_decontamination_drops_documents_with_benchmark_items_or_fragments(
    stages, medium_dir
):
    items = [
        corpus.fold(text) for (text,) in corpus.read(medium_dir, "benchmark", "text")
    ]
    original_texts = {doc_id: corpus.fold(text) for doc_id, text in texts(stages[0])}

    def split_item(item):
        n = len(item) // 10 + 1
        return [item[len(item) * i // n : len(item) * (i + 1) // n] for i in range(n)]

    def is_clean(doc_id, text):
        patterns = [
            part
            for item in items
            for part in (split_item(item) if item in original_texts[doc_id] else [item])
        ]
        return not any(map(corpus.fold(text).__contains__, patterns))

    clean_rows = [row for row in texts(stages[3]) if is_clean(*row)]
    assert len(clean_rows) < len(stages[3]) and sorted(texts(stages[4])) == sorted(
        clean_rows
    )


def test_benchmark_item_split_across_documents_by_deduplication_does_not_leak(
    spark, folder
):
    item = corpus.random_text(1, 60)[:210]
    excerpts = [item[:60], item, ""]
    docs = [
        (n, f"{corpus.random_text(10 + n, 80)} {part} {corpus.random_text(20 + n, 80)}")
        for n, part in enumerate(excerpts, 1)
    ]
    (folder / "documents.parquet").write(corpus.table(spark, docs))
    (folder / "labels.parquet").write(
        corpus.table(spark, [(1, 0)], "doc_id long, toxic int")
    )
    (folder / "benchmark.parquet").write(
        corpus.table(spark, [(1, item)], "item_id long, text string")
    )
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, folder.path).collect()
    ) == [1, 3]


def test_run_packs_all_remaining_documents(spark, stages, medium_dir):
    totals = (
        stages[5]
        .groupby("doc_id")
        .agg(length=("length", "sum"), doc_tokens=("doc_tokens", "max"))
    )
    assert totals.index.tolist() == sorted(stages[4].doc_id) and totals.length.equals(
        totals.doc_tokens
    )
    scratch_dir = Folder(spark, shared_root(spark)) / "flamewatch"
    existing_names = set(scratch_dir.names())
    assert corpus.bag(corpus_pipeline.run(spark, medium_dir).collect()) == corpus.bag(
        stages[5].itertuples(index=False)
    )
    assert [
        name.split("-")[0] for name in set(scratch_dir.names()) - existing_names
    ] == ["packing"]


def test_interrupted_run_resumes_unless_inputs_changed(
    spark, stages, medium_dir, tmp_path, monkeypatch
):
    input_dir = str(tmp_path)
    output = Folder(spark, str(tmp_path / "output"))
    real_stages = corpus_pipeline.STAGES
    for name in ("documents", "labels", "benchmark"):
        shutil.copyfile(table_path(medium_dir, name), table_path(input_dir, name))

    def interrupt(*_):
        raise InterruptedError

    failing_stages = [(name, interrupt) for name, _ in real_stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", real_stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.prepare(spark, input_dir, output.path)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + real_stages[2:])
    report = corpus_pipeline.prepare(spark, input_dir, output.path).collect()

    expected_sizes = [
        (len(docs), docs.text.str.encode("utf-8").str.len().sum())
        for docs in stages[:-1]
    ]
    assert [(row.n_documents, row.n_bytes) for row in report] == expected_sizes
    assert corpus.bag((output / "packing").read().collect()) == corpus.bag(
        stages[5].itertuples(index=False)
    )
    assert (output / "sequences").read().agg(F.sum("n_tokens")).first()[0] == stages[
        5
    ].length.sum()

    with pytest.raises(ValueError, match="pad_id"):
        corpus_pipeline.prepare(spark, input_dir, output.path, pad_id=1)
    pd.read_parquet(table_path(input_dir, "benchmark"))[1:].to_parquet(
        table_path(input_dir, "benchmark")
    )
    with pytest.raises(ValueError, match="tables"):
        corpus_pipeline.prepare(spark, input_dir, output.path)


def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, medium_dir
):
    docs = odd_docs.withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.lit(None).cast("long")}
    )

    def run_stage(stage):
        result_df = stage(spark, docs, medium_dir)
        is_last = stage is corpus_pipeline.pack
        assert is_last or result_df.dtypes == docs.dtypes
        assert stage(spark, docs.limit(0), medium_dir).count() == 0
        remaining_df = (
            result_df.where("start = 0").select("doc_id")
            if is_last
            else result_df.select("doc_id", "text")
        )
        return corpus.bag(remaining_df.collect())

    rows = corpus.EDGE_CASE_DOCS
    first_text = corpus.random_text(1, 60)
    second_text = corpus.random_text(2, 60)
    duplicates = {
        (2, ""),
        (3, " \t\r\n"),
        (None, None),
        (5, "ONE"),
        (8, second_text),
        (None, first_text),
    }
    empty_text_rows = [(doc_id, text) for doc_id, text in rows if not text]
    deduped_rows = [
        (doc_id, deduped.decode())
        for doc_id, _, _, deduped in corpus.repeats(rows)
        if deduped
    ]
    expected = [
        rows,
        set(rows) - duplicates,
        empty_text_rows + deduped_rows,
        rows,
        [row[:1] for row in rows],
    ]
    actual = map_concurrently(
        spark, run_stage, [stage for _, stage in corpus_pipeline.STAGES]
    )
    assert list(actual.values()) == list(map(corpus.bag, expected))
