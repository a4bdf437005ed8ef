"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve the columns of ``docs``. Empty input produces
empty output.

``python corpus_pipeline.py TABLES OUTPUT`` writes each stage to ``OUTPUT`` and resumes from there if interrupted.
"""

from __future__ import annotations

import argparse
import hashlib
from collections.abc import Sequence
from functools import partial, reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flamewatch.llm import decontamination, jobs, packing, repeats, simhash, toxicity
from flamewatch.llm.frames import trigger_executor_gc
from flamewatch.session import build_session
from flamewatch.sources.storage import Folder, materialize, release, signature
from flamewatch.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents in ``sf_dir`` and drop the documents it flags.

    Each row is scored independently on its full text, so duplicate rows get the same result. Null and empty texts
    provide no evidence for either class. Nothing is dropped if there are no toxic labels.
    """
    model = toxicity.fit_toxicity(
        jobs.read(spark, sf_dir, "documents"), jobs.read(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model, jobs.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest id in each near-duplicate group.

    Duplicate rows form one group, as do all texts that are null or have no words. Long texts are fingerprinted
    without truncation.
    """
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and update ``n_chars``.

    Documents whose entire text is removed are dropped. Null and empty texts pass through unchanged, rows with the
    same id are not deduplicated against each other, and long texts are searched without truncation.
    """
    trigger_executor_gc(spark)
    deduplicated_df = repeats.remove_repeats(docs, jobs.REPEAT_BYTES)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, or a fragment of one left by passage deduplication.

    The original documents in ``sf_dir`` are also searched to detect those fragments. Null and empty texts never
    match, duplicate rows get the same result, and long texts are searched without truncation.
    """
    benchmark_df, original_df = (
        jobs.read(spark, sf_dir, name) for name in ("benchmark", "documents")
    )
    return decontamination.drop_contaminated(docs, benchmark_df, original_df)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per piece with its position and token ``ids``.

    Null and empty texts produce only the end token, duplicate rows are each packed, and long texts are split.
    """
    trigger_executor_gc(spark)
    tokenizer_path = jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    pieces_df = packing.pack_documents(
        docs, tokenizer_path, jobs.END_ID, jobs.SEQUENCE_TOKENS
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids")).select(
        *jobs.PIECE_COLUMNS, "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared folder.

    A stage's input and temporary tables are deleted once its result is written, so only the final result remains.
    """
    docs = jobs.read(spark, sf_dir, "documents")
    for position, (name, stage) in enumerate(STAGES):
        previous_df = docs
        docs = materialize(partial(stage, spark, docs, sf_dir), name, spark)
        if position:
            release(previous_df)
    return docs


def prepare(
    spark: SparkSession, sf_dir: str, output: str, pad_id: int = 0
) -> DataFrame:
    """Write each stage's result to a table in ``output``, followed by the padded ``sequences`` and a ``report``.

    A rerun into the same folder resumes at the first incomplete table, and fails if an input, the vocabulary or
    ``pad_id`` has changed. The returned report has ``(position, stage, n_documents, n_bytes)`` for the input and
    for the output of each stage before packing.
    """
    folder = Folder(spark, output).claim(
        tables=signature(
            spark,
            [table_path(sf_dir, name) for name in ("documents", "labels", "benchmark")],
        ),
        vocabulary=hashlib.sha256(
            Path(jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER)).read_bytes()
        ).hexdigest(),
        pad_id=pad_id,
    )
    tables = [("documents", jobs.read(spark, sf_dir, "documents"))]
    for name, stage in STAGES:
        tables.append(
            (name, (folder / name).store(partial(stage, spark, tables[-1][1], sf_dir)))
        )
    _, pieces_df = tables.pop()
    (folder / "sequences").write(
        packing.assemble_sequences(pieces_df, pad_id, jobs.SEQUENCE_TOKENS)
    )
    stats_df = reduce(
        DataFrame.union,
        (
            _get_stage_stats(docs, position, name)
            for position, (name, docs) in enumerate(tables)
        ),
    )
    return (folder / "report").store(stats_df).orderBy("position")


def main(argv: Sequence[str] | None = None) -> None:
    """Prepare a training corpus from a folder of tables, and print what each stage kept."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument(
        "output", help="folder for the results; a stopped run resumes there"
    )
    parser.add_argument(
        "--pad-id", type=int, default=0, help="token id that fills short sequences"
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    args = parser.parse_args(argv)
    prepare(build_session(args.master), args.tables, args.output, args.pad_id).show(
        truncate=False
    )


def _get_stage_stats(docs: DataFrame, position: int, stage: str) -> DataFrame:
    totals_df = docs.agg(
        F.count("*").alias("n_documents"),
        F.zeroifnull(F.sum(F.octet_length("text"))).alias("n_bytes"),
    )
    return totals_df.select(
        F.lit(position).alias("position"), F.lit(stage).alias("stage"), "*"
    )


if __name__ == "__main__":
    main()
