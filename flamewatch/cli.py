"""Command-line interface. See ``python -m flamewatch --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from flamewatch.operators.cleaning import TextCleaner
from flamewatch.plans import deployment, workflow
from flamewatch.plans.catalog import JOBS, stores_tables
from flamewatch.plans.inputs import Inputs
from flamewatch.session import build_session
from flamewatch.sources.comment_files import stream_lines, stream_paths
from flamewatch.sources.storage import Folder
from flamewatch.streaming.ingest import FileIngest, WholeFileIngest


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("flamewatch").setLevel(logging.INFO)
    args.command(args)


def _list_jobs(args: argparse.Namespace) -> None:
    """List the jobs that `run` accepts."""
    for name, job in JOBS.items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _run_job(args: argparse.Namespace) -> None:
    """Run one job over a folder of tables."""
    spark = build_session(args.master)
    job = JOBS[args.job]
    result_df = job(
        spark, args.data_dir, **({"output": args.output} if stores_tables(job) else {})
    )
    if args.output:
        result_df = (
            Inputs(spark, args.data_dir).output(args.job, args.output) / "result"
        ).store(result_df)
    result_df.show(args.rows, truncate=60)


def _classify_files(args: argparse.Namespace) -> None:
    """Train and evaluate twelve classifiers on a folder of raw comment files."""
    spark = build_session(args.master)
    input_folder = Folder(spark, args.input)
    output_folder = Folder(spark, args.output)
    cleaner = (
        _build_cleaner(spark, args)
        if args.word_lists
        else workflow.cleaner_from_files(input_folder, output_folder, args.quoted)
    )
    report_df = workflow.classify_files(
        input_folder, output_folder, cleaner, args.quoted, args.co_labels
    )
    report_df.orderBy("model", "target").show()


def _watch_files(args: argparse.Namespace) -> None:
    """Clean the raw comment files that are new in a folder, and append their records to a table."""
    spark = build_session(args.master)
    cleaner = (
        TextCleaner.load(Folder(spark, args.classifier))
        if args.classifier
        else _build_cleaner(spark, args)
    )
    input_folder = Folder(spark, args.input)
    output_folder = Folder(spark, args.output)
    output_folder.claim(word_lists=cleaner.signature, quoting=args.quoted)
    if args.quoted:
        job = WholeFileIngest(output_folder, cleaner, input_folder, quoted=True)
        stream_df = stream_paths(input_folder, args.files_per_batch)
    else:
        job = FileIngest(output_folder, cleaner)
        stream_df = stream_lines(input_folder, args.files_per_batch)
    job.start(stream_df, args.every).awaitTermination()


def _train(args: argparse.Namespace) -> None:
    """Train on the rated corpus and save the classifier."""
    deployment.train_classifier(
        build_session(args.master), args.data_dir, args.model_dir
    )


def _score(args: argparse.Namespace) -> None:
    """Score the feed of new comments with a saved classifier."""
    deployment.score_new_comments(
        build_session(args.master), args.data_dir, args.model_dir, args.output
    ).show()


def _build_cleaner(spark: SparkSession, args: argparse.Namespace) -> TextCleaner:
    return (
        Inputs(spark, args.word_lists).cleaner
        if args.word_lists
        else TextCleaner.english(spark)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flamewatch", description="Find abusive language in user-written text."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(
                positional,
                choices=JOBS if positional == "job" else None,
                metavar=positional,
            )
        return subparser

    add_command("list", _list_jobs)
    run_parser = add_command("run", _run_job, "job", "data_dir")
    run_parser.add_argument(
        "--output", help="folder for the job's tables and its result"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="rows of the result to print"
    )

    classify_parser = add_command("classify-files", _classify_files, "input", "output")
    classify_parser.add_argument(
        "--co-labels",
        action="store_true",
        help="show each model the other five true labels",
    )
    watch_parser = add_command("watch-files", _watch_files, "input", "output")
    watch_parser.add_argument(
        "--every",
        help="keep watching at an interval such as '1 minute'; by default catch up and stop",
    )
    watch_parser.add_argument("--files-per-batch", type=int, default=1000)
    for subparser in (classify_parser, watch_parser):
        subparser.add_argument(
            "--quoted", action="store_true", help="read the files as quoted CSV"
        )
    cleaning_group = watch_parser.add_mutually_exclusive_group()
    cleaning_group.add_argument(
        "--classifier",
        help="folder of a saved classifier, to clean as its training set was",
    )
    for subparser, lemma_help in (
        (classify_parser, "lemmas from the files' own words"),
        (cleaning_group, "no lemmas"),
    ):
        subparser.add_argument(
            "--word-lists",
            help=f"folder of word lists; by default English stop words, {lemma_help}",
        )

    add_command("train", _train, "data_dir", "model_dir")
    add_command("score", _score, "data_dir", "model_dir", "output")
    return parser
