"""Tests for landing, reading and writing raw files. All records, including malformed ones, are synthetic."""

import csv
import io
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flamewatch import cli
from flamewatch.functions.labels import LABELS
from flamewatch.operators import ingest
from flamewatch.plans import files, files_sql, workflow
from flamewatch.sources.comment_files import read_records, scan_lines
from flamewatch.sources.landing import land_files, write_manifests
from flamewatch.sources.storage import Folder
from flamewatch.sources.tables import SCHEMAS, create_local_df
from tests import brute_force, tables


def make_comment_lines(spark, contents):
    lines = [
        (name, n, line)
        for name, content in contents.items()
        for n, line in enumerate(content.split("\n"), 1)
    ]
    random.Random(0).shuffle(lines)
    return create_local_df(spark, lines, SCHEMAS["comment_lines"]).repartition(3)


def test_landing_splits_long_file_into_ordered_parts(spark, folder, tmp_path):
    content = "\n".join(f"line {n}" if n % 7 else "" for n in range(95))
    land_files(
        make_comment_lines(spark, {"long.csv": content, "short.csv": "one"}),
        folder / "files",
        lines_per_part=10,
    )
    parts = sorted(tmp_path.glob("files/file_name=long.csv/*/part-*"))
    assert len(parts) == 10
    assert "".join(part.read_text() for part in parts) == content + "\n"


def test_manifests_keep_file_parts_together_with_bounded_manifest_and_task_counts(
    spark, folder
):
    sc, n_files = spark.sparkContext, 100
    landing_dir = land_files(
        make_comment_lines(spark, {f"{n}.csv": "a\nb" for n in range(n_files)}),
        folder / "files",
        1,
    )
    sc.setLocalProperty("spark.jobGroup.id", "announcing")
    try:
        n_manifests = write_manifests(landing_dir, folder / "manifests")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 3 <= n_manifests <= 24
    file_name = F.regexp_extract("path", "file_name=([^/]*)", 1)
    part_counts = Counter(
        (folder / "manifests").read().select(file_name, F.input_file_name()).collect()
    )
    assert list(part_counts.values()) == [2] * n_files

    tracker = sc.statusTracker()
    listing_stage_id = tracker.getJobInfo(
        min(tracker.getJobIdsForGroup("announcing"))
    ).stageIds[0]
    assert tracker.getStageInfo(listing_stage_id).numTasks <= sc.defaultParallelism


def test_scan_spreads_skewed_file_across_partitions(spark, folder):
    lines_df = spark.range(96_000).selectExpr(
        "if(id < 48000, 'hot', string(id DIV 1000)) AS file_name",
        "1 + if(id < 48000, id, id % 1000) AS line_no",
        "'line' AS raw_line",
    )
    scanned_df = scan_lines(land_files(lines_df, folder / "files"))
    partition_counts = (
        scanned_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("file_name") == "hot"))
        .collect()
    )
    hot_line_counts = [n for _, n in partition_counts]
    assert sum(hot_line_counts) == 48_000
    assert max(hot_line_counts) <= 2 * 96_000 / len(partition_counts)


def test_byte_order_marks_are_preserved_across_part_boundaries(spark, folder):
    lines = ["\N{ZERO WIDTH NO-BREAK SPACE}" + letter for letter in "abc"]
    landing_dir = land_files(
        make_comment_lines(spark, {"marked": "\n".join(lines)}),
        folder / "files",
        lines_per_part=2,
    )
    assert sorted(row.raw_line for row in scan_lines(landing_dir).collect()) == lines


@pytest.mark.parametrize("lines_per_part", [20, 100_000])
def test_quoted_records_round_trip(spark, folder, lines_per_part):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices('ab ,,""\n\\\t#\0é', k=rng.randint(0, 7)))
        for _ in range(600)
    ] + ["\n" * 70]
    content = io.StringIO()
    writer = csv.writer(content, lineterminator="\n")
    writer.writerows(
        [text, n, 0, 1, 0, "", 0, 0, n % 2, ""] for n, text in enumerate(texts)
    )
    landing_dir = land_files(
        make_comment_lines(spark, {"quoted.csv": content.getvalue()}),
        folder / "files",
        lines_per_part,
    )
    records = read_records(landing_dir, quoted=True).collect()
    assert sorted(
        (int(row.source_id), row.comment_text, row.toxic, row.status) for row in records
    ) == [(n, text, n % 2, "valid") for n, text in enumerate(texts)]


def test_stray_quote_does_not_merge_parts_or_drop_records(spark, folder, tmp_path):
    line_expr = """concat(if(id = 4, '5" nail', if(id % 9 = 0, '"a, b"', 'text')), ',', id, ',0,0,0,train,0,0,0,0')"""
    lines_df = spark.range(40_000).selectExpr(
        "'one.csv' AS file_name", "id + 1 AS line_no", f"{line_expr} AS raw_line"
    )
    landing_dir = land_files(lines_df, folder / "files", lines_per_part=2000)
    assert len(list(tmp_path.glob("files/*/part=*"))) == 20
    counts_df = (
        ingest.filter_valid_records(read_records(landing_dir, quoted=True))
        .groupBy("comment_text")
        .count()
    )
    assert dict(counts_df.collect()) == {'5" nail': 1, "a, b": 4445, "text": 35_554}


def test_large_quoted_file_is_read_in_multiple_partitions(spark, tmp_path):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(["word", ",", '"', "\n", "\r\n"], k=rng.randint(0, 9)))
        for _ in range(1500)
    ]
    texts[700] = "a long line of it\n" * 1000
    with open(tmp_path / "export.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [text, n, 0, 1, 0, "", 0, 0, 1, 2] for n, text in enumerate(texts)
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    export_dir = Folder(session, str(tmp_path))
    assert scan_lines(export_dir).rdd.getNumPartitions() > 10
    records = read_records(export_dir, quoted=True).collect()
    assert sorted(
        (int(row.source_id), row.comment_text, row.toxicity) for row in records
    ) == [(n, text, "2") for n, text in enumerate(texts)]


def test_very_large_multiline_record_round_trips(folder, tmp_path):
    long_text = "".join(
        f'line {n} of "one", {"long " * 2000}comment\n' for n in range(7000)
    )
    assert len(long_text) > 64 << 20
    with open(tmp_path / "export.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [text, n, 0, 0, 0, "", 0, 0, 1, 1]
            for n, text in enumerate(["before", long_text, "after"])
        )
    records = (
        read_records(folder, quoted=True)
        .select("source_id", F.crc32("comment_text"), "status")
        .collect()
    )
    assert sorted(map(tuple, records)) == [
        (str(n), zlib.crc32(text.encode()), "valid")
        for n, text in enumerate(["before", long_text, "after"])
    ]


@pytest.mark.parametrize("lines_per_part", [1, 7, 1000])
def test_malformed_quoted_records_are_quarantined_with_reason(
    spark, folder, lines_per_part
):
    valid_record = '"two\nlines",c1,0,0,0,,0,0,0,0'
    continuation_lines = ['not ""fine"",c2,0,0,0,,0,0,7,0', "", "a, b"] * 7
    open_to_eof = ['"never closed', *continuation_lines]
    open_to_next_quote = ['stray,c3,0,0,0,,0,0,0,"0', *continuation_lines]
    too_few_fields = '"two\nlines",c4,0'
    bad_label = 'text,c5,0,0,0,,0,0,"0\n",0'
    contents = {
        "a.csv": [valid_record, *open_to_eof],
        "b.csv": [*open_to_next_quote, valid_record, too_few_fields, bad_label],
        "c.csv": [valid_record, '"'],
    }
    lines_df = make_comment_lines(
        spark, {name: "\n".join(records) for name, records in contents.items()}
    )
    valid_df = workflow.ingest_files(
        land_files(lines_df, folder / "files", lines_per_part),
        folder / "out",
        quoted=True,
    )

    assert sorted(valid_df.select("file_name", "comment_text").collect()) == [
        (name, "two\nlines") for name in contents
    ]
    unclosed = [
        ("unclosed_quote", line) for line in [*open_to_eof, *open_to_next_quote, '"']
    ]
    quarantine = (
        (folder / "out" / "quarantine").read().select("status", "bad_line").collect()
    )
    assert Counter(map(tuple, quarantine)) == Counter(
        [*unclosed, ("field_count", too_few_fields), ("bad_label", bad_label)]
    )


@pytest.mark.parametrize("lines_per_part", [1, 4, 1000])
def test_recovers_valid_records_after_unclosed_quote(spark, folder, lines_per_part):
    rng = random.Random(lines_per_part)
    content = io.StringIO()
    malformed_lines = []
    texts = (
        rng.choices(
            ["plain", "plain", "", "a, b", "two\nlines", 'say "no"\n\ntwice'], k=150
        )
        + ["last"] * 9
    )
    for source_id, text in enumerate(texts):
        if source_id % 5 == 0:
            malformed_lines.append(f'"cut off,x{source_id},0,0,0,,0,0,1,1')
            content.write(malformed_lines[-1] + "\n")
        csv.writer(content, lineterminator="\n").writerow(
            [text, source_id, 0, 0, 0, "", 0, 0, 1, 1]
        )
    landing_dir = land_files(
        make_comment_lines(spark, {"a.csv": content.getvalue()[:-1]}),
        folder / "files",
        lines_per_part,
    )
    records = read_records(landing_dir, quoted=True).collect()
    valid = sorted(
        (int(row.source_id), row.comment_text)
        for row in records
        if row.status == "valid"
    )
    assert valid == list(enumerate(texts))
    rejected = sorted(
        (row.status, row.raw_line) for row in records if row.status != "valid"
    )
    assert rejected == [("unclosed_quote", line) for line in sorted(malformed_lines)]


def test_split_files_with_malformed_quotes_match_sql_reference(spark, folder, tmp_path):
    rng, lines = random.Random(11), []
    for file_index in range(40):
        texts = (
            "".join(rng.choices(['"', '"', '""', "a", ",", "\n"], k=rng.randint(0, 4)))
            for _ in range(8)
        )
        content = "\n".join(
            f"{text},c,0,0,0,,0,0,{rng.choice('012')},0" for text in texts
        )
        lines += [
            (f"{file_index}.csv", n, line)
            for n, line in enumerate(content.split("\n"), 1)
        ]
    data_dir = tables.write(tmp_path / "data", tables.EMPTY | {"comment_lines": lines})
    landing_dir = land_files(
        create_local_df(spark, lines, SCHEMAS["comment_lines"]),
        folder / "files",
        lines_per_part=3,
    )
    records_df = (folder / "records").store(read_records(landing_dir, quoted=True))

    valid = (
        ingest.filter_valid_records(records_df)
        .select("file_name", "source_id", "comment_text", *LABELS)
        .toArrow()
    )
    brute_force.assert_same_rows(
        valid, brute_force.query(data_dir, files_sql.INGEST_QUOTED_RECORDS)
    )
    audit = ingest.audit_quoted_files(records_df).toArrow()
    brute_force.assert_same_rows(
        audit, brute_force.query(data_dir, files_sql.INGEST_QUOTED_AUDIT)
    )
    assert all(any(column.to_pylist()) for column in audit.columns)


def test_watch_files_processes_each_quoted_file_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    contents = {
        "a [1] 50%.csv": '"cats,\ndogs",c1,0,0,0,,0,0,0,0\n"cut off',
        "b.csv": "x,c2,0,0,0,,0,0,1,1",
    }
    for name, content in contents.items():
        (input_dir / name).write_text(content)
        cli.main(["watch-files", str(input_dir), output_dir, "--quoted"])
    cleaned = (
        spark.read.parquet(f"{output_dir}/records")
        .select("file_name", "clean_text", "batch")
        .collect()
    )
    assert sorted(cleaned) == [("a [1] 50%.csv", "cats dogs", 0), ("b.csv", "x", 1)]
    assert spark.read.parquet(f"{output_dir}/quarantine").select(
        "status"
    ).collect() == [("unclosed_quote",)]
    with pytest.raises(ValueError, match="quoting"):
        cli.main(["watch-files", str(input_dir), output_dir])


def test_unclosed_quote_does_not_cause_partition_skew(spark, folder):
    line_expr = """if(id = 0, '"', 'x') AS raw_line"""
    lines_df = spark.range(40_000).selectExpr(
        "'a.csv' AS file_name", "id + 1 AS line_no", line_expr
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    landing_dir = Folder(
        session, land_files(lines_df, folder / "files", lines_per_part=1000).path
    )
    partition_counts = (
        read_records(landing_dir, quoted=True)
        .groupBy(F.spark_partition_id(), "status")
        .count()
        .collect()
    )
    assert {row.status for row in partition_counts} == {"unclosed_quote"}
    assert (
        sum(row["count"] for row in partition_counts)
        == 40_000
        > 3 * max(row["count"] for row in partition_counts)
    )


@pytest.mark.parametrize("quoted", [False, True])
def test_reads_unpartitioned_folder_with_crlf_and_invalid_utf8(
    folder, tmp_path, quoted
):
    commas = "," * 1_100_000
    (tmp_path / "my export.csv").write_bytes(
        b"caf\xe9,c1,0,0,0,train,0,0,1,1\r\nbad,c2,2,0,0,train,0,0,0,0\r\n"
        + commas.encode()
        + b"\r\n"
    )
    records_df = read_records(folder, quoted)
    valid_df = ingest.filter_valid_records(records_df).select(
        "file_name", "comment_text", "toxicity"
    )
    assert list(map(tuple, valid_df.collect())) == [
        ("my export.csv", "caf\N{REPLACEMENT CHARACTER}", "1")
    ]
    assert {
        row.status: row.bad_line.strip()
        for row in ingest.filter_rejected_records(records_df).collect()
    } == {
        "bad_label": "bad,c2,2,0,0,train,0,0,0,0",
        "field_count": commas,
    }


def test_ingest_is_idempotent(spark, odd_dir, folder):
    first_run = Counter(
        files.ingest_comment_records(spark, odd_dir, folder.path).collect()
    )
    assert (
        Counter(files.ingest_comment_records(spark, odd_dir, folder.path).collect())
        == first_run
    )
    assert (folder / "records").read().count() == first_run.total()
    assert (folder / "quarantine").read().count() == sum(
        row.status != "valid" for row in first_run.elements()
    )


def test_export_ingest_round_trip_preserves_labels(spark, odd_dir, folder):
    n_lines = files.export_comment_files(spark, odd_dir, folder.path).count()
    corpus = {
        row["comment_id"]: row
        for row in brute_force.query(odd_dir, "FROM talk_comments").to_pylist()
    }
    records = ingest.filter_valid_records(read_records(folder / "files")).collect()
    assert len(records) == n_lines
    assert all(
        record[label] == corpus[int(record.source_id)][label]
        for record in records
        for label in LABELS
    )
    assert tuple((folder / "report").read().first()) == (len(corpus) - 3, 3)


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir", "small_dir"])
def test_row_ids_are_unique_and_join_comments_to_their_labels(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    joined = files.assign_row_ids(spark, data_dir).toArrow()
    assert len(set(joined["row_id"].drop_null().to_pylist())) == len(joined)
    expected_sql = f"FROM ({files_sql.PROJECT_COMMENTS}) JOIN ({files_sql.PROJECT_LABELS}) USING (file_name, line_no)"
    brute_force.assert_same_rows(
        joined.drop_columns("row_id"), brute_force.query(data_dir, expected_sql)
    )
