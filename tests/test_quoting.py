"""Test quote state tracking across lines, batches and chunks against a sequential scan, using synthetic records."""

import random
import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from flamewatch.sources.comment_files import VALID, read_records
from flamewatch.sources.quoting import follow_quotes, join_lines
from flamewatch.sources.tables import create_local_df

LINES = "file_name string, file string, chunk int, position long, raw_line string"


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.booleans(), st.booleans()),
        min_size=1,
        max_size=40,
    ),
    st.sets(st.integers(1, 39)),
)
def test_quote_states_match_sequential_scan_for_any_batch_boundaries(
    lines, split_offsets
):
    lines.sort(key=lambda line: line[0])
    expected, states = [], {}
    for chunk, opens, stays_open in lines:
        expected.append(states.get(chunk, {"if_closed": False, "if_open": True}))
        states[chunk] = {
            initial: stays_open if is_open else opens
            for initial, is_open in expected[-1].items()
        }

    boundaries = sorted(
        {0, len(lines)} | {offset for offset in split_offsets if offset < len(lines)}
    )
    batches = (
        tuple(map(pa.array, zip(*lines[start:end])))
        for start, end in pairwise(boundaries)
    )
    assert [
        row for batch in follow_quotes(batches) for row in batch.to_pylist()
    ] == expected


def test_records_are_reassembled_across_chunk_boundaries(spark):
    rng, lines, expected = random.Random(3), [], []
    texts = [
        "plain",
        '5" nail',
        '"a, b"',
        '"a\nb"',
        '"\n"',
        '"a\n\nb\nc\nd ""e""\n"',
        '"a\n""\nb","c\nd"',
    ]
    for name, lines_per_chunk in {"a": 1, "b": 2, "c": 3, "d": 50}.items():
        records = [f"{text},{i}" for i, text in enumerate(rng.choices(texts, k=80))]
        expected += [(name, record, True) for record in records] + [
            (name, '"open', False),
            (name, "lost", False),
        ]
        file_lines = "\n".join([*records, '"open', "lost"]).split("\n")
        lines += [
            (name, name, i // lines_per_chunk, i, line)
            for i, line in enumerate(file_lines)
        ]
    assert sorted(
        map(tuple, join_lines(create_local_df(spark, lines, LINES)).collect())
    ) == sorted(expected)


def test_files_are_read_once_and_single_line_records_are_not_shuffled(
    folder, tmp_path, capsys
):
    (tmp_path / "a.csv").write_text(
        '"one, line",1,0,0,0,,0,0,0,0\n"two\nlines",2,0,0,0,,0,0,0,0\n'
    )
    records_df = read_records(folder, quoted=True)
    records_df.explain()
    plan = capsys.readouterr().out
    assert "FileScan text" not in plan
    assert not re.search("Exchange|Window|Sort", plan.split("FileScan parquet")[0])
    assert {row.comment_text: row.status for row in records_df.collect()} == {
        "one, line": VALID,
        "two\nlines": VALID,
    }
