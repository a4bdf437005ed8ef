"""Tests for the executor-side rebatching and text decoding helpers."""

import itertools
import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from flamewatch.llm.arrays import extract_code_points, rebatch_by_group


@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)), max_size=80),
    st.integers(1, 30),
    st.integers(1, 400),
)
def test_rebatch_preserves_rows_without_splitting_groups(rows, batch_size, max_bytes):
    rows.sort()
    table = pa.table(
        {
            "a": pa.array([a for a, _ in rows], pa.int64()),
            "b": pa.array([b for _, b in rows], pa.int64()),
        }
    )
    tables = rebatch_by_group(table.to_batches(batch_size), ["a", "b"], max_bytes)
    batches = [list(zip(*batch.to_pydict().values())) for batch in tables]
    assert sum(batches, []) == rows
    assert all(
        previous[-1] != current[0] for previous, current in itertools.pairwise(batches)
    )
    assert all(16 * batch.index(batch[-1]) <= 2 * max_bytes for batch in batches)


@given(st.lists(st.text("aÉß日 \n1.😀\0"), min_size=1))
def test_extract_code_points_returns_lowercase_words(texts):
    code_points, offsets = extract_code_points(pa.array(["skipped", *texts])[1:])
    actual = [
        "".join(map(chr, code_points[start:end]))
        for start, end in itertools.pairwise(offsets)
    ]
    assert actual == [
        "\0".join(["", *re.findall(r"[^\W\d]+", text.lower()), ""]) for text in texts
    ]
